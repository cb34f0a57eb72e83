"""Jobs read and compute no more often than they must, and give the same outputs for it."""

import json
from collections import Counter
from contextlib import contextmanager
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    at,
    create_dataframe,
    collect_rows,
    write_rows,
)
from tests.odd_tables import write_tables
from weirwatch import schemas
from weirwatch.operators import merge
from weirwatch.operators.execution import checkpointed
from weirwatch.operators.merge import OnConflict
from weirwatch.plans import dashboard_sql, limits_sql
from weirwatch.plans.catalog import QUERIES
from weirwatch.plans.inputs import copy_stored_readings, stream_through
from weirwatch.sources import keyed_table
from weirwatch.sources.keyed_table import readings_table
from weirwatch.sources.tables import read_table
from weirwatch.streaming.decoding import FromJsonFeed
from weirwatch.streaming.violations import Violations

LARGE_ROW_COUNT = 5000


class ViolationsApart(Violations):
    """The rule job, with its dead letters left to a query of their own."""

    def only_adds_columns(self):
        return False


@pytest.fixture
def bulk(monkeypatch):
    """Every batch is too large to broadcast."""
    monkeypatch.setattr(merge, "BROADCAST_ROWS", 0)


@contextmanager
def metered(spark):
    """Gives a dictionary that holds, after the block, the rows read and shuffled within it."""
    executor = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    names = {"read": "recordsRead", "shuffled": "shuffleRecordsWritten"}
    counters = {
        key: executor.metricRegistry().counter(name) for key, name in names.items()
    }
    before = {key: counter.getCount() for key, counter in counters.items()}
    rows = {}
    yield rows
    rows.update(
        {key: counter.getCount() - before[key] for key, counter in counters.items()}
    )


def create_rule_job(kind, work, data_dir):
    limits = read_table(work.spark, data_dir, "determinand_limits")
    return FromJsonFeed(kind(work, limits, copy_stored_readings(work, data_dir)))


def test_the_json_feed_is_read_once(spark, odd, tmp_path):
    feed = [
        {
            "msg_no": n,
            "received_at": at(),
            "payload": json.dumps({"id": "m", "value": n}),
        }
        for n in range(LARGE_ROW_COUNT)
    ]
    tables = write_tables(
        tmp_path, {**odd, "enriched_payloads": feed, "stored_readings": []}
    )
    with metered(spark) as rows:
        table = collect_rows(QUERIES["violation_table_stream"](spark, tables))
    assert [(row["id"], row["value"]) for row in table] == [("m", LARGE_ROW_COUNT - 1)]
    assert LARGE_ROW_COUNT <= rows["read"] < 1.5 * LARGE_ROW_COUNT


def test_the_table_of_verdicts_takes_two_scans_of_the_stored_rows(
    spark, bulk, odd, tmp_path
):
    stored = [{"id": f"m{n}", "unit": "stored"} for n in range(LARGE_ROW_COUNT)]
    tables = write_tables(tmp_path, {**odd, "stored_readings": stored})
    with metered(spark) as rows:
        table = collect_rows(QUERIES["violation_table_stream"](spark, tables))
    assert len({row["id"] for row in table}) == len(table) >= LARGE_ROW_COUNT
    assert rows["read"] < 2.5 * LARGE_ROW_COUNT


@pytest.mark.parametrize("messages, limits", [(2, 1), (0, 1), (1, 2)])
def test_one_parse_gives_the_outputs_of_two(work, odd, tmp_path, messages, limits):
    copies = {
        "enriched_payloads": messages,
        "determinand_limits": limits,
        "stored_readings": 1,
    }
    tables = write_tables(
        tmp_path, {name: odd[name] * count for name, count in copies.items()}
    )

    def outputs(kind):
        run = create_rule_job(kind, work / kind.__name__, tables)
        job = stream_through(run, tables, "enriched_payloads").job
        faults = run.faults
        written = (
            job.feed,
            job.writer.table,
            job.writer.quarantine,
            faults.dead_letters,
        )
        totals = job.report()["totals"] | faults.report()["totals"]
        return [[totals], *(each.read() for each in written)]

    for together, apart in zip(outputs(Violations), outputs(ViolationsApart)):
        assert_same_rows(together, apart)


def test_a_run_begun_with_two_queries_resumes_with_both(
    spark, work, odd, odd_tables, tmp_path
):
    (tmp_path / "feed").mkdir()
    stream = spark.readStream.schema(schemas.MESSAGE).parquet(str(tmp_path / "feed"))
    run = create_rule_job(Violations, work, odd_tables)
    sent = odd["enriched_payloads"]
    write_rows(tmp_path / "feed/0.parquet", sent[:100], schemas.MESSAGE)
    run.faults.run(stream, work / "progress/violations_feed")
    write_rows(tmp_path / "feed/1.parquet", sent[100:], schemas.MESSAGE)
    run.run(stream, work / "progress")
    reasons = (
        brute_force.decoded(message, schemas.READING.names)["reason"]
        for message in sent
    )
    assert run.faults.report()["totals"] == {
        "read": len(sent),
        **Counter(filter(None, reasons)),
    }


@pytest.mark.parametrize("on_conflict", OnConflict)
def test_keeping_the_touched_rows_gives_the_same_table(
    spark, bulk, work, odd, on_conflict
):
    rows = odd["stored_readings"] + odd["stored_readings"][::3] + [{"value": 1.0}] * 2
    table = readings_table(work, on_conflict).create(
        create_dataframe(spark, rows, schemas.STORED_READING)
    )
    pending = create_dataframe(spark, odd["pending_writes"], schemas.PENDING_WRITE)
    table.upsert(merge.with_id(merge.queued_writes(pending)), "job")
    assert_same_rows(table.read(keep=checkpointed), table.read())


def test_live_panels_lay_the_table_out_without_sampling_it(spark, sql, odd, tmp_path):
    history = [
        {"id": f"old{n}", "sample_time": at(days=-400)}
        for n in range(4 * LARGE_ROW_COUNT)
    ]
    tables = write_tables(
        tmp_path, {**odd, "stored_readings": odd["stored_readings"] + history}
    )
    with metered(spark) as rows:
        panels = collect_rows(QUERIES["dash_live_refresh_stream"](spark, tables))
    assert_same_rows(panels, sql(dashboard_sql.DASH_LIVE_REFRESH_STREAM, tables))
    # Once for the sizes of the months, once to be laid out, and once for the written ids.
    assert rows["read"] < 3.5 * len(history)


def test_a_crowded_month_is_cut_into_even_ranges_of_buckets(spark, work, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_SORT", LARGE_ROW_COUNT // 10)
    times = [*[at()] * 7, at(days=-21000), at(days=40), None]
    stored = [
        {"id": f"m{n}", "sample_time": times[n % 10]} for n in range(LARGE_ROW_COUNT)
    ]
    readings_table(work).create(create_dataframe(spark, stored, schemas.STORED_READING))
    files = spark.read.parquet((work / "snapshots/version-00000000/rows").path)
    task = F.substring("_metadata.file_name", 1, 10)
    place = F.struct("month", "_bucket")
    tasks = sorted(
        files.groupBy(task).agg(F.count("*"), F.min(place), F.max(place)).collect()
    )
    assert len(tasks) == 10 and all(
        count < 1.2 * LARGE_ROW_COUNT / 10 for _, count, _, _ in tasks
    )
    assert all(last <= first for (*_, last), (*_, first, _) in pairwise(tasks))


@pytest.mark.parametrize("copies", [0, 2])
def test_a_snapshot_keeps_rows_without_id_or_time_and_repeated_ones(
    spark, work, odd, copies
):
    rows = [
        *odd["stored_readings"],
        {"sample_time": at()},
        {"id": "undated"},
        {},
    ] * copies
    stored = create_dataframe(spark, rows, schemas.STORED_READING)
    assert_same_rows(
        readings_table(work).create(stored).read().drop("violations"), stored
    )


def test_the_repeated_ids_of_a_bulk_batch_are_found_once(
    spark, bulk, sql, odd, tmp_path
):
    reading = {"received_at": at(), "determinand": "Oil", "value": 11.0}
    messages = [
        {**reading, "msg_no": n, "id": f"m{max(n, 50)}"} for n in range(LARGE_ROW_COUNT)
    ]
    tables = write_tables(tmp_path, {**odd, "enriched_messages": messages})
    with metered(spark) as rows:
        events = collect_rows(QUERIES["violation_stream"](spark, tables))
    assert_same_rows(events, sql(limits_sql.VIOLATION_STREAM, tables))
    assert 0 < rows["shuffled"] < 1.5 * LARGE_ROW_COUNT


@pytest.mark.parametrize("wanted", ["true", "id IS NULL", "false"])
def test_bulk_verdicts_on_repeated_null_or_no_ids(
    spark, work, odd, tmp_path, monkeypatch, wanted
):
    sent = create_dataframe(
        spark, odd["enriched_messages"] * 2, schemas.ENRICHED_MESSAGE
    ).filter(wanted)
    tables = write_tables(tmp_path, {**odd, "enriched_messages": collect_rows(sent)})

    def outputs(name):
        job = create_rule_job(Violations, work / name, tables).job
        writer = stream_through(job, tables, "enriched_messages").writer
        return [[job.report()["totals"]], writer.table.read(), writer.quarantine.read()]

    usual = outputs("usual")
    monkeypatch.setattr(merge, "BROADCAST_ROWS", 0)
    for in_bulk, expected in zip(outputs("bulk"), usual):
        assert_same_rows(in_bulk, expected)
