"""Test that upsert batches too large to broadcast do not shuffle or rewrite unaffected rows."""

import json
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_same_rows, at, create_dataframe, collect_rows
from tests.odd_tables import write_tables
from weirwatch import schemas
from weirwatch.operators import execution, merge
from weirwatch.operators.merge import OnConflict
from weirwatch.plans import dashboard_sql, inputs, limits_sql
from weirwatch.plans.catalog import QUERIES
from weirwatch.sources import keyed_table
from weirwatch.sources.folders import Folder
from weirwatch.sources.keyed_table import CompactionPolicy, readings_table
from weirwatch.sources.tables import BATCH_BYTES_KEY

COLUMNS = schemas.STORED_READING.names
BYSTANDERS, ID_BYTES = 2000, 2000
UNAFFECTED_ROW_BYTES = BYSTANDERS * ID_BYTES


def with_heavy_patches(folder):
    return replace(
        readings_table(folder), compaction=CompactionPolicy(patch_bytes=0, share=0)
    )


@pytest.fixture
def bulk(spark, monkeypatch):
    """Return a session with batch broadcasts disabled and compaction size thresholds of zero."""
    monkeypatch.setattr(merge, "BROADCAST_ROWS", 0, raising=False)
    monkeypatch.setattr(inputs, "readings_table", with_heavy_patches)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def crowded_tables(odd, tmp_path_factory):
    # Add readings that no upsert affects. Their synthetic ids are random to prevent compression.
    ids = (random.Random(n).randbytes(ID_BYTES // 2).hex() for n in range(BYSTANDERS))
    unaffected_rows = [
        {"id": row_id, "sample_time": at(), "determinand": "pH"} for row_id in ids
    ]
    tables = {**odd, "stored_readings": odd["stored_readings"] + unaffected_rows}
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(scope="module")
def newcomers(odd):
    """Return target-determinand messages with unique ids, generated as in `crowded_tables`."""
    existing_messages = odd["enriched_messages"] + odd["enriched_payloads"]
    first_msg_no = max(row["msg_no"] for row in existing_messages) + 1
    return [
        {
            "msg_no": first_msg_no + n,
            "received_at": at(days=200),
            "sample_time": at(minutes=n),
        }
        | {"id": random.Random(n).randbytes(ID_BYTES // 2).hex()}
        | {"determinand": "BOD ATU", "value": float(n % 30)}
        for n in range(BYSTANDERS)
    ]


def run(spark, name, data_dir):
    """Run a query and return its rows and the ratio of shuffle bytes to UNAFFECTED_ROW_BYTES."""
    executor_metrics = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    shuffle_counter = executor_metrics.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = shuffle_counter.getCount()
    rows = collect_rows(QUERIES[name](spark, data_dir))
    assert shuffle_counter.getCount() > bytes_before
    return rows, (shuffle_counter.getCount() - bytes_before) / UNAFFECTED_ROW_BYTES


@pytest.mark.parametrize("max_blocks, most", [(1 << 20, 6000), (1, 50_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_blocks, most
):
    monkeypatch.setattr(execution, "MAX_FILTER_BLOCKS", max_blocks)
    df = spark.range(50_000).select(F.nullif("id", F.lit(0)).alias("id"))
    keys_df = df.filter("id IS NULL OR id % 10 = 0")
    candidates_df, unmatched_df = execution.split_by_filter(
        df, keys_df.union(keys_df), F.xxhash64("id"), 5000
    )
    assert keys_df.exceptAll(candidates_df).isEmpty() and candidates_df.count() <= most
    assert candidates_df.count() + unmatched_df.count() == 50_000


@pytest.mark.parametrize("on_conflict", OnConflict)
def test_upsert_leaves_bloom_filter_false_positives_unchanged(
    bulk, work, odd, on_conflict
):
    stored_df = create_dataframe(bulk, odd["stored_readings"], schemas.STORED_READING)
    table = readings_table(work, on_conflict).create(stored_df)
    pending_df = create_dataframe(bulk, odd["pending_writes"], schemas.PENDING_WRITE)
    writes = [{**row, "inserted_at": row["queued_at"]} for row in odd["pending_writes"]]
    expected = brute_force.merged(
        odd["stored_readings"], writes, COLUMNS, on_conflict.value
    )
    expected_in_range = [
        row for row in expected if row["sample_time"] and row["sample_time"] >= at()
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merge, "split_by_filter", lambda df, *_: (df, df.limit(0)))
        table.upsert(merge.with_id(merge.queued_writes(pending_df)), "job")
        assert_same_rows(table.read().select(*COLUMNS), expected)
        assert_same_rows(table.read_between(at()).select(*COLUMNS), expected_in_range)
        assert_same_rows(table.compact().read().select(*COLUMNS), expected)


def test_snapshot_is_rewritten_only_at_compaction_threshold(spark, work):
    table = with_heavy_patches(work)
    snapshot_counts = []
    for write_no in range(3):
        table.upsert(
            spark.sql(f"SELECT {write_no}L AS write_no, 'm{write_no}' AS id"), "job"
        )
        snapshot_counts.append(len((work / "snapshots").names()))
    assert snapshot_counts == [0, 1, 1] and table.read().count() == 3


def test_live_totals_shuffle_only_upserted_rows(bulk, sql, crowded_tables):
    rows, shuffle_ratio = run(bulk, "dash_live_totals_stream", crowded_tables)
    assert_same_rows(rows, sql(dashboard_sql.DASH_LIVE_TOTALS_STREAM, crowded_tables))
    assert shuffle_ratio < 0.2


def test_violation_stream_shuffles_only_upserted_rows(bulk, sql, crowded_tables):
    rows, shuffle_ratio = run(bulk, "violation_stream", crowded_tables)
    assert_same_rows(rows, sql(limits_sql.VIOLATION_STREAM, crowded_tables))
    assert shuffle_ratio < 0.2


def test_legacy_monitor_joins_stored_readings_once(bulk, odd, odd_tables, monkeypatch):
    rows_scanned = bulk.sparkContext.accumulator(0)
    original_read = keyed_table.KeyedTable.read
    counting_udf = F.udf(
        lambda _: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        keyed_table.KeyedTable,
        "read",
        lambda self: original_read(self).filter(counting_udf("id")),
    )
    assert QUERIES["legacy_retrain_stream"](bulk, odd_tables).count() > 0
    assert 0 < rows_scanned.value <= 2 * len(odd["stored_readings"])


def test_forecast_stream_shuffles_only_upserted_rows(bulk, odd, crowded_tables):
    rows, shuffle_ratio = run(bulk, "forecast_stream", crowded_tables)
    columns = ["msg_no", *schemas.PREDICTION.names]
    expected = brute_force.online_forecasts(odd["enriched_messages"])
    assert_same_rows(
        brute_force.only(rows, *columns), brute_force.only(expected, *columns)
    )
    assert shuffle_ratio < 0.2


def test_violation_table_stream_shuffles_only_upserted_rows(bulk, crowded_tables):
    rows, shuffle_ratio = run(bulk, "violation_table_stream", crowded_tables)
    assert len({row["id"] for row in rows}) == len(rows) and any(
        row["violations"] for row in rows
    )
    assert sum(len(row["id"]) == ID_BYTES for row in rows) == BYSTANDERS
    assert shuffle_ratio < 0.2


def test_live_panels_shuffle_stored_rows_only_for_table_layout(
    bulk, sql, crowded_tables
):
    rows, shuffle_ratio = run(bulk, "dash_live_refresh_stream", crowded_tables)
    assert_same_rows(rows, sql(dashboard_sql.DASH_LIVE_REFRESH_STREAM, crowded_tables))
    assert shuffle_ratio < 1.4


def test_sort_partitions_scale_with_snapshot_size(spark, work, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_SORT", 50)
    rows = [{"id": f"m{n}", "sample_time": at()} for n in range(500)]
    table = readings_table(work).create(
        create_dataframe(spark, rows, schemas.STORED_READING)
    )
    assert len(table.read().inputFiles()) == 10 and table.read().count() == 500


@pytest.mark.parametrize("on_conflict", OnConflict)
def test_combining_only_duplicate_keys_matches_full_combine(bulk, odd, on_conflict):
    unsequenced_write = {"id": "unnumbered", "value": 1.0, "queued_at": at()}
    pending_df = create_dataframe(
        bulk, [*odd["pending_writes"], unsequenced_write], schemas.PENDING_WRITE
    )
    merger = merge.readings_merge(on_conflict)
    versioned_df = merger.stamp(merge.queued_writes(pending_df))
    assert_same_rows(
        merger.combine_repeats(versioned_df, versioned_df.count()),
        merger.combine(versioned_df),
    )


def test_forecasts_are_shuffled_only_for_sorting(bulk, odd, newcomers, tmp_path):
    messages = odd["enriched_messages"] + newcomers
    data_dir = write_tables(tmp_path, {**odd, "enriched_messages": messages})
    rows, shuffle_ratio = run(bulk, "forecast_stream", data_dir)
    columns = ["msg_no", *schemas.PREDICTION.names]
    expected = brute_force.online_forecasts(messages)
    assert_same_rows(
        brute_force.only(rows, *columns), brute_force.only(expected, *columns)
    )
    assert shuffle_ratio < 1.4


@pytest.mark.parametrize("batches", [1, 2])
def test_violation_results_for_new_ids_are_not_shuffled(
    bulk, odd, newcomers, tmp_path, monkeypatch, batches
):
    monkeypatch.setattr("weirwatch.sources.tables.SPLIT_BYTES", 0)
    monkeypatch.setattr(inputs, "readings_table", readings_table)
    new_readings = brute_force.only(newcomers, "id", "determinand", "value")
    payloads = [
        {**row, "payload": json.dumps(fields)}
        for row, fields in zip(newcomers, new_readings)
    ]
    feed = odd["enriched_payloads"] + payloads
    data_dir = write_tables(tmp_path, {**odd, "enriched_payloads": feed})
    feed_bytes = (tmp_path / "enriched_payloads.parquet").stat().st_size
    bulk.conf.set(BATCH_BYTES_KEY, feed_bytes // batches + 1)
    rows, shuffle_ratio = run(bulk, "violation_table_stream", data_dir)
    inserted_rows = [row for row in rows if len(row["id"]) == ID_BYTES]
    assert_same_rows(
        brute_force.only(inserted_rows, "id", "determinand", "value"), new_readings
    )
    assert all(
        row["violations"]["BOD ATU"]["value"] == row["value"] for row in inserted_rows
    )
    # A multi-batch replay shuffles the feed once to sort it.
    assert shuffle_ratio < (0.2 if batches == 1 else 1.4)


@pytest.mark.parametrize("on_conflict", OnConflict)
def test_new_ids_are_merged_across_bulk_upserts(bulk, tmp_path, odd, on_conflict):
    stored_df = create_dataframe(bulk, odd["stored_readings"], schemas.STORED_READING)
    table = readings_table(Folder(bulk, str(tmp_path)), on_conflict).create(stored_df)
    for batch in (odd["pending_writes"][::2], odd["pending_writes"][1::2]):
        pending_df = create_dataframe(bulk, batch, schemas.PENDING_WRITE)
        table.upsert(merge.with_id(merge.queued_writes(pending_df)), "job", cached=True)
    writes = [{**row, "inserted_at": row["queued_at"]} for row in odd["pending_writes"]]
    expected = brute_force.merged(
        odd["stored_readings"], writes, COLUMNS, on_conflict.value
    )
    assert_same_rows(table.read().select(*COLUMNS), expected)
