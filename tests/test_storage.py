"""Tests for the storage layer: folders, keyed tables, feeds and the database."""

import re
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_same_rows, at, create_dataframe, collect_rows
from weirwatch import schemas
from weirwatch.jobs.hourly import refresh_hourly_aggregates
from weirwatch.operators import merge, metrics
from weirwatch.operators.execution import run_concurrently
from weirwatch.operators.merge import OnConflict
from weirwatch.sources import feeds, folders, keyed_table
from weirwatch.sources.database import Database, DatabaseTable
from weirwatch.sources.keyed_table import (
    CompactionPolicy,
    hourly_table,
    read_readings,
    readings_table,
)
from weirwatch.sources.limits import read_limits
from weirwatch.sources.tables import read_table, table_location

COLUMNS = schemas.STORED_READING.names
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset long, timestamp timestamp"
)


@pytest.fixture
def stored(spark, odd_tables):
    return read_table(spark, odd_tables, "stored_readings")


@pytest.fixture
def pending(spark, odd_tables):
    return read_table(spark, odd_tables, "pending_writes")


def writes(spark, rows):
    return merge.with_id(
        merge.queued_writes(create_dataframe(spark, rows, schemas.PENDING_WRITE))
    )


def expected_table(rows_by_table, on_conflict):
    pending_rows = [
        {**row, "inserted_at": row["queued_at"]}
        for row in rows_by_table["pending_writes"]
    ]
    return brute_force.merged(
        rows_by_table["stored_readings"], pending_rows, COLUMNS, on_conflict.value
    )


@pytest.mark.parametrize("on_conflict", OnConflict)
def test_upsert_is_unaffected_by_order_duplicates_and_compaction(
    spark, work, odd, odd_tables, on_conflict
):
    table = replace(
        readings_table(work, on_conflict), compaction=CompactionPolicy(patch_count=3)
    )
    table.clone(table_location(spark, odd_tables, "stored_readings"))
    rows = odd["pending_writes"]
    batches = [rows[150:], rows[:70], rows[::2], rows[70:150], rows[:30]]
    for writer, batch in zip("ababa", batches):
        table.upsert(writes(spark, batch), writer)
    assert (work / "snapshots").names() == ["version-00000000", "version-00000001"]
    assert_same_rows(
        read_readings(work).select(*COLUMNS), expected_table(odd, on_conflict)
    )
    assert_same_rows(
        table.compact().read().select(*COLUMNS), expected_table(odd, on_conflict)
    )


def test_missing_table_is_empty_and_batch_upsert_is_atomic_and_idempotent(spark, work):
    table = readings_table(work / "readings")
    assert (
        table.read().dtypes
        == create_dataframe(spark, [], schemas.DETAILED_READING).dtypes
    )
    batch_df = writes(
        spark, [{"write_no": n, "id": f"m{n}", "value": 1.0} for n in range(20)]
    )
    failing_expr = F.when(F.col("id") == "m7", F.raise_error("lost")).otherwise(
        F.col("value")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            batch_df.repartition(3).withColumn("value", failing_expr), "job", 0
        )
    before_retry_df = table.read()
    table.upsert(batch_df, "job", 0)
    table.upsert(batch_df.withColumn("value", F.lit(2.0)), "job", 0)
    assert before_retry_df.count() == 0
    assert [row.value for row in table.read().collect()] == [1.0] * 20


def test_read_skips_superseded_folders(spark, work):
    table = replace(readings_table(work), compaction=CompactionPolicy(patch_count=2))
    for write_no in range(5):
        table.upsert(
            writes(spark, [{"write_no": write_no, "id": f"m{write_no}"}]), "job"
        )
    superseded_paths = [folder.path for folder in table.superseded()]
    assert len(superseded_paths) == 5 and table.read().count() == 5
    assert not any(
        path in file for path in superseded_paths for file in table.read().inputFiles()
    )


def snapshot_files(df):
    return {file for file in df.inputFiles() if "/rows/" in file}


def test_small_upserts_do_not_rewrite_snapshot(spark, work, stored, monkeypatch):
    monkeypatch.setattr(keyed_table, "PATCHES_PER_GROUP", 10)
    table = replace(
        readings_table(work), compaction=CompactionPolicy(patch_count=3)
    ).create(stored)
    initial_files = snapshot_files(table.read())
    for write_no in range(25):
        table.upsert(
            writes(spark, [{"write_no": write_no, "id": f"new{write_no}"}]), "job"
        )
    assert (
        snapshot_files(table.read()) == initial_files
        and len(table.read().inputFiles()) < len(initial_files) + 5
    )
    assert table.read().count() == stored.count() + 25


def test_compaction_rewrites_only_affected_month_partitions(spark, work):
    rows = [
        {"id": f"m{n}", "sample_time": at(days=31 * n), "unit": "mg/L"}
        for n in range(4)
    ]
    table = readings_table(work).create(
        create_dataframe(spark, rows, schemas.STORED_READING)
    )
    initial_files = snapshot_files(table.read())
    table.upsert(
        writes(spark, [{"write_no": 1, "id": "m0", "sample_time": at(days=35)}]), "job"
    )
    unchanged_files = snapshot_files(table.compact().read()) & initial_files
    assert {re.search(r"month=(.{7})", file)[1] for file in unchanged_files} == {
        "2025-09",
        "2025-10",
    }
    august_df = table.read_between(at(days=31), at(days=35))
    assert sorted(august_df.select("id", "unit").collect()) == [
        ("m0", "mg/L"),
        ("m1", "mg/L"),
    ]
    assert table.read().count() == 4 and len(table.superseded()) == 3


@pytest.mark.parametrize("whole_rows", [(True, True), (True, False), (False, True)])
def test_read_between_applies_patches_and_prunes_only_for_whole_rows(
    spark, work, odd, stored, whole_rows
):
    table = readings_table(work).create(stored)
    pending_rows = odd["pending_writes"]
    for batch, has_whole_rows in zip(
        (pending_rows[100:], pending_rows[:100]), whole_rows
    ):
        table.upsert(writes(spark, batch), "job", whole_rows=has_whole_rows)
    actual_df = table.read_between(at(), at(days=9))
    merged_rows = expected_table(odd, OnConflict.FILL)
    expected = [
        row
        for row in merged_rows
        if row["sample_time"] and at() <= row["sample_time"] <= at(days=9)
    ]
    assert_same_rows(actual_df.select(*COLUMNS), expected)
    assert all("month=2025-07" in file for file in snapshot_files(actual_df)) == all(
        whole_rows
    )


def test_concurrent_writers_get_unique_entry_numbers(spark, work):
    entries = folders.NumberedEntries(work, "batch")

    def add_entry(writer):
        return entries.add(
            lambda staging_dir: (staging_dir / "note").write_json({"writer": writer})
        )

    entry_numbers = run_concurrently(
        spark, *(partial(add_entry, writer) for writer in range(40))
    )
    assert [(entries[n] / "note").read_json()["writer"] for n in entry_numbers] == list(
        range(40)
    )


def test_concurrent_upserts_without_batch_id_all_commit(spark, work):
    table = readings_table(work)
    batches = [writes(spark, [{"write_no": n, "id": f"m{n}"}]) for n in range(4)]
    run_concurrently(
        spark, *(partial(table.upsert, batch_df, "job") for batch_df in batches)
    )
    assert table.read().count() == 4


def test_upsert_rejects_mismatched_conflict_strategy(spark, work):
    batch_df = writes(spark, [{"write_no": 1, "id": "a"}])
    readings_table(work, OnConflict.REPLACE).upsert(batch_df, "job")
    with pytest.raises(ValueError, match="replace"):
        readings_table(work, OnConflict.FILL).upsert(batch_df, "other")


def test_publish_overwrites_atomically(spark, work):
    df = spark.range(10, numPartitions=2)
    folders.publish(df, work)
    with pytest.raises(Exception, match="lost"):
        folders.publish(
            df.filter(F.assert_true(F.col("id") < 9, "lost").isNull()), work
        )
    assert folders.read_published(work, df.schema).count() == 10
    folders.publish(df.limit(3), work)
    assert folders.read_published(work, df.schema).count() == 3


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (folders.create_scratch_folder(spark, "job").path for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_incremental_hourly_refresh_matches_full_rebuild(work, stored, pending):
    table = hourly_table(work)
    assert (
        refresh_hourly_aggregates(stored, pending, table)
        .filter("reading_count = 0")
        .count()
        > 0
    )
    merged_df = merge.readings_merge().apply(
        stored, merge.with_id(merge.queued_writes(pending))
    )
    assert_same_rows(table.read(), metrics.hourly_metrics(merged_df))
    assert_same_rows(table.compact().read(), metrics.hourly_metrics(merged_df))


def test_load_restages_rows_duplicated_by_task_retry(database, stored, monkeypatch):
    original_append = Database.append
    append_counts = [1, 2]

    def append_with_duplicates(database, df, table):
        for _ in range(append_counts.pop()):
            original_append(database, df, table)

    monkeypatch.setattr(Database, "append", append_with_duplicates)
    table = DatabaseTable(database, "readings", merge.readings_merge())
    table.load(stored)
    assert not append_counts and table.read().count() == stored.count()


def test_database_settings_are_read_from_session_config(spark):
    session = spark.newSession()
    assert Database.from_session(session) is None
    # The JDBC URL and password are dummy test values.
    session.conf.set("spark.weirwatch.jdbc.url", "jdbc:postgresql://db.example/rivers")
    session.conf.set("spark.weirwatch.jdbc.password", "made-up")
    database = Database.from_session(session)
    assert database.properties == {"password": "made-up"} and "made-up" not in repr(
        database
    )
    with pytest.raises(ValueError):
        DatabaseTable(database, 'x"; DROP TABLE y', merge.readings_merge())


def test_open_feed_parses_kafka_uris_and_paths(spark):
    kafka_feed = feeds.open_feed(
        spark, "kafka://a:9092,b:9092/raw?startingOffsets=earliest"
    )
    assert kafka_feed == feeds.KafkaFeed(
        spark, "a:9092,b:9092", "raw", {"startingOffsets": "earliest"}
    )
    assert feeds.open_feed(spark, "/feeds/raw").folder.path == "/feeds/raw"
    with pytest.raises(ValueError):
        feeds.open_feed(spark, "kafka://a:9092")


def test_kafka_round_trip_preserves_per_key_order(spark):
    rows = [
        {"msg_no": -n, "msg_key": "ab"[n % 2], "payload": str(-n)} for n in range(40)
    ]
    produced_rows = feeds.to_kafka_records(
        create_dataframe(spark, rows, schemas.MESSAGE)
    ).collect()
    records = [
        (key.encode(), value.encode(), ord(key), offset, at())
        for offset, (key, value) in enumerate(produced_rows)
    ]
    consumed_df = feeds.from_kafka_records(
        spark.createDataFrame(records, KAFKA_RECORD_SCHEMA)
    )
    assert consumed_df.dtypes == create_dataframe(spark, [], schemas.MESSAGE).dtypes
    key_a_rows = consumed_df.filter("msg_key = 'a'").orderBy("msg_no").collect()
    assert [int(row.payload) for row in key_a_rows] == list(range(-38, 1, 2))


def create_kafka_records(spark, *records):
    """Build Kafka records from (partition, offset, milliseconds), using the index as payload."""
    rows = [
        (None, str(n).encode(), *partition_and_offset, at(milliseconds=ms))
        for n, (*partition_and_offset, ms) in enumerate(records)
    ]
    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)


def test_upsert_keeps_latest_kafka_update_across_partitions(spark, work):
    table = readings_table(work)
    for record, value in (((0, 1000, 0), 50.0), ((3, 10, 2000), 5.0)):
        message_df = feeds.from_kafka_records(create_kafka_records(spark, record))
        table.upsert(
            merge.message_writes(
                message_df.withColumns({"id": F.lit("a"), "value": F.lit(value)})
            ),
            "job",
        )
    assert collect_rows(table.read().select("value", "inserted_at")) == [
        {"value": 5.0, "inserted_at": at()}
    ]


def test_kafka_batches_are_numbered_in_arrival_order(spark):
    batches = [
        [(1, 90, 0), (0, 8191, 5), (0, 8192, 5), (0, 8193, 4), (700, 3, 5)],
        [(2, 1, 3), (0, 8194, 5), (1, 91, 6)],
    ]
    state, msg_numbers = {}, []
    for batch in batches:
        messages_df = feeds.number_kafka_batch(
            create_kafka_records(spark, *batch), state
        )
        msg_numbers += [row.msg_no for row in messages_df.orderBy("payload").collect()]
    assert msg_numbers == sorted(set(msg_numbers))


def test_default_limits_match_determinand_limits_table(spark, tables):
    assert_same_rows(
        read_limits(spark), read_table(spark, tables, "determinand_limits")
    )
