"""Check the physical plan properties that queries rely on to scale."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from weirwatch.operators import dashboard, enrich, features, merge, metrics, series
from weirwatch.operators.execution import caching
from weirwatch.operators.merge import OnConflict
from weirwatch.plans.catalog import QUERIES
from weirwatch.sources.keyed_table import readings_table
from weirwatch.sources.tables import read_table
from weirwatch.streaming.job import Batch


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_panel_query_pushes_down_filters_and_prunes_columns(spark, small_tables, plan):
    plan_text = plan(QUERIES["dash_target_series"](spark, small_tables))
    assert (
        "EqualTo(determinand,BOD ATU)" in plan_text
        and "GreaterThanOrEqual(sample_time" in plan_text
    )
    assert (
        "struct<id:string,sample_time:timestamp,determinand:string,value:double>"
        in plan_text
    )


@pytest.mark.parametrize("name", ["region_feed_first_n", "station_breach_ranking"])
def test_rankings_apply_group_limit_before_shuffle(spark, small_tables, plan, name):
    assert (
        extract_plan_operators(plan(QUERIES[name](spark, small_tables))).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_filters_do_not_duplicate_json_parsing(spark, small_tables, plan):
    readings = enrich.enrich_messages(read_table(spark, small_tables, "raw_messages"))
    filtered_df = readings.filter("is_object AND id IS NOT NULL AND value > 1")
    assert plan(filtered_df).count("from_json") == plan(readings).count("from_json")


def test_small_upsert_uses_broadcast_join(spark, small_tables, plan):
    writes = merge.with_id(
        merge.queued_writes(read_table(spark, small_tables, "pending_writes"))
    )
    stored_df = read_table(spark, small_tables, "stored_readings")
    assert "BroadcastHashJoin LeftOuter" in plan(
        merge.readings_merge().apply(stored_df, writes)
    )


@pytest.fixture
def unbroadcast(spark, small_tables):
    """Return stored readings and queued writes from a session with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pending_df = read_table(session, small_tables, "pending_writes")
    return read_table(session, small_tables, "stored_readings"), merge.queued_writes(
        pending_df
    )


def test_replace_on_conflict_uses_single_join(unbroadcast, plan):
    operators = extract_plan_operators(
        plan(merge.readings_merge(OnConflict.REPLACE).apply(*unbroadcast))
    )
    assert (operators.count("SortMergeJoin"), operators.count("Scan")) == (1, 2)


def test_ignore_on_conflict_shuffles_only_ids_of_stored_rows(unbroadcast, plan):
    plan_text = plan(merge.readings_merge(OnConflict.IGNORE).apply(*unbroadcast))
    assert (
        extract_plan_operators(plan_text).count("SortMergeJoin") == 1
        and "SortMergeJoin LeftAnti" in plan_text
    )
    assert "ReadSchema: struct<id:string>" in plan_text


def test_changed_hours_are_filtered_before_aggregation(unbroadcast, plan):
    plan_tree = plan(
        metrics.recompute_changed_hours(*unbroadcast, keep=lambda df: df)
    ).partition("\n\n")[0]
    assert "BroadcastHashJoin LeftSemi" in plan_tree[plan_tree.index("LeftAnti") :]


def test_filters_and_key_buckets_are_pushed_down_to_snapshot_after_upsert(
    spark, work, small_tables, plan
):
    table = readings_table(work).create(
        read_table(spark, small_tables, "stored_readings")
    )
    upsert_df = spark.sql("SELECT 1L AS write_no, 'a' AS id")
    table.upsert(upsert_df, "job")
    panel_plan = plan(dashboard.record_count(table.read(), datetime(2025, 6, 1)))
    assert re.search(
        r"/rows/.*\nPushedFilters: .*GreaterThanOrEqual\(sample_time", panel_plan
    )
    assert re.search(
        r"/rows/.*\nPushedFilters: .*EqualTo\(_bucket", plan(table.lookup(upsert_df))
    )


def test_messages_are_filtered_before_caching(spark, small_tables, plan):
    messages = read_table(spark, small_tables, "enriched_messages")
    with caching() as cache:
        batch = Batch(messages, "job", 0, cache, {"read": 0, "kept": 0}, {})
        plan_text = plan(batch.sift(features.is_target(), "read", kept=True))
    assert plan_text.index("InMemoryRelation") < plan_text.index("Filter")
    assert batch.totals == {
        "read": messages.count(),
        "kept": messages.filter(features.is_target()).count(),
    }


@pytest.mark.parametrize("count", [0, 5])
def test_messages_are_counted_when_all_are_filtered_out(spark, count):
    with caching() as cache:
        batch = Batch(
            spark.range(count).repartition(2),
            "job",
            0,
            cache,
            {"read": 0, "kept": 0},
            {},
        )
        batch.sift(F.col("id") < 0, "read", kept=True)
    assert batch.totals == {"read": count, "kept": 0}


def test_many_slices_use_one_partition_each(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_SLICE", 50)
    sliced = series.Series.cut(
        spark.range(2000).withColumn("key", F.col("id") % 2), ["key"], ["id"]
    )
    numbered_df = sliced.running(number=series.row_number()).rows
    rows = numbered_df.select(
        "id", "number", series.SLICE, F.spark_partition_id()
    ).collect()
    assert len(sliced.cuts) > 20
    assert all(
        row_no == value // 2 + 1 and slice_id == partition_id
        for value, row_no, slice_id, partition_id in rows
    )


@pytest.mark.parametrize("count", [3000, 9000])
def test_partition_size_stays_bounded_as_station_history_grows(
    spark, monkeypatch, count
):
    monkeypatch.setattr(series, "ROWS_PER_SLICE", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    readings = session.range(count).selectExpr(
        "hex(id) AS id",
        "hex(id % 5) AS sampling_point",
        "'AN' AS region",
        "'BOD ATU' AS determinand",
        "timestamp_seconds(id) AS sample_time",
        "double(id) AS value",
    )
    training_df = features.station_training_rows(readings)
    rows = training_df.select("value", "prev_value", F.spark_partition_id()).collect()
    assert len(rows) == count and all(
        prev_value == max(value - 5, 0) for value, prev_value, _ in rows
    )
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) <= 1000
