"""Check that approximate aggregates stay within their error bounds."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.brute_force import has_value
from tests.helpers import at, index_by_key, collect_rows
from weirwatch.operators.metrics import active_stations
from weirwatch.plans import limits, metrics, metrics_sql
from weirwatch.sources.tables import read_table


@pytest.fixture(params=["tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentile(estimate, values, quantile, tolerance):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + tolerance) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - tolerance) * len(
        values
    )


def test_arrival_delays(spark, data_dir):
    groups = defaultdict(list)
    for row in collect_rows(read_table(spark, data_dir, "enriched_messages")):
        if row["sample_time"] is not None:
            delay = row["received_at"] - row["sample_time"]
            groups[row["producer_region"]].append(delay.total_seconds())
    rows = index_by_key(
        metrics.arrival_delay_percentiles(spark, data_dir), "producer_region"
    )
    assert rows.keys() == groups.keys()
    for region, delays in groups.items():
        assert rows[region]["message_count"] == len(delays)
        assert rows[region]["max_delay"] == max(delays)
        for percent in (50, 90, 99):
            assert_percentile(
                rows[region][f"p{percent}_delay"], delays, percent / 100, 0.001
            )


def test_station_percentiles(spark, data_dir):
    limit_rows = index_by_key(
        read_table(spark, data_dir, "determinand_limits"), "determinand"
    )
    groups = defaultdict(list)
    for row in filter(
        has_value, collect_rows(read_table(spark, data_dir, "stored_readings"))
    ):
        if row["sampling_point"] is not None and row["determinand"] in limit_rows:
            groups[row["sampling_point"], row["determinand"]].append(row["value"])
    for row in collect_rows(limits.station_percentiles(spark, data_dir)):
        values = groups.pop((row["sampling_point"], row["determinand"]))
        assert row["reading_count"] == len(values)
        assert row["limit_value"] == limit_rows[row["determinand"]]["current_limit"]
        assert_percentile(row["p50_value"], values, 0.5, 0.005)
        assert_percentile(row["p95_value"], values, 0.95, 0.005)
    assert not groups


def test_active_stations(spark, sql, data_dir):
    exact = collect_rows(sql(metrics_sql.EXACT_ACTIVE_STATIONS, data_dir))
    exact = {(row["producer_region"], row["sample_day"]): row for row in exact}
    for row in collect_rows(metrics.active_stations_stream(spark, data_dir)):
        expected = exact.pop((row["producer_region"], row["sample_day"]))
        assert row["message_count"] == expected["message_count"]
        assert row["station_count"] == pytest.approx(
            expected["station_count"], rel=0.05
        )
    assert not exact


def test_high_cardinality_station_count_is_within_five_percent(spark):
    messages = spark.range(300_000).select(
        F.hex(F.col("id") % 100_000).alias("sampling_point"),
        F.lit(at()).alias("sample_time"),
        F.lit("AN").alias("producer_region"),
    )
    assert active_stations(messages).first().station_count == pytest.approx(
        100_000, rel=0.05
    )
