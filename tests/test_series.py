"""Tests that sliced series match standard window functions regardless of data skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    at,
    index_by_key,
    create_dataframe,
    collect_rows,
)
from weirwatch import schemas
from weirwatch.operators import export, features, online, previous, series
from weirwatch.operators.execution import broadcast_if_small, caching
from weirwatch.operators.series import SLICE, RunningAggregate, Series, row_number

MESSAGE_WITH_PLACE_SCHEMA = schemas.record(schemas.ENRICHED_MESSAGE, place=schemas.TEXT)


@pytest.fixture(autouse=True)
def many_slices(monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(series, "UNCUT_ROWS", 0)


def messages(sample_times):
    rng = random.Random(1)
    return [
        {
            "msg_no": n,
            "id": f"m{n:04}",
            "determinand": "BOD ATU",
            "sample_time": sample_time,
        }
        | {"value": float(rng.randrange(100)), "place": rng.choice("AAAB")}
        for n, sample_time in enumerate(sample_times)
    ]


def test_running_aggregates_match_window_functions(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.hex(F.col("id") % 40)
    )
    df = spark.range(900).select(key.alias("key"), F.hash("id").alias("rank"), "id")
    window = Window.partitionBy("key").orderBy("rank")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {"n": F.row_number().over(window), "top": F.max("id").over(preceding)}
    )
    sliced = Series.cut(df, ["key"], ["rank"]).running(
        n=row_number(), top=RunningAggregate(F.max, F.col("id"))
    )
    assert_same_rows(sliced.rows.drop(SLICE), expected_df)


def test_slices_are_balanced_for_single_key_and_timestamp(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_SLICE", 1_000)
    constants = {
        "determinand": F.lit("BOD ATU"),
        "sample_time": F.lit(at()),
        "value": F.lit(1.0),
    }
    df = spark.range(20_000).withColumns(constants).withColumn("id", F.hex("id"))
    slice_sizes = Counter(
        row[0] for row in features.history_series(df).rows.select(SLICE).collect()
    )
    assert len(slice_sizes) >= 15 and max(slice_sizes.values()) < 2_000


def test_broadcast_hint_applies_only_to_small_lookups(spark):
    lookup_df = spark.range(5)
    assert broadcast_if_small(lookup_df, max_rows=4) is lookup_df
    assert broadcast_if_small(lookup_df, max_rows=5) is not lookup_df


@pytest.mark.parametrize("size", [1, 37, 200, 500])
def test_training_window_selects_latest_rows(spark, size):
    rows = messages(at(hours=n % 17) for n in range(200))
    latest_rows = sorted(rows, key=lambda row: (row["sample_time"], row["id"]))[-size:]
    expected = [
        {
            "position": n + 1,
            "id": row["id"],
            "prev_value": latest_rows[n - 1]["value"] if n else 0.0,
        }
        for n, row in enumerate(latest_rows)
    ]
    training_df = features.newest_training_rows(
        create_dataframe(spark, rows, schemas.READING), size
    )
    assert_same_rows(training_df.select("position", "id", "prev_value"), expected)


def test_send_limit_returns_prefix_of_send_order(spark):
    df = spark.range(1_500).select(
        F.col("id").alias("row_no"),
        F.lit("AN").alias("producer_region"),
        F.timestamp_seconds(F.nullif(F.col("id") % 7, F.lit(3))).alias("sample_time"),
    )
    expected_order = sorted(
        range(1_500), key=lambda n: (-1 if n % 7 == 3 else n % 7, n)
    )
    for limit in (0, 5, 1_200):
        ordered_df = export.with_send_order(df, "row_no", limit).select(
            "send_no", "row_no"
        )
        assert dict(ordered_df.collect()) == dict(
            enumerate(expected_order[: limit or None], 1)
        )


ARRIVAL_SCENARIOS = {
    "in order": [at(hours=n) for n in range(150)],
    "newest first after one old": [at(days=-400), *(at(hours=-n) for n in range(150))],
    "shuffled with ties": [at(hours=n * 37 % 23) for n in range(150)],
    "equal until the end": [at(microseconds=123_457)] * 147
    + [at(microseconds=123_458)] * 3,
    "after a far outlier": [
        at(days=2_000_000),
        *(at(seconds=n % 5) for n in range(150)),
    ],
}


@pytest.mark.parametrize("times", ARRIVAL_SCENARIOS.values(), ids=ARRIVAL_SCENARIOS)
def test_previous_value_as_of_arrival_matches_brute_force(spark, times):
    rows = messages(times)
    history_df = create_dataframe(spark, rows[:20], MESSAGE_WITH_PLACE_SCHEMA)
    batch_df = create_dataframe(spark, rows[20:], MESSAGE_WITH_PLACE_SCHEMA)
    with caching() as cache:
        results_by_msg_no = index_by_key(
            previous.previous_value_as_of_arrival(batch_df, history_df, cache), "msg_no"
        )
    assert len(results_by_msg_no) == len(rows) - 20
    for row in rows[20:]:
        candidates = [
            (other["sample_time"], other["msg_no"], other["value"])
            for other in rows[: row["msg_no"]]
            if other["place"] == row["place"]
            and other["sample_time"] < row["sample_time"]
        ]
        expected_time, _, expected_value = max(candidates, default=(None, None, None))
        actual = results_by_msg_no[row["msg_no"]]
        assert (actual["prev_time"], actual["prev_value"]) == (
            expected_time,
            expected_value,
        )


@pytest.mark.parametrize("times", ARRIVAL_SCENARIOS.values(), ids=ARRIVAL_SCENARIOS)
def test_parallel_online_learning_matches_sequential(spark, times):
    rows = messages(times)
    model = brute_force.OnlineModel()
    arrivals = features.arrival_series(
        create_dataframe(spark, rows, schemas.ENRICHED_MESSAGE)
    )
    with caching() as cache:
        predictions = index_by_key(online.learn(arrivals, "value", cache), "msg_no")
    assert len(predictions) == len(rows)
    for row in rows:
        actual = (
            predictions[row["msg_no"]]["forecast_value"],
            predictions[row["msg_no"]]["fitted_value"],
        )
        assert actual == pytest.approx(
            model.learn(row["sample_time"], row["value"]), 1e-9, 1e-9
        )


def test_recomputed_results_match_cached_results(spark):
    messages_df = create_dataframe(
        spark,
        messages(ARRIVAL_SCENARIOS["shuffled with ties"]),
        MESSAGE_WITH_PLACE_SCHEMA,
    ).repartition(3)

    def compute_results(cache):
        predictions_df = online.learn(
            features.arrival_series(messages_df, "place"), "value", cache
        )
        return predictions_df.drop("state"), previous.previous_value_as_of_arrival(
            messages_df, messages_df.limit(0), cache
        )

    with caching() as cache:
        for cached_df, recomputed_df in zip(
            compute_results(cache), compute_results(lambda df: df)
        ):
            assert_same_rows(recomputed_df, cached_df)


def test_previous_value_excludes_readings_with_same_timestamp(spark):
    readings = [
        ("a", 1, 1.0),
        ("b", 2, None),
        ("c", 2, 2.0),
        ("d", 2, 2.5),
        ("e", 3, 3.0),
    ]
    rows = [
        {
            "id": reading_id,
            "sampling_point": "s",
            "sample_time": at(hours=hour),
            "value": value,
        }
        for reading_id, hour, value in readings
    ]
    actual = collect_rows(
        previous.previous_value_at_station(
            create_dataframe(spark, rows, schemas.READING)
        )
    )
    expected = {"a": None, "b": 1.0, "c": 1.0, "d": 1.0, "e": 2.5}
    assert {row["id"]: row["prev_value"] for row in actual} == expected
