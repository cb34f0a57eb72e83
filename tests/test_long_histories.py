"""Check that the long-history random forest trainer matches MLlib.

This trainer avoids MLlib's memory overhead of about 1 KB per row.
"""

import statistics
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tests.brute_force import rmse
from tests.helpers import assert_same_rows, collect_rows
from weirwatch.operators import features, forest, trees
from weirwatch.operators.forest import Forest, ForestSettings
from weirwatch.plans import forecasts
from weirwatch.sources.models import ForestStore

SMALL_FOREST_SETTINGS = ForestSettings(trees=5, depth=3, partitions=3)


def force_long_history_path(monkeypatch):
    def failing_fit(*_):
        raise AssertionError("MLlib would cache every row's bootstrap counts")

    monkeypatch.setattr(forest, "LONG_HISTORY_ROWS", 0)
    monkeypatch.setattr(RandomForestRegressor, "fit", failing_fit)


@pytest.fixture
def session(spark):
    """Return a new session with Spark's default Arrow batch size."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    return session


@pytest.fixture
def long_history(session, monkeypatch):
    """Return `session` with the long-history trainer forced for all input sizes."""
    force_long_history_path(monkeypatch)
    return session


def history(spark, num_rows=3000):
    time = F.timestamp_seconds(1_700_000_000 + 9777 * F.col("id"))
    prev_value = F.hash("id") % 50 / 7
    df = spark.range(num_rows).withColumns(
        {"sample_time": time, "prev_value": prev_value}
    )
    value = F.expr("abs(prev_value) + hour / 6 + hash(id, 1) % 10 / 10")
    return features.with_calendar_features(df).withColumn("value", value)


def test_bootstrap_counts_are_independent_poisson_draws():
    counts = trees.bootstrap_counts(np.arange(-25_000, 25_000), 10)
    frequencies = np.bincount(counts.ravel())[:4] / counts.size
    assert frequencies == pytest.approx(np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.003)
    assert np.cov(counts.T) == pytest.approx(np.eye(10), abs=0.03)


def test_splits_minimize_squared_error_on_bootstrap_sample(spark):
    columns = ["pmod(hash(id), 40) / 1D AS a", "id % 3 / 1D AS b"]
    examples = spark.range(600).selectExpr("xxhash64(id) AS key", *columns)
    examples = examples.withColumn(
        "label", F.expr("sin(a / 5) + b / 2 + key % 100 / 200")
    )
    binned_df, grid = trees.bin_and_partition(examples, 8, 3)
    keys, *inputs, labels = (column.to_numpy() for column in examples.toArrow().columns)

    def weighted_sse(weights):
        mean = weights @ labels / max(weights.sum(), 1)
        return weights @ (labels - mean) ** 2

    def assert_optimal_splits(splits, node, weights):
        split = splits[node]
        left = inputs[split["feature"]] <= grid.edges[split["feature"]][split["bin"]]
        candidates = (
            column <= edge
            for column, edges in zip(inputs, grid.edges)
            for edge in edges
        )
        min_sse = min(
            weighted_sse(weights * mask) + weighted_sse(weights * ~mask)
            for mask in candidates
        )
        assert weighted_sse(weights * left) + weighted_sse(
            weights * ~left
        ) == pytest.approx(min_sse)
        for child, name, mask in (
            (2 * node, "left", left),
            (2 * node + 1, "right", ~left),
        ):
            assert split[f"{name}_count"] == (weights * mask).sum()
            assert split[f"{name}_sum"] == pytest.approx((weights * mask) @ labels)
            if child < 8:
                assert_optimal_splits(splits, child, weights * mask)

    tree_splits = trees.grow_trees(
        binned_df, grid, trees=4, depth=3, features_per_split=2, seed=1
    )
    for splits, weights in zip(
        tree_splits, trees.bootstrap_counts(keys, 4).T, strict=True
    ):
        assert_optimal_splits(splits, 1, weights.astype(float))


@pytest.mark.parametrize("offered, margin", [(3, 0.03), (5, 0.01)])
def test_long_history_training_matches_mllib(
    session, work, monkeypatch, offered, margin
):
    df = history(session)
    settings = ForestSettings(features_per_split=offered)
    reference_df = Forest.train(df, settings).predict(df, "reference")
    force_long_history_path(monkeypatch)
    trained = Forest.train(df, settings, work)
    rows = collect_rows(trained.predict(reference_df))
    assert trained.model.getNumTrees == 200
    assert rmse(rows, "predicted_value") == pytest.approx(
        rmse(rows, "reference"), rel=margin
    )
    predictions = (
        [row[name] for row in rows] for name in ("predicted_value", "reference")
    )
    assert statistics.correlation(*predictions) > 0.995


def test_predictions_are_unchanged_by_partitioning_and_save_load(long_history, work):
    df = history(long_history)
    ForestStore(work).save(Forest.train(df.repartition(2), SMALL_FOREST_SETTINGS))
    retrained = Forest.train(df.repartition(5), SMALL_FOREST_SETTINGS)
    assert_same_rows(
        retrained.predict(df), ForestStore(work).load(1).predict(df), tolerance=0
    )


@pytest.mark.parametrize("label", ["0D", "0.1D", "IF(hour < 12, -1e307D, 1e307D)"])
def test_fits_constant_and_extreme_labels(long_history, label):
    df = history(long_history, 600).withColumn("value", F.expr(label))
    fitted = collect_rows(
        Forest.train(df, replace(SMALL_FOREST_SETTINGS, features_per_split=5)).predict(
            df
        )
    )
    assert all(row["predicted_value"] == pytest.approx(row["value"]) for row in fitted)


def test_identical_readings_do_not_cause_partition_skew(session):
    examples = session.range(4000).selectExpr(
        "xxhash64(id) AS key", "1D AS label", "2D AS a"
    )
    binned_df, _ = trees.bin_and_partition(examples, 32, 4)
    sizes = [
        row["count"]
        for row in binned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sizes == pytest.approx([1000] * 4, abs=20)


def test_backtest_on_long_history(long_history, tables):
    months = collect_rows(forecasts.forest_rolling_backtest(long_history, tables))
    gains = (
        row["test_rows"] * (row["mean_rmse"] ** 2 - row["forest_rmse"] ** 2)
        for row in months
    )
    assert len(months) == 6 and sum(gains) > 0


def test_per_determinand_training_on_long_history(long_history, tables):
    groups = defaultdict(list)
    for row in collect_rows(forecasts.forest_by_determinand(long_history, tables)):
        groups[row["determinand"]].append(row)
    assert len(groups) > 3
    for rows in groups.values():
        assert rmse(rows, "fitted_value") <= 0.98 * statistics.pstdev(
            row["value"] for row in rows
        )


def test_batch_training_on_long_history(long_history, tables):
    rows = collect_rows(forecasts.forest_batch_training(long_history, tables))
    assert rmse(rows, "predicted_value") < rmse(rows, "baseline_value")


def test_station_forecasts_on_long_history(long_history, tables):
    rows = collect_rows(forecasts.forest_station_forecast(long_history, tables))
    assert rmse(rows, "predicted_value") <= 0.95 * rmse(rows, "baseline_value")


def test_retraining_on_long_history(long_history, tables):
    rows = collect_rows(forecasts.forest_retrain(long_history, tables))
    assert rmse(rows, "fitted_value") <= 0.9 * statistics.pstdev(
        row["value"] for row in rows
    )


def test_monthly_refreshes_on_long_history(long_history, tables):
    rows = collect_rows(
        forecasts.forest_refresh_stream(long_history, tables).filter(
            "model_version > 0"
        )
    )
    columns = ([row[name] for row in rows] for name in ("value", "predicted_value"))
    assert statistics.correlation(*columns) >= 0.2
