"""Compare online models with a row-by-row reference and check random forest accuracy."""

import statistics
from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import only, rmse
from tests.helpers import assert_same_rows, collect_rows, write_rows
from weirwatch import schemas
from weirwatch.jobs import training
from weirwatch.operators import features
from weirwatch.operators.events import decode_predictions
from weirwatch.operators.forest import Forest, ForestSettings
from weirwatch.plans import forecasts, series_sql
from weirwatch.plans.inputs import stream_through
from weirwatch.sources.keyed_table import readings_table
from weirwatch.sources.models import ForestStore
from weirwatch.sources.tables import read_table
from weirwatch.streaming.forecast import Forecast

SMALL_FOREST_SETTINGS = ForestSettings(trees=4, min_rows=50)
PARAMETRIZE_SOURCES = pytest.mark.parametrize("source", ["tables", "odd_tables"])


@pytest.fixture
def stored(spark, odd_tables):
    return read_table(spark, odd_tables, "stored_readings")


def get_column_values(rows, column):
    return [row[column] for row in rows]


def assert_within_label_range(rows, column):
    assert min(get_column_values(rows, "value")) <= min(get_column_values(rows, column))
    assert max(get_column_values(rows, column)) <= max(get_column_values(rows, "value"))


def correlation(rows):
    return statistics.correlation(
        get_column_values(rows, "value"), get_column_values(rows, "predicted_value")
    )


@PARAMETRIZE_SOURCES
def test_shared_and_per_station_online_models(spark, request, source):
    data_dir = request.getfixturevalue(source)
    messages = collect_rows(read_table(spark, data_dir, "enriched_messages"))
    shared_df = forecasts.online_forecast_stream(spark, data_dir)
    assert_same_rows(
        shared_df, only(brute_force.online_forecasts(messages), *shared_df.columns)
    )
    per_station_df = forecasts.online_forecast_by_station_stream(spark, data_dir)
    assert_same_rows(per_station_df, list(brute_force.station_forecasts(messages)))


@PARAMETRIZE_SOURCES
def test_online_model_per_determinand(spark, request, source):
    data_dir = request.getfixturevalue(source)
    models = defaultdict(brute_force.OnlineModel)
    usable = filter(
        brute_force.is_usable,
        collect_rows(read_table(spark, data_dir, "stored_readings")),
    )
    for row in sorted(usable, key=lambda row: (row["sample_time"], row["id"])):
        models[row["determinand"]].learn(row["sample_time"], row["value"])
    expected = [
        {"determinand": name, "steps": model.steps, "mean_seconds": float(model.mean)}
        | {
            "std_seconds": model.deviation,
            "weight": model.weight,
            "intercept": model.intercept,
        }
        for name, model in models.items()
        if name is not None
    ]
    assert_same_rows(forecasts.online_model_by_determinand(spark, data_dir), expected)


def test_warm_start_resumes_from_stored_history(spark, odd, odd_tables):
    model = brute_force.OnlineModel()
    history = filter(brute_force.is_usable, odd["stored_readings"])
    for row in sorted(history, key=lambda row: (row["sample_time"], row["id"])):
        if row["determinand"] == "BOD ATU":
            model.learn(row["sample_time"], row["value"])
    predictions = forecasts.warm_online_forecast_stream(spark, odd_tables)
    expected = brute_force.online_forecasts(odd["enriched_messages"], model)
    assert_same_rows(predictions, only(expected, *predictions.columns))


def test_retrained_forest_fits_training_data(spark, sql, tables):
    rows = collect_rows(forecasts.forest_retrain(spark, tables))
    columns = ["id", "value", "prev_value"]
    assert_same_rows(
        only(rows, *columns), sql(series_sql.TRAINING_FEATURES, tables).select(columns)
    )
    assert_within_label_range(rows, "fitted_value")
    assert rmse(rows, "fitted_value") <= 0.9 * statistics.pstdev(
        get_column_values(rows, "value")
    )


def test_forests_beat_mean_baseline_on_holdout(spark, tables):
    overall = collect_rows(forecasts.forest_batch_training(spark, tables))
    by_station = collect_rows(forecasts.forest_station_forecast(spark, tables))
    holdout_df = read_table(spark, tables, "stored_readings").filter(
        features.is_target()
    )
    holdout_df = holdout_df.filter("sample_time >= '2025-04-01T00:00:00Z'")
    assert_same_rows(only(overall, "id", "value"), holdout_df.select("id", "value"))
    assert_same_rows(
        only(by_station, "id", "baseline_value"), only(overall, "id", "baseline_value")
    )
    assert rmse(overall, "predicted_value") < rmse(overall, "baseline_value")
    assert rmse(by_station, "predicted_value") <= 0.95 * rmse(
        by_station, "baseline_value"
    )


def test_trains_one_forest_per_determinand(spark, tables):
    groups = defaultdict(list)
    for row in collect_rows(forecasts.forest_by_determinand(spark, tables)):
        groups[row["determinand"]].append(row)
    assert len(groups) > 3
    for rows in groups.values():
        assert len(rows) >= 500
        assert_within_label_range(rows, "fitted_value")
        assert rmse(rows, "fitted_value") <= 0.98 * statistics.pstdev(
            get_column_values(rows, "value")
        )


def test_backtest_beats_mean_baseline_overall(spark, sql, tables):
    months = collect_rows(
        forecasts.forest_rolling_backtest(spark, tables).orderBy("month_start")
    )
    assert get_column_values(months, "month_start") == [
        date(2025, month, 1) for month in range(1, 7)
    ]
    rows = collect_rows(
        sql(f"FROM ({series_sql.TRAINING_FEATURES}) ORDER BY unix_time", tables)
    )
    for month in months:
        train_rows = rows[: month["train_rows"]]
        test_rows = rows[month["train_rows"] :][: month["test_rows"]]
        assert set(get_column_values(test_rows, "month")) == {
            month["month_start"].month
        }
        assert train_rows[-1]["month"] != month["month_start"].month
        mean = statistics.mean(get_column_values(train_rows, "value"))
        assert month["mean_rmse"] == pytest.approx(
            rmse([{**row, "m": mean} for row in test_rows], "m")
        )
        assert month["last_value_rmse"] == pytest.approx(rmse(test_rows, "prev_value"))
    gains = (
        row["test_rows"] * (row["mean_rmse"] ** 2 - row["forest_rmse"] ** 2)
        for row in months
    )
    assert sum(gains) > 0


def test_stream_is_scored_by_forest(spark, sql, tables):
    rows = collect_rows(forecasts.forecast_stream(spark, tables))
    expected = sql(series_sql.SERVING_FEATURES, tables)
    assert_same_rows(only(rows, *expected.column_names), expected)
    assert (
        set(get_column_values(rows, "predicted_model")) == {"random_forest"}
        and correlation(rows) >= 0.3
    )


def test_falls_back_to_online_model_without_forest(spark, odd, odd_tables):
    columns = ["msg_no", *schemas.PREDICTION.names]
    expected = only(brute_force.online_forecasts(odd["enriched_messages"]), *columns)
    assert_same_rows(
        forecasts.forecast_stream(spark, odd_tables).select(*columns), expected
    )


def test_monthly_refresh_predictions_correlate_with_actuals(spark, tables):
    rows = collect_rows(
        forecasts.forest_refresh_stream(spark, tables).orderBy("msg_no")
    )
    versions = get_column_values(rows, "model_version")
    assert versions == sorted(versions) and versions[0] == 0 and versions[-1] >= 2
    assert correlation([row for row in rows if row["model_version"]]) >= 0.2


def test_retrain_below_min_rows_keeps_current_model(work, stored):
    store = ForestStore(work / "models")
    assert (
        training.retrain(
            stored, store, work, window=60, settings=SMALL_FOREST_SETTINGS
        ).count()
        == 60
    )
    assert training.retrain(
        stored, store, work, window=49, settings=SMALL_FOREST_SETTINGS
    ).isEmpty()
    assert store.versions() == [1]
    assert ForestStore(work / "models").load(1).profile.row_count == 60


@pytest.mark.parametrize("on_cells", [False, True])
def test_predictions_are_unchanged_by_parallelism_partitioning_and_save_load(
    spark, work, monkeypatch, on_cells
):
    time = F.timestamp_seconds(1_700_000_000 + 977 * F.col("id"))
    noise = {
        "prev_value": F.hash("id") % 50 / 7,
        "value": F.hash("id") % 50 / 3 + F.col("id") % 11,
    }
    df = features.with_calendar_features(
        spark.range(20_000).withColumns({"sample_time": time, **noise})
    )

    def train_forest(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        return Forest.train(
            df.repartition(1 if on_cells else cores),
            replace(SMALL_FOREST_SETTINGS, on_cells=on_cells),
        )

    ForestStore(work).save(train_forest(2))
    sample_df = df.filter("id % 40 = 0")
    assert_same_rows(
        train_forest(5).predict(sample_df), ForestStore(work).load(1).predict(sample_df)
    )


def test_constant_labels_are_forecast_exactly(stored):
    df = features.training_rows(
        stored.withColumn("value", F.lit(0.1)).filter(features.is_target())
    )
    assert set(
        get_column_values(
            collect_rows(Forest.train(df, SMALL_FOREST_SETTINGS).predict(df)),
            "predicted_value",
        )
    ) == {0.1}


def test_training_handles_extreme_values(stored):
    df = features.training_rows(
        stored.replace(77.0, 1.5e308).filter(features.is_target())
    )
    assert_within_label_range(
        collect_rows(Forest.train(df, SMALL_FOREST_SETTINGS).predict(df)),
        "predicted_value",
    )


def test_determinands_below_min_rows_are_reported(spark, work, stored, odd_tables):
    special_char_name = "B/O*D [%]"
    limits = read_table(spark, odd_tables, "determinand_limits").replace(
        "BOD ATU", special_char_name
    )
    training.train_per_determinand(
        stored.replace("BOD ATU", special_char_name),
        limits,
        work / "m",
        work,
        SMALL_FOREST_SETTINGS,
    )
    report = (work / "reports/train_per_determinand/run-00000000").read_json()
    assert report["trained"] == [special_char_name]
    assert report["below_gate"].keys() == {"Oil", "Zero", "Negative"}
    assert training.get_determinand_model_store(work / "m", special_char_name).load(1)


def test_running_stream_loads_newly_saved_forest(spark, work, tmp_path, stored, odd):
    def process_batch(name, rows):
        write_rows(tmp_path / name, rows, schemas.ENRICHED_MESSAGE)
        (tmp_path / name).rename(tmp_path / "input" / name)
        query.processAllAvailable()

    job = Forecast(work, ForestStore(work / "models"))
    stream = spark.readStream.schema(schemas.ENRICHED_MESSAGE).parquet(
        (work / "input").create().path
    )
    (query,) = job.start(stream, work / "progress", "0.1 seconds")
    try:
        process_batch("first", odd["enriched_messages"][:300])
        training.retrain(
            stored, ForestStore(work / "models"), work, settings=SMALL_FOREST_SETTINGS
        )
        process_batch("second", odd["enriched_messages"][300:])
    finally:
        query.stop()
    predictions = collect_rows(decode_predictions(job.feed.read()))
    cutover_msg_no = odd["enriched_messages"][300]["msg_no"]
    models = {
        (row["msg_no"] >= cutover_msg_no, row["predicted_model"]) for row in predictions
    }
    assert models == {(False, "online_sgd"), (True, "random_forest")}


def test_replayed_batch_uses_original_model(work, stored, odd_tables, monkeypatch):
    def failing_write(*_):
        raise OSError("made-up crash")

    job = Forecast(
        work, ForestStore(work / "models"), readings_table(work / "readings")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(job.writer, "write", failing_write)
        stream_through(job, odd_tables, "enriched_messages")
    training.retrain(stored, job.models, work, settings=SMALL_FOREST_SETTINGS)
    stream_through(job, odd_tables, "enriched_messages")
    for df in (decode_predictions(job.feed.read()), job.writer.table.read()):
        assert set(get_column_values(collect_rows(df), "predicted_model")) == {
            "online_sgd"
        }
