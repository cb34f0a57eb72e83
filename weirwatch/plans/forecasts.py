"""Queries for training, serving and evaluating forecast models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from weirwatch import schemas
from weirwatch.jobs import training
from weirwatch.operators import accuracy, features, online
from weirwatch.operators.events import decode_predictions
from weirwatch.plans.inputs import (
    copy_stored_readings,
    stream_through,
    read_target_readings,
)
from weirwatch.sources.folders import create_scratch_folder
from weirwatch.sources.models import ForestStore
from weirwatch.sources.tables import read_table
from weirwatch.streaming.forecast import Forecast, RetrainingForecast
from weirwatch.streaming.stations import StationForecasts

HELD_OUT_FROM = datetime(2025, 4, 1)
BACKTEST_MONTHS = tuple(date(2025, month, 1) for month in range(1, 7))


def _run_forecast_stream(job: Forecast, data_dir: str) -> DataFrame:
    """Stream the enriched feed through a forecast job and decode the published predictions."""
    stream_through(job, data_dir, "enriched_messages")
    return decode_predictions(job.feed.read(), job.event)


def online_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each target message with a single linear model trained online from the stream."""
    work_dir = create_scratch_folder(spark, "online-forecast")
    forecasts_df = _run_forecast_stream(Forecast(work_dir), data_dir)
    return forecasts_df.select(
        "msg_no", "id", "value", "prev_value", *schemas.PREDICTION.names
    )


def forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored history, then forecast the enriched feed with the best model available.

    The forecasts are merged into a copy of the stored readings.
    """
    work_dir = create_scratch_folder(spark, "forecast")
    model_store = ForestStore(work_dir / "models")
    training.retrain(
        read_table(spark, data_dir, "stored_readings"), model_store, work_dir
    )
    table = copy_stored_readings(work_dir, data_dir)
    forecasts_df = _run_forecast_stream(
        Forecast(work_dir, model_store, table), data_dir
    )
    message_cols = ["msg_no", "id", "sampling_point", "sample_time", "value"]
    feature_cols = ["unix_time", "hour", "day_of_week", "month", "prev_value"]
    return forecasts_df.select(*message_cols, *feature_cols, *schemas.PREDICTION.names)


def forest_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast continuously, first with the online model, then with a forest retrained monthly."""
    work_dir = create_scratch_folder(spark, "refreshing-forecast")
    forecasts_df = _run_forecast_stream(
        RetrainingForecast(work_dir, ForestStore(work_dir / "models")), data_dir
    )
    model_cols = ["model_version", "train_rows", "predicted_model"]
    return forecasts_df.select(
        "msg_no", "value", "prev_value", *model_cols, "predicted_value"
    )


def online_forecast_by_station_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each target message with its station's online model, then update that model."""
    job = StationForecasts(create_scratch_folder(spark, "station-forecasts"))
    return stream_through(job, data_dir, "enriched_messages").forecasts.read()


def online_model_by_determinand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one online model per determinand on the stored history and save the model states."""
    readings_df = read_table(spark, data_dir, "stored_readings")
    states = training.train_online_models(
        readings_df, create_scratch_folder(spark, "online-models")
    )
    return online.describe_states(states)


def warm_online_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast as in :func:`online_forecast_stream`, warm-starting from the stored history."""
    work_dir = create_scratch_folder(spark, "warm-online-forecast")
    states = training.train_online_models(
        read_target_readings(spark, data_dir), work_dir / "online-models"
    )
    forecasts_df = _run_forecast_stream(Forecast(work_dir, warm_start=states), data_dir)
    return forecasts_df.select(
        "msg_no", "id", "value", "prev_value", *schemas.PREDICTION.names
    )


def forest_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest on all target readings and return the saved model's fitted values."""
    work_dir = create_scratch_folder(spark, "retrain")
    readings_df = read_table(spark, data_dir, "stored_readings")
    fitted_df = training.retrain(
        readings_df, ForestStore(work_dir / "models"), work_dir
    )
    return fitted_df.select("id", "value", "prev_value", "fitted_value")


def forest_batch_training(
    spark: SparkSession, data_dir: str, split: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train the forest on readings before ``split`` and forecast the remaining holdout set."""
    work_dir = create_scratch_folder(spark, "batch-training")
    features_df = features.training_rows(read_target_readings(spark, data_dir))
    forecasts_df = training.train_and_test(
        features_df, split, ForestStore(work_dir / "models"), work_dir
    )
    return forecasts_df.select("id", "value", "baseline_value", "predicted_value")


def forest_station_forecast(
    spark: SparkSession, data_dir: str, split: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train and forecast as in :func:`forest_batch_training`, with a per-station lag feature."""
    work_dir = create_scratch_folder(spark, "station-training")
    features_df = features.station_training_rows(read_target_readings(spark, data_dir))
    forecasts_df = training.train_and_test(
        features_df, split, ForestStore(work_dir / "models"), work_dir
    )
    return forecasts_df.select(
        "id", "value", "prev_value", "baseline_value", "predicted_value"
    )


def forest_by_determinand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one forest for each determinand that has a limit and enough readings."""
    work_dir = create_scratch_folder(spark, "determinand-forests")
    readings_df = read_table(spark, data_dir, "stored_readings")
    limits_df = read_table(spark, data_dir, "determinand_limits")
    fitted_df = training.train_per_determinand(
        readings_df, limits_df, work_dir / "models", work_dir
    )
    return fitted_df.select("id", "determinand", "value", "prev_value", "fitted_value")


def forest_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest six months of monthly retraining against mean and previous-value baselines."""
    features_df = features.training_rows(read_target_readings(spark, data_dir))
    return training.backtest(
        features_df, BACKTEST_MONTHS, create_scratch_folder(spark, "backtest")
    )


def forecast_error_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the stored forecasts, per model and month."""
    return accuracy.errors_by_model(read_table(spark, data_dir, "stored_readings"))


def forecast_breach_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each model's stored forecasts predict measured limit violations."""
    readings_df = read_table(spark, data_dir, "stored_readings")
    return accuracy.breach_agreement(
        readings_df, read_table(spark, data_dir, "determinand_limits")
    )
