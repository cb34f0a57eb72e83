"""Previous-value lookups, running statistics and forecast feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirwatch.operators import features, online, previous
from weirwatch.operators.features import FEATURES, TrainingProfile
from weirwatch.plans.inputs import stream_through, read_target_readings
from weirwatch.sources.folders import publish, create_scratch_folder
from weirwatch.sources.tables import read_table
from weirwatch.streaming.stations import PreviousValues


def previous_value_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each oxygen-demand reading's previous value by station, falling back to region."""
    target_df = read_table(spark, data_dir, "stored_readings").filter(
        features.is_timed_target()
    )
    return previous.previous_value_at_station(target_df).select(
        "id", "scope", "prev_value", "prev_time"
    )


def previous_value_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each oxygen-demand reading's previous value across all stations."""
    return previous.previous_value_any_station(read_target_readings(spark, data_dir))


def previous_value_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each oxygen-demand message's previous value by station, as of its arrival."""
    job = PreviousValues(create_scratch_folder(spark, "previous-values"))
    return stream_through(job, data_dir, "enriched_messages").answers.read()


def latest_value_by_determinand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored value for each determinand."""
    usable_df = features.usable_readings(read_table(spark, data_dir, "stored_readings"))
    latest_df = previous.latest_per_group(
        usable_df, ["determinand"], "id", "sampling_point", "value"
    )
    return latest_df.select(
        "determinand", "id", "sampling_point", "sample_time", "value"
    )


def training_gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which determinands have enough usable readings to train a model."""
    return features.training_eligibility_counts(
        read_table(spark, data_dir, "stored_readings")
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast feature table for the full history."""
    training_df = features.training_rows(read_target_readings(spark, data_dir))
    return publish(
        training_df.select("id", *FEATURES, "value"),
        create_scratch_folder(spark, "features"),
    )


def latest_training_rows(
    spark: SparkSession, data_dir: str, size: int = features.TRAINING_WINDOW_ROWS
) -> DataFrame:
    """Return the latest ``size`` oxygen-demand readings with features, numbered oldest first."""
    training_df = features.newest_training_rows(
        read_target_readings(spark, data_dir), size
    )
    return training_df.select("position", "id", *FEATURES, "value")


def feature_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the mean and scale of each feature over the stored readings."""
    scaling_df = features.scaling_table(
        features.training_rows(read_target_readings(spark, data_dir))
    )
    return publish(scaling_df, create_scratch_folder(spark, "feature-scaling"))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise incoming target messages' features using statistics from the stored readings."""
    scaled_columns = TrainingProfile.of(
        features.training_rows(read_target_readings(spark, data_dir))
    ).standardised()
    arrival_series = features.arrival_series(
        read_target_readings(spark, data_dir, "enriched_messages")
    )
    features_df = arrival_series.derive(features.serving_features()).rows
    return features_df.withColumns(scaled_columns).select("msg_no", *scaled_columns)


def running_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean and stddev of sample time, and the online model's input ``x``."""
    arrival_series = features.arrival_series(
        read_target_readings(spark, data_dir, "enriched_messages")
    )
    stats_df = online.with_time_stats(arrival_series).rows
    return stats_df.select("msg_no", "n", "mean_seconds", "std_seconds", "x")
