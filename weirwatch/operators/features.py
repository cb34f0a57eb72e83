"""Feature engineering for the forecast: time, previous value, hour, weekday and month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.numbers import is_finite
from weirwatch.functions.text import all_not_null
from weirwatch.functions.times import epoch_seconds, utc_date, utc_hour
from weirwatch.operators.previous import previous_value_at_station
from weirwatch.operators.series import (
    DerivedColumns,
    RunningAggregate,
    Series,
    row_number,
)

# Biochemical oxygen demand, the default determinand to forecast.
TARGET = "BOD ATU"
FEATURES = tuple(schemas.FEATURES.names)
CONTINUOUS_FEATURES = ("unix_time", "prev_value")

# Minimum training set size, and the default number of recent readings in a training window.
MIN_TRAINING_ROWS = 500
TRAINING_WINDOW_ROWS = 50_000


def is_usable() -> Column:
    """Check that a reading has the finite value and timestamp that the model requires."""
    return is_finite("value") & all_not_null("sample_time")


def is_timed_target(determinand: str = TARGET) -> Column:
    """Check that a reading has the target determinand and a timestamp, regardless of its value."""
    return (F.col("determinand") == determinand) & all_not_null("sample_time")


def is_target(determinand: str = TARGET) -> Column:
    """Check that a reading is usable and has the target determinand."""
    return is_timed_target(determinand) & is_finite("value")


def usable_readings(readings: DataFrame) -> DataFrame:
    """Return the usable readings for all determinands."""
    return readings.filter(all_not_null("determinand") & is_usable())


def training_eligibility_counts(
    readings: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Count usable readings per determinand and flag whether there are enough to train a model."""
    return (
        readings.filter(all_not_null("determinand"))
        .groupBy("determinand")
        .agg(
            F.count_if(is_finite("value")).alias("value_count"),
            F.count_if(is_usable()).alias("usable_count"),
        )
        .withColumn("ready", F.col("usable_count") >= min_rows)
    )


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the features derived from ``sample_time``, in UTC and with Monday as day 0."""
    sample_date = utc_date("sample_time")
    return df.withColumns(
        {
            "unix_time": epoch_seconds("sample_time"),
            "hour": utc_hour("sample_time"),
            "day_of_week": F.weekday(sample_date),
            "month": F.month(sample_date),
        }
    )


def history_series(readings: DataFrame) -> Series:
    """Build one series per determinand from usable stored readings, ordered by time, then id."""
    history_df = readings.select("id", "determinand", "sample_time", "value")
    return Series.cut(history_df, ["determinand"], ["sample_time", "id"])


def arrival_series(messages: DataFrame, key_col: str = "determinand") -> Series:
    """Build one series per ``key_col`` from timestamped messages, in arrival order."""
    return Series.cut(messages, [key_col], ["msg_no", "sample_time"])


def _build_lag_features(series: Series, **extra_aggs: RunningAggregate) -> DataFrame:
    prev_reading = RunningAggregate(F.max, F.struct("sample_time", "id", "value"))
    df = series.running(before=prev_reading, **extra_aggs).rows
    features_df = with_calendar_features(
        df.withColumn("prev_value", F.coalesce("before.value", F.lit(0.0)))
    )
    return features_df.select(
        *extra_aggs, "id", "determinand", "sample_time", *FEATURES, "value"
    )


def training_rows(readings: DataFrame) -> DataFrame:
    """Build features from usable readings. ``prev_value`` lags across stations, defaulting to 0."""
    return _build_lag_features(history_series(readings))


def station_training_rows(readings: DataFrame) -> DataFrame:
    """Build features from usable readings. ``prev_value`` lags per station, defaulting to 0."""
    features_df = with_calendar_features(
        previous_value_at_station(readings).fillna({"prev_value": 0.0})
    )
    return features_df.select("id", "determinand", "sample_time", *FEATURES, "value")


def newest_training_rows(
    readings: DataFrame, window_size: int = TRAINING_WINDOW_ROWS
) -> DataFrame:
    """Return one determinand's latest ``window_size`` :func:`training_rows`, with ``position``.

    Older slices are pruned before the shuffle, and the window is not moved to a single partition.
    """
    if window_size < 1:
        raise ValueError(f"the window must hold at least one row, not {window_size}")
    series, row_count = history_series(readings).last_slices(window_size)
    position = F.col("position")
    return (
        _build_lag_features(series, position=row_number())
        .withColumn(
            "position", (position - max(0, row_count - window_size)).cast("int")
        )
        .filter(position >= 1)
        .withColumn(
            "prev_value", F.when(position == 1, 0.0).otherwise(F.col("prev_value"))
        )
    )


def message_ordering_struct() -> Column:
    """Return a struct that orders messages by sample time, then by arrival."""
    return F.struct(F.unix_micros("sample_time").alias("micros"), "msg_no", "value")


def serving_features(prior_latest: dict | None = None) -> DerivedColumns:
    """Build inference features. ``prev_value`` is the latest value known on arrival, or 0.

    ``prior_latest`` is the maximum of :func:`message_ordering_struct` over any earlier messages.
    """
    latest = F.col("newest")
    if prior_latest:
        field_types = {"micros": "long", "msg_no": "long", "value": "double"}
        fields = (
            F.lit(prior_latest[name]).cast(dtype).alias(name)
            for name, dtype in field_types.items()
        )
        latest = F.greatest(latest, F.struct(*fields))
    prev_value = F.coalesce(latest["value"], F.lit(0.0))
    return DerivedColumns(
        {"newest": RunningAggregate(F.max, message_ordering_struct())},
        lambda df: with_calendar_features(
            df.withColumn("prev_value", prev_value).drop("newest")
        ),
    )


def _scaling_by_feature() -> Column:
    """Aggregate each feature's mean and scale: population standard deviation, or 1 if constant."""

    def build_feature_stats(name: str) -> Column:
        scale = F.when(F.min(name) == F.max(name), 1.0).otherwise(F.stddev_pop(name))
        mean = F.avg(name).alias("mean")
        return F.struct(F.lit(name).alias("feature"), mean, scale.alias("scale"))

    return F.array(*map(build_feature_stats, FEATURES)).alias("scaling")


def scaling_table(df: DataFrame) -> DataFrame:
    """Return one row per feature with its mean and scale, or no rows if the input is empty."""
    summary_df = df.agg(F.count("*").alias("row_count"), _scaling_by_feature())
    scaling_df = summary_df.filter(F.col("row_count") > 0).select(
        "row_count", F.inline("scaling")
    )
    return scaling_df.select("feature", "row_count", "mean", "scale")


@dataclass(frozen=True)
class TrainingProfile:
    """Summary of a training set: row count, label statistics, feature scaling and bins."""

    row_count: int
    label_mean: float | None
    label_min: float | None
    label_max: float | None
    means: dict[str, float | None]
    scales: dict[str, float | None]
    bin_starts: dict[str, list[float]]

    @classmethod
    def of(cls, df: DataFrame, num_bins: int = 0) -> TrainingProfile:
        """Profile a DataFrame of features and ``value`` in a single pass.

        Each continuous feature is divided into up to ``num_bins`` approximate quantile bins.
        """
        probabilities = [i / num_bins for i in range(num_bins)]
        binned_features = CONTINUOUS_FEATURES if num_bins else ()
        label_aggs = [F.count("*"), F.avg("value"), F.min("value"), F.max("value")]
        quantile_aggs = (
            F.percentile_approx(name, probabilities).alias(name)
            for name in binned_features
        )
        stats = df.agg(*label_aggs, _scaling_by_feature(), *quantile_aggs).first()
        return cls(
            *stats[: len(label_aggs)],
            means={entry["feature"]: entry["mean"] for entry in stats["scaling"]},
            scales={entry["feature"]: entry["scale"] for entry in stats["scaling"]},
            bin_starts={
                name: sorted(set(stats[name] or ())) for name in binned_features
            },
        )

    def binned(self) -> dict[str, Column]:
        """Return the feature columns, with continuous features mapped to their bin's lower edge."""
        columns = {name: F.col(name) for name in FEATURES}
        for name, starts in self.bin_starts.items():
            cases = " ".join(
                f"WHEN {name} >= {start}D THEN {start}D" for start in reversed(starts)
            )
            columns[name] = F.expr(f"CASE {cases} ELSE {starts[0]}D END")
        return columns

    def standardised(self) -> dict[str, Column]:
        """Return z-scores of :meth:`binned` as ``z_<name>``; null for an empty training set."""
        return {
            f"z_{name}": F.try_divide(
                feature - self.means[name], F.lit(self.scales[name])
            )
            for name, feature in self.binned().items()
        }
