"""Online linear regression on time, computed in parallel.

At step ``t``, the feature ``x`` is the row's time standardised by the running mean and standard
deviation. With ``rate = 0.01 / t ** 0.25`` and ``error = weight * x + intercept - label``, the
stochastic gradient descent (SGD) update is::

    weight    = weight * (1 - 0.0001 * rate) - rate * error * x
    intercept = intercept - rate * error

Although this looks sequential, ``t`` and ``x`` are running aggregates, and given those, each update
is an affine map of ``(weight, intercept)``. Affine maps compose, which allows a parallel prefix
scan: each slice of a series composes its own updates, and one map per slice is enough to derive
every slice's initial model state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.times import MICROS_PER_SECOND
from weirwatch.operators import scans
from weirwatch.operators.execution import PersistFn
from weirwatch.operators.series import SLICE, DerivedColumns, RunningAggregate, Series

MODEL_NAME = "online_sgd"

# Initial learning rate, inverse-scaling decay exponent and L2 penalty.
LEARNING_RATE = 0.01
RATE_DECAY = 0.25
PENALTY = 0.0001
MIN_DEVIATION_SECONDS = 1e-6

# The mean time in microseconds is stored as anchor + rest, since a single double would lose
# precision. squares is the sum of squared deviations from the mean.
MOMENTS = schemas.record(
    n=schemas.LONG, anchor=schemas.LONG, rest=schemas.DOUBLE, squares=schemas.DOUBLE
)
STATE = schemas.record(moments=MOMENTS, weight=schemas.DOUBLE, intercept=schemas.DOUBLE)
DETERMINAND_MODEL = schemas.record(determinand=schemas.TEXT, state=STATE)


def _moments_struct(*fields: Column) -> Column:
    return F.struct(*fields).cast(MOMENTS)


def _pool_moments(
    moments: Column, origin: Column, sum_fn: Callable[[Column], Column]
) -> Column:
    """Pool moments, centring the sums on ``origin``, a time in the data, to limit cancellation."""
    n = moments["n"]
    delta = moments["anchor"] - origin + moments["rest"]
    count, delta_sum = sum_fn(n), sum_fn(n * delta)
    mean = delta_sum / count
    sum_squares = F.greatest(
        sum_fn(moments["squares"] + n * delta * delta) - delta_sum * mean, F.lit(0.0)
    )
    return _moments_struct(
        count, origin + F.floor(mean), mean - F.floor(mean), sum_squares
    )


def _stddev_seconds(n: Column, sum_squares: Column) -> Column:
    stddev = F.sqrt(F.try_divide(sum_squares, n - 1)) / MICROS_PER_SECOND
    return F.when(n > 1, F.greatest(stddev, F.lit(MIN_DEVIATION_SECONDS))).otherwise(
        1.0
    )


def with_time_stats(series: Series, *extra_cols: DerivedColumns) -> Series:
    """Add running time statistics (``n``, ``mean_seconds``, ``std_seconds``) and the feature ``x``.

    ``sample_time`` must be one of the series' ordering columns. ``extra_cols`` are computed in the
    same pass.
    """
    sample_micros = F.unix_micros("sample_time")
    row_moments = _moments_struct(F.lit(1), sample_micros, F.lit(0.0), F.lit(0.0))
    if "state" in series.rows.columns:
        row_moments = F.coalesce("state.moments", row_moments)

    def combine(moments: Column) -> Column:
        return _pool_moments(moments, series.slice_end("sample_time"), F.sum)

    def combine_over(moments: Column, window: WindowSpec) -> Column:
        origin = F.first(moments["anchor"]).over(window)
        return _pool_moments(moments, origin, lambda term: F.sum(term).over(window))

    n, anchor, remainder, sum_squares = (
        F.col("moments")[name] for name in MOMENTS.names
    )
    stddev = _stddev_seconds(n, sum_squares)
    stats = {
        "n": n,
        "mean_seconds": (anchor + remainder) / MICROS_PER_SECOND,
        "std_seconds": stddev,
        "x": (sample_micros - anchor - remainder) / MICROS_PER_SECOND / stddev,
    }
    aggregates = {"moments": RunningAggregate(combine, row_moments, True, combine_over)}
    return series.derive(
        *extra_cols, DerivedColumns(aggregates, lambda df: df.withColumns(stats))
    )


def _compose_updates(
    df: DataFrame, window: WindowSpec, update: Column, *columns: str | Column
) -> DataFrame:
    """Return ``columns`` with the cumulative update ``before`` and ``after`` each row.

    Updates are composed within each partition of ``window``. The window that flags each partition's
    first row also ensures that the scan receives the partition complete and in order.
    """
    starts_run = (F.row_number().over(window) == 1).alias("starts_run")
    ordered_df = df.select(*columns, update.alias("update"), starts_run)
    update_type = ordered_df.schema["update"].dataType
    output_schema = schemas.record(
        ordered_df.schema[:-2], before=update_type, after=update_type
    )
    return ordered_df.mapInArrow(scans.compose_updates, output_schema)


def _step(label_col: str) -> Column:
    rate = LEARNING_RATE / F.pow("n", RATE_DECAY)
    x = F.col("x")
    y = F.col(label_col)
    weight_coeffs = [1 - rate * (PENALTY + x * x), -rate * x, rate * y * x]
    intercept_coeffs = [-rate * x, 1 - rate, rate * y]
    return F.array(*weight_coeffs, *intercept_coeffs)


def _slice_end_states(slice_ends: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    """Compute the model ``state`` at the end of each slice, given the last row of each slice."""
    window = Window.partitionBy(*group_cols).orderBy(SLICE)
    composed_df = _compose_updates(
        slice_ends, window, F.col("after"), *group_cols, SLICE, "moments"
    )
    state = F.struct("moments", F.col("after")[2], F.col("after")[5]).cast(STATE)
    return composed_df.select(*group_cols, SLICE, state.alias("state"))


def _is_run_end(series: Series) -> Column:
    return F.lead(SLICE).over(series.within_slice).isNull().alias("ends_run")


def learn(
    series: Series,
    label_col: str,
    persist: PersistFn,
    states: DataFrame | None = None,
    *extra_cols: DerivedColumns,
) -> DataFrame:
    """Incrementally train one model per series, resuming from ``states`` where available.

    Adds ``forecast_value`` and ``fitted_value``, the predictions before and after training on the
    row's ``label_col``, and ``state``, the updated model state. Series keys must not be null.
    ``extra_cols`` are also added and may include the label column.
    """
    update = _step(label_col)
    if states is not None:
        # A saved state sorts first in its series and acts as an update that overwrites the model.
        series, zero = series.union(states), F.lit(0.0)
        restore_update = F.array(
            zero, zero, "state.weight", zero, zero, "state.intercept"
        )
        update = F.when(F.col("state").isNotNull(), restore_update).otherwise(update)
    stats_df = with_time_stats(series, *extra_cols).rows
    columns = stats_df.drop(
        "state", "moments", "n", "mean_seconds", "std_seconds", "x"
    ).columns
    composed_df = _compose_updates(
        stats_df,
        series.within_slice,
        update,
        *columns,
        "moments",
        "x",
        _is_run_end(series),
    )
    composed_df = persist(composed_df)
    # At most one series continues into the next slice, so this table has at most one row per slice.
    initial_states = _slice_end_states(
        composed_df.filter(F.col("ends_run") & series.runs_on), series.by
    )
    initial_states = F.broadcast(initial_states.withColumn(SLICE, F.col(SLICE) + 1))

    def apply_update(update_col: str) -> tuple[Column, Column]:
        initial_params = [
            F.coalesce(f"state.{name}", F.lit(0.0)) for name in ("weight", "intercept")
        ]
        matrix = F.col(update_col)
        return tuple(
            matrix[i] * initial_params[0]
            + matrix[i + 1] * initial_params[1]
            + matrix[i + 2]
            for i in (0, 3)
        )

    def predict(weight: Column, intercept: Column) -> Column:
        return weight * F.col("x") + intercept

    return (
        composed_df.filter(F.col("sample_time").isNotNull())
        .join(initial_states, [*series.by, SLICE], "left")
        .select(
            *columns,
            predict(*apply_update("before")).alias("forecast_value"),
            predict(*apply_update("after")).alias("fitted_value"),
            F.struct("moments", *apply_update("after")).cast(STATE).alias("state"),
        )
        .drop(SLICE)
    )


def last_state() -> Column:
    """Return an aggregate expression that selects a model's latest ``state``."""
    return F.max_by("state", "state.moments.n").alias("state")


def fit(series: Series, label_col: str) -> DataFrame:
    """Train one model per series in a single pass and return only its final ``state``."""
    stats_df = with_time_stats(series).rows
    group_cols = series.by
    composed_df = _compose_updates(
        stats_df,
        series.within_slice,
        _step(label_col),
        *group_cols,
        SLICE,
        "moments",
        _is_run_end(series),
    )
    return (
        _slice_end_states(composed_df.filter("ends_run"), group_cols)
        .groupBy(*group_cols)
        .agg(last_state())
    )


def describe_states(states: DataFrame) -> DataFrame:
    """Flatten model states into step count, time mean and stddev, weight and intercept."""
    n, anchor, remainder, sum_squares = (
        F.col("state.moments")[name] for name in MOMENTS.names
    )
    return states.select(
        *states.drop("state").columns,
        n.alias("steps"),
        ((anchor + remainder) / MICROS_PER_SECOND).alias("mean_seconds"),
        _stddev_seconds(n, sum_squares).alias("std_seconds"),
        "state.weight",
        "state.intercept",
    )
