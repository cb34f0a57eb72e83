"""Jobs that train, evaluate and save forecasting models.

Each forest job materializes its feature table first, so repeated training passes read that
table instead of re-sorting the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.functions.times import timestamp_literal, utc_month
from weirwatch.jobs.reporting import report
from weirwatch.operators import features, online, rules
from weirwatch.operators.accuracy import rmse
from weirwatch.operators.compliance import is_limit_unit
from weirwatch.operators.execution import run_concurrently
from weirwatch.operators.forest import Forest, ForestSettings
from weirwatch.sources.folders import Folder, publish
from weirwatch.sources.models import ForestStore


def _empty_result(df: DataFrame, **column_types: str) -> DataFrame:
    """Return an empty DataFrame with the schema of ``df`` plus columns of the given types."""
    null_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in column_types.items()
    }
    return df.withColumns(null_columns).limit(0)


def retrain(
    readings_df: DataFrame,
    model_store: ForestStore,
    output: Folder,
    determinand: str = features.TARGET,
    window: int | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on a determinand's history, or its latest ``window`` rows, and save a new version.

    Returns the training rows with ``fitted_value`` from the model as reloaded from the store. If
    there are too few rows, training is skipped, the served model is unchanged, and the result is
    empty.
    """
    usable_df = readings_df.filter(features.is_target(determinand))
    if window is None:
        features_df = publish(features.training_rows(usable_df), output / "features")
    else:
        features_df = publish(
            features.newest_training_rows(usable_df, window), output / "features"
        )
    model = Forest.train(features_df, settings, output)
    if model is None:
        report(output, "retrain", training_rows=features_df.count(), version=None)
        return _empty_result(features_df, fitted_value="double")
    version = model_store.save(model)
    report(output, "retrain", training_rows=model.profile.row_count, version=version)
    return model_store.load(version).predict(features_df, "fitted_value")


def train_and_test(
    features_df: DataFrame,
    split_time: datetime,
    model_store: ForestStore,
    output: Folder,
    settings: ForestSettings = ForestSettings(min_rows=1),
) -> DataFrame:
    """Train on the feature rows before ``split_time``, save the forest, and score the rest.

    Returns the held-out rows with ``predicted_value`` and, for comparison, the mean training
    label as ``baseline_value``.
    """
    features_df = publish(features_df, output / "features")
    is_train = F.col("sample_time") < timestamp_literal(split_time)
    model = Forest.train(features_df.filter(is_train), settings, output)
    if model is None:
        report(
            output,
            "train",
            version=None,
            training_rows=features_df.filter(is_train).count(),
        )
        return _empty_result(
            features_df, baseline_value="double", predicted_value="double"
        )
    predictions_df = model.predict(
        features_df.withColumn("baseline_value", F.lit(model.profile.label_mean))
    )
    version, predictions_df = run_concurrently(
        features_df.sparkSession,
        lambda: model_store.save(model),
        lambda: publish(predictions_df, output / "predictions"),
    )
    metrics_df = predictions_df.groupBy(
        F.when(is_train, "training").otherwise("held_out")
    ).agg(
        F.struct(
            F.count("*").alias("rows"),
            rmse("predicted_value").alias("forest_rmse"),
            rmse("baseline_value").alias("baseline_rmse"),
        )
    )
    metrics_by_split = {
        split: metrics.asDict() for split, metrics in metrics_df.collect()
    }
    report(output, "train", version=version, **metrics_by_split)
    return predictions_df.filter(~is_train)


def get_determinand_model_store(folder: Folder, determinand: str) -> ForestStore:
    """Return the model store that :func:`train_per_determinand` uses for a determinand."""
    return ForestStore(folder / f"determinand-{quote(determinand, safe='')}")


def train_per_determinand(
    readings_df: DataFrame,
    limits_df: DataFrame,
    models_folder: Folder,
    output: Folder,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save one forest per determinand with a limit; return rows with ``fitted_value``.

    Only readings in the same unit as the limits are used. Each forest is trained across the
    cluster, so the largest determinand does not become a straggler, and several are trained
    concurrently.
    """
    usable_df = readings_df.filter(features.is_usable() & is_limit_unit("unit"))
    regulated_df = rules.with_limits(usable_df, limits_df, "left_semi")
    features_df = publish(features.training_rows(regulated_df), output / "features")
    counts_df = limits_df.join(
        features_df.groupBy("determinand").count(), "determinand", "left"
    )
    row_counts = dict(counts_df.select("determinand", "count").fillna(0).collect())
    eligible = sorted(
        (name for name in row_counts if row_counts[name] >= settings.min_rows),
        key=row_counts.get,
    )

    def train_determinand(determinand: str) -> DataFrame:
        train_df = features_df.filter(F.col("determinand") == determinand)
        model = Forest.train(train_df, settings, output)
        get_determinand_model_store(models_folder, determinand).save(model)
        return model.predict(train_df, "fitted_value")

    fitted_dfs = run_concurrently(
        features_df.sparkSession,
        *(partial(train_determinand, name) for name in reversed(eligible)),
    )
    below_min_rows = {
        name: count for name, count in row_counts.items() if name not in eligible
    }
    report(
        output,
        "train_per_determinand",
        trained=sorted(eligible),
        below_gate=below_min_rows,
    )
    return reduce(
        DataFrame.unionByName,
        fitted_dfs,
        _empty_result(features_df, fitted_value="double"),
    )


def backtest(
    features_df: DataFrame,
    months: Sequence[date],
    output: Folder,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run an expanding-window backtest, testing each month on a model trained on all earlier rows.

    ``months`` holds the first day of each test month. Predictions are published under ``output``.
    Returns one row per month with the RMSE of the forest and of two baselines: the mean training
    label and the previous value.
    """
    features_df = publish(
        features_df.withColumn("month_start", utc_month("sample_time")),
        output / "features",
    )

    def backtest_month(month: date) -> DataFrame | None:
        test_df = features_df.filter(F.col("month_start") == month)
        train_df = features_df.filter(F.col("month_start") < month)
        model = None if test_df.isEmpty() else Forest.train(train_df, settings, output)
        return model and model.predict(test_df).withColumns(
            {
                "baseline_value": F.lit(model.profile.label_mean),
                "train_rows": F.lit(model.profile.row_count).cast("long"),
            }
        )

    monthly_dfs = run_concurrently(
        features_df.sparkSession, *(partial(backtest_month, month) for month in months)
    )
    empty_df = _empty_result(
        features_df,
        predicted_value="double",
        baseline_value="double",
        train_rows="long",
    )
    predictions_df = reduce(
        DataFrame.unionByName, (df for df in monthly_dfs if df is not None), empty_df
    )
    return (
        publish(predictions_df, output / "predictions")
        .groupBy("month_start", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            rmse("baseline_value").alias("mean_rmse"),
            rmse("prev_value").alias("last_value_rmse"),
            rmse("predicted_value").alias("forest_rmse"),
        )
    )


def train_online_models(readings_df: DataFrame, folder: Folder) -> DataFrame:
    """Replay the history through one online model per determinand, and publish their states."""
    history = features.history_series(features.usable_readings(readings_df))
    return publish(online.fit(history, "value"), folder)
