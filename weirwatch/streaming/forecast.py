"""The forecast stage: score each target message with the best available model."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.operators import features, forest, online
from weirwatch.operators.events import encode_predictions
from weirwatch.operators.execution import run_concurrently
from weirwatch.operators.forest import Forest, ForestSettings
from weirwatch.operators.merge import message_writes
from weirwatch.operators.periods import find_period_start_messages
from weirwatch.operators.series import SLICE, DerivedColumns, Series
from weirwatch.sources.feeds import Feed, FolderFeed
from weirwatch.sources.folders import BatchLog, Folder
from weirwatch.sources.keyed_table import Table
from weirwatch.sources.models import ForestStore
from weirwatch.streaming.job import Batch, StreamJob
from weirwatch.streaming.upsert import TableWriter

SERVED_ROW = schemas.record(schemas.FEATURES, msg_no=schemas.LONG, value=schemas.DOUBLE)


def add_forest_forecasts(df: DataFrame, model: Forest) -> DataFrame:
    """Add ``predicted_value`` and ``predicted_model`` using a forest model."""
    return model.predict(df.drop(SLICE)).withColumn(
        "predicted_model", F.lit(forest.MODEL_NAME)
    )


def add_online_forecasts(
    series: Series,
    batch: Batch,
    states_df: DataFrame | None = None,
    *feature_cols: DerivedColumns,
) -> DataFrame:
    """Add ``predicted_value`` and ``predicted_model`` using the job's single online model.

    The model trains on ``prev_value``, so the target never leaks into its own forecast. Its state
    is stored in ``batch.memory`` and initialized from ``states_df``, if given. ``feature_cols``
    supplies any features that the rows do not already have.
    """
    if state_json := batch.memory.get("online_model"):
        model = F.from_json(F.lit(state_json), online.DETERMINAND_MODEL).alias("model")
        states_df = (
            batch.rows.sparkSession.range(1, numPartitions=1)
            .select(model)
            .select("model.*")
        )
    fitted_df = batch.keep(
        online.learn(series, "prev_value", batch.keep, states_df, *feature_cols)
    )
    final_state_df = fitted_df.groupBy("determinand").agg(online.last_state())
    if row := final_state_df.select(F.to_json(F.struct("*"))).first():
        batch.memory["online_model"] = row[0]
    forecasts_df = fitted_df.withColumnRenamed("fitted_value", "predicted_value")
    return forecasts_df.drop("forecast_value", "state").withColumn(
        "predicted_model", F.lit(online.MODEL_NAME)
    )


class Forecast(StreamJob):
    """Publishes a forecast for each target message and upserts it into ``table``, if given.

    Each batch is scored with the latest forest in ``models``, so a retraining job can replace the
    model while this job runs. Until a forest exists, the online model predicts and trains, either
    from scratch or from ``warm_start``, a table of saved states per determinand.
    """

    name = "forecast"
    counters = ("read", "predictions")
    event = schemas.PREDICTION_EVENT

    def __init__(
        self,
        output: Folder,
        models: ForestStore | None = None,
        table: Table | None = None,
        feed: Feed | None = None,
        determinand: str = features.TARGET,
        warm_start: DataFrame | None = None,
    ):
        super().__init__(output)
        self.models = models
        self.determinand = determinand
        self.warm_start = warm_start
        self.writer = table and TableWriter(table, self)
        self.feed = feed or FolderFeed(output / "predictions")

    def transform(self, stream: DataFrame) -> DataFrame:
        required_schema = schemas.READING if self.writer else schemas.MEASUREMENT
        return stream.select(*schemas.MESSAGE_METADATA.names, *required_schema.names)

    def process(self, batch: Batch) -> None:
        previous_count = batch.totals["predictions"]
        targets_df = batch.sift(
            features.is_target(self.determinand), "read", predictions=True
        )
        if batch.totals["predictions"] == previous_count:
            return
        feature_cols = self._inputs(targets_df, batch)
        forecasts_df = self.predict(
            features.arrival_series(targets_df), feature_cols, batch
        )
        events_df = encode_predictions(forecasts_df, self.event)
        write_fns = [partial(self.feed.publish, events_df, *batch.origin)]
        if self.writer:
            write_fns.append(
                partial(self.writer.write, message_writes(forecasts_df), batch)
            )
        batch.write(*write_fns)

    def predict(
        self, series: Series, feature_cols: DerivedColumns, batch: Batch
    ) -> DataFrame:
        """Add the features and the two prediction columns to a batch's target messages."""
        if self.models:
            selection = self.settled(
                batch, lambda: {"version": self.models.newest_version()}
            )
            if version := selection["version"]:
                df = series.derive(feature_cols).rows
                return batch.keep(add_forest_forecasts(df, self.models.load(version)))
        return add_online_forecasts(series, batch, self.warm_start, feature_cols)

    @staticmethod
    def _inputs(targets_df: DataFrame, batch: Batch) -> DerivedColumns:
        previous = batch.memory.get("newest")
        latest = (
            targets_df.agg(F.max(features.message_ordering_struct()))
            .first()[0]
            .asDict()
        )
        if not previous or latest["micros"] >= previous["micros"]:
            batch.memory["newest"] = latest
        return features.serving_features(previous)


class RetrainingForecast(Forecast):
    """A forecast stage that retrains its forest monthly on all previously scored messages.

    A new version takes effect at the first message received in a new UTC month, even mid-batch, so
    the version that scores a message does not depend on batch boundaries. This job must be the
    only writer to ``models``.
    """

    name = "refreshing_forecast"
    event = schemas.VERSIONED_PREDICTION_EVENT

    def __init__(
        self,
        output: Folder,
        models: ForestStore,
        table: Table | None = None,
        feed: Feed | None = None,
        determinand: str = features.TARGET,
        settings: ForestSettings = ForestSettings(),
    ):
        super().__init__(output, models, table, feed, determinand)
        self.settings = settings
        self.served = BatchLog(output / "served", SERVED_ROW)

    def predict(
        self, series: Series, feature_cols: DerivedColumns, batch: Batch
    ) -> DataFrame:
        df = batch.keep(series.derive(feature_cols).rows.drop(SLICE))
        self.served.append(df, batch.number)
        current_version = batch.memory.get("version", 0)
        starts = [None, *self._refreshes(df, batch)]
        batch.memory["version"] = current_version + len(starts) - 1
        score_fns = [
            partial(self._serve, df, batch, version, start, end)
            for version, (start, end) in enumerate(
                zip(starts, [*starts[1:], None]), current_version
            )
        ]
        return batch.keep(
            reduce(DataFrame.unionByName, run_concurrently(df.sparkSession, *score_fns))
        )

    def _refreshes(self, df: DataFrame, batch: Batch) -> list[int]:
        """Return the first ``msg_no`` of each new month that has enough prior rows to train on."""
        month_starts = find_period_start_messages(df, "month", batch.memory)
        if not month_starts:
            return []
        remaining = df.agg(
            *(F.count_if(F.col("msg_no") >= start) for start in month_starts)
        ).first()
        prior_counts = (batch.totals["predictions"] - n for n in remaining)
        return [
            start
            for start, n in zip(month_starts, prior_counts)
            if n >= self.settings.min_rows
        ]

    def _serve(
        self,
        df: DataFrame,
        batch: Batch,
        version: int,
        start: int | None,
        end: int | None,
    ) -> DataFrame:
        """Score the ``msg_no`` range ``[start, end)`` with one version, training it if needed."""
        df = df if start is None else df.filter(F.col("msg_no") >= start)
        df = df if end is None else df.filter(F.col("msg_no") < end)
        if version == 0:
            forecasts_df = add_online_forecasts(features.arrival_series(df), batch)
            train_rows = 0
        else:
            model = self._forest(version, start, batch)
            forecasts_df = add_forest_forecasts(df, model)
            train_rows = model.profile.row_count
        metadata = {
            "model_version": F.lit(version),
            "train_rows": F.lit(train_rows).cast("long"),
        }
        return forecasts_df.withColumns(metadata)

    def _forest(self, version: int, start: int | None, batch: Batch) -> Forest:
        if start is None or version in self.models.versions():
            return self.models.load(version)
        history_df = self.served.read(
            n for n in self.served.batches.numbers() if n < batch.number
        )
        current_df = self.served.read([batch.number]).filter(F.col("msg_no") < start)
        model = Forest.train(history_df.union(current_df), self.settings, self.output)
        self.models.save(model, version)
        return model
