"""The legacy monitor, which processes raw messages end to end in a single job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.numbers import null_if_not_finite
from weirwatch.operators import features
from weirwatch.operators.enrich import LEGACY_FORMAT, enrich_messages
from weirwatch.operators.execution import run_concurrently
from weirwatch.operators.forest import Forest, ForestSettings
from weirwatch.operators.merge import (
    OnConflict,
    message_writes,
    with_id,
    filter_missing_id,
)
from weirwatch.operators.payloads import with_rejection_reason
from weirwatch.operators.periods import Period, find_period_start_messages
from weirwatch.operators.previous import previous_value_as_of_version
from weirwatch.operators.rules import evaluate_legacy_limits
from weirwatch.operators.series import RunningAggregate, Series
from weirwatch.sources.folders import BatchLog, Folder, publish
from weirwatch.sources.keyed_table import readings_table
from weirwatch.sources.models import ForestStore
from weirwatch.streaming.forecast import add_forest_forecasts, add_online_forecasts
from weirwatch.streaming.job import Batch, StreamJob

_MESSAGE_NUMBER = schemas.record(msg_no=schemas.LONG)
_LOCATED_MEASUREMENT = schemas.record(schemas.MEASUREMENT, region=schemas.TEXT)
_MEASUREMENT_VERSION = schemas.record(
    _LOCATED_MEASUREMENT, since=schemas.LONG, until=schemas.LONG
)
_DETERMINAND_TIME = schemas.record(determinand=schemas.TEXT, sample_time=schemas.TIME)
_MODEL_INPUT = schemas.record(_MESSAGE_NUMBER, _DETERMINAND_TIME, schemas.FEATURES)
FORECAST = schemas.record(
    schemas.record(
        _MESSAGE_NUMBER, prev_value=schemas.DOUBLE, model_version=schemas.INT
    ),
    schemas.record(
        train_rows=schemas.LONG, train_from=schemas.TIME, train_mean=schemas.DOUBLE
    ),
    predicted_model=schemas.TEXT,
    predicted_value=schemas.DOUBLE,
)


@dataclass(frozen=True)
class Retraining:
    """The retraining schedule and training window for the legacy monitor's forest.

    Training is attempted before the first message overall and before the first message received
    in each new ``period``. With ``at_gate``, the first forest is trained as soon as a message
    brings the table to the minimum number of target readings, without waiting for a new period.
    Training uses the latest ``window`` target readings.
    """

    period: Period = "month"
    window: int = features.TRAINING_WINDOW_ROWS
    at_gate: bool = True


class LegacyMonitor(StreamJob):
    """Enriches each raw message, checks limits, adds a forecast and upserts its row by id.

    Uses the legacy message format and rules. The online model serves until a forest is trained,
    and each forest serves until the next; training is skipped if there are too few readings. Every
    forecast and training run sees the table as of just before its message, even mid-batch, so
    results do not depend on batch boundaries. This job must be the table's only writer.
    """

    name = "legacy_monitor"
    counters = ("processed", "quarantined", "forecasts")

    def __init__(
        self,
        output: Folder,
        limits: DataFrame,
        settings: ForestSettings = ForestSettings(),
        retraining: Retraining = Retraining(),
    ):
        super().__init__(output)
        self.limits = limits
        self.settings = settings
        self.retraining = retraining
        self.table = readings_table(output / "readings", OnConflict.REPLACE)
        self.dead_letters = BatchLog(output / "dead_letters", schemas.DEAD_LETTER)
        self.forecasts = BatchLog(output / "forecasts", FORECAST)
        self.models = ForestStore(output / "models")
        # Materialize intermediate results so that each step's many passes start from a file scan.
        self._writes = BatchLog(
            output / "steps" / "writes",
            schemas.record(_MESSAGE_NUMBER, _LOCATED_MEASUREMENT),
        )
        self._written = BatchLog(output / "steps" / "versions", _MEASUREMENT_VERSION)
        self._inputs = BatchLog(output / "steps" / "inputs", _MODEL_INPUT)

    def transform(self, stream: DataFrame) -> DataFrame:
        return evaluate_legacy_limits(
            enrich_messages(stream, LEGACY_FORMAT), self.limits
        )

    def process(self, batch: Batch) -> None:
        messages = batch.keep(batch.rows)
        has_id = F.col("id").isNotNull()
        needs_forecast = has_id & features.is_timed_target()
        batch.count(
            messages, processed=True, quarantined=~has_id, forecasts=needs_forecast
        )
        # Persist before the upsert, which overwrites the table state that a replay would need.
        batch.memory.update(
            self.settled(batch, lambda: self._forecast(messages, batch))
        )
        forecasts = self.forecasts.read([batch.number]).select(
            "msg_no", *schemas.PREDICTION.names
        )
        scored = messages.filter(needs_forecast).join(forecasts, "msg_no", "left")
        unscored = with_id(messages).filter(~needs_forecast.eqNullSafe(True))
        writes = message_writes(scored.unionByName(unscored, allowMissingColumns=True))
        rejected = filter_missing_id(messages).withColumnRenamed("raw_data", "payload")
        batch.write(
            lambda: self.table.upsert(writes, *batch.origin),
            lambda: self.dead_letters.append(
                with_rejection_reason(rejected), batch.number
            ),
        )

    def _forecast(self, messages: DataFrame, batch: Batch) -> dict:
        """Run any scheduled training, write the batch's forecasts and return the updated state."""
        writes = self._writes.append(with_id(messages), batch.number)
        versions = self._versions(writes, batch)
        model_info = batch.memory.get("serving", {"version": 0})
        retrain_points = find_period_start_messages(
            messages, self.retraining.period, batch.memory
        )
        if self.retraining.at_gate and not model_info["version"]:
            retrain_points = sorted(
                retrain_points + self._gate_passage(versions, batch)
            )
        inputs, *training_results = run_concurrently(
            self.output.spark,
            partial(self._features, writes, versions, batch),
            *(partial(self._train, versions, start, batch) for start in retrain_points),
        )
        current_model = (
            self.models.load(model_info["version"]) if model_info["version"] else None
        )
        segments = [(None, model_info, current_model)]
        for start, (model, stats) in zip(retrain_points, training_results):
            if model:
                model_info = {
                    "version": self.models.save(model, model_info["version"] + 1),
                    **stats,
                }
                segments.append((start, model_info, model))
        ends = [*(start for start, *_ in segments[1:]), None]
        forecasts = (
            self._serve(inputs, batch, *segment, end)
            for segment, end in zip(segments, ends)
        )
        self.forecasts.append(reduce(DataFrame.unionByName, forecasts), batch.number)
        return {**batch.memory, "serving": model_info}

    def _versions(self, writes: DataFrame, batch: Batch) -> DataFrame:
        """Return every version of a usable target reading that is valid during the batch.

        ``since`` and ``until`` bound its validity: they are the numbers of the messages in this
        batch that write and overwrite it, or null if there is no such message.
        """
        with_sort_key = writes.withColumn("countdown", F.bitwise_not("msg_no"))
        by_id = Series.cut(with_sort_key, ["id"], ["countdown"])
        validity_ranges = by_id.running(
            until=RunningAggregate(F.min, F.col("msg_no"))
        ).rows
        targets = validity_ranges.filter(features.is_target()).withColumnRenamed(
            "msg_no", "since"
        )
        new_versions = self._written.append(targets, batch.number)
        existing = (
            self.table.read()
            .filter(features.is_target())
            .select(*_LOCATED_MEASUREMENT.names)
        )
        first_writes = writes.groupBy("id").agg(F.min("msg_no").alias("until"))
        affected, unaffected = self.table.merge.split(existing, writes)
        # Cache to avoid recomputing the join on every pass of each training run and lookup.
        existing_versions = batch.keep(
            affected.join(first_writes, "id", "left").unionByName(unaffected, True)
        )
        return new_versions.unionByName(existing_versions, allowMissingColumns=True)

    def _gate_passage(self, versions: DataFrame, batch: Batch) -> list[int]:
        """Return ``[msg_no + 1]`` for the message that brings the target readings to ``min_rows``.

        The list is empty if the threshold was already met or is not reached in this batch.
        """
        delta_expr = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias(
            "msg_no", "step"
        )
        # Readings stored before this batch have a null msg_no, so they sort first.
        deltas = versions.select(delta_expr).filter(
            F.col("msg_no").isNotNull() | (F.col("step") > 0)
        )
        deltas = batch.keep(deltas.groupBy("msg_no").agg(F.sum("step").alias("step")))
        running_count = RunningAggregate(F.sum, F.col("step"), includes_own_row=True)
        counts = Series.cut(deltas, [], ["msg_no"]).running(held=running_count).rows
        first = (
            counts.filter(F.col("held") >= self.settings.min_rows)
            .orderBy("msg_no")
            .first()
        )
        return [] if first is None or first.msg_no is None else [first.msg_no + 1]

    def _features(
        self, writes: DataFrame, versions: DataFrame, batch: Batch
    ) -> DataFrame:
        targets = writes.filter(features.is_timed_target())
        with_previous = targets.join(
            previous_value_as_of_version(targets, versions, batch.keep), "msg_no"
        )
        inputs = features.with_calendar_features(
            with_previous.fillna({"prev_value": 0.0})
        )
        return self._inputs.append(inputs, batch.number)

    def _train(
        self, versions: DataFrame, start: int, batch: Batch
    ) -> tuple[Forest | None, dict]:
        """Train a forest on the table snapshot just before message ``start``.

        Return the model and its training set statistics, or ``(None, {})`` with too few rows.
        """
        outside_snapshot = (F.col("since") >= start) | (F.col("until") < start)
        snapshot = versions.filter(~F.coalesce(outside_snapshot, F.lit(False)))
        if snapshot.offset(max(self.settings.min_rows - 1, 0)).isEmpty():
            return None, {}
        latest_rows = features.newest_training_rows(snapshot, self.retraining.window)
        train_df = publish(
            latest_rows, self.output / "steps" / "training" / f"batch-{batch.number}"
        )
        stats = train_df.agg(
            F.count("*"), F.unix_micros(F.min("sample_time")), F.avg("value")
        ).first()
        model = Forest.train(train_df, self.settings, self.output)
        return model, dict(zip(("rows", "from", "mean"), stats))

    @staticmethod
    def _serve(
        inputs: DataFrame,
        batch: Batch,
        start: int | None,
        model_info: dict,
        model: Forest | None,
        end: int | None,
    ) -> DataFrame:
        """Forecast the messages with ``msg_no`` in ``[start, end)`` using a single model."""
        inputs = inputs if start is None else inputs.filter(F.col("msg_no") >= start)
        inputs = inputs if end is None else inputs.filter(F.col("msg_no") < end)
        if model:
            forecasts = add_forest_forecasts(inputs, model)
        else:
            forecasts = add_online_forecasts(features.arrival_series(inputs), batch)
        output_columns = {
            "model_version": F.lit(model_info["version"]),
            "train_rows": F.lit(model_info.get("rows")).cast("long"),
            "train_from": F.timestamp_micros(
                F.lit(model_info.get("from")).cast("long")
            ),
            "train_mean": F.lit(model_info.get("mean")).cast("double"),
            # Fall back to the previous value if extreme readings overflow the online model.
            "predicted_value": F.coalesce(
                null_if_not_finite("predicted_value"), "prev_value"
            ),
        }
        return forecasts.withColumns(output_columns).select(*FORECAST.names)
