"""Rule stage: evaluate enriched readings against regulatory limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.operators.events import encode_violations
from weirwatch.operators.features import is_target
from weirwatch.operators.merge import message_writes
from weirwatch.operators.rules import evaluate_limits
from weirwatch.sources.feeds import Feed, FolderFeed
from weirwatch.sources.folders import Folder
from weirwatch.sources.keyed_table import Table
from weirwatch.streaming.job import Batch, StreamJob
from weirwatch.streaming.upsert import TableWriter


def _rule_counters() -> dict[str, Column]:
    return {
        "processed": F.lit(True),
        "published": F.col("limit_value").isNotNull(),
        "violations": F.col("is_violation"),
        "warnings": F.col("violation_level") == "warning",
    }


class Violations(StreamJob):
    """Publishes an event for each reading that has a limit and upserts all evaluation results."""

    name = "violations"
    counters = ("processed", "published", "violations", "warnings")

    def __init__(
        self, output: Folder, limits: DataFrame, table: Table, feed: Feed | None = None
    ):
        super().__init__(output)
        self.limits = limits
        self.writer = TableWriter(table, self)
        self.feed = feed or FolderFeed(output / "violations")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return evaluate_limits(stream_df, self.limits)

    def only_adds_columns(self) -> bool:
        """Return True if each determinand has at most one limit.

        Multiple limits fan out a reading into one row per limit.
        """
        return (
            self.limits.groupBy("determinand")
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        )

    def process(self, batch: Batch) -> None:
        evaluated_df = batch.keep(batch.rows)
        processed_count = batch.count(evaluated_df, **_rule_counters())["processed"]
        batch.write(
            lambda: self.feed.publish(encode_violations(evaluated_df), *batch.origin),
            lambda: self.writer.write(
                message_writes(evaluated_df), batch, count=processed_count
            ),
        )


class RuleCounters(StreamJob):
    """Metrics-only job that reports rule and forecast stage counters after each micro-batch."""

    name = "rule_counters"
    counters = (*Violations.counters, "predictions")

    def __init__(self, output: Folder, limits: DataFrame):
        super().__init__(output)
        self.limits = limits

    def transform(self, stream_df: DataFrame) -> DataFrame:
        flags = {**_rule_counters(), "predictions": is_target()}
        return evaluate_limits(stream_df, self.limits).select(
            *(flag.alias(name) for name, flag in flags.items())
        )

    def process(self, batch: Batch) -> None:
        batch.count(batch.rows, **{name: F.col(name) for name in self.counters})
