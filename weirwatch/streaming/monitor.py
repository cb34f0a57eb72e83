"""End-to-end pipeline: enrich raw messages once, fan out to two stages, upsert into one table."""

from __future__ import annotations

from typing import Self

from pyspark.sql.streaming import StreamingQuery

from weirwatch.operators.events import decode_readings
from weirwatch.sources.feeds import Stream
from weirwatch.sources.folders import Folder
from weirwatch.sources.keyed_table import Table, readings_table
from weirwatch.sources.models import ForestStore
from weirwatch.streaming.forecast import Forecast
from weirwatch.streaming.job import await_all
from weirwatch.streaming.preprocess import Preprocess
from weirwatch.streaming.violations import Violations


class Monitor:
    """Runs preprocessing, rule checks and forecasting as three separately checkpointed queries.

    The last two consume the enriched feed independently, a few of its batches at a time. Both use
    the message number as the write sequence number, so the final readings table does not depend on
    which runs ahead. A database ``table`` stores no sequence numbers, so there the last write wins
    for columns that both stages populate.
    """

    def __init__(
        self,
        output: Folder,
        limits: DataFrame,
        models: ForestStore | None = None,
        table: Table | None = None,
    ):
        self.output = output
        self.table = table or readings_table(output / "readings")
        self.preprocess = Preprocess(output)
        self.violations = Violations(output, limits, self.table)
        self.forecast = Forecast(output, models, self.table)

    def start(
        self, stream: Stream, progress: Folder, interval: str
    ) -> list[StreamingQuery]:
        """Start or resume all stages, each triggering a micro-batch every ``interval``."""
        return self.preprocess.start(stream, progress, interval) + self._fan_out(
            progress, interval
        )

    def run(self, stream: Stream, progress: Folder) -> Self:
        """Process all currently available raw messages through every stage, then stop."""
        self.preprocess.run(stream, progress)
        await_all(self._fan_out(progress, None))
        return self

    def _fan_out(self, progress: Folder, interval: str | None) -> list[StreamingQuery]:
        enriched = self.preprocess.feed.in_order().transform(decode_readings)
        stages = (self.violations, self.forecast)
        return [
            query
            for stage in stages
            for query in stage.start(enriched, progress, interval)
        ]
