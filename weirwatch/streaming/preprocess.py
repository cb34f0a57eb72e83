"""The first stage: parse raw messages into cleaned readings enriched with their location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.operators.enrich import enrich_messages
from weirwatch.operators.events import encode_readings
from weirwatch.operators.payloads import with_rejection_reason
from weirwatch.sources.feeds import Feed, FolderFeed
from weirwatch.sources.folders import BatchLog, Folder
from weirwatch.streaming.job import Batch, StreamJob


class Preprocess(StreamJob):
    """Publishes every JSON object as an enriched message, and quarantines any other payload."""

    name = "preprocess"
    counters = ("processed", "published", "quarantined")

    def __init__(self, output: Folder, feed: Feed | None = None):
        super().__init__(output)
        self.feed = feed or FolderFeed(output / "enriched")
        self.dead_letters = BatchLog(output / "dead_letters", schemas.DEAD_LETTER)

    def transform(self, stream: DataFrame) -> DataFrame:
        return enrich_messages(stream)

    def process(self, batch: Batch) -> None:
        readings = batch.keep(batch.rows)
        is_object = F.col("is_object")
        batch.count(
            readings, processed=True, published=is_object, quarantined=~is_object
        )
        rejected = readings.filter(~is_object).withColumnRenamed("raw_data", "payload")
        batch.write(
            lambda: self.feed.publish(
                encode_readings(readings.filter(is_object)), *batch.origin
            ),
            lambda: self.dead_letters.append(
                with_rejection_reason(rejected), batch.number
            ),
        )
