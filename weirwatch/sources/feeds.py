"""Feeds of keyed JSON messages, backed by a folder or a Kafka topic.

A message has ``msg_no``, ``received_at``, ``msg_key`` and ``payload`` columns. Jobs work with
either backend.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, unquote, urlsplit

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from weirwatch import schemas
from weirwatch.sources.folders import Folder, NumberedEntries, read_parquet

# Rate limits that cap the micro-batch size regardless of consumer lag.
BATCHES_PER_TRIGGER = 2
BYTES_PER_CORE_AND_TRIGGER = 128 << 20
RECORDS_PER_CORE_AND_TRIGGER = 250_000

# A Kafka record's base msg_no is its broker timestamp in ms, left-shifted by this many bits.
_MILLISECOND_BITS = 21

# Zero-row marker file written with each folder feed batch so that streams can discover it.
_COMMIT_MARKER = "whole.parquet"


@dataclass(frozen=True)
class BatchedStream:
    """A stream that loads a DataFrame for each micro-batch of the ``trigger`` stream.

    ``load`` receives the trigger's rows and a state dictionary that persists across batches.
    Suitable for any job that does not use Spark's state store.
    """

    trigger: DataFrame
    load: Callable[[DataFrame, dict], DataFrame]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> BatchedStream:
        """Apply ``func`` to each micro-batch, like :meth:`DataFrame.transform`."""
        return BatchedStream(
            self.trigger, lambda df, memory: func(self.load(df, memory))
        )


Stream = DataFrame | BatchedStream


class Feed(Protocol):
    """Interface for publishing and consuming messages."""

    def publish(
        self,
        messages: DataFrame,
        writer: str,
        batch_id: int | None = None,
        group_by: Sequence[str] = (),
    ) -> None:
        """Publish the writer's batch ``batch_id`` (default: next), partitioned by ``group_by``."""

    def last_msg_no(self) -> int:
        """Return the high-water mark above which publishers should number new messages."""

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame, with no ordering guarantee."""

    def in_order(self) -> BatchedStream:
        """Stream bounded micro-batches, with ``msg_no`` increasing across batches."""


@dataclass(frozen=True)
class FolderFeed:
    """A feed with one Parquet folder per writer and batch, committed atomically, exactly once."""

    folder: Folder

    def publish(
        self,
        messages: DataFrame,
        writer: str,
        batch_id: int | None = None,
        group_by: Sequence[str] = (),
    ) -> None:
        """Write one batch. Each ``group_by`` partition gets a subfolder, sorted by ``msg_no``."""
        partition_cols = {f"by_{name}": F.col(name) for name in group_by}
        if partition_cols:
            messages = messages.withColumns(partition_cols).sortWithinPartitions(
                *partition_cols, "msg_no"
            )
        df_writer = messages.write.partitionBy(list(partition_cols))

        def write_batch(staging_path: Folder) -> None:
            df_writer.parquet(staging_path.path)
            (staging_path / _COMMIT_MARKER).write_bytes(_empty_parquet_bytes())

        NumberedEntries(self.folder / writer, "batch").add(write_batch, batch_id)

    def last_msg_no(self) -> int:
        """Return the maximum ``msg_no``, or 0 if the feed is empty."""
        if not self.folder.names():
            return 0
        return self.read().agg(F.max("msg_no")).first()[0] or 0

    def read(self, schema: StructType = schemas.MESSAGE) -> DataFrame:
        """Read all published messages. ``schema`` may include additional published columns."""
        return read_parquet(self.folder.spark, schema, [self.folder.create()])

    def stream(self) -> DataFrame:
        """Stream files with a byte limit per trigger, which may split a published batch."""
        spark = self.folder.spark
        max_bytes = BYTES_PER_CORE_AND_TRIGGER * spark.sparkContext.defaultParallelism
        reader = spark.readStream.schema(schemas.MESSAGE).option(
            "maxBytesPerTrigger", max_bytes
        )
        return reader.option("recursiveFileLookup", "true").parquet(
            self.folder.create().path
        )

    def in_order(self, batches_per_trigger: int = BATCHES_PER_TRIGGER) -> BatchedStream:
        """Stream a limited number of complete batches per trigger by tracking commit markers."""
        spark = self.folder.spark
        markers = spark.readStream.option(
            "maxFilesPerTrigger", batches_per_trigger
        ).text(
            self.folder.create().path,
            wholetext=True,
            pathGlobFilter=_COMMIT_MARKER,
            recursiveFileLookup=True,
        )

        def load_batches(markers_df: DataFrame, memory: dict) -> DataFrame:
            batch_dirs = [
                Folder(spark, unquote(path)).parent()
                for (path,) in markers_df.collect()
            ]
            return read_parquet(spark, schemas.MESSAGE, batch_dirs)

        return BatchedStream(markers.select("_metadata.file_path"), load_batches)


def _empty_parquet_bytes() -> bytes:
    buffer = io.BytesIO()
    pq.ParquetWriter(buffer, to_arrow_schema(schemas.MESSAGE)).close()
    return buffer.getvalue()


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka feed with at-least-once delivery. Requires the ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def publish(
        self,
        messages: DataFrame,
        writer: str,
        batch_id: int | None = None,
        group_by: Sequence[str] = (),
    ) -> None:
        """Send messages partitioned by key, ignoring ``writer``, ``batch_id`` and ``group_by``."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(topic=self.topic, **self._connection).save()

    def last_msg_no(self) -> int:
        """Return 0, since ``msg_no`` is derived from broker metadata on read."""
        return 0

    def stream(self) -> DataFrame:
        """Subscribe from the latest offset, unless ``options`` sets ``startingOffsets``."""
        return from_kafka_records(self._records())

    def in_order(self) -> BatchedStream:
        """Like :meth:`stream`, but assign ``msg_no`` in strict arrival order."""
        return BatchedStream(self._records(), number_kafka_batch)

    def _records(self) -> DataFrame:
        max_offsets = (
            RECORDS_PER_CORE_AND_TRIGGER * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", max_offsets
        )
        return reader.options(subscribe=self.topic, **self._connection).load()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to key/value records for the Kafka sink.

    Kafka preserves per-key ordering only within a single producer, so each key is routed to one
    task, just as it maps to one topic partition. Null-key messages are distributed by ``msg_no``.
    """
    partition_key = F.coalesce("msg_key", F.col("msg_no").cast("string"))
    sorted_df = messages.repartition(partition_key).sortWithinPartitions("msg_no")
    return sorted_df.select(
        F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )


def _to_messages(records: DataFrame, msg_no: Column) -> DataFrame:
    return records.select(
        msg_no.alias("msg_no"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def _timestamp_base_msg_no() -> Column:
    return F.shiftleft(F.unix_millis("timestamp"), _MILLISECOND_BITS)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving ``msg_no`` from the broker timestamp.

    Offsets are not comparable across partitions, so they only break ties within a millisecond.
    """
    tiebreaker = F.pmod(
        F.col("offset") * 256 + F.col("partition"), F.lit(1 << _MILLISECOND_BITS)
    )
    return _to_messages(records, _timestamp_base_msg_no() + tiebreaker)


def number_kafka_batch(records: DataFrame, memory: dict) -> DataFrame:
    """Convert a micro-batch to messages with unique ``msg_no`` values above all earlier batches.

    Numbers are ordered by broker timestamp, partition and offset, on a scale shared by all
    consumers of the topic. If timestamps decrease within a partition, offset order is preserved.
    """
    last_msg_no = memory.get("last_msg_no", 0)
    batch_max, count = records.agg(
        F.max(_timestamp_base_msg_no()), F.count("*")
    ).first()
    memory["last_msg_no"] = max(last_msg_no, batch_max or 0) + count
    running_max = F.max(_timestamp_base_msg_no()).over(
        Window.partitionBy("partition").orderBy("offset")
    )
    # Collapse bases just above last_msg_no into it so that their msg_no ranges cannot overlap.
    base_msg_no = F.when(running_max >= last_msg_no + count, running_max).otherwise(
        last_msg_no
    )
    rank = F.row_number().over(
        Window.partitionBy("tick").orderBy("so_far", "partition", "offset")
    )
    return _to_messages(
        records.withColumns({"so_far": running_max, "tick": base_msg_no}),
        F.col("tick") + rank,
    )


def open_feed(spark: SparkSession, address: str) -> Feed:
    """Open a feed from ``kafka://<servers>/<topic>[?<option>=<value>&...]`` or a folder path."""
    if not address.startswith("kafka://"):
        return FolderFeed(Folder(spark, address))
    url = urlsplit(address)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError("a Kafka address must have the form kafka://<servers>/<topic>")
    return KafkaFeed(spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))
