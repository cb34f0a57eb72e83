"""Run record-level transforms, such as file I/O, with Arrow batches as input and output."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from weirwatch.llm.shipping import ensure_package_shipped

BATCH_BYTES = 4 << 20


def map_records(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform``, buffering about ``BATCH_BYTES`` of output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*records)], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_batches = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        records, buffered_bytes = [], 0
        for record in transform(
            record for batch in column_batches for record in zip(*batch)
        ):
            records.append(record)
            buffered_bytes += sum(
                len(value) if isinstance(value, str | bytes) else 8 for value in record
            )
            if buffered_bytes >= BATCH_BYTES:
                yield to_batch(records)
                records, buffered_bytes = [], 0
        if records:
            yield to_batch(records)

    return ensure_package_shipped(df).mapInArrow(process_partition, schema)
