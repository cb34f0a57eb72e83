"""Parse laboratory export records and assign their producer regions and send order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.csv_text import split_csv_fields
from weirwatch.functions.json_text import json_object
from weirwatch.functions.regions import PRODUCER_REGIONS, producer_region
from weirwatch.functions.text import filled
from weirwatch.functions.times import parse_time
from weirwatch.operators.execution import compute_once
from weirwatch.operators.series import SLICE, Series, row_number

HEADER_LINE = ",".join(schemas.EXPORT_COLUMN_MAPPING)


def split_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into the export's string columns, skipping empty lines and repeated headers.

    Empty and missing fields are null and extra fields are dropped. A line with malformed quoting
    has no fields; its text is stored in ``rejected_line``, which is null for all other lines.
    """
    line, fields = F.col("line"), F.col("cells")
    data_lines_df = lines.filter((line != "") & (line != HEADER_LINE))
    return compute_once(data_lines_df, "cells", split_csv_fields(line)).select(
        "line_no",
        *(
            filled(F.get(fields, i)).alias(name)
            for i, name in enumerate(schemas.EXPORT_CELLS.names)
        ),
        F.when(fields.isNull(), line).alias("rejected_line"),
    )


def accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that :func:`split_lines` parsed successfully."""
    return parsed_df.filter(F.col("rejected_line").isNull()).drop("rejected_line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`split_lines` could not parse."""
    lines = parsed_df.select("line_no", F.col("rejected_line").alias("line"))
    return lines.filter(F.col("line").isNotNull())


def record_payload(**metadata_cols: Column) -> Column:
    """Serialize a record as a flat JSON object keyed by CSV header, appending ``metadata_cols``."""
    fields = {
        header: F.col(name) for header, name in schemas.EXPORT_COLUMN_MAPPING.items()
    }
    return json_object({**fields, **metadata_cols})


def with_sender_and_time(records: DataFrame) -> DataFrame:
    """Add each record's ``producer_region`` and the parsed ``sample_time`` used for ordering."""
    return records.withColumns(
        {
            "producer_region": producer_region("point_notation"),
            "sample_time": parse_time("sample_date_time"),
        }
    )


def with_send_order(records: DataFrame, tiebreak_col: str, limit: int = 0) -> DataFrame:
    """Add ``send_no``, a per-region row number by time (nulls first), then ``tiebreak_col``.

    A non-zero ``limit`` caps the records per region. Rows also get a slice number, which
    increases with ``send_no``.
    """
    if limit < 0:
        raise ValueError(f"limit must be 0 or more, not {limit}")
    order_cols = ["sample_time", tiebreak_col]
    conf = records.sparkSession.conf
    if 0 < limit <= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Up to this threshold, Spark applies the limit within each task before the shuffle.
        send_no = F.row_number().over(
            Window.partitionBy("producer_region").orderBy(*order_cols)
        )
        limited_df = records.withColumn("send_no", send_no).filter(
            F.col("send_no") <= limit
        )
        return limited_df.withColumns(
            {"send_no": F.col("send_no").cast("long"), SLICE: F.lit(0)}
        )
    numbered_df = (
        Series.cut(records, ["producer_region"], order_cols)
        .running(send_no=row_number())
        .rows
    )
    return numbered_df.filter(F.col("send_no") <= limit) if limit else numbered_df


def count_records_by_region(records: DataFrame) -> DataFrame:
    """Count records per producer region, including empty regions and a total row."""
    region_col = F.col("sender")
    counts_df = records.select(producer_region("point_notation").alias("sender")).agg(
        *(
            F.count_if(region_col == region).alias(region)
            for region in PRODUCER_REGIONS
        ),
        F.count("*").alias("TOTAL"),
    )
    return counts_df.unpivot([], counts_df.columns, "producer_region", "message_count")
