"""CSV reader for laboratory exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.text import filled
from weirwatch.operators.series import Series, row_number
from weirwatch.sources.folders import Folder, publish


def read_export_files(
    spark: SparkSession, path: str, work_dir: Folder, multiline: bool = True
) -> DataFrame:
    """Read CSV files into the output schema of :func:`weirwatch.operators.export.split_lines`.

    ``line_no`` is ordered by file name, then position in the file. Spark's reader repairs malformed
    quoting instead of rejecting it. Files are not splittable in multiline mode, so disable
    ``multiline`` for large files without embedded newlines.
    """
    columns = schemas.EXPORT_CELLS.names
    raw_df = spark.read.csv(
        path, schemas.EXPORT_CELLS, encoding="UTF-8", escape='"', multiLine=multiline
    )
    is_header = F.array(*columns).eqNullSafe(F.lit(list(schemas.EXPORT_COLUMN_MAPPING)))
    records_df = raw_df.filter(~is_header).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        *(filled(name).alias(name) for name in columns),
    )
    series = Series.cut(
        publish(records_df, work_dir / "records"), [], ["file", "block", "position"]
    )
    numbered_df = series.running(line_no=row_number()).rows
    return numbered_df.select(
        "line_no", *columns, F.lit(None).cast("string").alias("rejected_line")
    )
