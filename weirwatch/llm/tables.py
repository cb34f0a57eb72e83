"""Schemas and reader for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.schemas import INT, LONG, TEXT, record
from weirwatch.sources.tables import table_location

TABLE_SCHEMAS = {
    "documents": record(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
    "benchmark": record(item_id=LONG, text=TEXT),
    "labels": record(doc_id=LONG, quality=INT, toxic=INT),
    "pages": record(page_id=LONG, url=TEXT, html=TEXT),
}
DOCUMENT_COLUMNS = TABLE_SCHEMAS["documents"].names

# Spark's minimum file split size is SPLIT_BYTES, so a corpus with less than that per core would
# leave cores idle. Such a corpus is repartitioned, with at least TASK_BYTES per task.
SPLIT_BYTES = 4 << 20
TASK_BYTES = 512 << 10


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, cast it to its :data:`TABLE_SCHEMAS` entry and drop extra columns."""
    source = table_location(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    columns = (F.col(field.name).cast(field.dataType) for field in TABLE_SCHEMAS[name])
    df = spark.read.parquet(source.path).select(*columns)
    size_bytes = source.size()
    if name == "documents" and 2 * TASK_BYTES <= size_bytes < num_cores * SPLIT_BYTES:
        return df.repartition(min(num_cores, size_bytes // TASK_BYTES), "doc_id")
    return df
