"""Default regulatory limits, used when no limits table is provided."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from weirwatch import schemas

# (determinand, current limit, legacy limit), in mg/L. Each spelling variant has its own row.
STANDARD_LIMITS = (
    ("BOD ATU", 20.0, 20.0),
    ("Ammonia (N)", 5.0, 5.0),
    ("Ammonia(N)", 5.0, None),
    ("Oil", 10.0, 10.0),
    ("Oil & Grs Vs", 10.0, None),
    ("Grs Vs", 10.0, 10.0),
    ("Lead - as Pb", 0.5, 0.5),
    ("Cadmium - Cd", 0.005, None),
    ("Copper - Cu", 0.1, None),
    ("Zinc - as Zn", 0.5, None),
    ("Nickel - Ni", 0.02, None),
    ("Chromium -Cr", 0.05, None),
    ("Sld Sus@105C", 60.0, None),
)


def read_limits(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the Parquet limits table at ``path``, or return the standard limits if none is given."""
    if path:
        return spark.read.schema(schemas.LIMIT).parquet(path)
    columns = dict(zip(schemas.LIMIT.names, zip(*STANDARD_LIMITS)))
    return spark.createDataFrame(pa.table(columns), schemas.LIMIT)
