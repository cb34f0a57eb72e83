"""Distribute this package to the executors so that their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame

import weirwatch
from weirwatch.sources.folders import create_scratch_folder

_ARCHIVE_NAME = "weirwatch.zip"
_one_at_a_time = Lock()


def ensure_package_shipped(df: DataFrame) -> DataFrame:
    """Add the package sources to the DataFrame's session and return ``df`` unchanged.

    Does nothing if they were already added by ``--py-files`` or an earlier call.
    """
    spark = df.sparkSession
    package_root = Path(weirwatch.__file__).parent
    with _one_at_a_time:
        is_shipped = any(
            file.endswith(f"/{_ARCHIVE_NAME}") for file in spark.sparkContext.listFiles
        )
        if package_root.is_dir() and not is_shipped:
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for source in package_root.rglob("*.py"):
                    archive.write(source, source.relative_to(package_root.parent))
            file = create_scratch_folder(spark, "code") / _ARCHIVE_NAME
            file.write_bytes(zip_buffer.getvalue())
            spark.sparkContext.addPyFile(file.uri())
    return df
