"""Atomic writes to folders on shared storage.

Existing data is never deleted or overwritten. Output is staged at a hidden sibling path and renamed
once complete, so the file system must support atomic renames, as it must for streaming checkpoints.
"""

from __future__ import annotations

import itertools
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextlib import closing
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirwatch.session import is_local_mode


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _location(self):
        return self._class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.getFileStatus(self._location).isFile()

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._system.getContentSummary(self._location).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._system.makeQualified(self._location).toString()

    def parent(self) -> Folder:
        """Return the parent folder."""
        return Folder(
            self.spark,
            self._system.makeQualified(self._location).getParent().toString(),
        )

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid a Py4J round trip per entry.
        statuses = self._system.listStatus(self._location)
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._class("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.split("\n") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> Folder:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._location)
        return self

    def set_modified(self, millis: int) -> None:
        """Set the modification time, which file streams use to order files."""
        self._system.setTimes(self._location, millis, -1)

    def copy_to(self, target: Folder) -> Folder:
        """Copy this file to ``target``, which must not already exist, and return ``target``."""
        source = (self._system, self._location)
        hadoop_conf = self._system.getConf()
        copy = self._class("org.apache.hadoop.fs.FileUtil").copy
        copy(*source, target._system, target._location, False, False, hadoop_conf)
        return target

    def move_to(self, target: Folder) -> bool:
        """Rename to ``target``. If it exists, leave the source in place and return False."""
        if target.exists():
            return False
        if not self._system.rename(self._location, target._location):
            if not target.exists():
                raise OSError(f"could not move {self.path} to {target.path}")
            return False
        # If a concurrent writer just created the target folder, rename nests the source inside it.
        nested_path = target / self._location.getName()
        return target.is_file() or not (
            nested_path.exists() and nested_path.move_to(self)
        )

    def draft(self, write_fn: Callable[[Folder], None]) -> Folder:
        """Call ``write_fn`` on a new hidden staging path in this folder and return that path."""
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        write_fn(staging_path)
        return staging_path

    def commit(self, write_fn: Callable[[Folder], None]) -> None:
        """Atomically write to this path using ``write_fn``, unless the path already exists."""
        if not self.exists():
            self.parent().draft(write_fn).move_to(self)

    def write_bytes(self, content: bytes) -> None:
        """Atomically write a small file, unless the path already exists."""

        def write_file(staging_path: Folder) -> None:
            with closing(self._system.create(staging_path._location, False)) as stream:
                stream.write(content)

        self.commit(write_file)

    def write_json(self, content: dict) -> None:
        """Atomically write a small JSON document, unless the path already exists."""
        self.write_bytes(json.dumps(content).encode())

    def read_json(self) -> dict:
        """Read a small JSON document from this path."""
        with closing(self._system.open(self._location)) as stream:
            return json.loads(bytes(stream.readAllBytes()))


@dataclass(frozen=True)
class NumberedEntries:
    """Batches or versions stored in a folder as ``<label>-<number>`` entries."""

    folder: Folder
    label: str
    first: int = 0

    def __getitem__(self, number: int) -> Folder:
        return self.folder / f"{self.label}-{number:08d}"

    def numbers(self) -> list[int]:
        """Return the committed entry numbers in ascending order."""
        parts = (name.rpartition("-") for name in self.folder.names())
        return sorted(int(number) for label, _, number in parts if label == self.label)

    def last_number(self) -> int | None:
        """Return the highest committed entry number, or None if there are no entries."""
        return max(self.numbers(), default=None)

    def add(self, write_fn: Callable[[Folder], None], number: int | None = None) -> int:
        """Commit entry ``number`` (default: next available) unless it exists; return its number."""
        if number is not None:
            self[number].commit(write_fn)
            return number
        staging_path = self.folder.draft(write_fn)
        candidates = itertools.count(max(self.numbers(), default=self.first - 1) + 1)
        return next(
            number for number in candidates if staging_path.move_to(self[number])
        )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def read_parquet(
    spark: SparkSession, schema: StructType, folders: list[Folder]
) -> DataFrame:
    """Recursively read all Parquet files under ``folders``."""
    if not folders:
        return empty_frame(spark, schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    return reader.parquet(*(folder.path for folder in folders))


def publish(df: DataFrame, folder: Folder, *partition_by: str) -> DataFrame:
    """Atomically write ``df`` as the folder's next version and read it back."""
    versions = NumberedEntries(folder, "version")
    writer = df.write.partitionBy(list(partition_by))
    version_dir = versions[
        versions.add(lambda staging_path: writer.parquet(staging_path.path))
    ]
    return (
        folder.spark.read.schema(df.schema)
        .parquet(version_dir.path)
        .select(*df.columns)
    )


def is_published(folder: Folder) -> bool:
    """Return whether :func:`publish` has committed a version in ``folder``."""
    return bool(NumberedEntries(folder, "version").numbers())


def read_published(folder: Folder, schema: StructType) -> DataFrame:
    """Read the latest version that :func:`publish` committed in ``folder``."""
    versions = NumberedEntries(folder, "version")
    latest_version = versions.last_number()
    if latest_version is None:
        raise FileNotFoundError(f"nothing has been published in {folder.path}")
    return folder.spark.read.schema(schema).parquet(versions[latest_version].path)


@dataclass(frozen=True)
class BatchLog:
    """An append-only log of Parquet batches. Appends are idempotent per batch ID."""

    folder: Folder
    schema: StructType

    @property
    def batches(self) -> NumberedEntries:
        """The batch folders, indexed by batch ID."""
        return NumberedEntries(self.folder, "batch")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append one batch and read it back."""
        writer = df.select(*self.schema.names).write
        self.batches.add(
            lambda staging_path: writer.parquet(staging_path.path), batch_id
        )
        return self.read([batch_id])

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        selected_ids = self.batches.numbers() if batch_ids is None else batch_ids
        return read_parquet(
            self.folder.spark, self.schema, [self.batches[n] for n in selected_ids]
        )


@cache
def _process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="weirwatch-")


def create_scratch_folder(spark: SparkSession, name: str) -> Folder:
    """A fresh folder under the session's ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave that unset; it gets a temporary folder.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = _process_temp_dir()
    return Folder(spark, base_dir) / "weirwatch" / f"{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and store it as Parquet in a scratch folder to survive executor loss."""
    folder = create_scratch_folder(df.sparkSession, name)
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
