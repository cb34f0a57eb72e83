"""Upserts on plain Parquet.

Parquet has no ``MERGE``, and rewriting a large table for every micro-batch is too expensive, so the
table is merge-on-read: each batch is reduced to one row per key and committed as a patch, and reads
merge the patches with the snapshot. Small patches are only compacted with each other. Once several
add up to a large enough fraction of the snapshot, only the affected month partitions are rewritten::

    definition                        the schema, key columns and conflict resolution mode
    patches/<writer>/<group>/batch-N  one row per key written by the batch
    snapshots/version-N/about         manifest: partition and compacted patch paths, included batches
    snapshots/version-N/rows          month partitions rewritten in this version, sorted by key bucket
    snapshots/version-N/changes       patches compacted in this version
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch import schemas
from weirwatch.functions.times import timestamp_literal, utc_month
from weirwatch.operators.execution import PersistFn, checkpointed, unkept
from weirwatch.operators.merge import (
    HOURLY_MERGE,
    Merge,
    OnConflict,
    exceeds_broadcast_limit,
    readings_merge,
)
from weirwatch.sources.folders import (
    Folder,
    NumberedEntries,
    is_published,
    read_parquet,
    read_published,
)

KEY_BUCKETS = 1024

# Approximate maximum rows per task when writing the snapshot, so that each sort fits in memory.
ROWS_PER_SORT = 400_000

# Small snapshots use at most one task per this many rows, to avoid writing many small files.
ROWS_PER_SMALL_SORT = 20_000

# Patches per directory, so that discovering new patches never requires listing all the old ones.
PATCHES_PER_GROUP = 1000

# Partition names for an unpartitioned snapshot and for rows with a null timestamp.
_UNDIVIDED, _UNDATED = "all", "undated"
_MONTH = "month"
_BUCKET = "_bucket"
_WHOLE = "_whole"


class Table(Protocol):
    """The table interface used by streaming jobs, backed by either files or a database."""

    merge: Merge

    def upsert(
        self,
        writes: DataFrame,
        writer: str,
        batch: int | None = None,
        *,
        cached: bool = False,
        count: int | None = None,
    ) -> object:
        """Atomically apply one batch of writes from a writer.

        Writes without a ``write_no`` column are ordered after all earlier upserts. ``cached``
        indicates that ``writes`` may be scanned more than once, and ``count`` is an upper bound on
        its row count.
        """

    def read(self) -> DataFrame:
        """Return one row per key."""


@dataclass(frozen=True)
class CompactionPolicy:
    """Thresholds for compacting patches.

    Patches are compacted together at ``patch_count``, or into the snapshot if their size reaches
    both ``patch_bytes`` and ``share`` of the snapshot. Below ``patch_count``, the snapshot is
    rewritten only if that is also cheaper than merging the patches on read.
    """

    patch_count: int = 32
    patch_bytes: int = 256 << 20
    share: float = 0.25


@dataclass(frozen=True)
class _Manifest:
    """A table's contents at a point in time. Paths are either URIs or relative to the table root."""

    version: int
    parts: dict[str, str]
    merged: list[str]
    patches: list[str]
    last_batches: dict[str, int]

    @property
    def changes(self) -> list[str]:
        return self.merged + self.patches


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. A missing folder reads as an empty table with the merge schema.

    Rows that fail the SQL predicate ``live`` are treated as deleted. If ``time`` names a column,
    the snapshot is partitioned by its month. Concurrent upserts are supported as long as all
    writers either use the same ``write_no`` sequence or let the table assign it.
    """

    folder: Folder
    merge: Merge
    live: str = "true"
    compaction: CompactionPolicy = CompactionPolicy()
    time: str | None = None

    def create(self, rows: DataFrame) -> KeyedTable:
        """Initialize the table from ``rows``, unless already initialized. Keys must be unique."""
        self._define()
        self._commit(0, lambda staging: {"parts": self._write_parts(rows, staging, 0)})
        return self

    def clone(self, source: Folder) -> KeyedTable:
        """Initialize the table as a shallow clone of a Parquet table, unless already initialized.

        No data is copied. ``source`` is never modified and must exist until the snapshot is
        rewritten.
        """
        self._define()
        self._commit(0, lambda staging: {"parts": {_UNDIVIDED: source.uri()}})
        return self

    def upsert(
        self,
        writes: DataFrame,
        writer: str,
        batch: int | None = None,
        whole_rows: bool = False,
        *,
        cached: bool = False,
        count: int | None = None,
    ) -> DataFrame:
        """Atomically apply ``writes`` and return the net changes.

        A ``batch`` that this writer has already committed is skipped; it defaults to the next batch
        number. ``whole_rows`` looks up the written keys in the snapshot at write time, so later
        :meth:`read_between` calls do not have to. Otherwise, for large ``cached`` batches, only
        rows with duplicate keys are shuffled. Pass an upper bound as ``count`` to avoid counting
        the batch.
        """
        self._define()
        if "write_no" not in writes.columns:
            upsert_count = sum(
                last + 1 for last in self._contents().last_batches.values()
            )
            writes = writes.withColumn("write_no", F.lit(upsert_count))

        def write_patch(staging: Folder) -> None:
            df = self.merge.stamp(writes)
            if whole_rows:
                df = df.union(
                    self.merge.as_oldest(self._stored_for(self._contents(), writes))
                )
            if cached and not whole_rows:
                max_rows = writes.count() if count is None else count
                # Spark does not reuse exchanges downstream of a cache, so checkpoint to avoid
                # computing the duplicate keys twice.
                df = self.merge.combine_repeats(df, max_rows, checkpointed)
            else:
                df = self.merge.combine(df)
            df.withColumn(_WHOLE, F.lit(whole_rows)).write.parquet(staging.path)

        patch_path = self._add_patch(write_patch, writer, batch)
        manifest = self._contents()
        if self._is_worth_rewriting(manifest):
            self._rewrite_snapshot(manifest)
        elif len(manifest.patches) >= self.compaction.patch_count:
            self._merge_patches(manifest)
        return self._shown(self._scan([patch_path]))

    def read(self, keep: PersistFn = unkept) -> DataFrame:
        """Return the current table contents. Later upserts are not visible in the result.

        Keys that appear in no patch bypass the merge: they are not shuffled, and filters are pushed
        down to their scan. The same holds for new keys in large patches. ``keep`` persists the
        snapshot rows matched by such patches, saving one snapshot scan when all columns are read.
        """
        manifest, merge = self._contents(), self.merge
        base_df = self._scan(manifest.parts.values())
        changes_df = self._combined(manifest.changes)
        if manifest.parts and manifest.changes:
            patches_df = self._scan(manifest.changes)
            count = patches_df.count()
            matched_df, base_df = merge.split(base_df, patches_df, count, keep)
            if exceeds_broadcast_limit(count):
                matched_df = keep(matched_df)
                changes_df, new_df = merge.split(patches_df, matched_df, count)
                if len(manifest.changes) > 1:
                    changes_df = merge.combine(changes_df)
                    new_df = merge.combine_repeats(new_df, count)
                base_df = self._shown(base_df).union(self._shown(new_df))
            changes_df = merge.joined(matched_df, changes_df, "full")
        return self._together(base_df, changes_df)

    def read_between(self, start: datetime, end: datetime | None = None) -> DataFrame:
        """Return rows whose ``time`` is in an inclusive range, pruning other month partitions.

        Only keys from patches written without ``whole_rows`` still need a lookup in all partitions.
        """
        manifest = self._contents()
        first = _month_partition_value(start)
        last = _month_partition_value(end or datetime.max)
        partitions = (
            name
            for name in manifest.parts
            if name == _UNDIVIDED or first <= name <= last
        )
        base_df = self._scan(manifest.parts[name] for name in partitions)
        changes_df = self._combined(manifest.changes)
        if manifest.parts and manifest.changes:
            patches_df = self._scan(manifest.changes)
            existing_df = self._stored_for(manifest, patches_df.filter(~F.col(_WHOLE)))
            changes_df = self.merge.joined(existing_df, changes_df, "right")
            base_df = self.merge.without(base_df, patches_df)
        df = self._together(base_df, changes_df).filter(
            F.col(self.time) >= timestamp_literal(start)
        )
        return df.filter(F.col(self.time) <= timestamp_literal(end)) if end else df

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows for ``keys``, with stamps identifying the write that set each value."""
        manifest = self._contents()
        changes_df = self.merge.conform(
            self.merge.among(self._scan(manifest.changes), keys)
        )
        base_df = self.merge.as_oldest(self._stored_for(manifest, keys))
        return self.merge.combine(base_df.union(changes_df)).filter(self.live)

    def compact(self) -> KeyedTable:
        """Compact all patches into the snapshot immediately."""
        if (manifest := self._contents()).changes:
            self._rewrite_snapshot(manifest)
        return self

    def superseded(self) -> list[Folder]:
        """Return the folders that new reads no longer need, for a retention job to delete later."""
        manifest, candidates = self._contents(), []
        active_paths = {*manifest.parts.values(), *manifest.changes}
        for version in (n for n in self._versions.numbers() if n < manifest.version):
            path = _version_path(version)
            if not any(active_path.startswith(path) for active_path in active_paths):
                candidates.append(path)
            elif self.time:
                candidates += [
                    f"{path}/rows/{month}" for month in self._at(f"{path}/rows").names()
                ]
        for writer, last in manifest.last_batches.items():
            candidates += [
                _patch_path(writer, n) for n in self._batches(writer, -1) if n <= last
            ]
        return [self._at(path) for path in candidates if path not in active_paths]

    @property
    def _versions(self) -> NumberedEntries:
        return NumberedEntries(self.folder / "snapshots", "version")

    def _at(self, path: str) -> Folder:
        return Folder(self.folder.spark, path) if ":/" in path else self.folder / path

    def _define(self) -> None:
        """Write the table definition if it is missing, and raise if the stored one differs."""
        expected = {
            "schema": self.merge.schema.simpleString(),
            "keys": list(self.merge.keys),
            "on_conflict": self.merge.on_conflict.value,
        }
        (self.folder / "definition").write_json(expected)
        if (actual := (self.folder / "definition").read_json()) != expected:
            raise ValueError(f"the table in {self.folder.path} is defined as {actual}")

    def _commit(self, version: int, write_fn: Callable[[Folder], dict]) -> None:
        """Commit a version, unless another writer has already committed it.

        ``write_fn`` writes the data and returns the version's metadata.
        """
        self._versions[version].commit(
            lambda staging: (staging / "about").write_json(write_fn(staging))
        )

    def _add_patch(
        self, write_fn: Callable[[Folder], None], writer: str, batch: int | None
    ) -> str:
        if batch is not None:
            self._at(_patch_path(writer, batch)).commit(write_fn)
            return _patch_path(writer, batch)
        staging = (self.folder / "patches").draft(write_fn)
        for batch_id in itertools.count(
            self._contents().last_batches.get(writer, -1) + 1
        ):
            patch_dir = self._at(_patch_path(writer, batch_id))
            patch_dir.parent().create()
            if staging.move_to(patch_dir):
                return _patch_path(writer, batch_id)

    def _batches(self, writer: str, after: int) -> Iterator[int]:
        folder = self.folder / "patches" / writer
        for group in folder.names():
            if int(group) >= after // PATCHES_PER_GROUP:
                yield from (
                    n
                    for n in NumberedEntries(folder / group, "batch").numbers()
                    if n > after
                )

    def _contents(self) -> _Manifest:
        version = max(self._versions.numbers(), default=-1)
        patches = []
        metadata = (
            (self._versions[version] / "about").read_json() if version >= 0 else {}
        )
        last_batches = metadata.get("last_batches", {})
        for writer in (self.folder / "patches").names():
            for batch_id in self._batches(writer, last_batches.get(writer, -1)):
                patches.append(_patch_path(writer, batch_id))
                last_batches[writer] = batch_id
        partitions = metadata.get("parts", {})
        merged = metadata.get("merged", [])
        return _Manifest(version, partitions, merged, patches, last_batches)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        internal_fields = {_BUCKET: schemas.INT, _WHOLE: schemas.FLAG}
        schema = schemas.record(self.merge.stamped_schema, **internal_fields)
        return read_parquet(
            self.folder.spark, schema, [self._at(path) for path in paths]
        )

    def _combined(self, patch_paths: list[str]) -> DataFrame:
        if len(patch_paths) < 2:
            return self._scan(patch_paths)
        return self.merge.combine(self._scan(patch_paths), F.max(_WHOLE).alias(_WHOLE))

    def _shown(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.merge.schema.names)

    def _together(self, unchanged_df: DataFrame, changed_df: DataFrame) -> DataFrame:
        return (
            self._shown(unchanged_df).union(self._shown(changed_df)).filter(self.live)
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.merge.keys), KEY_BUCKETS)

    def _month(self) -> Column:
        return F.coalesce(utc_month(self.time).cast("string"), F.lit(_UNDATED))

    def _stored_for(self, manifest: _Manifest, keys: DataFrame) -> DataFrame:
        """Return the snapshot rows for ``keys``, using Parquet statistics to skip other buckets."""
        buckets, count = keys.agg(F.collect_set(self._bucket()), F.count("*")).first()
        if not buckets:
            return self._scan([])
        predicate = (
            f"{_BUCKET} IS NULL OR {_BUCKET} IN ({', '.join(map(str, buckets))})"
        )
        return self.merge.only(
            self._scan(manifest.parts.values()).filter(predicate), keys, count
        )

    def _size(self, paths: Iterable[str]) -> int:
        return sum(self._at(path).size() for path in paths)

    def _is_worth_rewriting(self, manifest: _Manifest) -> bool:
        """Return whether patches are large, and either due for compaction or costlier than a rewrite.

        Assuming one read per batch, each read so far has scanned half the patches on average. A
        rewrite scans all patches plus the snapshot, so a single large batch never justifies its cost.
        """
        patch_bytes = self._size(manifest.changes)
        if patch_bytes < self.compaction.patch_bytes:
            return False
        snapshot_bytes = self._size(manifest.parts.values())
        is_due = len(manifest.patches) >= self.compaction.patch_count
        is_cheaper = (
            len(manifest.changes) * patch_bytes / 2 >= snapshot_bytes + patch_bytes
        )
        return patch_bytes >= self.compaction.share * snapshot_bytes and (
            is_due or is_cheaper
        )

    def _merge_patches(self, manifest: _Manifest) -> None:
        """Compact the new patches, along with previously compacted ones that are not much larger.

        Each compacted patch is therefore at most half the size of the previous one, so the list
        stays short and each row is rewritten only a logarithmic number of times.
        """
        retained = list(manifest.merged)
        to_merge = list(manifest.patches)
        version = manifest.version + 1
        while retained and self._size(retained[-1:]) <= 2 * self._size(to_merge):
            to_merge.append(retained.pop())

        def write_version(staging: Folder) -> dict:
            self._combined(to_merge).write.parquet((staging / "changes").path)
            merged = [*retained, f"{_version_path(version)}/changes"]
            return {
                "parts": manifest.parts,
                "merged": merged,
                "last_batches": manifest.last_batches,
            }

        self._commit(version, write_version)

    def _rewrite_snapshot(self, manifest: _Manifest) -> None:
        changes_df, retained, version = (
            self._combined(manifest.changes),
            {},
            manifest.version + 1,
        )
        patches_df = self._scan(manifest.changes)
        if manifest.parts and _UNDIVIDED not in manifest.parts:
            affected_df = self._stored_for(manifest, patches_df).unionByName(
                changes_df, True
            )
            affected_months = affected_df.agg(F.collect_set(self._month())).first()[0]
            retained = {
                name: path
                for name, path in manifest.parts.items()
                if name not in affected_months
            }
        base_df = self._scan(
            path for name, path in manifest.parts.items() if name not in retained
        )
        matched_df, unchanged_df = self.merge.split(base_df, patches_df)
        changed_df = self.merge.joined(matched_df, changes_df, "full")
        df = changed_df.unionByName(self.merge.conform(unchanged_df)).filter(self.live)

        def write_version(staging: Folder) -> dict:
            partitions = retained | self._write_parts(df, staging, version)
            return {"parts": partitions, "last_batches": manifest.last_batches}

        self._commit(version, write_version)

    def _write_parts(
        self, rows: DataFrame, staging: Folder, version: int
    ) -> dict[str, str]:
        folder = staging / "rows"
        path = f"{_version_path(version)}/rows"
        if not self.time:
            rows.write.parquet(folder.path)
            return {_UNDIVIDED: path}
        sort_cols = [_MONTH, _BUCKET, self.time, *self.merge.keys]
        df = self._in_ranges(rows).withColumns(
            {_MONTH: self._month(), _BUCKET: self._bucket()}
        )
        df.sortWithinPartitions(*sort_cols).write.partitionBy(_MONTH).parquet(
            folder.path
        )
        return {name.partition("=")[2]: f"{path}/{name}" for name in folder.names()}

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows evenly by month and key bucket.

        Hashing distributes each month's keys uniformly across buckets, so the range boundaries
        follow from the monthly row counts. ``repartitionByRange`` would need an extra scan of all
        columns to sample them.
        """
        spark = rows.sparkSession
        month = utc_month(self.time)
        month_counts = rows.groupBy(month.alias("_month")).agg(
            F.count("*").alias("_size")
        )
        month_counts = month_counts.toArrow().sort_by("_month")
        *offsets, total = itertools.accumulate(
            month_counts["_size"].to_pylist(), initial=0
        )
        if not total:
            return rows
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        default_tasks = min(shuffle_partitions, math.ceil(total / ROWS_PER_SMALL_SORT))
        num_tasks = max(default_tasks, math.ceil(total / ROWS_PER_SORT))
        ranges_df = spark.createDataFrame(
            month_counts.append_column("_start", pa.array(offsets))
        )
        # A second hash subdivides the buckets, in case a month needs more tasks than it has buckets.
        within_bucket = F.pmod(F.xxhash64(*self.merge.keys), KEY_BUCKETS) / KEY_BUCKETS
        position = (
            F.col("_start")
            + F.col("_size") * (self._bucket() + within_bucket) / KEY_BUCKETS
        )
        joined_df = rows.join(
            F.broadcast(ranges_df), month.eqNullSafe(F.col("_month")), "left"
        )
        df = joined_df.select(
            *rows.columns, (position * num_tasks / total).cast("int").alias("_task")
        )
        return df.repartitionById(num_tasks, "_task").drop("_task")


def _version_path(version: int) -> str:
    return f"snapshots/version-{version:08d}"


def _patch_path(writer: str, batch: int) -> str:
    return f"patches/{writer}/{batch // PATCHES_PER_GROUP:05d}/batch-{batch:08d}"


def _month_partition_value(moment: datetime) -> str:
    utc_time = moment.astimezone(timezone.utc) if moment.tzinfo else moment
    return utc_time.date().replace(day=1).isoformat()


def readings_table(
    folder: Folder, on_conflict: OnConflict = OnConflict.FILL
) -> KeyedTable:
    """Return the table of current readings, with their verdicts, violation details and forecasts."""
    merge = readings_merge(on_conflict, schemas.DETAILED_READING)
    return KeyedTable(folder, merge, time="sample_time")


def read_readings(folder: Folder) -> DataFrame:
    """Load readings from a keyed table, a published copy, or plain Parquet."""
    if (definition := folder / "definition").exists():
        return readings_table(
            folder, OnConflict(definition.read_json()["on_conflict"])
        ).read()
    if is_published(folder):
        return read_published(folder, schemas.DETAILED_READING)
    return read_parquet(folder.spark, schemas.DETAILED_READING, [folder])


def hourly_table(folder: Folder) -> KeyedTable:
    """Return the table of metrics per determinand and hour. Writing a count of 0 deletes the row."""
    return KeyedTable(folder, HOURLY_MERGE, live="reading_count > 0")
