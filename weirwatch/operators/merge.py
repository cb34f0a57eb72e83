"""Merge sequence-numbered writes into one row per key.

Merged rows track the write number of each value in version columns, which makes the merge
commutative, associative and idempotent: tasks can pre-aggregate a hot key before the shuffle, two
jobs can write to the same table, and a redelivered write can never overwrite a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirwatch import schemas
from weirwatch.operators.execution import (
    BROADCAST_ROWS,
    PersistFn,
    split_by_filter,
    unkept,
)

_FIRST_WRITE = "_first_write"
_LAST_WRITE = "_last_write"


def _key_hash(keys: Sequence[str], side: str = "") -> Column:
    """Hash the keys, for use as the leading join or grouping key to speed up sorting.

    Spark sorts on an eight-byte prefix of the first key before comparing full rows, and all
    measurement ids share the same prefix.
    """
    return F.xxhash64(*(side + key for key in keys))


def _key_join_condition(keys: Sequence[str], null_keys: bool = False) -> Column:
    """Build the join condition between DataFrames aliased ``old`` and ``new``."""
    equality_op = "<=>" if null_keys else "="
    keys_match = F.expr(
        " AND ".join(f"old.{key} {equality_op} new.{key}" for key in keys)
    )
    return (_key_hash(keys, "old.") == _key_hash(keys, "new.")) & keys_match


def exceeds_broadcast_limit(count: int) -> bool:
    """Return whether ``count`` keys are too many to broadcast and warrant a Bloom filter."""
    return count > BROADCAST_ROWS


class OnConflict(Enum):
    """Conflict resolution strategy for a write to an existing key."""

    FILL = "fill"
    """Each column takes its latest non-null value."""
    REPLACE = "replace"
    """The latest write replaces the whole row, including nulls."""
    IGNORE = "ignore"
    """The first write is kept and later writes are ignored."""


@dataclass(frozen=True)
class Merge:
    """Merge keys and conflict resolution rules for a table.

    ``set_once`` columns keep the value from the first write to their key. Set ``null_keys`` to
    match keys with null-safe equality.
    """

    schema: StructType
    keys: tuple[str, ...]
    on_conflict: OnConflict = OnConflict.REPLACE
    set_once: tuple[str, ...] = ()
    null_keys: bool = False

    @property
    def stamped_schema(self) -> StructType:
        """The table schema followed by the version columns, which hold write numbers."""
        return schemas.record(
            self.schema, **dict.fromkeys(self._stamps.values(), schemas.LONG)
        )

    @property
    def _stamps(self) -> dict[str, str]:
        """Mapping from each non-key column to the version column that tracks its source write."""

        def get_version_col(name: str) -> str:
            if name in self.set_once or self.on_conflict is OnConflict.IGNORE:
                return _FIRST_WRITE
            return (
                _LAST_WRITE
                if self.on_conflict is OnConflict.REPLACE
                else f"_write_of_{name}"
            )

        return {
            name: get_version_col(name)
            for name in self.schema.names
            if name not in self.keys
        }

    @property
    def _decided_by(self) -> dict[str, str]:
        """The ``_stamps`` mapping, plus each version column mapped to itself."""
        return {
            **self._stamps,
            **{version_col: version_col for version_col in self._stamps.values()},
        }

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the columns of ``stamped_schema``, filling missing ones with nulls."""
        existing_cols = set(rows.columns)
        return rows.selectExpr(
            *(
                (
                    field.name
                    if field.name in existing_cols
                    else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                )
                for field in self.stamped_schema
            )
        )

    def stamp(self, writes: DataFrame) -> DataFrame:
        """Convert writes to versioned rows, using ``write_no`` as the version."""
        versions = {_FIRST_WRITE: "write_no", _LAST_WRITE: "write_no"}
        for name in self._stamps.keys() & writes.columns:
            versions.setdefault(
                self._stamps[name], f"IF({name} IS NULL, NULL, write_no)"
            )
        columns = (
            f"CAST({expr} AS BIGINT) AS {version_col}"
            for version_col, expr in versions.items()
        )
        return self.conform(writes.selectExpr("*", *columns))

    def as_oldest(self, target_df: DataFrame) -> DataFrame:
        """Prepare stored rows for :meth:`combine`, treating missing versions as the oldest."""
        versions = {
            version_col: F.coalesce(version_col, F.lit(-(2**63)))
            for version_col in self._stamps.values()
        }
        return self.conform(target_df).withColumns(versions)

    def combine(self, versioned_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate versioned rows into one row per key, including any ``extra_aggs``."""

        def resolve_column(name: str, version_col: str) -> Column:
            agg_fn = "min" if version_col == _FIRST_WRITE else "max"
            agg_expr = (
                f"{agg_fn}({version_col})"
                if name == version_col
                else f"{agg_fn}_by({name}, {version_col})"
            )
            return F.expr(f"{agg_expr} AS {name}")

        grouped = versioned_df.groupBy(_key_hash(self.keys).alias("_hash"), *self.keys)
        return grouped.agg(
            *starmap(resolve_column, self._decided_by.items()), *extra_aggs
        ).drop("_hash")

    def combine_repeats(
        self, versioned_df: DataFrame, count: int, keep: PersistFn = unkept
    ) -> DataFrame:
        """Like :meth:`combine`, for a deterministic, cheap-to-read input of up to ``count`` rows.

        The aggregation sorts full rows on both sides of its shuffle, and those sorts spill as the
        data grows. To avoid this, duplicate keys are detected by hash and the remaining rows skip
        the shuffle. ``keep`` is applied to the Bloom filter of duplicate keys.
        """
        if not exceeds_broadcast_limit(count):
            return self.combine(versioned_df)
        hashed_df = versioned_df.withColumn("_hash", _key_hash(self.keys))
        duplicate_hashes = hashed_df.groupBy("_hash").count().filter(F.col("count") > 1)
        candidates, unique_df = split_by_filter(
            hashed_df, duplicate_hashes, F.col("_hash"), count // 2, keep
        )
        exprs = (
            f"IF({version_col} IS NULL, NULL, {name}) AS {name}"
            for name, version_col in self._decided_by.items()
        )
        return self.combine(candidates.drop("_hash")).unionByName(
            unique_df.selectExpr(*self.keys, *exprs)
        )

    def collapse(self, writes: DataFrame) -> DataFrame:
        """Reduce ``writes`` to their net changes, with one versioned row per key."""
        return self.combine(self.stamp(writes))

    def among(self, rows: DataFrame, other_df: DataFrame) -> DataFrame:
        """Return the rows whose key exists in ``other_df`` (left semi join)."""
        return self._join(rows, other_df.select(*self.keys), "left_semi")

    def not_among(self, rows: DataFrame, other_df: DataFrame) -> DataFrame:
        """Return the rows whose key does not exist in ``other_df`` (left anti join)."""
        return self._join(rows, other_df.select(*self.keys), "left_anti")

    def split(
        self,
        rows: DataFrame,
        other_df: DataFrame,
        count: int | None = None,
        keep: PersistFn = unkept,
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible key matches in ``other_df`` and the rest, without a shuffle.

        Only the possible matches then need to be joined. ``count`` is the row count of
        ``other_df``, if known. ``keep`` is applied to the Bloom filter used when there are too many
        keys to broadcast.
        """
        keys_df = other_df.select(*self.keys)
        count = keys_df.count() if count is None else count
        if exceeds_broadcast_limit(count):
            return split_by_filter(rows, keys_df, _key_hash(self.keys), count, keep)
        return self.among(rows, F.broadcast(keys_df)), self.not_among(
            rows, F.broadcast(keys_df)
        )

    def only(self, rows: DataFrame, other_df: DataFrame, count: int) -> DataFrame:
        """Like :meth:`among`, but drop almost all unmatched rows before the shuffle.

        ``count`` is the row count of ``other_df``.
        """
        candidates, _ = self.split(rows, other_df, count)
        return (
            self.among(candidates, other_df)
            if exceeds_broadcast_limit(count)
            else candidates
        )

    def without(self, rows: DataFrame, other_df: DataFrame) -> DataFrame:
        """Like :meth:`not_among`, but almost all unmatched rows skip the shuffle."""
        count = other_df.count()
        candidates, unmatched_df = self.split(rows, other_df, count)
        return (
            unmatched_df.union(self.not_among(candidates, other_df))
            if exceeds_broadcast_limit(count)
            else unmatched_df
        )

    def joined(self, target_df: DataFrame, changes: DataFrame, how: str) -> DataFrame:
        """Apply collapsed ``changes`` to ``target_df`` in a single join.

        The join type ``how`` determines which keys are kept. Unversioned rows are treated as older
        than any write.
        """

        def resolve_column(name: str, version_col: str) -> str:
            if version_col == _FIRST_WRITE:
                should_update = f"new.{version_col} < old.{version_col}"
            else:
                should_update = f"new.{version_col} >= coalesce(old.{version_col}, new.{version_col})"
            return f"IF(old._is_stored IS NULL OR {should_update}, new.{name}, old.{name}) AS {name}"

        flagged_df = self.conform(target_df).withColumn("_is_stored", F.lit(True))
        return self._join(flagged_df, changes, how).selectExpr(
            *(f"coalesce(old.{key}, new.{key}) AS {key}" for key in self.keys),
            *starmap(resolve_column, self._decided_by.items()),
        )

    def overlay(self, target_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert collapsed ``changes`` into ``target_df``.

        Uses a left join plus a union of the new keys instead of a full outer join, so that Spark
        can broadcast a small change set and avoid shuffling the wide target rows.
        """
        return self.joined(target_df, changes, "left").unionByName(
            self.not_among(changes, target_df)
        )

    def apply(self, target_df: DataFrame, writes: DataFrame) -> DataFrame:
        """Merge ``writes`` into an unversioned table and return it without version columns."""
        changes = self.collapse(writes)
        if self.on_conflict is OnConflict.IGNORE:
            merged_df = self.conform(target_df).unionByName(
                self.not_among(changes, target_df)
            )
        elif self.on_conflict is OnConflict.REPLACE:
            merged_df = self.joined(target_df, changes, "full")
        else:
            merged_df = self.overlay(target_df, changes)
        return merged_df.select(*self.schema.names)

    def _join(self, old_df: DataFrame, new_df: DataFrame, how: str) -> DataFrame:
        return old_df.alias("old").join(
            new_df.alias("new"), _key_join_condition(self.keys, self.null_keys), how
        )


HOURLY_MERGE = Merge(schemas.HOURLY_METRICS, tuple(schemas.HOURLY_KEY.names))


def readings_merge(
    on_conflict: OnConflict = OnConflict.FILL,
    schema: StructType = schemas.STORED_READING,
) -> Merge:
    """Build the readings merge spec: keyed by id, with ``inserted_at`` from the first write."""
    return Merge(schema, ("id",), on_conflict, set_once=("inserted_at",))


def queued_writes(queue_df: DataFrame) -> DataFrame:
    """Convert write queue rows into writes to the readings table."""
    return queue_df.withColumnRenamed("queued_at", "inserted_at")


def message_writes(messages: DataFrame) -> DataFrame:
    """Convert evaluated or forecast messages into readings table writes, numbered by arrival."""
    column_mapping = {
        "msg_no": "write_no",
        "received_at": "inserted_at",
        "is_violation": "violation",
    }
    return messages.withColumnsRenamed(column_mapping)


def with_id(writes: DataFrame) -> DataFrame:
    """Return the writes with a non-null id, which can be merged."""
    return writes.filter(F.col("id").isNotNull())


def filter_missing_id(writes: DataFrame) -> DataFrame:
    """Return the writes with a null id, which should be quarantined."""
    return writes.filter(F.col("id").isNull())


def _latest_non_null(name: str) -> Column:
    return F.expr(f"max_by({name}, IF({name} IS NULL, NULL, write_no)) AS {name}")


def before_and_after(
    target_df: DataFrame, writes: DataFrame, columns: list[str]
) -> DataFrame:
    """Return ``is_new`` and structs of ``columns`` before and after a column-wise merge.

    The result has one row per written id.
    """
    new_df = with_id(writes).groupBy("id").agg(*map(_latest_non_null, columns))
    old_df = target_df.select("id", F.struct(*columns).alias("before"))
    after = F.struct(
        *(F.expr(f"coalesce({name}, before.{name}) AS {name}") for name in columns)
    )
    return (
        new_df.alias("new")
        .join(old_df.alias("old"), _key_join_condition(["id"]), "left")
        .select(
            "new.id",
            F.col("before").isNull().alias("is_new"),
            "before",
            after.alias("after"),
        )
    )


def change_log(target_df: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the action and changed columns of a column-wise merge for each written id."""
    columns = sorted(set(schemas.ASSESSED_READING.names) - {"id"})
    changed_names = (
        F.expr(f"IF(before.{name} <=> after.{name}, NULL, '{name}')")
        for name in columns
    )
    changes = before_and_after(target_df, writes, columns).withColumn(
        "changed_columns", F.concat_ws(",", *changed_names)
    )
    action = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("changed_columns") != "", "updated")
        .otherwise("unchanged")
    )
    return changes.select("id", action.alias("action"), "changed_columns")


def writer_contributions(writes: DataFrame) -> DataFrame:
    """Return one merged record per id, with the number of distinct writes from each job."""
    columns = [
        "determinand",
        "value",
        "violation",
        "predicted_value",
        "predicted_model",
    ]
    deduplicated_df = with_id(writes).dropDuplicates(["write_no"])
    return deduplicated_df.groupBy("id").agg(
        *map(_latest_non_null, columns),
        F.count_if(F.col("writer") == "rules").alias("rule_writes"),
        F.count_if(F.col("writer") == "forecast").alias("forecast_writes"),
        F.max("write_no").alias("last_write_no"),
    )
