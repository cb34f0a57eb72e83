"""Join and aggregation helpers that handle key skew, duplicate ids and column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The Bloom filter in :func:`sift` is broadcast as at most this many rows, one 64-bit word each.
# Its false positive rate is about one in six at the maximum number of keys.
FILTER_WORDS = 1 << 20
MAX_FILTER_KEYS = 16 * FILTER_WORDS
_BITS_PER_KEY = 3


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), get_shuffle_partitions(rows))
    )


def salted_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join keys to avoid skew.

    Lookup rows are replicated only for the salts seen with their key, so rare keys add no overhead.
    """
    salted_df = _add_salt(rows, spread_by)
    salted_lookup_df = salted_df.select(*keys, "_salt").distinct().join(lookup_df, keys)
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], "left").drop("_salt")


def with_group_minimum(
    rows: DataFrame, name: str, value: Column, key: str, spread_by: str
) -> DataFrame:
    """Add the minimum ``value`` per key as column ``name``, using salting to avoid skew."""
    salted_df = _add_salt(rows, spread_by)
    partial_min_df = salted_df.groupBy(key, "_salt").agg(F.min(value).alias(name))
    group_min_df = partial_min_df.withColumn(
        name, F.min(name).over(Window.partitionBy(key))
    )
    return salted_df.join(group_min_df, [key, "_salt"], "left").drop("_salt")


def sift(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose ``key`` may be in ``keys`` and the rest.

    Wide rows then need a shuffle only if they might match in a join. Uses a blocked Bloom filter
    (Putze et al., 2007), which has no false negatives, even for null keys. If the keys exceed the
    filter's capacity, all rows are returned in the first DataFrame. ``keys`` is read twice, so it
    should be materialized.
    """
    if keys.count() > MAX_FILTER_KEYS:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(F.col(key).cast(keys.schema[key].dataType))
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_index = F.pmod(F.shiftright(key_hash, 6 * i), 64).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), FILTER_WORDS)
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = rows.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed_df.filter(may_match).drop(*bloom_df.columns), probed_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)


def row_key() -> Column:
    """Build a per-document join key that uses the text to distinguish duplicate or null ids."""
    return F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def _internal_column_names(docs: DataFrame) -> list[str]:
    indexed_columns = enumerate(docs.columns)
    return [
        "text" if name.lower() == "text" else f"_input_{i}"
        for i, name in indexed_columns
    ]


def set_aside(docs: DataFrame, **new_columns: Column) -> DataFrame:
    """Add ``new_columns`` and rename all input columns except ``text`` to avoid collisions."""
    return docs.select(*new_columns.values(), "*").toDF(
        *new_columns, *_internal_column_names(docs)
    )


def join_findings(
    docs: DataFrame, findings_df: DataFrame, keys: DataFrame
) -> DataFrame:
    """Apply :func:`set_aside` to the documents and left-join the findings on ``row_key``.

    ``keys`` is a materialized table with the ``row_key`` of every finding. Documents ruled out by
    the Bloom filter skip the join.
    """
    candidates_df, unmatched_df = sift(
        set_aside(docs, row_key=row_key()), keys, "row_key"
    )
    return candidates_df.join(findings_df, "row_key", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def restore_columns(rows: DataFrame, docs: DataFrame, **results: Column) -> DataFrame:
    """Restore the original columns and add ``results``, replacing columns of the same name."""
    columns = [
        results.pop(name.lower(), F.col(internal_name)).alias(name)
        for name, internal_name in zip(docs.columns, _internal_column_names(docs))
    ]
    return rows.select(
        *columns, *(value.alias(name) for name, value in results.items())
    )
