"""Helpers that tune how a query plan executes without changing its results."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
CONCURRENT_ACTIONS = 8

# A 512-bit Bloom filter block with this many keys has a false positive rate of about 1%.
# At its maximum size the filter accepts any number of keys, but the false positive rate rises.
KEYS_PER_FILTER_BLOCK = 48
MAX_FILTER_BLOCKS = 1 << 20
_WORDS_PER_FILTER_BLOCK = 8

PersistFn = Callable[[DataFrame], DataFrame]
Result = TypeVar("Result")


def compute_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into every filter that it pushes down. Predicate
    pushdown stops at a generator, so the value is exploded from a single-element array.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def is_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Check whether a DataFrame is small enough to broadcast, stopping once past ``max_rows``."""
    return rows.offset(max_rows).isEmpty()


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a small lookup table; larger tables use a shuffle join."""
    return F.broadcast(lookup_df) if is_small(lookup_df, max_rows) else lookup_df


def unkept(rows: DataFrame) -> DataFrame:
    """Return the DataFrame without persisting it, so each consumer computes what it needs."""
    return rows


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame for reuse if the session has a checkpoint directory."""
    return (
        rows.checkpoint() if rows.sparkSession.sparkContext.getCheckpointDir() else rows
    )


def split_by_filter(
    rows: DataFrame,
    keys: DataFrame,
    key_hash: Column,
    key_count: int,
    keep: PersistFn = unkept,
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches for ``keys`` and non-matches.

    ``key_hash`` is a 64-bit hash, tested against a broadcast blocked Bloom filter that is sized for
    ``key_count`` keys and has no false negatives. ``keep`` is applied to the shared filter.
    """
    num_blocks = min(
        MAX_FILTER_BLOCKS, max(1, math.ceil(key_count / KEYS_PER_FILTER_BLOCK))
    )
    block_index = F.pmod(F.xxhash64("_code"), F.lit(num_blocks))
    one, masks = F.lit(1).cast("long"), {}
    for word_index in range(_WORDS_PER_FILTER_BLOCK):
        bit_index = F.shiftright("_code", 6 * word_index).bitwiseAND(63).cast("int")
        masks[f"_word_{word_index}"] = F.call_function("shiftleft", one, bit_index)
    # Shuffling hashes is much cheaper than shuffling each task's partially aggregated blocks.
    hashes_df = (
        keys.select(key_hash.alias("_code"))
        .withColumn("_block", block_index)
        .repartition("_block")
    )
    bloom_df = hashes_df.groupBy("_block").agg(
        *(F.bit_or(mask).alias(name) for name, mask in masks.items())
    )
    hashed_rows_df = rows.withColumn("_code", key_hash)
    joined_df = hashed_rows_df.join(
        F.broadcast(keep(bloom_df)), block_index == F.col("_block"), "left"
    )
    bit_checks = (
        F.coalesce(name, F.lit(0)).bitwiseAND(mask) != 0 for name, mask in masks.items()
    )
    might_match = reduce(operator.and_, bit_checks)
    temp_cols = ["_code", *bloom_df.columns]
    return joined_df.filter(might_match).drop(*temp_cols), joined_df.filter(
        ~might_match
    ).drop(*temp_cols)


@contextmanager
def caching() -> Iterator[PersistFn]:
    """Yield a function that persists DataFrames until the context exits.

    Lineage is preserved, so cached blocks can be recomputed if an executor is lost.
    """
    persisted_dfs: list[DataFrame] = []

    def persist(rows: DataFrame) -> DataFrame:
        persisted_dfs.append(rows.persist())
        return rows

    try:
        yield persist
    finally:
        for rows in reversed(persisted_dfs):
            rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
