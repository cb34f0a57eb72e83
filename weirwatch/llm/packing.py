"""Build training batches from length buckets whose boundaries minimise padding."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.sources.folders import materialize

# Each bucket is salted into this many window partitions (lanes) for row numbering, so no single
# task has to process a whole bucket.
LANES_PER_BUCKET = 1024
MAX_BUCKETS = 256


def pack_batches(
    lengths: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign documents, given as ``doc_id`` and ``n_tokens``, to padded batches.

    Documents are split into sequences of at most ``max_length`` tokens, so no tokens are dropped.
    Each sequence is padded to its bucket's boundary, and the boundaries minimise total padding.
    A batch holds as many padded sequences from one bucket as fit in ``token_budget``, in a
    pseudo-random order that depends only on the ids. Only a bucket's last batch can be partial.

    Returns one row per sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``. The last two are zero-based and contiguous. A
    document whose length is null or not positive yields one row with no tokens, bucket or batch.
    Duplicate rows and null ids get slots like any other row. Other input columns are ignored.
    """
    if not 0 < max_length <= token_budget:
        raise ValueError("max_length must be positive and fit the token budget")
    if not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be from 1 to {MAX_BUCKETS}")
    sequences_df = materialize(_split_into_sequences(lengths, max_length), "sequences")
    non_empty_df = sequences_df.filter(F.col("n_tokens") > 0)
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets)
    bucket_sizes = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_sizes[bisect_left(boundaries, length)] += count
    capacities = [token_budget // boundary for boundary in boundaries]
    batch_counts = (
        math.ceil(size / capacity) for size, capacity in zip(bucket_sizes, capacities)
    )

    bucket = sum(
        ((F.col("n_tokens") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    first_batch_id = _lookup_by_bucket(list(accumulate(batch_counts, initial=0)))
    capacity = _lookup_by_bucket(capacities)
    packed_df = _number_within_buckets(
        non_empty_df.withColumn("bucket", bucket)
    ).select(
        *sequences_df.columns,
        "bucket",
        _lookup_by_bucket(boundaries).alias("padded_length"),
        (first_batch_id + F.floor(F.col("position") / capacity)).alias("batch_id"),
        (F.col("position") % capacity).alias("slot"),
    )
    return packed_df.unionByName(
        sequences_df.filter(F.col("n_tokens") == 0), allowMissingColumns=True
    )


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending upper bounds that minimise padding for the histogram.

    Uses dynamic programming: ``cost[end]`` is the minimum padded size of the ``end`` shortest
    lengths with the buckets added so far. The optimal start of the last bucket is non-decreasing
    in its end, so each added bucket is solved by divide and conquer. Ties go to the lower boundary.
    """
    if len(histogram) <= buckets:
        return sorted(histogram)
    lengths, counts = np.array(sorted(histogram.items()), np.int64).T
    prefix_sums = np.concatenate(([0], np.cumsum(counts)))
    cost = prefix_sums * np.concatenate(([0], lengths))
    best_starts = []
    for _ in range(buckets - 1):
        next_cost = np.zeros_like(cost)
        starts = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            first_end, last_end, low, high = stack.pop()
            if first_end > last_end:
                continue
            end = (first_end + last_end) // 2
            candidates = slice(low, min(high, end - 1) + 1)
            candidate_costs = (
                cost[candidates]
                + (prefix_sums[end] - prefix_sums[candidates]) * lengths[end - 1]
            )
            start = low + int(candidate_costs.argmin())
            next_cost[end], starts[end] = candidate_costs[start - low], start
            stack += [
                (first_end, end - 1, low, start),
                (end + 1, last_end, start, high),
            ]
        cost = next_cost
        best_starts.append(starts)
    ends = [len(lengths)]
    for starts in reversed(best_starts):
        ends.append(starts[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    total = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(total - 1, F.lit(0)), F.lit(max_length))
    sequences_df = lengths.select(
        "doc_id", total.alias("total"), F.explode(starts).alias("token_start")
    )
    length = F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    return sequences_df.select("doc_id", "token_start", length.alias("n_tokens"))


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return F.get(F.lit(list(values)).cast("array<long>"), F.col("bucket"))


def _number_within_buckets(sequences_df: DataFrame) -> DataFrame:
    """Add ``position``, the zero-based row number within each bucket.

    The broadcast offsets table has at most ``MAX_BUCKETS * LANES_PER_BUCKET`` rows.
    """
    salted_df = sequences_df.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "token_start"), LANES_PER_BUCKET)
    )
    running_count = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane"))
    counts_df = salted_df.groupBy("bucket", "lane").count()
    offsets_df = counts_df.select(
        "bucket", "lane", (running_count - F.col("count")).alias("offset")
    )
    lane_window = Window.partitionBy("bucket", "lane").orderBy(
        "doc_id", "token_start", "n_tokens"
    )
    position = F.col("offset") + F.row_number().over(lane_window) - 1
    return salted_df.join(F.broadcast(offsets_df), ["bucket", "lane"]).withColumn(
        "position", position
    )
