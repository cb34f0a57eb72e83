"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is very low when a long document contains a short item.
As in LSH Ensemble (Zhu et al., 2016), documents are therefore partitioned by size. A partition's
upper bound converts the containment threshold into a Jaccard threshold, which sets its number of
bands. Signatures use one-permutation hashing (Li et al., 2012): the hash range is split into bands,
and each band keeps its minimum shingle hash, so a signature of any length costs one sort.

This module is implemented entirely with DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.execution import join_findings, restore_columns, row_key
from weirwatch.operators.execution import compute_once
from weirwatch.sources.folders import materialize

# Words are lowercased runs of letters and digits, so matching ignores case and punctuation.
SEPARATORS = r"\P{LD}+"

# Benchmarks with more shingles than this use a shuffle join instead of a broadcast join.
BROADCAST_SHINGLES = 1_000_000


def flag_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Flag documents that contain at least ``threshold`` of a benchmark item's distinct shingles.

    ``benchmark`` has ``item_id`` and ``text`` columns. Every input row is returned with
    ``is_contaminated``, ``containment`` (the maximum over matched items, or 0) and ``item_ids``
    (ascending); existing columns with those names are replaced. Candidates are verified against
    the exact shingles, so there are no false positives. A pair exactly at the threshold is missed
    with probability at most ``miss_rate``, regardless of document length.

    A text shorter than ``shingle_words`` words forms a single shingle, so such an item only matches
    a document of exactly those words. Null and empty texts never match. Duplicate rows and null IDs
    are processed like any others, and duplicate items are listed once.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    items_df = _with_words(benchmark.select("item_id", "text"), F.col("text"))
    items_df = items_df.select(
        F.xxhash64("item_id", "text").alias("item"),
        "item_id",
        F.array_distinct(_map_shingles(shingle_words, _join_words)).alias("shingles"),
        F.array_distinct(F.sort_array(_map_shingles(shingle_words, F.xxhash64))).alias(
            "hashes"
        ),
    )
    items_df = materialize(
        items_df.filter(F.size("shingles") > 0).distinct(), "benchmark"
    )
    min_shingles, total_shingles = items_df.agg(
        F.min(F.size("shingles")), F.sum(F.size("shingles"))
    ).first()
    maybe_broadcast = (
        F.broadcast
        if (total_shingles or 0) <= BROADCAST_SHINGLES
        else lambda rows: rows
    )
    band_exponent, match_probability = tune_bands(
        min_shingles or 1, threshold, miss_rate
    )

    index_df = maybe_broadcast(
        _build_item_index(items_df, threshold, match_probability, miss_rate)
    )
    matches_df = _compute_signatures(docs_df, shingle_words, band_exponent).join(
        index_df, "minhash"
    )
    match_counts_df = (
        matches_df.filter(_is_band_minimum())
        .groupBy("row_key", "item", "needed")
        .count()
    )
    qualifying_df = match_counts_df.filter(F.col("count") >= F.col("needed"))
    candidates_df = materialize(qualifying_df.select("row_key", "item"), "candidates")
    candidates_by_doc_df = (
        candidates_df.join(maybe_broadcast(items_df), "item")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("item_id", "shingles")).alias("candidates"))
    )
    return restore_columns(
        _verify_candidates(
            join_findings(docs_df, candidates_by_doc_df, candidates_df),
            shingle_words,
            threshold,
        ),
        docs_df,
        is_contaminated=F.size("found") > 0,
        containment=F.coalesce(F.array_max("found.share"), F.lit(0.0)),
        item_ids=F.array_distinct(F.sort_array("found.item_id")),
    )


def tune_bands(
    min_shingles: int, threshold: float, miss_rate: float
) -> tuple[int, float]:
    """Return the band exponent to detect the smallest item, and a shared shingle's match probability.

    The partition of documents with at most ``u`` shingles gets ``u * 2**band_exponent`` bands. An
    item of ``q`` shingles at the threshold shares ``threshold * q`` with such a document, out of a
    union of at most ``u / threshold``. A band matches if the union's minimum hash in that band is
    shared. Shorter items require more bands, so signatures retain more hashes.
    """
    for band_exponent in range(-16, 32):
        load_factor = 1 / (threshold * 2.0**band_exponent)
        match_probability = -math.expm1(-load_factor) / load_factor
        if (1 - match_probability) ** (threshold * min_shingles) <= miss_rate:
            break
    return band_exponent, match_probability


def _with_words(rows: DataFrame, text: Column) -> DataFrame:
    lowercase_text = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return compute_once(
        rows, "words", F.array_remove(F.split(lowercase_text, SEPARATORS), "")
    )


def _map_shingles(shingle_words: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to the words of each shingle in the ``words`` column."""
    num_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    return F.transform(
        F.slice("words", 1, num_shingles),
        lambda word, i: combine(
            word, *(F.get("words", i + n) for n in range(1, shingle_words))
        ),
    )


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _explode_hashes(rows: DataFrame, *kept: str) -> DataFrame:
    """Explode the sorted ``hashes`` into one row per ``minhash``, with its predecessor as ``below``."""
    previous_hashes = F.concat(F.array(F.lit(None).cast("long")), F.col("hashes"))
    pairs = F.inline(F.arrays_zip("hashes", previous_hashes)).alias("minhash", "below")
    return rows.select(*kept, pairs).filter(F.col("minhash").isNotNull())


def _is_band_minimum() -> Column:
    """Return whether ``minhash`` is its band's minimum in the size partition of ``band_shift``."""
    bands = (
        F.call_function("shiftright", name, "band_shift")
        for name in ("minhash", "below")
    )
    return ~F.equal_null(*bands)


def _compute_signatures(
    docs_df: DataFrame, shingle_words: int, band_exponent: int
) -> DataFrame:
    """Return one row per document and non-empty band. ``band_shift`` encodes the size partition."""
    tokenized_df = _with_words(
        docs_df.select(row_key().alias("row_key"), "text"), F.col("text")
    )
    hashed_df = compute_once(
        tokenized_df, "hashes", _map_shingles(shingle_words, F.xxhash64)
    )
    size_partition = F.ceil(F.log2(F.greatest(F.size("hashes"), F.lit(1))))
    band_bits = F.greatest(size_partition + band_exponent, F.lit(1)).cast("int")
    banded_df = hashed_df.withColumns(
        {"band_shift": 64 - band_bits, "hashes": F.sort_array("hashes")}
    )
    return (
        _explode_hashes(banded_df, "row_key", "band_shift")
        .filter(_is_band_minimum())
        .drop("below")
    )


def _build_item_index(
    items_df: DataFrame, threshold: float, match_probability: float, miss_rate: float
) -> DataFrame:
    """Build a single index of item signatures that covers all size partitions.

    A hash belongs to an item's signature in partitions where it falls in a different band from its
    predecessor, ``below``. The minimum match count for a candidate, ``needed``, is derived from
    Hoeffding's bound.
    """
    min_overlap = threshold * F.size("shingles")
    min_matches = F.floor(
        min_overlap * match_probability - F.sqrt(min_overlap * -math.log(miss_rate) / 2)
    )
    return _explode_hashes(items_df.withColumn("needed", min_matches), "item", "needed")


def _verify_candidates(
    joined_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Add a ``found`` column with the candidates whose exact containment meets the threshold."""

    def compute_containment(item: Column) -> Column:
        containment = F.size(F.array_intersect("shingles", item["shingles"])) / F.size(
            item["shingles"]
        )
        return F.struct(item["item_id"].alias("item_id"), containment.alias("share"))

    tokenized_df = _with_words(
        joined_df, F.when(F.col("candidates").isNotNull(), F.col("text"))
    )
    shingled_df = compute_once(
        tokenized_df, "shingles", _map_shingles(shingle_words, _join_words)
    )
    scores = F.transform(F.coalesce("candidates", F.array()), compute_containment)
    return compute_once(
        shingled_df,
        "found",
        F.filter(scores, lambda score: score["share"] >= threshold),
    )
