"""SimHash near-duplicate clustering using an anchor-point similarity join (Afrati et al., 2014).

The anchors are the codewords of the perfect Hamming code on the upper 63 bits of a fingerprint.
Its covering radius is 1: every fingerprint is within one bit of exactly one anchor, its *home
anchor*. Each fingerprint is replicated to every anchor within the radius plus the maximum distance,
which includes the home anchors of all its neighbours. Each replica is then compared with that
anchor's home fingerprints.

Only distinct fingerprints are replicated. An anchor therefore has at most 128 home fingerprints and
receives at most a Hamming ball of replicas, regardless of how many duplicates the corpus contains.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from weirwatch.llm.components import find_component_roots
from weirwatch.llm.execution import (
    salted_lookup_join,
    get_shuffle_partitions,
    with_group_minimum,
)
from weirwatch.llm.parcels import pack_by_key, unpack_values
from weirwatch.llm.shipping import ensure_package_shipped
from weirwatch.llm.words import compute_text_metrics
from weirwatch.sources.folders import materialize

HASH_SEED = 42
COVERING_RADIUS = 1
MAX_DISTANCE = 3

# Anchors are hashed into cells. Each batch's replicas are packed into one shuffle row per cell.
MIN_CELLS = 256
REPLICAS_PER_CELL = 2_000_000
REPLICAS_PER_BATCH = 1_000_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_OFFSET = 1


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit ``fingerprint`` of each full text, as a signed integer.

    A bit is 1 if it is set in the XXH64 hash of more than half of the text's word shingles,
    duplicates included, after ASCII lowercasing. A text with too few words forms a single shingle.
    A text that is null or has no words gets the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        lowercased = (
            pc.ascii_lower(texts).fill_null("").cast(pa.large_binary()).to_pylist()
        )
        packed = b"".join(
            _fingerprint(text.split(), shingle_words) for text in lowercased
        )
        return {"fingerprint": np.frombuffer(packed, np.int64)}

    return compute_text_metrics(docs, compute_fingerprints, "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) for every
    input row. Null and empty texts are grouped like any others, and duplicate rows are preserved.
    Rows with a null id are grouped but never supply the ``component_id``, so it is null for a group
    containing only such rows. Other input columns are ignored.
    """
    fingerprints = materialize(
        simhash_fingerprints(docs, shingle_words), "fingerprints"
    )
    roots = find_component_roots(
        find_fingerprint_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = salted_lookup_join(
        fingerprints, roots, ["fingerprint"], spread_by="doc_id"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    components = with_group_minimum(
        with_roots, "component_id", F.col("doc_id"), "root", spread_by="doc_id"
    )
    return components.select("doc_id", "fingerprint", "component_id")


def find_fingerprint_pairs(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return the unique pairs of distinct ``fingerprint`` values within ``max_distance`` bits.

    A fingerprint is replicated to at most 32, 652 or 10,417 anchors for a distance of 1, 2 or 3.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    max_replicas = fingerprints.count() * anchor_offsets(max_distance).shape[1]
    cells = max(MIN_CELLS, math.ceil(max_replicas / REPLICAS_PER_CELL))
    # Explicit partition counts stop Spark from coalescing partitions that are small before expansion.
    num_partitions = max(get_shuffle_partitions(fingerprints), cells // 64)
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, F.xxhash64("fingerprint"))
    )
    replicas = ensure_package_shipped(distinct).mapInArrow(
        partial(_replicate_to_anchors, max_distance=max_distance, cells=cells),
        "cell long, fingerprints binary, offsets binary",
    )
    by_cell = replicas.repartition(num_partitions, "cell").groupBy("cell")
    return by_cell.applyInArrow(
        lambda cell: _compare_within_cell(cell, max_distance), "one long, other long"
    )


@cache
def anchor_offsets(max_distance: int) -> np.ndarray:
    """Build a table of XOR masks: row ``s`` maps a fingerprint with syndrome ``s`` to its anchors.

    Masks are sorted by Hamming weight, so the first gives the home anchor. Short rows are padded
    with ``_NO_OFFSET``.
    """
    bits = [1 << position for position in range(1, 64)]
    weights = range(COVERING_RADIUS + max_distance + 1)
    masks = np.array(
        [sum(subset) for n in weights for subset in combinations(bits, n)], np.uint64
    )
    syndromes = _syndromes(masks)
    table = np.full((64, np.bincount(syndromes).max()), _NO_OFFSET, np.uint64)
    for syndrome, row in enumerate(table):
        row_masks = masks[syndromes == syndrome]
        row[: len(row_masks)] = row_masks
    return table


@cache
def _syndrome_table() -> np.ndarray:
    """Precompute the XOR of set-bit positions for every value of each 16-bit chunk of a word."""
    is_set = (np.arange(1 << 16)[:, None] >> np.arange(16) & 1).astype(np.uint8)
    return np.bitwise_xor.reduce(
        is_set * np.arange(64, dtype=np.uint8).reshape(4, 1, 16), axis=2
    )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 64-bit word's syndrome: the XOR of its set-bit positions, 0 for an anchor."""
    chunks = words.view("<u2").reshape(-1, 4).T
    return np.bitwise_xor.reduce(
        [table[chunk] for table, chunk in zip(_syndrome_table(), chunks)]
    )


def _fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _replicate_to_anchors(
    batches: Iterator[pa.RecordBatch], max_distance: int, cells: int
) -> Iterator[pa.RecordBatch]:
    """Emit a replica of each fingerprint per anchor, with its offset index, packed by cell."""
    offsets = anchor_offsets(max_distance)
    chunk_size = REPLICAS_PER_BATCH // offsets.shape[1]
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            fingerprints = (
                batch["fingerprint"].slice(start, chunk_size).to_numpy().view(np.uint64)
            )
            masks = offsets[_syndromes(fingerprints)]
            hashes = ((fingerprints[:, None] ^ masks).ravel() >> 1) * _HASH_MULTIPLIER
            hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 32
            cell_ids = (hashes * np.uint64(cells) >> 32).astype(
                np.min_scalar_type(cells)
            )
            order = np.argsort(cell_ids, kind="stable")
            order = order[masks.ravel()[order] != _NO_OFFSET]
            rows, offset_indices = np.divmod(order, offsets.shape[1])
            cell_keys, payloads = pack_by_key(
                cell_ids[order], fingerprints[rows], offset_indices.astype(np.uint16)
            )
            yield pa.record_batch(
                [cell_keys, *payloads], ["cell", "fingerprints", "offsets"]
            )


def _compare_within_cell(cell: pa.Table, max_distance: int) -> pa.Table:
    """Compare each replica in a cell with its anchor's home fingerprints and return the matches."""
    fingerprints = unpack_values(cell["fingerprints"], np.uint64)
    offset_indices = unpack_values(cell["offsets"], np.uint16)
    anchors = (
        fingerprints
        ^ anchor_offsets(max_distance)[_syndromes(fingerprints), offset_indices]
    ) >> 1
    home_indices = np.flatnonzero(offset_indices == 0)
    home_indices = home_indices[np.argsort(anchors[home_indices])]
    # Append a sentinel that matches no anchor, so every scan of the home fingerprints terminates.
    home_anchors = np.append(anchors[home_indices], ~np.uint64(0))
    home_fingerprints = fingerprints[home_indices]
    positions = np.searchsorted(home_anchors, anchors)
    pairs = [np.empty((2, 0), np.uint64)]
    while (same_anchor := home_anchors[positions] == anchors).any():
        fingerprints = fingerprints[same_anchor]
        anchors = anchors[same_anchor]
        positions = positions[same_anchor]
        candidates = home_fingerprints[positions]
        is_match = (fingerprints < candidates) & (
            np.bitwise_count(fingerprints ^ candidates) <= max_distance
        )
        pairs.append(np.stack((fingerprints[is_match], candidates[is_match])))
        positions += 1
    left, right = np.concatenate(pairs, axis=1).view(np.int64)
    return pa.table({"one": left, "other": right})
