"""Cross-document substring deduplication by iteratively doubling the window length.

A window of words can only repeat if every shorter window inside it does. All short windows are
therefore counted across the corpus, and only runs of repeated ones are extended to twice that
length. This continues until the full length is reached or no candidates remain.

Documents are shuffled once, into blocks. At each level a block emits *queries* with the hashes of
its distinct candidates, so even a window shared by the whole corpus is shuffled only once per block.
Queries are grouped into hash buckets, which return *responses* with one match bit per hash. Early
levels send 32 bits per window, since a false positive there only retains an extra candidate. The
last level sends 96 bits in addition to the bucket id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from weirwatch.llm.execution import get_shuffle_partitions
from weirwatch.llm.parcels import pack_by_key, unpack_values
from weirwatch.llm.shipping import ensure_package_shipped
from weirwatch.llm.words import RollingHash, Words, select_id_and_text

# The bucket count equals the block count. It is chosen so that each block-to-bucket payload covers
# PARCEL_TEXT_BYTES of text, unless that would make a block too large for a task.
PARCEL_TEXT_BYTES = 16 << 10
MAX_BLOCK_BYTES = 16 << 20

_QUESTIONS = (
    "bucket long, block long, tags binary, checks binary, ids binary, candidates binary"
)
_ANSWERS = "block long, bucket long, found binary, candidates binary"
_RESULT = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, first_length: int = 13
) -> DataFrame:
    """Remove each window of ``window_words`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, before any removal. For every input row, returns
    ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words``, ``n_removed``
    and ``removed_spans`` (half-open ranges of word indices).

    A null or empty text produces an empty string. Duplicates within a document, or between rows
    with the same id, are kept. Rows with a null id are excluded from matching. Other input columns
    are ignored. ``first_length`` is the initial window length and only affects performance.
    """
    if window_words < 1 or first_length < 1:
        raise ValueError("window lengths must be positive")
    texts = ensure_package_shipped(select_id_and_text(docs))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(
        max(math.sqrt(total_bytes / PARCEL_TEXT_BYTES), total_bytes / MAX_BLOCK_BYTES)
    )
    num_partitions = max(
        get_shuffle_partitions(docs), math.ceil(total_bytes / (8 * MAX_BLOCK_BYTES))
    )
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), num_blocks))
    blocks = blocks.repartition(num_partitions, "block").groupBy("block")

    def cogroup_with_responses(level: _WindowLevel, queries: DataFrame):
        buckets = queries.repartition(num_partitions, "bucket").groupBy("bucket")
        responses = buckets.applyInArrow(lambda bucket: level.answer(bucket), _ANSWERS)
        return blocks.cogroup(
            responses.repartition(num_partitions, "block").groupBy("block")
        )

    def run_levels(level: _WindowLevel, queries: DataFrame) -> DataFrame:
        cogrouped = cogroup_with_responses(level, queries)
        if level.is_last:
            return cogrouped.applyInArrow(
                lambda rows, responses: level.remove(rows, responses), _RESULT
            )
        next_queries = cogrouped.applyInArrow(
            lambda rows, responses: level.extend(rows, responses), _QUESTIONS
        )
        return run_levels(level.doubled(), next_queries)

    first_level = _WindowLevel(
        min(first_length, window_words), window_words, buckets=num_blocks
    )
    return run_levels(
        first_level,
        blocks.applyInArrow(lambda rows: first_level.begin(rows), _QUESTIONS),
    )


class _DocumentBlock:
    """One block's documents, sorted by id and text so their order is the same at every level."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0]
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.words = Words(rows["text"].combine_chunks())

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        digests = map(
            xxh3_128_digest, self.words.distinct.cast(pa.large_binary()).to_pylist()
        )
        return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T

    def hashes(self, starts: np.ndarray, length: int, lane: int) -> np.ndarray:
        """Hash the windows at ``starts``. ``lane`` selects one of two independent 64-bit hashes."""
        return RollingHash(self._word_hashes[lane][self.words.codes]).at(starts, length)

    def ids_at(self, starts: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each word position."""
        return self.doc_ids.fill_null(0).to_numpy()[self.words.owners[starts]]


class _CandidateWindows:
    """A block's candidate windows at one level, sorted and grouped by hash."""

    def __init__(
        self, block: _DocumentBlock, starts: np.ndarray, level: _WindowLevel
    ) -> None:
        lanes = range(2 if level.is_last else 1)
        keys = np.stack([block.hashes(starts, level.length, lane) for lane in lanes])
        # The last level uses a stable sort so that each group starts with its earliest document.
        order = np.lexsort(keys[::-1]) if level.is_last else np.argsort(keys[0])
        keys = keys[:, order]
        is_group_start = np.ones(len(starts), bool)
        is_group_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
        self.starts = starts[order]
        self.groups = np.cumsum(is_group_start) - 1
        self.group_keys, self.group_starts = (
            keys[:, is_group_start],
            self.starts[is_group_start],
        )


@dataclass(frozen=True)
class _WindowLevel:
    """The per-block and per-bucket operations for one window length."""

    length: int
    last_length: int
    buckets: int

    @property
    def is_last(self) -> bool:
        return self.length == self.last_length

    def doubled(self) -> _WindowLevel:
        return _WindowLevel(
            min(2 * self.length, self.last_length), self.last_length, self.buckets
        )

    def begin(self, rows: pa.Table) -> pa.Table:
        """Build the initial queries for all windows in a block, skipping rows with a null id."""
        block = _DocumentBlock(rows)
        starts = block.words.window_starts(self.length)
        has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        return self._ask(block, starts[has_id[block.words.owners[starts]]])

    def answer(self, queries: pa.Table) -> pa.Table:
        """Flag windows found in another block. At the last level, the match needs a smaller id."""
        tags = unpack_values(queries["tags"], np.uint32)
        found = np.zeros(len(tags), bool)
        if self.is_last:
            check_hashes = unpack_values(queries["checks"], np.uint64)
            ids = unpack_values(queries["ids"], np.int64)
            order = np.lexsort((ids, tags, check_hashes))
            tags = tags[order]
            check_hashes = check_hashes[order]
            ids = ids[order]
            is_group_start = np.append(
                True, (tags[1:] != tags[:-1]) | (check_hashes[1:] != check_hashes[:-1])
            )
            found[order] = ids > ids[is_group_start][np.cumsum(is_group_start) - 1]
        else:
            order = np.argsort(tags)
            duplicate_indices = np.flatnonzero(np.diff(tags[order]) == 0)
            found[order[duplicate_indices]] = found[order[duplicate_indices + 1]] = True
        ends = np.cumsum(pc.binary_length(queries["tags"]).to_numpy() // tags.itemsize)
        bitmaps = [np.packbits(part).tobytes() for part in np.split(found, ends[:-1])]
        return queries.select(["block", "bucket", "candidates"]).add_column(
            2, "found", [bitmaps]
        )

    def extend(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Build a block's next-level queries for the longer windows whose subwindows all repeat."""
        block = _DocumentBlock(rows)
        next_level = self.doubled()
        windows, in_other_block = self._recall(block, responses)
        is_repeated = in_other_block | (np.bincount(windows.groups) > 1)
        starts = np.sort(windows.starts[is_repeated[windows.groups]])
        doc_indices = block.words.owners
        extra_words = next_level.length - self.length
        first_starts = starts[:-extra_words]
        last_starts = starts[extra_words:]
        is_contiguous = (last_starts - first_starts == extra_words) & (
            doc_indices[first_starts] == doc_indices[last_starts]
        )
        return next_level._ask(block, first_starts[is_contiguous])

    def remove(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove from a block's documents the windows that occur in a document with a smaller id."""
        block = _DocumentBlock(rows)
        windows, in_other_block = self._recall(block, responses)
        in_same_block = (
            block.ids_at(windows.starts)
            > block.ids_at(windows.group_starts)[windows.groups]
        )
        duplicate_starts = windows.starts[
            in_same_block | in_other_block[windows.groups]
        ]
        return _remove_words(block, block.words.covered(duplicate_starts, self.length))

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(self.buckets) >> 32

    def _ask(self, block: _DocumentBlock, starts: np.ndarray) -> pa.Table:
        """Build one query row per bucket. The first also round-trips the candidate position bitmap."""
        windows = _CandidateWindows(block, starts, self)
        hashes = windows.group_keys[0]
        columns = {"tags": windows.group_keys[0].astype(np.uint32)}
        if self.is_last:
            columns |= {
                "checks": windows.group_keys[1],
                "ids": block.ids_at(windows.group_starts),
            }
        buckets, payloads = pack_by_key(self._bucket_of(hashes), *columns.values())
        position_bitmap = np.packbits(block.words.covered(starts, 1)).tobytes()
        candidates = pa.array([position_bitmap, *[None] * len(buckets)], pa.binary())[
            : len(buckets)
        ]
        null_columns = dict.fromkeys(
            ("tags", "checks", "ids"), pa.nulls(len(buckets), pa.binary())
        )
        key_columns = {
            "bucket": buckets,
            "block": pa.repeat(block.number, len(buckets)),
        }
        return pa.table(
            key_columns
            | null_columns
            | dict(zip(columns, payloads))
            | {"candidates": candidates}
        )

    def _recall(
        self, block: _DocumentBlock, responses: pa.Table
    ) -> tuple[_CandidateWindows, np.ndarray]:
        """Rebuild the candidate windows a block queried and decode the match flag for each group."""
        position_mask = np.unpackbits(
            unpack_values(responses["candidates"].drop_null(), np.uint8)
        )
        windows = _CandidateWindows(block, np.flatnonzero(position_mask), self)
        sizes = np.unique(self._bucket_of(windows.group_keys[0]), return_counts=True)[1]
        # Each bucket's bitmap is padded to whole bytes.
        padding_before = np.repeat(np.cumsum(-sizes % 8) - -sizes % 8, sizes)
        bits = np.unpackbits(
            unpack_values(responses.sort_by("bucket")["found"], np.uint8)
        )
        return windows, bits[np.arange(sizes.sum()) + padding_before].astype(bool)


def _remove_words(block: _DocumentBlock, is_removed: np.ndarray) -> pa.Table:
    words = block.words
    doc_range = np.arange(len(block.doc_ids) + 1)

    def group_by_document(doc_indices: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(np.searchsorted(doc_indices, doc_range), values)

    remaining_words = group_by_document(
        words.owners[~is_removed], words.distinct.take(words.codes[~is_removed])
    )
    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = (
        is_removed[1:] & is_removed[:-1] & (words.owners[1:] == words.owners[:-1])
    )
    span_starts, span_ends = (
        np.flatnonzero(is_removed & ~mask)
        for mask in (continues_span[:-1], continues_span[1:])
    )
    doc_offsets = words.starts[words.owners[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_offsets, span_ends + 1 - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text": pc.binary_join(
                remaining_words, pa.scalar(" ", words.distinct.type)
            ),
            "n_words": words.counts,
            "n_removed": words.total(is_removed),
            "removed_spans": group_by_document(words.owners[span_starts], spans),
        }
    )
