"""The words of a batch of texts as flat arrays, for operators that work on them inside tasks.

A word is a run of characters other than the ASCII space, tab and line breaks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.shipping import ensure_package_shipped

# Texts are handled this many bytes at a time, so working arrays do not grow with an Arrow batch.
CHUNK_BYTES = 2 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Words:
    """The words of several texts, one text after the other. A null text has none.

    Word ``i`` is ``distinct[codes[i]]`` and belongs to text ``owners[i]``. Text ``t`` has
    ``counts[t]`` words, from position ``starts[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        split = pc.ascii_split_whitespace(texts)
        flat = pc.list_flatten(split)
        is_word = pc.greater(pc.binary_length(flat), 0)
        encoded = flat.filter(is_word).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.owners: np.ndarray = (
            pc.list_parent_indices(split).filter(is_word).to_numpy()
        )
        self.starts = np.searchsorted(self.owners, np.arange(len(texts) + 1))
        self.counts = np.diff(self.starts)

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """The sum, for each text, of one integer or flag per word."""
        return np.diff(
            np.concatenate(([0], np.cumsum(per_word, dtype=np.int64)))[self.starts]
        )

    def window_starts(self, length: int) -> np.ndarray:
        """The positions at which ``length`` words of one text begin."""
        last = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(last)] == last)

    def covered(self, window_starts: np.ndarray, length: int) -> np.ndarray:
        """Which words lie in the windows that begin at the given distinct positions."""
        steps = np.zeros(len(self.codes) + 1, np.int32)
        steps[window_starts] = 1
        steps[window_starts + length] -= 1
        return np.cumsum(steps[:-1], dtype=np.int32) > 0


class RollingHash:
    """Polynomial hashes modulo 2**64 of windows of any length over well-mixed 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(values), _HASH_BASE_INVERSE, np.uint64
        ).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The hash of the ``length`` values from each of ``starts``."""
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]


def isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur in a sorted array."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending.take(np.searchsorted(ascending, values), mode="clip") == values


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that operators read, so that no other column can clash with theirs."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def release_memory() -> None:
    """Hand freed pages back to the system.

    Arrow and NumPy allocate separately and each keeps what it has freed, so a reused worker would
    otherwise hold the peaks of both, through all later stages.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_batches(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut into runs of whole rows with about ``size`` bytes in their ``text`` column."""
    release_memory()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        firsts = np.unique(np.cumsum(sizes) // size, return_index=True)[1].tolist()
        for first, end in pairwise([*firsts, len(sizes)]):
            yield batch.slice(first, end - first)
        release_memory()


def compute_text_metrics(
    docs: DataFrame,
    measure: Callable[[pa.Array], Mapping[str, np.ndarray]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """``doc_id`` and the columns ``schema``, which ``measure`` gives for a chunk of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, chunk_bytes):
            yield pa.record_batch({"doc_id": chunk["doc_id"], **measure(chunk["text"])})

    return ensure_package_shipped(select_id_and_text(docs)).mapInArrow(
        run, f"doc_id long, {schema}"
    )
