"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

Text is lower-cased and normalised to runs of letters padded with spaces. Its profile lists its
most frequent n-grams of one to three characters in descending frequency. Each n-gram is encoded as
one integer with 21 bits per code point, and ties go to the smaller integer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.llm.execution import restore_columns, set_aside
from weirwatch.llm.shipping import ensure_package_shipped
from weirwatch.llm.words import chunk_batches
from weirwatch.operators.execution import compute_once

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Counting uses about 90 bytes per character, so long texts are processed in slices of this size.
SLICE_CHARACTERS = 1 << 18

_SPACE = ord(" ")
_COUNTS = "lang string, ngram long, count long"
_VERDICT = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

_NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram rankings.

    ``ranks[g, l]`` is the rank of ``ngrams[g]`` in ``languages[l]``, or -1 if it is absent.
    """

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance, and its score.

        Each n-gram in the text's profile contributes its absolute rank difference, or the profile
        size if the language lacks it. The score is one minus the normalised distance.
        """
        ngrams, counts = count_ngrams(text or "")
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        row_indices = np.minimum(
            np.searchsorted(self.ngrams, profile), len(self.ngrams) - 1
        )
        ranks = self.ranks[row_indices]
        is_known = (self.ngrams[row_indices] == profile)[:, None] & (ranks >= 0)
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(is_known, rank_diffs, self.size).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], float(
            1 - distances[best] / (len(profile) * self.size)
        )


def learn_profiles(labelled_df: DataFrame, size: int = 400) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams of each ``lang`` over all of its ``text``.

    Rows with a null in either column are ignored. Counts are pre-aggregated before the shuffle,
    and only the profiles are collected. More than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    examples_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    partial_counts_df = ensure_package_shipped(examples_df).mapInArrow(
        _count_by_language, _COUNTS
    )
    counts_df = partial_counts_df.groupBy("lang", "ngram").agg(
        F.sum("count").alias("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    )
    ranked_df = counts_df.withColumn("rank", rank).filter(F.col("rank") <= size)
    ngrams_by_rank = F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"]
    profiles = dict(
        ranked_df.groupBy("lang")
        .agg(ngrams_by_rank)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"the lang column has more than {MAX_LANGUAGES} different values"
        )
    ngrams = np.array(sorted(set().union(*profiles.values())), np.int64)
    ranks = np.full((len(ngrams), len(profiles)), -1, np.min_scalar_type(-size))
    for lang_index, profile in enumerate(profiles.values()):
        ranks[np.searchsorted(ngrams, profile), lang_index] = np.arange(len(profile))
    return LanguageProfiles(list(profiles), ngrams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, using the full ``text`` as the only input.

    Texts that are null or have no letters get ``und`` and 0, as does every text if there are no
    profiles. Ties between languages are broken alphabetically. All rows are preserved, no shuffle
    is needed, and existing ``lang_pred`` and ``score`` columns are replaced.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array([profiles.nearest(text.as_py()) for text in texts], _VERDICT)

    predictions_df = compute_once(
        ensure_package_shipped(set_aside(docs)),
        "best",
        predict_language(F.col("text").cast("string")),
    )
    return restore_columns(
        predictions_df,
        docs,
        lang_pred=F.col("best.lang_pred"),
        score=F.col("best.score"),
    )


def count_ngrams(text: str) -> _NgramCounts:
    """Return a text's sorted distinct n-grams and their counts. N-grams never span two words."""
    padded = f" {text}  "
    starts = range(0, len(text) + 1, SLICE_CHARACTERS)
    return reduce(
        _merge_counts,
        (
            _count_inner_ngrams(padded[start : start + SLICE_CHARACTERS + 2])
            for start in starts
        ),
    )


def _count_inner_ngrams(text_slice: str) -> _NgramCounts:
    """Count the unigram, bigram and trigram at each character except the first and last.

    The bigram ends at the character and the trigram is centred on it.
    """
    code_points = _letter_table()[
        np.frombuffer(text_slice.encode("utf-32-le"), np.uint32)
    ]
    before = code_points[:-2]
    inner = code_points[1:-1]
    after = code_points[2:]
    is_letter = inner != _SPACE
    bigrams = before << 21 | inner
    trigrams = bigrams << 21 | after
    ngrams = (
        inner[is_letter],
        bigrams[is_letter | (before != _SPACE)],
        trigrams[is_letter],
    )
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _merge_counts(one: _NgramCounts, other: _NgramCounts) -> _NgramCounts:
    ngrams, counts = map(np.concatenate, zip(one, other))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and the rest to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    letters = np.flatnonzero(np.strings.isalpha(characters))
    table = np.full(len(characters), _SPACE, np.int64)
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        for language in pc.unique(chunk["lang"]):
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            ngrams, counts = count_ngrams(" ".join(texts.to_pylist()))
            columns = {
                "lang": pa.repeat(language, len(ngrams)),
                "ngram": ngrams,
                "count": counts,
            }
            yield pa.record_batch(columns)
