"""Quality rules for filtering out highly repetitive text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.words import RollingHash, Words, isin_sorted, compute_text_metrics

SYMBOL_PATTERN = r"[#*$%&|<>]"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for :func:`repetition_coverage`. A value equal to its threshold passes.

    The base rule requires at least ``min_words`` words, with at most ``max_repeat_percent`` per
    cent of them in repeated windows of ``base_window`` words. The other thresholds are fractions
    of a text's word characters, with defaults from Rae et al. (2021).
    """

    min_words: int = 10
    base_window: int = 5
    max_repeat_percent: int = 20
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def repetition_coverage(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Measure each text's duplicate word n-gram and line coverage and check it against ``rules``.

    Runs in one pass without a shuffle. Returns one row per input row, including duplicate rows
    and null ids:

    - ``doc_id``, ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in repeated base windows, including the first occurrence;
    - ``base_failed``, and ``kept``, which is true if every rule passes;
    - ``dup_line_share`` and ``dup_<n>gram_share``: the fraction of word characters in duplicate
      lines and in repeated n-grams, respectively;
    - ``broken_rules``: the names of the share columns that exceed their thresholds.

    A null or empty text has zero counts and shares, and fails the base rule. Long texts are never
    truncated. Other input columns are ignored.
    """
    lengths = sorted({rules.base_window, *rules.max_ngram_shares})
    char_count_columns = [
        "dup_line_chars",
        *(f"dup_{length}gram_chars" for length in lengths),
    ]
    metrics_df = compute_text_metrics(
        docs,
        partial(_compute_metrics, lengths=lengths, base_window=rules.base_window),
        ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, *char_count_columns)),
    )

    def compute_share(metric: str) -> Column:
        return F.coalesce(F.try_divide(f"{metric}_chars", "word_chars"), F.lit(0.0))

    limits = {"dup_line": rules.max_line_share}
    limits |= {
        f"dup_{length}gram": limit for length, limit in rules.max_ngram_shares.items()
    }
    rule_checks = (
        F.when(compute_share(metric) > limit, f"{metric}_share")
        for metric, limit in limits.items()
    )
    violations = F.array_compact(F.array(*rule_checks))
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    return metrics_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(violations) == 0)).alias("kept"),
        *(compute_share(metric).alias(f"{metric}_share") for metric in limits),
        violations.alias("broken_rules"),
    )


def _compute_metrics(
    texts: pa.Array, lengths: Sequence[int], base_window: int
) -> dict[str, np.ndarray]:
    words = Words(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    repeat_masks = _flag_repeated_words(words, lengths)
    dup_line_counts, dup_line_chars = _count_duplicate_lines(texts)
    symbol_counts = pc.count_substring_regex(texts, SYMBOL_PATTERN).fill_null(0)
    return {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": symbol_counts.to_numpy().astype(np.int64),
        "n_dup_lines": dup_line_counts,
        "n_repeat_words": words.total(repeat_masks[base_window]),
        "dup_line_chars": dup_line_chars,
        **{
            f"dup_{length}gram_chars": words.total(word_lengths * repeat_masks[length])
            for length in lengths
        },
    }


def _flag_repeated_words(words: Words, lengths: Sequence[int]) -> dict[int, np.ndarray]:
    """Return, per n-gram length, a mask of the words in n-grams repeated within the same text.

    ``lengths`` must be in ascending order.
    """
    random_raw = np.random.default_rng(0).bit_generator.random_raw
    rolling_hash = RollingHash(random_raw(len(words.distinct))[words.codes])
    text_salts = random_raw(len(words.counts))
    starts = np.arange(len(words.codes))
    repeat_masks = {}
    for length in lengths:
        # A longer n-gram can only repeat where a shorter one does.
        starts = starts[starts + length <= words.starts[words.owners[starts] + 1]]
        hashes = rolling_hash.at(starts, length) + text_salts[words.owners[starts]]
        sorted_hashes = np.sort(hashes)
        starts = starts[
            isin_sorted(
                hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
            )
        ]
        repeat_masks[length] = words.covered(starts, length)
    return repeat_masks


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that repeat an earlier line, and their word characters."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.list_flatten(line_lists)
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    line_codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(text_indices * len(lines) + line_codes, return_index=True)[1]
    ] = False
    stripped_lines = pc.replace_substring_regex(
        lines.filter(is_duplicate), r"[\x20\x09-\x0D]+", ""
    )
    char_counts = pc.utf8_length(stripped_lines).to_numpy()
    text_indices = text_indices[is_duplicate]
    return (
        np.bincount(text_indices[char_counts > 0], minlength=len(texts)),
        np.bincount(text_indices, char_counts, minlength=len(texts)).astype(np.int64),
    )
