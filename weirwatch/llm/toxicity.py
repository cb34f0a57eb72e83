"""Toxicity classification using a classifier chain (Read et al., 2011).

Each category has a sparse logistic regression model whose features are the terms in a text and
the predicted probabilities of the preceding categories. Training uses out-of-fold probabilities,
so the weights reflect how reliable the preceding models are on unseen text.

A term is a lowercased run of letters, a run of other characters within a word, or the stem of a
long word. Stemming lets a model generalise to inflections absent from the training data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.shipping import ensure_package_shipped
from weirwatch.llm.words import (
    Words,
    chunk_batches,
    select_id_and_text,
    compute_text_metrics,
)
from weirwatch.operators.execution import caching
from weirwatch.sources.folders import materialize

# Longer terms are dropped. Terms that occur in fewer examples are indistinguishable from noise.
MAX_TERM_LENGTH = 40
MIN_TERM_EXAMPLES = 2
STEM_LENGTHS = (5, 7)

_EXAMPLE_SCHEMA = "doc_id long, labels array<int>, fold long, terms array<string>"
_MAX_SWEEPS = 30
_FULL_SWEEP_INTERVAL = 10
_TOLERANCE = 0.02
_EPSILON = 1e-3


@dataclass(frozen=True)
class ChainSettings:
    """Training hyperparameters for a classifier chain.

    Training samples at most ``max_examples`` labelled documents by id hash and selects, for each
    model, the ``max_terms`` terms most associated with its label. These two limits bound the data
    collected to the driver. ``l1`` and ``l2`` are the elastic-net penalties on the term weights.
    """

    max_examples: int = 20_000
    max_terms: int = 600
    folds: int = 3
    l1: float = 0.1
    l2: float = 0.3


@dataclass(frozen=True)
class CategoryModel:
    """Logistic regression model for a single category."""

    category: str
    bias: float
    term_weights: Mapping[str, float]
    earlier_weights: Mapping[str, float]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> list[CategoryModel]:
    """Fit one model per category, in the order given.

    ``labels`` has ``doc_id`` and a 0/1 or boolean column for each category. A null label excludes
    the document from that category's training set, and conflicting labels resolve to positive.
    Labels with no matching document are ignored. A category with no labels flags no documents.
    """
    examples_df = materialize(
        _sample_examples(docs, labels, categories, settings), "examples"
    )
    selected_terms = _select_terms(examples_df, len(categories), settings)
    vocabulary = F.split(
        F.lit(" ".join(sorted(set().union(*selected_terms.values())))), " "
    )
    training_df = examples_df.withColumn(
        "terms", F.array_intersect("terms", vocabulary)
    )
    table = training_df.toArrow().sort_by("doc_id").combine_chunks()
    folds = table["fold"].to_numpy()
    postings = _build_postings(table["terms"])
    targets = (
        pc.list_flatten(table["labels"])
        .to_numpy()
        .astype(float)
        .reshape(-1, len(categories))
    )
    out_of_fold_probs: dict[str, np.ndarray] = {}

    def fit(category_idx: int, held_out: int) -> tuple[CategoryModel, np.ndarray]:
        terms = selected_terms.get((category_idx, held_out), [])
        features = [
            (slice(None), values, 0.0, settings.l2)
            for values in out_of_fold_probs.values()
        ]
        features += [(postings[term], 1.0, settings.l1, settings.l2) for term in terms]
        train_targets = np.where(folds == held_out, np.nan, targets[:, category_idx])
        bias, weights, probs = _fit_logistic(features, train_targets)
        term_weights = {
            term: weight
            for term, weight in zip(terms, weights[category_idx:])
            if weight
        }
        return (
            CategoryModel(
                categories[category_idx],
                bias,
                term_weights,
                dict(zip(out_of_fold_probs, weights)),
            ),
            probs,
        )

    chain = []
    for category_idx, category in enumerate(categories):
        chain.append(fit(category_idx, held_out=settings.folds)[0])
        if len(chain) < len(categories):
            probs_by_fold = np.array(
                [fit(category_idx, fold)[1] for fold in range(settings.folds)]
            )
            out_of_fold_probs[category] = probs_by_fold[folds, np.arange(len(folds))]
    return chain


def classify(
    docs: DataFrame, chain: Sequence[CategoryModel], threshold: float = 0.25
) -> DataFrame:
    """Score the full text of each document with the chain, without a shuffle.

    Returns ``doc_id`` and, for each category, ``<category>_probability`` and ``is_<category>``,
    which is true when the probability exceeds ``threshold``. The default treats a false negative
    as three times as costly as a false positive. Each input row produces one output row, including
    duplicates and null ids. Null or empty text has probability 0. Other input columns are ignored.
    """
    vocabulary = sorted({term for model in chain for term in model.term_weights})
    weights = np.array(
        [[model.term_weights.get(term, 0.0) for term in vocabulary] for model in chain]
    )

    def predict_probabilities(texts: pa.Array) -> dict[str, np.ndarray]:
        words, probs = Words(texts), {}
        text_indices, term_ids, _ = _distinct_terms(
            words, pa.array(vocabulary, words.distinct.type)
        )
        for model, term_weights in zip(chain, weights):
            chain_margins = sum(
                weight * probs[name] for name, weight in model.earlier_weights.items()
            )
            margins = (
                model.bias
                + np.bincount(text_indices, term_weights[term_ids], len(texts))
                + chain_margins
            )
            probs[model.category] = _sigmoid(margins) * (words.counts > 0)
        return {f"{category}_probability": values for category, values in probs.items()}

    prob_cols = {
        f"is_{model.category}": f"{model.category}_probability" for model in chain
    }
    scored_df = compute_text_metrics(
        docs,
        predict_probabilities,
        ", ".join(f"{name} double" for name in prob_cols.values()),
    )
    return scored_df.withColumns(
        {flag: F.col(name) > threshold for flag, name in prob_cols.items()}
    )


def _distinct_terms(
    words: Words, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return sorted, distinct (text index, term id) pairs as two arrays, plus the vocabulary.

    If a vocabulary is provided, out-of-vocabulary terms are dropped.
    """
    lowercased = pc.utf8_lower(words.distinct)
    delimited = pc.replace_substring_regex(lowercased, r"[^\pL\pM]+", r" \0 ")
    stems = (pc.utf8_slice_codeunits(delimited, 0, length) for length in STEM_LENGTHS)
    tokens = Words(
        pc.binary_join_element_wise(delimited, *stems, pa.scalar(" ", delimited.type))
    )
    if vocabulary is None:
        within_max_length = pc.less_equal(
            pc.utf8_length(tokens.distinct), MAX_TERM_LENGTH
        )
        vocabulary = tokens.distinct.filter(within_max_length)
    term_ids = (
        pc.index_in(tokens.distinct, vocabulary).fill_null(-1).to_numpy()[tokens.codes]
    )
    offsets = np.searchsorted(
        tokens.owners[term_ids >= 0], np.arange(len(lowercased) + 1)
    )
    term_ids_by_word = pa.ListArray.from_arrays(offsets, term_ids[term_ids >= 0]).take(
        words.codes
    )
    text_indices = words.owners[pc.list_parent_indices(term_ids_by_word).to_numpy()]
    packed_pairs = np.sort(
        text_indices << 32 | pc.list_flatten(term_ids_by_word).to_numpy()
    )
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, vocabulary


def _with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        text_indices, term_ids, vocabulary = _distinct_terms(Words(chunk["text"]))
        offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
        term_lists = pa.ListArray.from_arrays(offsets, vocabulary.take(term_ids))
        yield chunk.drop_columns("text").append_column("terms", term_lists)


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    """Sample documents and return their labels and distinct terms. Identical texts share a fold."""
    texts_df = select_id_and_text(docs)
    label_array = F.array(
        *(F.max(F.col(name).cast("int") > 0).cast("int") for name in categories)
    )
    doc_labels_df = labels.groupBy("doc_id").agg(label_array.alias("labels"))
    matched_df = doc_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
    sample_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        settings.max_examples
    )
    examples = texts_df.join(F.broadcast(sample_df), "doc_id").groupBy(
        "doc_id", "labels"
    )
    examples = examples.agg(F.min("text").alias("text"))
    with_fold_df = examples.withColumn(
        "fold", F.pmod(F.xxhash64("text"), settings.folds)
    )
    return ensure_package_shipped(with_fold_df).mapInArrow(_with_terms, _EXAMPLE_SCHEMA)


def _select_terms(
    examples_df: DataFrame, num_categories: int, settings: ChainSettings
) -> dict[tuple[int, int], list[str]]:
    """Select the top terms by chi-squared statistic for each category and held-out fold.

    The statistic excludes the held-out fold. Fold index ``settings.folds`` uses the full training
    set and is the only one needed for the last category.
    """
    model_keys = [
        (idx, fold)
        for idx in range(num_categories - 1)
        for fold in range(settings.folds)
    ]
    model_keys += [(idx, settings.folds) for idx in range(num_categories)]

    def count_labels(category_idx: int, held_out: int) -> Column:
        label = F.when(F.col("fold") != held_out, F.col("labels")[category_idx])
        return F.struct(F.count(label).alias("seen"), F.sum(label).alias("hits"))

    label_counts = F.array(*(count_labels(*key) for key in model_keys)).alias("tallies")
    totals = examples_df.agg(label_counts).first()[0]
    term_counts_df = (
        examples_df.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(label_counts)
    )

    def get_top_terms(model_idx: int) -> list[str]:
        doc_freq, positive_freq = (
            F.col("tallies")[model_idx][name].cast("double")
            for name in ("seen", "hits")
        )
        total = totals[model_idx].seen
        positives = totals[model_idx].hits or 0
        statistic = F.try_divide(
            (positive_freq * total - doc_freq * positives) ** 2,
            doc_freq * (total - doc_freq),
        )
        scored_df = term_counts_df.filter(doc_freq >= MIN_TERM_EXAMPLES).select(
            "term", statistic.alias("score")
        )
        ranked_df = scored_df.filter(F.col("score") > 0).orderBy(
            F.desc("score"), "term"
        )
        return [row.term for row in ranked_df.take(settings.max_terms)]

    with caching() as cache:
        cache(term_counts_df)
        return {
            key: get_top_terms(model_idx) for model_idx, key in enumerate(model_keys)
        }


def _build_postings(term_lists: pa.ChunkedArray) -> dict[str, np.ndarray]:
    """Build an inverted index mapping each term to the indices of the rows that contain it."""
    terms = pc.list_flatten(term_lists).combine_chunks().dictionary_encode()
    codes = terms.indices.to_numpy()
    rows = pc.list_parent_indices(term_lists).to_numpy()[
        np.argsort(codes, kind="stable")
    ]
    return dict(
        zip(terms.dictionary.to_pylist(), np.split(rows, np.cumsum(np.bincount(codes))))
    )


def _fit_logistic(
    features: list[tuple], targets: np.ndarray
) -> tuple[float, list[float], np.ndarray]:
    """Fit a logistic regression model by proximal coordinate descent.

    Each feature is a tuple of (row indices, values at those rows, L1 penalty, L2 penalty). Returns
    the bias, the weights and each row's probability. Rows with a NaN target are scored but excluded
    from training.
    """
    train_mask = ~np.isnan(targets)
    targets = np.nan_to_num(targets)
    features = [(slice(None), 1.0, 0.0, 0.0), *features]
    weights = [0.0] * len(features)
    weights[0] = math.log(
        (targets.sum() + _EPSILON) / (train_mask.sum() - targets.sum() + 1)
    )
    margins = np.full(len(targets), weights[0])
    converged = False
    for sweep in range(_MAX_SWEEPS):
        # Most weights stay at zero, so zero weights are only updated on occasional full sweeps.
        is_full_sweep = converged or sweep % _FULL_SWEEP_INTERVAL == 0
        max_step = 0.0
        for idx, (rows, values, l1, l2) in enumerate(features):
            if not (is_full_sweep or weights[idx]):
                continue
            probs = _sigmoid(margins[rows])
            masked_values = train_mask[rows] * values
            gradient = masked_values @ (probs - targets[rows]) + l2 * weights[idx]
            hessian = (masked_values * values) @ (probs * (1 - probs)) + l2 + _EPSILON
            newton_weight = weights[idx] - gradient / hessian
            soft_thresholded = math.copysign(
                max(abs(newton_weight) - l1 / hessian, 0.0), newton_weight
            )
            step = min(max(soft_thresholded - weights[idx], -1.0), 1.0)
            weights[idx] += step
            margins[rows] += step * values
            max_step = max(max_step, abs(step))
        converged = max_step < _TOLERANCE
        if converged and is_full_sweep:
            break
    return weights[0], weights[1:], _sigmoid(margins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
