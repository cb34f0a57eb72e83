import math
import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import split_words
from tests.llm.conftest import EDGE_CASE_DOCS, generate_text
from weirwatch.llm import tokens
from weirwatch.llm.stages import DEFAULT_TOKENIZER_FILE

PIECE_SCORES = {
    "▁": -2.0,
    "a": -3.0,
    "b": -3.0,
    "▁a": -4.0,
    "ab": -4.0,
    "▁ab": -9.0,
    "bab": -5.0,
}


def score_segmentations(text, pieces):
    """Yield (log-probability, negated token count) for every segmentation of the text."""
    if not text:
        yield 0.0, 0
        return
    candidates = [
        (len(piece), score, 1)
        for piece, score in pieces.items()
        if text.startswith(piece)
    ]
    if text[0] not in pieces:
        unknown_score = min(pieces.values(), default=0.0) - tokens.UNKNOWN_PENALTY
        candidates.append((1, unknown_score, len(text[0].encode())))
    for length, score, count in candidates:
        for suffix_score, neg_suffix_count in score_segmentations(
            text[length:], pieces
        ):
            yield score + suffix_score, neg_suffix_count - count


def optimal_token_count(word, pieces):
    return -max(score_segmentations("▁" + word, pieces))[1]


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=4), st.integers(-6, -1).map(float)
    ),
    st.lists(st.text("abé漢😀\x00", min_size=1, max_size=8), unique=True),
)
def test_trie_token_counts_match_brute_force(pieces, words):
    trie = tokens.PreTokenTrie(pa.array(["▁" + word for word in words], pa.string()))
    counts = tokens.UnigramModel(pieces).terminal_counts(trie)
    assert counts.tolist() == [optimal_token_count(word, pieces) for word in words]


def test_trie_has_one_node_per_prefix():
    words = ["river", "rivers", "rive", "rain", "r"]
    prefixes = {word[:end] for word in words for end in range(len(word) + 1)}
    assert tokens.PreTokenTrie(pa.array(words)).level_starts[-1] == len(prefixes)


def test_document_token_count_is_sum_over_words(corpus):
    docs = [*EDGE_CASE_DOCS, (1, generate_text(1, 20_000, "ab"))]
    rows = tokens.count_tokens(corpus(docs, "n_tokens"), PIECE_SCORES).collect()
    assert [tuple(row) for row in rows] == [
        (
            doc_id,
            len(split_words(text)),
            sum(optimal_token_count(word, PIECE_SCORES) for word in split_words(text)),
        )
        for doc_id, text in docs
    ]


def test_long_words_are_not_truncated(corpus):
    counts_df = tokens.count_tokens(
        corpus([(1, "a" * 2_000_000), (2, "漢" * 1000)]), PIECE_SCORES
    )
    assert [row.n_tokens for row in counts_df.collect()] == [2_000_000, 1 + 3 * 1000]


def test_empty_table(corpus):
    assert tokens.count_tokens(corpus([]), PIECE_SCORES).collect() == []


def test_rank_based_scores_approximate_sentencepiece_token_count(corpus):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    scores = tokens.read_piece_scores(model_file)
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    text = (
        "Oxygen demand downstream of the outfall rose unexpectedly, as Überschwemmungen do. "
        * 9
    )
    reference_tokens = sentencepiece.SentencePieceProcessor(
        model_file=model_file
    ).encode(text.strip())
    token_count = tokens.count_tokens(corpus([(1, text)]), scores).first().n_tokens
    assert token_count == pytest.approx(len(reference_tokens), rel=0.1)
