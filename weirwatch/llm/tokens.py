"""Token counting with a unigram model, using a trie to share Viterbi scores across prefixes."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from weirwatch.llm.words import Words, compute_text_metrics, release_memory

WORD_START = "▁"
MAX_PRE_TOKEN_LENGTH = 256

# Bytes of text whose pre-tokens share one trie. This bounds memory use and does not affect counts.
TRIE_TEXT_BYTES = 6 << 20

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

# The first code points whose UTF-8 encodings take one, two, three and four bytes.
_UTF8_LIMITS = (0, 0x80, 0x800, 0x10000)


def read_piece_scores(model_file: str) -> dict[str, float]:
    """Read the log-probabilities of the non-special pieces in a SentencePiece model.

    BPE models store integer ranks instead, which are converted to log-probabilities using
    Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Count the tokens in the most likely segmentation of each text into the given pieces.

    A pre-token is a word prefixed with ``WORD_START``, split into multiple pre-tokens if it exceeds
    ``MAX_PRE_TOKEN_LENGTH`` characters. Each task builds a trie of the distinct pre-tokens in its
    own texts, so no shuffle is needed. Ties go to the segmentation with fewer tokens. An
    out-of-vocabulary character falls back to one token per UTF-8 byte.

    Returns ``doc_id``, ``n_words`` and ``n_tokens`` for every input row, including duplicate rows
    and null ids. Null and empty texts have no tokens, and long texts are not truncated. Other input
    columns are ignored.
    """
    model = UnigramModel(piece_scores)

    def compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words(texts)
        pre_tokens = _pre_tokenize(words.distinct)
        release_memory()
        terminal_counts = model.terminal_counts(PreTokenTrie(pre_tokens.distinct))
        tokens_per_word = pre_tokens.total(terminal_counts[pre_tokens.codes])
        return {
            "n_words": words.counts,
            "n_tokens": words.total(tokens_per_word[words.codes]),
        }

    return compute_text_metrics(
        docs, compute_counts, "n_words long, n_tokens long", TRIE_TEXT_BYTES
    )


def _pre_tokenize(words: pa.Array) -> Words:
    prefixed = pc.utf8_replace_slice(words, 0, 0, WORD_START)
    return Words(
        pc.replace_substring_regex(prefixed, f".{{{MAX_PRE_TOKEN_LENGTH}}}", r"\0 ")
    )


class PreTokenTrie:
    """A trie of distinct pre-tokens, with one node per prefix, stored in level order.

    Node 0 is the root. Nodes at depth ``d`` run from ``level_starts[d]`` up to the next level's
    start. ``parents`` and ``characters`` hold each node's parent and last character, and pre-token
    ``p`` ends at node ``terminals[p]``.
    """

    def __init__(self, pre_tokens: pa.Array) -> None:
        order = pc.sort_indices(pre_tokens).to_numpy()
        text = "".join(pre_tokens.take(order).to_pylist())
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(pre_tokens).to_numpy()[order]
        ends = np.cumsum(lengths)
        positions = ends - lengths
        nodes = np.zeros(len(order), np.int64)
        self.parents = np.zeros(len(code_points) + 1, np.int64)
        self.characters = np.zeros(len(code_points) + 1, np.int64)
        self.terminals = np.zeros(len(order), np.int64)
        self.level_starts = [0, 1]
        while len(order):
            # In sorted order, pre-tokens with the same prefix are adjacent.
            characters = code_points[positions]
            is_new_node = np.diff(nodes << 21 | characters, prepend=-1) != 0
            children = self.level_starts[-1] + np.cumsum(is_new_node) - 1
            self.parents[children], self.characters[children] = nodes, characters
            self.terminals[order] = children
            self.level_starts.append(children[-1] + 1)
            has_next = positions + 1 < ends
            order, nodes = order[has_next], children[has_next]
            positions = positions[has_next] + 1
            ends = ends[has_next]


class UnigramModel:
    """A scored vocabulary, represented as an automaton whose states are piece prefixes.

    Scores are complex numbers: the real part is the log-probability and the imaginary part is the
    negated token count. They add component-wise, and NumPy orders them lexicographically.
    """

    _DEAD, _START = 0, 1

    def __init__(self, piece_scores: Mapping[str, float]) -> None:
        prefixes = sorted(
            {prefix for piece in piece_scores for prefix in accumulate(piece)}
        )
        states = {
            prefix: state for state, prefix in enumerate(["", *prefixes], self._START)
        }
        transitions = {
            states[prefix[:-1]] << 21 | ord(prefix[-1]): states[prefix]
            for prefix in prefixes
        }
        # A sentinel larger than any real transition key keeps every binary search in bounds.
        transitions[1 << 62] = self._DEAD
        self._moves, self._targets = np.array(sorted(transitions.items())).T.copy()
        scores = [piece_scores.get(prefix, -math.inf) for prefix in prefixes]
        self._scores = np.array([-math.inf, -math.inf, *scores]) - 1j
        self._unknown_score = min(piece_scores.values(), default=0.0) - UNKNOWN_PENALTY

    def terminal_counts(self, trie: PreTokenTrie) -> np.ndarray:
        """Return the token count of each pre-token in the trie.

        The best segmentation of a prefix is independent of what follows, so each node's forward
        score is computed once for all pre-tokens that share it. Each level passes on its partial
        matches: pieces that start at an ancestor and can still match, with that ancestor's score.
        """
        forward_scores = np.zeros(trie.level_starts[-1], complex)
        match_nodes = np.zeros(1, np.int64)
        states = np.full(1, self._START)
        base_scores = forward_scores[:1]
        for start, end in pairwise(trie.level_starts[1:]):
            nodes = np.arange(start, end)
            parents = trie.parents[start:end]
            low, high = np.searchsorted(match_nodes, (parents, parents + 1))
            offsets = np.cumsum(high - low) - (high - low)
            match_nodes = np.repeat(nodes, high - low)
            parent_matches = np.arange(len(match_nodes)) + np.repeat(
                low - offsets, high - low
            )
            states = self._step(states[parent_matches], trie.characters[match_nodes])
            base_scores = base_scores[parent_matches]
            scores = self._scores[states]
            # Each node's first partial match consists of only its last character.
            is_unknown = np.isinf(scores[offsets])
            byte_lengths = np.searchsorted(
                _UTF8_LIMITS, trie.characters[nodes[is_unknown]], side="right"
            )
            scores[offsets[is_unknown]] = self._unknown_score - 1j * byte_lengths
            forward_scores[nodes] = np.maximum.reduceat(base_scores + scores, offsets)
            # Start a new partial match at each node.
            match_nodes = np.insert(match_nodes, offsets, nodes)
            states = np.insert(states, offsets, self._START)
            base_scores = np.insert(base_scores, offsets, forward_scores[nodes])
            is_active = states != self._DEAD
            match_nodes = match_nodes[is_active]
            states = states[is_active]
            base_scores = base_scores[is_active]
        return -forward_scores[trie.terminals].imag.astype(np.int64)

    def _step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        keys = states << 21 | characters
        indices = np.searchsorted(self._moves, keys)
        return np.where(
            self._moves[indices] == keys, self._targets[indices], self._DEAD
        )
