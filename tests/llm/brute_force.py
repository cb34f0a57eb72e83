"""Brute-force reference implementations of the corpus operators, on lists of (id, text)."""

import re
from collections import Counter
from itertools import combinations

from xxhash import xxh64_intdigest


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def find_repeated_positions(words, length):
    ngrams = word_ngrams(words, length)
    counts = Counter(ngrams)
    return {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(length)
    }


def compute_repetition_metrics(text):
    words = split_words(text)
    seen_lines = set()
    duplicate_lines = []
    for line in (text or "").split("\n"):
        if line in seen_lines and split_words(line):
            duplicate_lines.append(line)
        seen_lines.add(line)
    word_chars = sum(map(len, words))
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_positions(words, 5)),
        "dup_line_share": len("".join(split_words(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for length in range(5, 11):
        repeated_chars = sum(
            len(words[pos]) for pos in find_repeated_positions(words, length)
        )
        metrics[f"dup_{length}gram_share"] = repeated_chars / max(word_chars, 1)
    return metrics


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = word_ngrams(words, min(3, len(words))) if words else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [
        (left, right)
        for left, right in pairs
        if (left ^ right).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def remove_duplicate_passages(docs, window_size):
    """Yield (id, word count, deduplicated text, removed word positions) for each document."""
    min_doc_ids = {}
    for doc_id, text in docs:
        if doc_id is not None:
            for window in word_ngrams(split_words(text), window_size):
                min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start, window in enumerate(word_ngrams(words, window_size)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed.update(range(start, start + window_size))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), deduped_text, tuple(sorted(removed))


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(word_ngrams(words, min(5, len(words)))) if words else set()


def find_contained_items(text, items, threshold):
    """Return each item's shingle containment in the text, for items that meet the threshold."""
    doc_shingles = shingle_set(text)
    scores = (
        (item_id, len(shingles & doc_shingles) / len(shingles))
        for item_id, item in items
        if (shingles := shingle_set(item))
    )
    return {
        item_id: containment
        for item_id, containment in scores
        if containment >= threshold
    }
