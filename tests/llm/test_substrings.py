import random

import pytest

from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_DOCS, generate_text, sorted_rows
from weirwatch.llm import substrings


@pytest.fixture(autouse=True)
def many_blocks(monkeypatch):
    """Lower the size threshold so that even a small corpus spans multiple blocks and buckets."""
    monkeypatch.setattr(substrings, "PARCEL_TEXT_BYTES", 512)


def as_positions(row):
    removed = tuple(
        pos for start, end in row.removed_spans for pos in range(start, end)
    )
    assert len(removed) == row.n_removed
    return row.doc_id, row.n_words, row.text, removed


def test_passage_removal_matches_brute_force(corpus):
    shared_words = generate_text(0, 120).split()
    long_text = generate_text(1, 20_000)
    texts = [
        f"{generate_text(n, n % 7)}\n{'  '.join(shared_words[n : n + 45 + n % 12])}\t{generate_text(-n, 9)}"
        for n in range(2, 60)
    ]
    texts += [
        long_text,
        long_text[-900:],
        *[generate_text(70, 50)] * 25,
        f"{generate_text(71, 60)} {generate_text(71, 60)}",
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *enumerate(texts),
        (None, long_text[:900]),
        *[(800, generate_text(72, 70))] * 2,
    ]
    rows = substrings.remove_repeated_passages(
        corpus(docs[::-1], "block", "n_words")
    ).collect()
    assert sorted_rows(map(as_positions, rows)) == sorted_rows(
        brute_force.remove_duplicate_passages(docs, 50)
    )
    assert 30 < sum(row.n_removed > 0 for row in rows) < len(docs)


@pytest.mark.parametrize("window, first", [(9, 1), (8, 2), (3, 13)])
def test_result_is_independent_of_level_count(corpus, window, first):
    rng = random.Random(window)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 30)))) for n in range(150)]
    rows = substrings.remove_repeated_passages(corpus(docs), window, first).collect()
    expected = brute_force.remove_duplicate_passages(docs, window)
    assert sorted_rows(map(as_positions, rows)) == sorted_rows(expected)


def test_text_shuffle_is_reused_across_levels(corpus):
    deduped_df = substrings.remove_repeated_passages(
        corpus([(n, generate_text(n % 3, 60)) for n in range(9)])
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert plan.count("Scan ExistingRDD") == 1 and plan.count("ReusedExchange") == 3


@pytest.mark.parametrize(
    "docs", [[], [(1, None)], [(1, generate_text(1, 80)), (2, generate_text(2, 80))]]
)
def test_preserves_text_without_duplicate_passages(corpus, docs):
    rows = substrings.remove_repeated_passages(corpus(docs)).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == [
        (doc_id, text or "") for doc_id, text in docs
    ]
