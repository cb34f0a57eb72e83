import random

import pytest

from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_DOCS, generate_text
from weirwatch.llm.repetition import RepetitionRules, repetition_coverage


def test_metrics_match_brute_force(corpus):
    rng = random.Random(1)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "é\t", "\n", " \n", "c\r\n"], k=90))
        for _ in range(60)
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *enumerate(
            [
                *noisy_texts,
                generate_text(1, 30_000) + "\n" + generate_text(1, 700),
                "x " * 5000,
            ]
        ),
    ]
    rows = repetition_coverage(corpus(docs, "kept", "n_words")).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in docs]
    for row, (_, text) in zip(rows, docs):
        expected = brute_force.compute_repetition_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )


def test_ngrams_do_not_cross_document_boundaries(corpus):
    rows = repetition_coverage(
        corpus([(n, generate_text(0, 12)) for n in range(5)]).coalesce(1)
    ).collect()
    assert all(row.kept and row.n_repeat_words == 0 for row in rows)


def test_long_repeated_words_pass_base_rule_but_fail_duplicate_line_rule(corpus):
    line = "incomprehensibilities counterrevolutionaries"
    docs_df = corpus(
        [
            (1, generate_text(1, 60)),
            (2, "".join(f"{line}\n{generate_text(n, 15)}\n" for n in range(4))),
        ]
    )
    clean, repetitive = repetition_coverage(docs_df).collect()
    assert clean.kept and clean.broken_rules == []
    assert not repetitive.base_failed and not repetitive.kept
    assert repetitive.broken_rules == ["dup_line_share"]
    assert (
        repetition_coverage(docs_df, RepetitionRules(max_line_share=0.5))
        .tail(1)[0]
        .kept
    )


def test_base_rule_allows_up_to_20_percent_repeated_words(corpus):
    texts = [
        f"a b c d e {generate_text(3, n_filler_words)} a b c d e"
        for n_filler_words in (40, 39)
    ]
    rows = repetition_coverage(corpus(list(enumerate(texts)))).collect()
    assert [row.base_failed for row in rows] == [False, True]


def test_empty_table(corpus):
    assert repetition_coverage(corpus([])).collect() == []
