import random

import pytest

from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_DOCS, generate_text, sorted_rows
from weirwatch.llm import decontamination

ITEMS = [
    (n, generate_text(n, length)) for n, length in enumerate([5, 14, 14, 30, 59, 400])
]
EDGE_CASE_ITEMS = [
    ITEMS[1],
    (10, None),
    (11, ""),
    (12, "two, words!"),
    (13, ITEMS[2][1]),
]


def run_decontamination(spark, docs_df, items, **kwargs):
    benchmark_df = spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS words"
    )
    return decontamination.flag_contaminated(docs_df, benchmark_df, **kwargs)


@pytest.mark.parametrize("threshold, broadcast_shingles", [(0.8, 1_000_000), (0.4, 0)])
def test_flags_match_brute_force(
    spark, corpus, monkeypatch, threshold, broadcast_shingles
):
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", broadcast_shingles)
    rng = random.Random(5)
    texts = [f"{generate_text(99, 20_000)} {ITEMS[1][1].upper()}", ITEMS[0][1]]
    for n in range(100, 190):
        words = rng.choice(ITEMS)[1].split()
        prefix = words[: round(len(words) * rng.uniform(0.3, 1.2))]
        texts.append(
            f"{generate_text(n, rng.choice([0, 9, 900]))} {'!! '.join(prefix)} {generate_text(-n, 5)}"
        )
    docs = [*EDGE_CASE_DOCS, *enumerate(texts), (None, ITEMS[3][1])]
    items = ITEMS + EDGE_CASE_ITEMS

    def build_expected_row(doc_id, text):
        matches = brute_force.find_contained_items(text, items, threshold)
        return (
            doc_id,
            text,
            bool(matches),
            max(matches.values(), default=0.0),
            sorted(matches),
            "clash",
        )

    flagged_df = run_decontamination(
        spark, corpus(docs, "containment", "words", "doc"), items, threshold=threshold
    )
    actual_df = flagged_df.select(
        "doc_id", "text", "is_contaminated", "containment", "item_ids", "words"
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(
        build_expected_row(*doc) for doc in docs
    )


def test_containment_threshold_is_inclusive(spark, corpus):
    words = ITEMS[1][1].split()
    docs_df = corpus([(1, " ".join(words[:12])), (2, " ".join(words[:11]))])
    rows = run_decontamination(spark, docs_df, ITEMS).orderBy("doc_id").collect()
    assert [(row.is_contaminated, row.containment) for row in rows] == [
        (True, 0.8),
        (False, 0.0),
    ]


def test_detects_long_items_with_few_bands(spark, corpus):
    spread, _ = decontamination.tune_bands(396, 0.8, 1e-6)
    assert spread < -2 < decontamination.tune_bands(10, 0.8, 1e-6)[0]
    docs_df = corpus(
        [(n, f"{generate_text(-n, 4**n)} {ITEMS[5][1]}") for n in range(1, 8)]
    )
    assert (
        run_decontamination(spark, docs_df, ITEMS[5:]).filter("is_contaminated").count()
        == 7
    )


def test_empty_tables(spark, corpus):
    assert run_decontamination(spark, corpus([]), ITEMS).collect() == []
    assert (
        not run_decontamination(spark, corpus([(1, ITEMS[1][1])]), [])
        .first()
        .is_contaminated
    )
