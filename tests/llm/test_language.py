from collections import Counter
from itertools import groupby

import pytest

from tests.llm.conftest import EDGE_CASE_DOCS, generate_text
from weirwatch.llm import language, queries

LABELLED_SCHEMA = "lang string, text string"


def profile(texts, size):
    counts = Counter()
    for text in texts:
        for is_letter, chars in groupby(text or "", str.isalpha):
            word = " " + "".join(char.lower()[0] for char in chars) + " "
            ngrams = (
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
            counts.update(ngram for ngram in ngrams if is_letter and ngram != " ")
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def nearest(text, profiles, size):
    doc_profile = profile([text], size)
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(lang_profile.index(g) - rank) if g in lang_profile else size
                for rank, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (len(doc_profile) * size))


def test_predictions_match_brute_force(spark, corpus):
    alphabets = {"aa": "abcdeo", "bb": "cdefgßw", "cc": "абвгде"}
    examples = [
        (lang, generate_text(n, 80, alphabet))
        for lang, alphabet in alphabets.items()
        for n in range(4)
    ]
    labelled_df = spark.createDataFrame(
        [*examples, (None, "zzz"), ("dd", None), ("ee", "12")], LABELLED_SCHEMA
    )
    expected_profiles = {
        lang: profile([text for label, text in examples if label == lang], 60)
        for lang in alphabets
    }
    unseen_texts = [
        generate_text(9, length, alphabet)
        for alphabet in alphabets.values()
        for length in (3, 20_000)
    ]
    docs = [*EDGE_CASE_DOCS, *enumerate(unseen_texts)]
    profiles = language.learn_profiles(labelled_df, size=60)
    predictions_df = language.identify_languages(
        corpus(docs, "score", "doc", "best"), profiles
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "score",
        "doc",
        "best",
        "lang_pred",
    ]
    assert [(row.lang_pred, row.score) for row in predictions_df.collect()] == [
        nearest(text, expected_profiles, 60) for _, text in docs
    ]


@pytest.mark.parametrize("characters", [1, 2, 7])
def test_ngram_counts_are_independent_of_slice_size(monkeypatch, characters):
    texts = [
        generate_text(1, 40),
        "seven 7",
        *(text or "" for _, text in EDGE_CASE_DOCS),
    ]
    expected = [list(zip(*language.count_ngrams(text))) for text in texts]
    monkeypatch.setattr(language, "SLICE_CHARACTERS", characters)
    assert [list(zip(*language.count_ngrams(text))) for text in texts] == expected


def test_ties_are_broken_alphabetically(spark, corpus):
    profiles = language.learn_profiles(
        spark.createDataFrame([("zz", "ab"), ("aa", "ab")], LABELLED_SCHEMA)
    )
    row = language.identify_languages(corpus([(1, "AB")]), profiles).first()
    assert (row.lang_pred, row.score) == ("aa", 1.0)


def test_empty_tables(spark, corpus):
    empty_profiles = language.learn_profiles(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        language.identify_languages(corpus([(1, "words")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify_languages(corpus([]), empty_profiles).collect() == []


def test_rejects_high_cardinality_labels(spark):
    with pytest.raises(ValueError, match="different values"):
        language.learn_profiles(
            spark.range(300).selectExpr("id AS lang", "'a' AS text")
        )


def test_accuracy_on_held_out_documents(spark, tables):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    held_out_df = (
        queries.language_predictions(spark, tables)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    n_total, n_correct = held_out_df.selectExpr(
        "count(*)", "count_if(lang = lang_pred)"
    ).first()
    assert n_total > 250 and n_correct > 0.98 * n_total
