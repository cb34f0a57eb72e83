"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random

import pytest

# Edge-case texts, including rows with duplicate or null ids.
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "Two words"),
    (904, "Two words"),
    (905, "no break spaces \x00 \x1c ÄÖÜ İstanbul 漢字 😀 #*$%&|<>"),
    (906, "12 34 -- 56"),
    (None, "a text without any id at all in its row"),
    (-7, "TWO WORDS"),
]


def generate_text(seed, n_words, alphabet="abcdefghijklmnop"):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def sorted_rows(rows):
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


@pytest.fixture
def corpus(spark):
    """Return a factory for (id, text) DataFrames, with optional dummy columns to test name collisions."""

    def create_corpus(rows, *extra_columns):
        docs_df = spark.createDataFrame(rows, "doc_id long, text string")
        return docs_df.selectExpr(
            "*", *(f"'clash' AS {name}" for name in extra_columns)
        )

    return create_corpus
