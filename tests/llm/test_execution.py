import pytest

from tests.llm.conftest import sorted_rows
from weirwatch.llm import execution

LOOKUP_KEYS = [None, *range(0, 2000, 50)]


@pytest.mark.parametrize(
    "words, max_keys, fewest, most",
    [(1 << 20, 1000, 41, 42), (4, 1000, 43, 500), (1 << 20, 40, 2001, 2001)],
    ids=["roomy filter", "crowded filter", "too many keys"],
)
def test_prefilter_preserves_rows_without_false_negatives(
    spark, monkeypatch, words, max_keys, fewest, most
):
    monkeypatch.setattr(execution, "FILTER_WORDS", words)
    monkeypatch.setattr(execution, "MAX_FILTER_KEYS", max_keys)
    rows = [(key, f"text {key}") for key in [None, *range(2000)]]
    keys_df = spark.createDataFrame([(key,) for key in LOOKUP_KEYS], "key long")
    split_dfs = execution.sift(
        spark.createDataFrame(rows, "key int, text string"), keys_df, "key"
    )
    candidates, unmatched = (df.collect() for df in split_dfs)
    assert sorted_rows(candidates + unmatched) == sorted_rows(rows)
    assert {row.key for row in candidates} >= set(LOOKUP_KEYS) and fewest <= len(
        candidates
    ) <= most
