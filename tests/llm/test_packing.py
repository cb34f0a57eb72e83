import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import sorted_rows
from weirwatch.llm.packing import optimal_boundaries, pack_batches

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def padded_size(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= n) for n, count in histogram.items()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    min_padded_size = min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert (
        len(boundaries) <= n_buckets
        and padded_size(histogram, boundaries) == min_padded_size
    )


def test_packs_all_tokens_within_token_budget(spark):
    rng = random.Random(4)
    rows = [(n, 17 if n % 3 == 0 else rng.randint(1, 64)) for n in range(900)]
    rows += [
        (900, 10_000),
        (901, 64),
        (901, 64),
        (None, 5),
        (902, 0),
        (903, None),
        (904, -3),
    ]
    lengths_df = spark.createDataFrame(rows, LENGTHS_SCHEMA).selectExpr(
        "*", "'clash' AS bucket", "1 AS total"
    )
    packed_rows = pack_batches(
        lengths_df, max_length=64, buckets=4, token_budget=200
    ).collect()

    expected_tokens = Counter()
    actual_tokens = Counter()
    batches = defaultdict(list)
    for doc_id, length in rows:
        expected_tokens.update((doc_id, token) for token in range(length or 0))
    for row in packed_rows:
        actual_tokens.update(
            (row.doc_id, row.token_start + token) for token in range(row.n_tokens)
        )
        batches[row.batch_id].append(row)
    assert actual_tokens == expected_tokens
    assert {row.doc_id for row in batches.pop(None)} == {902, 903, 904}
    assert sorted(batches) == list(range(len(batches)))

    boundaries = optimal_boundaries(
        Counter(row.n_tokens for row in packed_rows if row.n_tokens), 4
    )
    partial_batch_counts = Counter()
    for batch in batches.values():
        ((bucket, padded_length),) = {(row.bucket, row.padded_length) for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert all(
            padded_length == min(b for b in boundaries if b >= row.n_tokens)
            for row in batch
        )
        assert len(batch) * padded_length <= 200
        partial_batch_counts[bucket] += len(batch) < 200 // padded_length
    assert max(partial_batch_counts.values()) <= 1

    repacked_df = pack_batches(
        lengths_df.repartition(7), max_length=64, buckets=4, token_budget=200
    )
    assert sorted_rows(repacked_df.collect()) == sorted_rows(packed_rows)


def test_empty_table(spark):
    assert pack_batches(spark.createDataFrame([], LENGTHS_SCHEMA)).collect() == []


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="budget"):
        pack_batches(
            spark.createDataFrame([], LENGTHS_SCHEMA), max_length=100, token_budget=99
        )
