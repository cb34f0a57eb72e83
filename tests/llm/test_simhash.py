import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_DOCS, generate_text, sorted_rows
from weirwatch.llm import simhash
from weirwatch.llm.components import find_component_roots

UINT64_MASK = (1 << 64) - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_groups_match_brute_force(corpus):
    rng = random.Random(2)
    original_words = generate_text(1, 500).split()

    def generate_near_duplicate():
        pos = rng.randrange(len(original_words))
        return " ".join([*original_words[:pos], "edit", *original_words[pos + 1 :]])

    texts = [
        *(generate_near_duplicate() for _ in range(50)),
        *[generate_text(2, 40)] * 30,
        *(generate_text(n, 30) for n in range(3, 20)),
    ]
    docs = [*EDGE_CASE_DOCS, *enumerate([*texts, generate_text(20, 10_000)])]
    fingerprints = [brute_force.fingerprint(text) for _, text in docs]
    components = brute_force.find_connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 10

    def get_min_doc_id(fingerprint):
        ids = (
            doc_id
            for (doc_id, _), fp in zip(docs, fingerprints)
            if fp in components[fingerprint]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    groups_df = simhash.near_duplicate_groups(
        corpus(docs, "fingerprint", "root", "_salt")
    )
    expected = [
        (doc_id, to_signed_int64(fp), get_min_doc_id(fp))
        for (doc_id, _), fp in zip(docs, fingerprints)
    ]
    assert sorted_rows(groups_df.collect()) == sorted_rows(expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spark, distance):
    rng = random.Random(distance)
    centres = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(3))]
    bit_masks = [1 << position for position in (0, 1, 2, 3, 17, 31, 32, 45, 62, 63)]
    fingerprints = [
        c ^ sum(rng.sample(bit_masks, rng.randint(0, 3)))
        for c in centres
        for _ in range(40)
    ]
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(fp),) for fp in fingerprints], "fingerprint long"
    )
    pairs = simhash.find_fingerprint_pairs(fingerprints_df, distance).collect()
    actual = sorted(
        tuple(sorted((left & UINT64_MASK, right & UINT64_MASK)))
        for left, right in pairs
    )
    assert actual == brute_force.find_near_duplicate_pairs(fingerprints, distance)


def test_offsets_cover_all_anchors_within_radius_plus_distance():
    offsets = simhash.anchor_offsets(2)
    assert (
        offsets.shape == (64, 652) and len(np.unique(offsets)) == 1 + 63 + 1953 + 39711
    )
    assert (
        np.bitwise_count(offsets).max() == 3
        and np.bitwise_count(offsets[:, 0]).max() == 1
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(200, 400)),
        (7000, 7000),
        (901, 900),
    ]
    components = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_component_roots(
        spark.createDataFrame(edges * 2, "one long, other long")
    ).collect()
    assert sorted(map(tuple, roots)) == sorted(
        (n, min(c)) for n, c in components.items() if n != min(c)
    )


def test_empty_table(corpus):
    assert simhash.near_duplicate_groups(corpus([])).collect() == []
