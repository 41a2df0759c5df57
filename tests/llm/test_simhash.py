"""Test SimHash clustering against brute-force pairwise fingerprint comparison."""

from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    CORPORA,
    assert_documents_equal,
    collect_multiset,
    create_documents_df,
    nulls_last,
    generate_text,
)
from tests.support import create_df
from tillhouse.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    build_hamming_edges,
)
from tillhouse.llm.simhash import drop_near_duplicates, find_near_duplicates

UINT64_MASK = 2**64 - 1


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return set(components.values())


def reference_hamming_components(fingerprints, max_distance: int) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if hamming_distance(a, b) <= max_distance],
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) & UINT64_MASK).bit_count()


def group_near_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    """Return each connected component's (doc_id, text, fingerprint) rows, sorted by doc_id."""
    rows = sorted(rows, key=lambda row: nulls_last(row[0]))
    hashed_rows = [(doc_id, text, reference_simhash(text)) for doc_id, text in rows]
    components = reference_hamming_components(
        [fingerprint for *_, fingerprint in hashed_rows], 3
    )
    return [
        [row for row in hashed_rows if row[2] in component] for component in components
    ]


def test_assigns_each_row_to_its_component(spark, rows):
    assert collect_multiset(
        find_near_duplicates(create_documents_df(spark, rows))
    ) == Counter(
        (doc_id, fingerprint, component[0][0], len(component))
        for component in group_near_duplicates(rows)
        for doc_id, _, fingerprint in component
    )


def test_dedup_keeps_one_row_per_component(spark):
    original = generate_text(5, 2000)
    rows = CORPORA["odd"] + [
        (n, f"{original.upper()} {generate_text(n, n % 9)}") for n in range(60)
    ]
    docs_df = create_documents_df(spark, rows)
    components = group_near_duplicates(rows)
    assert (
        max(
            len({fingerprint for *_, fingerprint in component})
            for component in components
        )
        > 5
    )
    assert_documents_equal(
        drop_near_duplicates(docs_df),
        docs_df,
        [component[0][:2] for component in components],
    )


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_rows"),
    [(3, 3, 4096), (3, 2, 20), (0, 3, 20), (5, 8, 50)],
)
def test_hamming_edges_preserve_connected_components(
    spark, distance, partitions, tile_rows
):
    rng = Random(3)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(flip_random_bits(chain[-1], 3))
    dense_cluster = [
        flip_random_bits(UINT64_MASK, rng.randrange(7)) for _ in range(500)
    ]
    noise = [rng.getrandbits(64) for _ in range(150)]
    noise_neighbors = [
        flip_random_bits(value, 1 + i % 6) for i, value in enumerate(noise)
    ]
    fingerprints = set(map(signed, chain + dense_cluster + noise + noise_neighbors))
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = build_hamming_edges(
        fingerprints_df, distance, partitions, tile_rows
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_hamming_components(fingerprints, distance)
    assert len(edges) < len(fingerprints)


def test_thresholds_minimize_cost_without_false_negatives():
    costs = np.random.default_rng(4).exponential(size=(3, 5, 200)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for row_costs, thresholds in zip(
        costs.transpose(2, 0, 1), allocate_thresholds(costs).T
    ):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: row_costs[range(3), allocation].sum(),
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(5)
    bits = np.tile(rng.integers(2, size=(500, 4)), 16) ^ (rng.random((500, 64)) < 0.1)
    groups = group_correlated_bits(np.corrcoef(bits.T), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]
