"""Tests for frequent itemset mining, checked against brute-force subset enumeration."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.support import create_df, collect_sorted_rows
from tillhouse.operators.baskets import find_frequent_pairs, find_frequent_itemsets


def purchases(spark, baskets):
    rows = [
        (order_id, sku) for order_id, basket in enumerate(baskets) for sku in basket
    ]
    return create_df(spark, "order_id bigint, sku_id bigint", rows)


@pytest.mark.parametrize("large_basket", [1, 6, 100])
def test_itemset_counts_are_exact_for_any_large_basket_threshold(spark, large_basket):
    rng = Random(6)
    baskets = [sorted(rng.sample(range(-2, 14), rng.randint(1, 11))) for _ in range(40)]
    expected_counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(basket, size)
    )
    itemsets_df = find_frequent_itemsets(
        purchases(spark, baskets), large_basket=large_basket
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (",".join(map(str, subset)), len(subset), count)
        for subset, count in expected_counts.items()
        if count >= 5
    )


def test_basket_with_all_skus_is_counted_without_pair_explosion(spark):
    # Generating all pairs for the first basket would produce five billion rows.
    skus = range(100_000)
    baskets = [skus, *([sku] for sku in skus), *([sku] for sku in skus), [3, 4], [3, 4]]
    (pair,) = find_frequent_pairs(purchases(spark, baskets)).collect()
    assert pair[:5] == (3, 4, 3, 5, 5)
    assert pair.lift == pytest.approx(3 * len(baskets) / 25)
