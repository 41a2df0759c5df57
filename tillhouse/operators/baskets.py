"""Mine frequent itemsets with exact support counts for baskets of any size.

Itemsets are extended one item at a time, and only if they are already frequent. The working table
has one row per occurrence: a ``basket`` containing the sorted items in ``prefix`` and an ``item``
that sorts after them. Joining two occurrences on basket and prefix yields one of the next size.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_by_name
from tillhouse.sources.folders import materialize

# Baskets with more frequent items than this use lookups instead of a self-join where possible.
LARGE_BASKET_THRESHOLD = 256

_ITEMSET_KEYS = ("prefix", "item")
_GROUP_KEYS = ("prefix", "basket")


def find_frequent_pairs(
    purchases: DataFrame,
    min_baskets: int = 3,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find SKU pairs in at least ``min_baskets`` orders, with lift and confidence in each direction."""
    singletons = _build_singleton_itemsets(purchases)
    num_baskets = singletons.select(F.count_distinct("basket")).scalar()
    frequent_items = materialize(
        _filter_by_support(singletons, min_baskets), "frequent-products"
    )
    occurrences = _extend_itemsets(
        singletons.join(frequent_items, list(_ITEMSET_KEYS), "left_semi"),
        min_baskets,
        large_basket,
    )
    pairs = _filter_by_support(occurrences, min_baskets).selectExpr(
        "prefix[0] AS sku_a", "item AS sku_b", "basket_count AS pair_count"
    )
    for side in ("a", "b"):
        item_counts = frequent_items.selectExpr(
            f"item AS sku_{side}", f"basket_count AS count_{side}"
        )
        pairs = pairs.join(item_counts, f"sku_{side}")
    pair_count, count_a, count_b = (
        F.col(name).cast("double") for name in ("pair_count", "count_a", "count_b")
    )
    return pairs.select(
        "sku_a",
        "sku_b",
        "pair_count",
        "count_a",
        "count_b",
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count * num_baskets / (count_a * count_b)).alias("lift"),
    )


def find_frequent_itemsets(
    purchases: DataFrame,
    min_baskets: int = 5,
    max_size: int = 4,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` SKUs that appear in at least ``min_baskets`` orders."""

    def generate_itemsets_by_size() -> Iterator[DataFrame]:
        occurrences = _build_singleton_itemsets(purchases)
        for size in range(1, max_size):
            frequent_itemsets = materialize(
                _filter_by_support(occurrences, min_baskets), "frequent-sets"
            )
            if size > 1:
                yield frequent_itemsets
            frequent_occurrences = occurrences.join(
                frequent_itemsets, list(_ITEMSET_KEYS), "left_semi"
            )
            occurrences = _extend_itemsets(
                frequent_occurrences, min_baskets, large_basket
            )
        yield _filter_by_support(occurrences, min_baskets)

    itemset = F.array_append("prefix", F.col("item"))
    return union_by_name(*generate_itemsets_by_size()).select(
        F.array_join(itemset.cast("array<string>"), ",").alias("sku_ids"),
        F.size(itemset).alias("set_size"),
        "basket_count",
    )


def _build_singleton_itemsets(purchases: DataFrame) -> DataFrame:
    basket_items = materialize(
        purchases.selectExpr("order_id AS basket", "sku_id AS item"), "baskets"
    )
    return basket_items.withColumn("prefix", F.array().cast("array<bigint>"))


def _filter_by_support(occurrences: DataFrame, min_baskets: int) -> DataFrame:
    support_counts = occurrences.groupBy(*_ITEMSET_KEYS).agg(
        F.count("*").alias("basket_count")
    )
    return support_counts.filter(F.col("basket_count") >= min_baskets)


def _extend_itemsets(
    occurrences: DataFrame, min_baskets: int, large_basket: int
) -> DataFrame:
    """Extend itemsets by one item, returning all occurrences of any that could be frequent."""
    occurrences = materialize(occurrences, "occurrences")
    large_basket_sizes = (
        occurrences.groupBy(*_GROUP_KEYS).count().filter(F.col("count") > large_basket)
    )
    if large_basket_sizes.isEmpty():
        pairs = _generate_pairs(occurrences, occurrences, _GROUP_KEYS)
    else:
        with_sizes = occurrences.join(
            materialize(large_basket_sizes, "large-baskets"), list(_GROUP_KEYS), "left"
        )
        pairs = _generate_pruned_pairs(with_sizes, min_baskets, large_basket)
    return pairs.selectExpr(
        "array_append(prefix, first) AS prefix", "second AS item", "basket"
    )


def _generate_pairs(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return (
        left.select(*join_keys, F.col("item").alias("first"))
        .join(right.select(*join_keys, F.col("item").alias("second")), list(join_keys))
        .filter(F.col("first") < F.col("second"))
    )


def _generate_pruned_pairs(
    occurrences: DataFrame, min_baskets: int, large_basket: int
) -> DataFrame:
    """Generate pairs like ``_generate_pairs``, pruning large baskets (whose size is in ``count``).

    Self-joining a basket is quadratic in its size, so each item is excluded from its
    ``min_baskets - 1`` largest baskets above the threshold. A frequent pair appears in more baskets
    than that, and neither item is excluded from the smallest of them, so the pair is still
    generated. Candidate pairs are then looked up in the excluded baskets to get exact counts.
    """
    size_window = Window.partitionBy(*_ITEMSET_KEYS).orderBy(F.desc("count"), "basket")
    excluded = materialize(
        occurrences.filter(F.col("count").isNotNull())
        .withColumn("rank", F.row_number().over(size_window))
        .filter(F.col("rank") < min_baskets)
        .select(*_GROUP_KEYS, "item"),
        "withheld",
    )
    retained = materialize(
        occurrences.join(excluded, [*_GROUP_KEYS, "item"], "left_anti"), "offered"
    )

    # Split the remaining items of each large basket into blocks to avoid skew in the self-join.
    num_blocks = F.coalesce(F.ceil(F.col("count") / large_basket), F.lit(1))
    pairs = _generate_pairs(
        retained.withColumn("block", F.pmod(F.xxhash64("item"), num_blocks)),
        retained.withColumn(
            "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        ).hint("merge"),
        [*_GROUP_KEYS, "block"],
    )
    candidates = materialize(
        pairs.select("prefix", "first", "second").distinct(), "candidates"
    )
    return union_by_name(
        pairs,
        _look_up(candidates, "first", excluded, "second", occurrences),
        _look_up(candidates, "second", excluded, "first", retained),
    )


def _look_up(
    candidates: DataFrame,
    item_col: str,
    excluded: DataFrame,
    other_item_col: str,
    occurrences: DataFrame,
) -> DataFrame:
    """Find baskets with one item of a candidate in ``excluded`` and the other in ``occurrences``."""
    excluded_matches = candidates.join(
        excluded.withColumnRenamed("item", item_col), ["prefix", item_col]
    )
    other_items = occurrences.withColumnRenamed("item", other_item_col)
    return excluded_matches.join(
        other_items, [*_GROUP_KEYS, other_item_col], "left_semi"
    )
