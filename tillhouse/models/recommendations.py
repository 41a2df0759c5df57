"""Recommend products that a buyer has not yet purchased.

Uses item-based collaborative filtering (Deshpande and Karypis, 2004). Two products are similar when
multiple buyers have purchased both, at any time. A candidate's score is the maximum, over the
buyer's purchased products, of similarity multiplied by order count. Unscored products are ranked by
popularity. This defines a full ranking for every buyer, whose exact top k is computed without
scoring every buyer-product pair.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.grouping import (
    union_by_name,
    top_per_group,
    with_group_totals,
    salted_left_join,
)
from tillhouse.operators.ordering import with_exclusive_prefix_sum
from tillhouse.sources.folders import IterationCheckpointer, materialize

# Shrink similarity for products with few buyers and penalise it for very popular products.
_PRIOR_BUYERS = 3
_POPULARITY_DISCOUNT = 0.25


def recommend(purchases: DataFrame, size: int = 10) -> DataFrame:
    """Return each buyer's top ``size`` products, with ``rank``, among those only others purchased."""
    order_counts = materialize(
        purchases.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "sku_id")
        .agg(F.count("*").alias("orders")),
        "bought",
    )
    # From here on, products are keyed by their popularity rank (the "place" column).
    products = materialize(_rank_by_popularity(order_counts), "products")
    purchased = salted_left_join(
        order_counts, products, ["sku_id"], spread_by="user_id"
    )
    purchased = materialize(purchased.select("user_id", "place", "orders"), "owned")
    popular = _get_popular_candidates(purchased, size).filter(
        F.col("place") < products.count()
    )
    top_k = _refine_top_k(
        popular,
        purchased,
        materialize(_build_similarity_lists(purchased, size), "likeness"),
        size,
    )
    return salted_left_join(top_k, products, ["place"], "user_id").select(
        "user_id", "rank", "sku_id"
    )


def _rank_by_popularity(order_counts: DataFrame) -> DataFrame:
    """Assign each product a zero-based rank, ``place``, in descending order of ``buyers``."""
    products = order_counts.groupBy("sku_id").agg(F.count("*").alias("buyers"))
    return with_exclusive_prefix_sum(
        products, [F.desc("buyers"), "sku_id"], F.lit(1), "place"
    )


def _get_popular_candidates(purchased: DataFrame, size: int) -> DataFrame:
    """Return candidate ranks covering each buyer's ``size`` most popular unpurchased products.

    For a buyer with ``count`` purchased products, these fall within the first ``count + size``
    ranks. Each is either in the top ``size`` or at most ``size`` ranks after a purchased product.
    """
    buyers = purchased.groupBy("user_id").count()
    popular_purchases = purchased.join(buyers, "user_id").filter(
        F.col("place") < F.col("count") + size
    )
    start_ranks = union_by_name(
        popular_purchases, buyers.withColumn("place", F.lit(-1))
    )
    candidate_rank = F.explode(F.sequence(F.col("place") + 1, F.col("place") + size))
    return start_ranks.select("user_id", candidate_rank.alias("place"))


def _build_similarity_lists(purchased: DataFrame, size: int) -> DataFrame:
    """Rank each product's neighbours by descending similarity, in batches of increasing size."""
    user_baskets = purchased.selectExpr("user_id AS order_id", "place AS sku_id")
    pairs = find_frequent_pairs(user_baskets, min_baskets=2).selectExpr(
        "pair_count",
        """stack(2, sku_a, count_a, sku_b, count_b, sku_b, count_b, sku_a, count_a)
           AS (place, buyers, neighbour, neighbour_buyers)""",
    )
    discount = (F.col("buyers") + _PRIOR_BUYERS) * F.pow(
        "neighbour_buyers", _POPULARITY_DISCOUNT
    )
    similarities = pairs.select(
        "place", "neighbour", (F.col("pair_count") / discount).alias("likeness")
    )
    ranked = with_exclusive_prefix_sum(
        similarities, ["place", F.desc("likeness"), "neighbour"], F.lit(1), "row"
    )
    ranked = with_group_totals(
        ranked, ["place"], "neighbour", first_row=(F.min, F.col("row"))
    )
    batch_index = F.floor(F.log(4.0, 1 + (F.col("row") - F.col("first_row")) / size))
    similarity_lists = materialize(
        ranked.select(*similarities.columns, batch_index.alias("stretch")), "stretches"
    )
    min_similarity = (F.min, F.col("likeness"))
    return with_group_totals(
        similarity_lists, ["place", "stretch"], "neighbour", least=min_similarity
    )


def _refine_top_k(
    top_k: DataFrame, purchased: DataFrame, similarity_lists: DataFrame, size: int
) -> DataFrame:
    """Scan the similarity lists of each buyer's products until ``top_k`` can no longer change.

    Implements the threshold algorithm (Fagin, Lotem and Naor, 2003): a list is pruned for a buyer
    once its remaining entries are guaranteed to score below the buyer's k-th best product.
    """
    top_k_checkpointer = IterationCheckpointer("rankings")
    active_checkpointer = IterationCheckpointer("open-lists")
    active_lists = purchased
    for batch_index in count():
        batch = similarity_lists.filter(F.col("stretch") == batch_index)
        neighbours = salted_left_join(active_lists, batch, ["place"], "user_id").dropna(
            subset="neighbour"
        )
        scored = neighbours.selectExpr(
            "user_id", "neighbour AS place", "orders * likeness AS score"
        )
        candidates = (
            union_by_name(top_k, scored, purchased)
            .groupBy("user_id", "place")
            .agg(F.max("score").alias("score"), F.count("orders").alias("owned"))
            .filter(F.col("owned") == 0)
        )
        order_by = [F.desc_nulls_last("score"), "place"]
        top_k = top_k_checkpointer.store(
            top_per_group(candidates, ["user_id"], order_by, size)
        )
        score_thresholds = top_k.filter(F.col("rank") == size).select(
            "user_id", "score"
        )
        remaining_lists = (
            neighbours.select(*purchased.columns, "least")
            .distinct()
            .join(score_thresholds, "user_id", "left")
            .filter("orders * least >= coalesce(score, 0)")
        )
        active_lists = active_checkpointer.store(
            remaining_lists.select(*purchased.columns)
        )
        if active_lists.isEmpty():
            return top_k
