"""Rank products by their PageRank centrality in shoppers' click paths."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_by_name, salted_left_join
from tillhouse.operators.ordering import with_previous
from tillhouse.sources.folders import IterationCheckpointer, cached, materialize

DAMPING = 0.85
LINKS_PER_PARTITION = 50_000

_STEPS_PER_EXTRAPOLATION = 7


def count_click_transitions(clicks: DataFrame) -> DataFrame:
    """Count ``source`` to ``target`` transitions between a device's consecutive clicks in a day.

    Every clicked product appears as a ``target``. ``source`` is null for the first click in a path
    and for consecutive clicks on the same product.
    """
    partition_keys = ["dt", "mid_id"]
    order_by = ["time_ms", "log_id", "position"]
    valid_clicks = clicks.filter((F.col("mid_id") != "") & F.col("time_ms").isNotNull())
    paths = with_previous(
        valid_clicks.select(*partition_keys, *order_by, "sku_id"),
        partition_keys,
        order_by,
        "sku_id",
        "previous",
    )
    source = F.when(F.col("previous") != F.col("sku_id"), F.col("previous"))
    transitions = paths.groupBy(source.alias("source"), F.col("sku_id").alias("target"))
    return transitions.agg(F.count("*").alias("weight"))


def page_rank(
    transitions: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 0.001,
    links_per_part: int = LINKS_PER_PARTITION,
) -> DataFrame:
    """Compute the weighted PageRank of each ``target`` to within a relative ``tolerance``.

    The solution of ``score = 1 + damping * inflow(score)`` is proportional to the PageRank, so
    iterations need no global normalisation. The stopping criterion uses the fact that once no score
    changes by more than ``e``, every score is within relative error ``e`` of that solution.

    Plain iteration converges slowly, so it is accelerated with reduced rank extrapolation: every
    few steps, the iterates are combined using the weights that minimise the residual.
    """
    links = build_weighted_links(
        materialize(transitions, "moves"), damping, links_per_part
    )
    # Cache the links partitioned and sorted by join key to avoid a shuffle and sort per iteration.
    num_partitions = int(
        transitions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_links = materialize(links, "links").repartition(
        num_partitions, "source", "part"
    )
    with cached(
        partitioned_links.sortWithinPartitions("source", "part")
    ) as sorted_links:
        return _iterate_until_converged(sorted_links, tolerance)


def _iterate_until_converged(links: DataFrame, tolerance: float) -> DataFrame:
    checkpointer = IterationCheckpointer("scores")
    scores = links.filter(F.isnull("share")).selectExpr(
        "source", "parts", "1D AS score"
    )
    score_cols = [f"score_{step}" for step in range(_STEPS_PER_EXTRAPOLATION + 1)]
    iterates = [F.col(name) for name in score_cols[1:]]
    residuals = [
        F.col(next_col) - F.col(prev_col) for prev_col, next_col in pairwise(score_cols)
    ]
    while True:
        score_history = checkpointer.store(_propagate_scores(links, scores, score_cols))
        weights = _solve_least_squares_weights(score_history, residuals)
        extrapolated = _weighted_sum(iterates, weights)
        abs_residual = F.abs(_weighted_sum(residuals, weights))
        max_residual, total_score, use_extrapolated = score_history.agg(
            F.max(abs_residual),
            F.sum(extrapolated),
            F.sum(abs_residual) <= F.sum(F.abs(residuals[-1])),
        ).first()
        # Normalising by the total can double the error, so use a tighter bound.
        if max_residual is None or max_residual <= tolerance / (2 + tolerance):
            return score_history.select(
                "source", extrapolated / F.lit(total_score)
            ).toDF("sku_id", "score")
        # Every step reduces the L1 residual, so keeping the better estimate guarantees convergence.
        scores = score_history.select(
            "source", "parts", extrapolated if use_extrapolated else iterates[-1]
        )


def build_weighted_links(
    transitions: DataFrame, damping: float, links_per_part: int
) -> DataFrame:
    """Compute the ``share`` of each source's score that propagates to each target.

    To avoid skew from products with a high out-degree, each source's links are hashed into
    ``parts`` buckets of about ``links_per_part`` links. Every product also gets a self-loop with a
    null share, which keeps it in the scores table.
    """
    edges = transitions.filter(F.col("source").isNotNull())
    num_parts = F.greatest(F.ceil(F.count("weight") / links_per_part), F.lit(1))
    products = (
        union_by_name(edges, transitions.selectExpr("target AS source"))
        .groupBy("source")
        .agg(F.sum("weight").alias("outflow"), num_parts.alias("parts"))
    )
    share = (damping * F.col("weight") / F.col("outflow")).alias("share")
    outgoing_edges = salted_left_join(edges, products, ["source"], spread_by="target")
    return union_by_name(
        outgoing_edges.select("source", "target", "parts", share),
        products.selectExpr("source", "source AS target", "parts"),
    ).withColumn("part", F.pmod(F.xxhash64("target"), "parts"))


def _propagate_scores(
    links: DataFrame, scores: DataFrame, score_cols: Sequence[str]
) -> DataFrame:
    """Return ``scores`` in the first of ``score_cols`` and successive iterations in the rest.

    The links are not reshuffled. Each step shuffles only the scores, replicated once per part, and
    the partial sums.
    """
    score_history = scores.toDF("source", "parts", score_cols[0])
    part_expr = "explode(sequence(0, parts - 1)) AS part"
    for step, (prev_col, next_col) in enumerate(pairwise(score_cols), start=1):
        passthrough_cols = ("parts", *score_cols[:step])
        passthrough_exprs = (
            f"max(if(share IS NULL, {name}, NULL)) AS {name}"
            for name in passthrough_cols
        )
        next_score_expr = f"1 + coalesce(sum(share * {prev_col}), 0) AS {next_col}"
        score_history = (
            links.join(
                score_history.selectExpr("source", part_expr, *score_cols[:step]),
                ["source", "part"],
            )
            .groupBy(F.col("target").alias("source"))
            .agg(*map(F.expr, (*passthrough_exprs, next_score_expr)))
        )
    return score_history


def _solve_least_squares_weights(
    df: DataFrame, residuals: Sequence[Column]
) -> list[float]:
    """Return weights that sum to 1 and minimise the L2 norm of the weighted sum of ``residuals``."""
    residual_cols = [f"change_{step}" for step in range(len(residuals))]
    dot_product_exprs = (
        f"coalesce(sum({a} * {b}), 0)" for a in residual_cols for b in residual_cols
    )
    dot_products = (
        df.select(*residuals)
        .toDF(*residual_cols)
        .selectExpr(*dot_product_exprs)
        .first()
    )
    gram = np.reshape(tuple(dot_products), (len(residual_cols), len(residual_cols)))
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return [0.0] * (len(residuals) - 1) + [1.0]
    # Later residuals are much smaller and nearly collinear, so scale and regularise the system.
    scaled_gram = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(residuals))
    weights = np.linalg.solve(scaled_gram, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _weighted_sum(columns: Sequence[Column], weights: Sequence[float]) -> Column:
    return sum(column * weight for column, weight in zip(columns, weights, strict=True))
