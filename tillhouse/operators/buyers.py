"""Compute buyer value metrics from placed orders. Orders without a user ID are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.periods import start_of_week
from tillhouse.functions.sums import MONEY_TOTAL_TYPE, sum_money
from tillhouse.operators.ordering import with_exclusive_prefix_sum
from tillhouse.sources.folders import materialize

SCORE_LEVELS = 5


def buyer_totals(orders: DataFrame) -> DataFrame:
    """Return each buyer's recency (days before the latest order overall), order count and spend."""
    buyers = materialize(
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("dt").alias("last_dt"),
            F.count("*").alias("frequency"),
            sum_money("total_amount").alias("monetary"),
        ),
        "buyers",
    )
    recency = F.datediff(buyers.select(F.max("last_dt")).scalar(), "last_dt")
    return buyers.select(
        "user_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value.

    Scores are exact quintiles: each full 20% of buyers ranking strictly lower adds one point, so
    ties get the same score. Only distinct values are sorted to find the quintile boundaries.
    """
    buyers = buyer_totals(orders)
    metrics = {
        "r_score": (-F.col("recency_days")).cast(MONEY_TOTAL_TYPE),
        "f_score": F.col("frequency").cast(MONEY_TOTAL_TYPE),
        "m_score": F.col("monetary"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    value_counts = metric_values.groupBy("score", "value").count()
    # Each metric counts every buyer once, so the modulo resets the prefix sum for each metric.
    level = F.expr(f"int(1 + {SCORE_LEVELS} * (ahead % everyone) div everyone)")
    lower_bounds = (
        with_exclusive_prefix_sum(
            value_counts, ["score", "value"], F.col("count"), "ahead"
        )
        .withColumn("everyone", buyers.select(F.count("*")).scalar())
        .groupBy("score", level.alias("level"))
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def score_metric(name: str) -> Column:
        metric_bounds = (bound for bound in lower_bounds if bound.score == name)
        matched_levels = (
            F.when(metrics[name] >= bound.value, bound.level) for bound in metric_bounds
        )
        return F.array_max(F.array(F.lit(1), *matched_levels))

    return buyers.withColumns({name: score_metric(name) for name in metrics})


def cohort_value(orders: DataFrame) -> DataFrame:
    """Compute weekly and cumulative spend per first-order cohort, including weeks without orders."""
    first_week = F.min("week").over(Window.partitionBy("user_id"))
    weekly_totals = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", start_of_week("dt").alias("week"))
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn("cohort_monday", first_week)
        .groupBy("cohort_monday", "week")
        .agg(F.count("*").alias("buyer_count"), sum_money("amount").alias("amount"))
    )
    # An unpartitioned window is safe here: there is only one row per cohort and week.
    latest_week = F.max("week").over(Window.partitionBy())
    cohort_window = Window.partitionBy("cohort_monday").orderBy("week")
    running_totals = weekly_totals.withColumn("latest_week", latest_week).withColumns(
        {
            "cohort_size": F.first("buyer_count").over(cohort_window),
            "cumulative_amount": F.sum("amount").over(cohort_window),
            "holds_until": F.coalesce(
                F.date_sub(F.lead("week").over(cohort_window), 7), "latest_week"
            ),
        }
    )

    def zero_fill_gaps(column: str) -> Column:
        return (
            F.when(F.col("shown") == F.col("week"), F.col(column))
            .otherwise(0)
            .alias(column)
        )

    report_weeks = F.sequence("week", "holds_until", F.expr("INTERVAL 7 DAYS"))
    return running_totals.withColumn("shown", F.explode(report_weeks)).select(
        "cohort_monday",
        (F.datediff("shown", "cohort_monday") / 7).cast("int").alias("week_offset"),
        "cohort_size",
        zero_fill_gaps("buyer_count"),
        zero_fill_gaps("amount"),
        "cumulative_amount",
        (F.col("cumulative_amount").cast("double") / F.col("cohort_size")).alias(
            "value_per_buyer"
        ),
    )
