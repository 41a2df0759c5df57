"""Forecast daily orders for each top-level category.

Individual categories are too noisy to estimate weekly seasonality, so it is pooled across all
categories: a forecast is the weekday's baseline total multiplied by the category's level. The level
is a long-term average that shifts towards the last week's average when the difference is
statistically significant, e.g. after a best seller is delisted. Outlier days, such as promotions,
are excluded.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import day_literal, shift_date
from tillhouse.operators.trade_details import join_snapshot

HORIZON_DAYS = 7

_HALF_LIFE_DAYS = 21
# A day is an outlier if its total differs from the weekday median by more than this factor.
_OUTLIER_RATIO = 1.75
# The last week gets 50% weight when it is this many standard deviations from the long-term average.
_SIGNIFICANCE_STDDEVS = 3


def daily_demand(order_lines: DataFrame, sku_snapshots: DataFrame) -> DataFrame:
    """Count distinct ``orders`` per day and top-level category. The result is small at any volume."""
    return (
        join_snapshot(
            order_lines, "sku_id", sku_snapshots, "category1_id", spread_by="order_id"
        )
        .filter(F.col("category1_id").isNotNull())
        .groupBy("category1_id", "dt")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def forecast_demand(
    demand: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Fit on data through ``cutoff`` and return ``forecast`` and ``actual`` for the following days."""
    history = demand.filter(F.col("dt") <= day_literal(cutoff))
    baseline_days = _weight_baseline_days(history, cutoff)
    forecast_dates = F.sequence(
        day_literal(shift_date(cutoff, 1)),
        day_literal(shift_date(cutoff, horizon_days)),
    )
    return (
        _estimate_category_levels(history, baseline_days)
        .withColumn("dt", F.explode(forecast_dates))
        .withColumn("weekday", F.weekday("dt"))
        .join(
            baseline_days.select("weekday", "usual_total").distinct(), "weekday", "left"
        )
        .join(demand, ["category1_id", "dt"], "left")
        .select(
            "category1_id",
            "dt",
            F.coalesce("orders", F.lit(0)).alias("actual"),
            F.coalesce(F.col("level") * F.col("usual_total"), F.lit(0.0)).alias(
                "forecast"
            ),
        )
    )


def _weight_baseline_days(history: DataFrame, cutoff: date) -> DataFrame:
    """Return non-outlier days with their baseline ``usual_total`` and ``long``/``recent`` weights."""
    total = F.col("total")
    weekday_window = Window.partitionBy("weekday")
    median = F.percentile_approx(total, 0.5).over(weekday_window)
    age_days = F.datediff(day_literal(cutoff), "dt")
    return (
        history.groupBy("dt", F.weekday("dt").alias("weekday"))
        .agg(F.sum("orders").alias("total"))
        .withColumn(
            "is_ordinary",
            total.between(median / _OUTLIER_RATIO, median * _OUTLIER_RATIO),
        )
        .filter("is_ordinary")
        .select(
            "dt",
            "weekday",
            F.avg(total).over(weekday_window).alias("usual_total"),
            F.pow(0.5, age_days / _HALF_LIFE_DAYS).alias("long"),
            (age_days < 7).cast("double").alias("recent"),
        )
    )


def _estimate_category_levels(
    history: DataFrame, baseline_days: DataFrame
) -> DataFrame:
    """Estimate each category's ``level``: its orders as a fraction of the baseline total."""
    weight_cols = ("long", "recent")
    baseline_totals = {
        f"{weight}_usual": baseline_days.select(
            F.sum(F.col(weight) * F.col("usual_total"))
        ).scalar()
        for weight in weight_cols
    }
    weighted_sums = (
        history.join(baseline_days, "dt", "left")
        .groupBy("category1_id")
        .agg(
            *(
                F.sum(F.col(weight) * F.col("orders")).alias(weight)
                for weight in weight_cols
            )
        )
        .withColumns(baseline_totals)
    )
    long_term_level, recent_level = (
        F.try_divide(weight, f"{weight}_usual") for weight in weight_cols
    )
    # Order counts are approximately Poisson distributed, so the variance equals the mean.
    expected_orders = long_term_level * F.col("recent_usual")
    z_squared = (F.col("recent") - expected_orders) ** 2 / (expected_orders + 1)
    blend_weight = z_squared / (z_squared + _SIGNIFICANCE_STDDEVS**2)
    level = (1 - blend_weight) * long_term_level + blend_weight * F.coalesce(
        recent_level, long_term_level
    )
    return weighted_sums.select("category1_id", level.alias("level"))
