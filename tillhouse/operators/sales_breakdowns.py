"""Sales breakdowns by category and buyer demographics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.periods import (
    start_of_week,
    format_month,
    tumbling_window_start,
)
from tillhouse.functions.sums import line_amount, sum_money, total
from tillhouse.operators.grouping import top_per_group
from tillhouse.operators.trade_details import join_snapshot

_CATEGORY_IDS = ("category1_id", "category2_id", "category3_id")


def category_rollup(order_lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Roll up monthly orders, buyers, units and amount to each ``level`` of the category tree.

    Level 0 is the monthly total. Lines of unlisted SKUs form a null group at levels 1 to 3.
    """
    lines = join_snapshot(
        order_lines, "sku_id", sku_dim, *_CATEGORY_IDS, spread_by="order_id"
    )
    order_keys = ("mn", "user_id", "order_id")
    grouping_sets = [
        [*order_keys, *_CATEGORY_IDS[:depth]] for depth in range(len(_CATEGORY_IDS) + 1)
    ]
    category_keys = ("mn", "level", *_CATEGORY_IDS)
    sums = (total("units").alias("units"), sum_money("amount").alias("amount"))
    # An order has one buyer, so aggregating by order, then buyer, then category gives both distinct
    # counts without expanding every row once per distinct aggregate.
    return (
        lines.withColumns({"mn": format_month("dt"), "units": F.col("sku_num")})
        .withColumn("amount", line_amount())
        .groupingSets(grouping_sets, *order_keys, *_CATEGORY_IDS)
        .agg((len(_CATEGORY_IDS) - F.bit_count(F.grouping_id())).alias("level"), *sums)
        .groupBy(*category_keys, "user_id")
        .agg(F.count("*").alias("orders"), *sums)
        .groupBy(*category_keys)
        .agg(
            total("orders").alias("order_count"),
            F.count("user_id").alias("buyer_count"),
            *sums,
        )
    )


def hourly_category_sales(order_lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Aggregate orders, lines and amount by hour and top-level category (null if unlisted)."""
    lines = join_snapshot(
        order_lines, "sku_id", sku_dim, "category1_id", spread_by="order_id"
    )
    return lines.groupBy(
        tumbling_window_start("create_time", 3600).alias("hour_start"), "category1_id"
    ).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count("*").alias("line_count"),
        sum_money(line_amount()).alias("amount"),
    )


def top_skus(order_lines: DataFrame, sku_dim: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` listed SKUs by sales amount for each week and top-level category."""
    daily_sales = order_lines.groupBy("dt", "sku_id").agg(
        F.sum("sku_num").alias("units"), F.sum(line_amount()).alias("amount")
    )
    weekly_sales = (
        join_snapshot(daily_sales, "sku_id", sku_dim, "category1_id")
        .filter(F.col("category1_id").isNotNull())
        .groupBy(start_of_week("dt").alias("monday"), "category1_id", "sku_id")
        .agg(total("units").alias("units"), sum_money("amount").alias("amount"))
    )
    return top_per_group(
        weekly_sales, ["monday", "category1_id"], [F.desc("amount"), "sku_id"], top_n
    )


def repurchase_intervals(order_lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Summarize the days between a buyer's consecutive purchases in each top-level category.

    Gaps are whole days, so a category's gaps reduce to a small histogram with an exact median.
    """
    buyer_window = Window.partitionBy("user_id", "category1_id").orderBy("dt")
    histogram = (
        join_snapshot(
            order_lines, "sku_id", sku_dim, "category1_id", spread_by="order_id"
        )
        .select("user_id", "category1_id", "dt")
        .dropna()
        .distinct()
        .withColumn("gap", F.datediff("dt", F.lag("dt").over(buyer_window)))
        .dropna()
        .groupBy("category1_id", "gap")
        .count()
    )
    gap = F.col("gap")
    count = F.col("count")
    category_window = Window.partitionBy("category1_id")
    reaches_median = F.sum(count).over(category_window.orderBy("gap")) * 2 >= F.sum(
        count
    ).over(category_window)
    return (
        histogram.withColumn("reaches_half", reaches_median)
        .groupBy("category1_id")
        .agg(
            F.sum(count).alias("repurchases"),
            (F.sum(gap * count) / F.sum(count)).alias("mean_days"),
            F.min(F.when(F.col("reaches_half"), gap)).alias("median_days"),
            (total(F.when(gap <= 7, count)) / F.sum(count)).alias("within_week_share"),
        )
    )


def demographic_sales(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate monthly sales by buyer gender, ten-year age band and level as of the order date."""

    def to_yyyymmdd(date_column: str) -> Column:
        return (
            F.year(date_column) * 10_000
            + F.month(date_column) * 100
            + F.dayofmonth(date_column)
        )

    # With dates encoded as yyyyMMdd integers, a difference of 100,000 is one full decade.
    decades = F.floor((to_yyyymmdd("dt") - to_yyyymmdd("birthday")) / 100_000)
    age_band = F.when(F.col("birthday") <= F.col("dt"), decades * 10).cast("int")
    # Pre-aggregate to one row per buyer and day so that resellers do not skew the join.
    daily_buyer_totals = orders.groupBy("user_id", "dt").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("amount")
    )
    return (
        join_snapshot(
            daily_buyer_totals, "user_id", users, "gender", "birthday", "user_level"
        )
        .groupBy(
            format_month("dt").alias("mn"),
            "gender",
            age_band.alias("age_band"),
            "user_level",
        )
        .agg(
            total("orders").alias("order_count"),
            F.count_distinct("user_id").alias("buyer_count"),
            sum_money("amount").alias("amount"),
        )
    )
