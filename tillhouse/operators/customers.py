"""Customer profiles combining app usage and purchase history, with one row per account."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import DayRange
from tillhouse.functions.sums import sum_money, total
from tillhouse.functions.text import as_integer, null_if_empty
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.trade_details import join_snapshot


def customer_profiles(
    day: date,
    users: DataFrame,
    starts: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    sold_lines: DataFrame,
    listed_skus: DataFrame,
) -> DataFrame:
    """Build a profile for each account in the snapshot for ``day``, using data through that day.

    Partial aggregation reduces each source to one row per account before the sources are merged.
    """
    as_of_filter = DayRange(last=day).holds()
    order_amounts = orders.filter(as_of_filter).selectExpr(
        "user_id", "total_amount AS ordered", "dt"
    )
    facts = union_by_name(
        _aggregate_app_usage(starts.filter(as_of_filter)),
        _top_category(
            sold_lines.filter(as_of_filter), listed_skus.filter(as_of_filter)
        ),
        order_amounts,
        payments.filter(as_of_filter).selectExpr("user_id", "total_amount AS paid"),
        users.filter(DayRange(day, day).holds()).selectExpr(
            "id AS user_id", "id", "user_level"
        ),
    )
    return (
        facts.groupBy("user_id")
        .agg(
            F.max("id").alias("id"),
            F.max("user_level").alias("user_level"),
            F.max("source").alias("source"),
            total("active_days").alias("active_days"),
            F.max("last_active").alias("last_active"),
            total("device_count").alias("device_count"),
            F.count("dt").alias("order_count"),
            sum_money("ordered").alias("order_amount"),
            F.max("dt").alias("last_order"),
            sum_money("paid").alias("payment_amount"),
            F.max("top_category1_id").alias("top_category1_id"),
        )
        .dropna(subset="id")
        .drop("id")
    )


def find_closed_accounts(users: DataFrame) -> DataFrame:
    """Return each ``user_id`` present in an earlier daily snapshot but missing from the latest."""
    last_seen = users.groupBy(F.col("id").alias("user_id")).agg(F.max("dt").alias("dt"))
    return last_seen.filter(F.col("dt") < users.select(F.max("dt")).scalar()).select(
        "user_id"
    )


def _aggregate_app_usage(starts: DataFrame) -> DataFrame:
    first_source = F.min(
        F.when(F.isnotnull("source"), F.struct("dt", "log_id", "source"))
    )
    return (
        starts.withColumn("user_id", as_integer("user_id"))
        .dropna(subset="user_id")
        .groupBy("user_id", "dt", null_if_empty("mid_id").alias("device"))
        .agg(first_source.alias("first"))
        .groupBy("user_id")
        .agg(
            F.min("first")["source"].alias("source"),
            F.count_distinct("dt").alias("active_days"),
            F.max("dt").alias("last_active"),
            F.count_distinct("device").alias("device_count"),
        )
    )


def _top_category(sold_lines: DataFrame, listed_skus: DataFrame) -> DataFrame:
    """Return each buyer's level-1 category with the most order lines; ties go to the lowest ID."""
    lines = join_snapshot(
        sold_lines, "sku_id", listed_skus, "category1_id", spread_by="order_id"
    )
    grouped = (
        lines.select("user_id", "category1_id")
        .dropna()
        .groupBy("user_id", "category1_id")
    )
    top_category_id = F.min(F.struct(-F.col("count"), "category1_id"))["category1_id"]
    return (
        grouped.count()
        .groupBy("user_id")
        .agg(top_category_id.alias("top_category1_id"))
    )
