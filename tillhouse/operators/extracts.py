"""Daily extracts from the trade database. Each extract stores its date in ``dt``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import ALL_DAYS, DayRange, day_literal


def extract_placed_orders(orders: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return one row per order created within ``days``, with its creation date as ``dt``."""
    return orders.filter(days.holds_time("create_time")).withColumn(
        "dt", F.to_date("create_time")
    )


def extract_changed_orders(orders: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return a row for each order's creation date and, if different, its last update date."""
    change_dates = F.array_distinct(
        F.array(F.to_date("create_time"), F.to_date("operate_time"))
    )
    return (
        orders.filter(days.holds_time("create_time") | days.holds_time("operate_time"))
        .withColumn("dt", F.explode(change_dates))
        .filter(days.holds())
    )


def extract_order_lines(placed_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Inner join order lines to ``placed_orders``, adding the user, creation time and date."""
    headers = placed_orders.select(
        F.col("id").alias("order_id"), "user_id", "create_time", "dt"
    )
    product_columns = ("sku_id", "sku_name", "order_price", "sku_num")
    joined = order_lines.join(headers, "order_id")
    return joined.select(
        "id", "order_id", "user_id", *product_columns, "create_time", "dt"
    )


def filter_by_order_id_range(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter ``order_lines`` to the ID range of ``orders``.

    Order lines have no date column. Order IDs increase over time, so this filter lets a database
    index or Parquet statistics skip nearly all lines from other days.
    """
    min_id, max_id = orders.agg(F.min("id"), F.max("id")).first()
    return order_lines.filter(F.col("order_id").between(F.lit(min_id), F.lit(max_id)))


def extract_payments(payments: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Return the payments made within ``days``, with the payment date as ``dt``."""
    payments_in_range = payments.filter(days.holds_time("payment_time"))
    return payments_in_range.withColumn("dt", F.to_date("payment_time"))


def build_daily_snapshots(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build a full snapshot of an undated table for each date in ``days``."""
    return df.withColumn(
        "dt", F.explode(F.array(*map(day_literal, days)).cast("array<date>"))
    )
