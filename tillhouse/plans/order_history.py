"""Maintain the order status history (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import DayRange, RunDays, collect_distinct_days
from tillhouse.operators.history import merge_status_versions
from tillhouse.plans.warehouse import Warehouse


def merge_order_history(
    warehouse: Warehouse, days: RunDays = None, *, feed: DataFrame | None = None
) -> None:
    """Merge the new and changed orders of the run days into the stored status history.

    Days must be merged chronologically. The history is partitioned by order creation date. Orders
    reach a final status within days, so a merge rewrites only the few partitions ``feed`` affects.
    """
    days = DayRange.of(days)
    table = warehouse.order_history
    feed = feed or warehouse.trade["order_info"].read(days)
    valid_df = feed.filter(days.holds() & F.col("create_time").isNotNull())
    updates_df = valid_df.withColumn("created_on", F.to_date("create_time"))
    existing_df = table.read(collect_distinct_days(updates_df, "created_on"))
    table.write(merge_status_versions(existing_df, updates_df))


def order_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per order status version. The current version ends on 9999-12-31."""
    return warehouse.order_history.read().drop("created_on")
