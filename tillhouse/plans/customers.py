"""The nightly customer profile snapshot."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.days import DayRange, RunDays, day_literal, get_latest_day
from tillhouse.operators.customers import customer_profiles
from tillhouse.operators.trade_details import deduplicate_order_feed
from tillhouse.plans.warehouse import Warehouse


def write_customer_profiles(
    warehouse: Warehouse, days: RunDays = None, **given: DataFrame
) -> None:
    """Write a snapshot of every account's profile as of the last run day.

    A rerun overwrites only that day's partition. Run both nightly jobs first, or pass the inputs
    of :func:`tillhouse.operators.customers.customer_profiles` as keyword arguments.
    """
    history = DayRange.of(days).with_history()
    trade = warehouse.trade
    inputs = {
        "users": trade["user_info"].read(history),
        "starts": warehouse.starts.read(history),
        "orders": deduplicate_order_feed(trade["order_info"].read(history)),
        "payments": trade["payment_info"].read(history),
        "sold_lines": trade["order_detail"].read(history),
        "listed_skus": trade["sku_info"].read(history),
    } | given
    as_of = history.last if history.last < date.max else get_latest_day(inputs["users"])
    profiles_df = customer_profiles(as_of, **inputs).withColumn(
        "dt", day_literal(as_of)
    )
    warehouse.customer_profiles.replace_days(profiles_df, [as_of])
