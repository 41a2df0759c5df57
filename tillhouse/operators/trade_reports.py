"""Daily trade reports: GMV, conversion, brand repurchase and payment reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import ALL_DAYS, DayRange
from tillhouse.functions.periods import format_month
from tillhouse.functions.sums import sum_money, total
from tillhouse.operators.grouping import union_by_name

# Minimum number of order lines for a buyer to count in each repurchase metric.
_MIN_LINES_BY_METRIC = {"buycount": 1, "buy_twice": 2, "buy_three": 3}


def daily_gmv(user_actions: DataFrame) -> DataFrame:
    """Compute order count, order value and amount paid for each day with an order or a payment."""
    trade_actions = user_actions.filter(
        (F.col("order_count") > 0) | (F.col("payment_count") > 0)
    )
    return trade_actions.groupBy("dt").agg(
        total("order_count").alias("gmv_count"),
        sum_money("order_amount").alias("gmv_amount"),
        sum_money("payment_amount").alias("payment_amount"),
    )


def conversion_funnel(visitors: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Count daily active devices, ordering users and paying users, with stage conversion ratios.

    ``visitors`` has the ``day_count`` of active devices per ``dt``. The stages are counted
    independently, so a ratio can exceed 1.
    """
    has_order = F.col("order_count") > 0
    has_payment = F.col("payment_count") > 0
    stages = union_by_name(
        visitors.select("dt", "day_count"), user_actions.filter(has_order | has_payment)
    )
    devices = total("day_count")
    order_users = F.count_if(has_order)
    payment_users = F.count_if(has_payment)
    return stages.groupBy("dt").agg(
        devices.alias("visitors"),
        order_users.alias("order_users"),
        F.try_divide(order_users, devices).alias("order_ratio"),
        payment_users.alias("payment_users"),
        F.try_divide(payment_users, order_users).alias("payment_ratio"),
    )


def brand_repurchase(sales: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Count month-to-date buyers with 1+, 2+ and 3+ order lines, per brand and top-level category.

    ``sales`` is the sale detail table. The result covers each of ``days`` with a sale. Thresholds
    apply to lines, not orders, so two products of a brand in one order are a repurchase. A buyer is
    counted once, on the day they reach a threshold, and the counts accumulate through the month.
    """
    sales = sales.filter(days.month_to_date().holds()).withColumn(
        "month", F.trunc("dt", "month")
    )
    brand_month_keys = ("tm_id", "category1_id", "month")
    buyer_window = Window.partitionBy(*brand_month_keys, "user_id").orderBy("dt")
    running_total = F.col("so_far")
    previous_total = F.col("so_far") - F.col("lines")
    daily_increments = (
        sales.groupBy(*brand_month_keys, "category1_name", "user_id", "dt")
        .agg(F.sum("order_count").alias("lines"))
        .withColumn("so_far", F.sum("lines").over(buyer_window))
        .groupBy(*brand_month_keys, "category1_name", "dt")
        .agg(
            *(
                F.count_if(
                    (previous_total < min_lines) & (running_total >= min_lines)
                ).alias(name)
                for name, min_lines in _MIN_LINES_BY_METRIC.items()
            )
        )
    )
    brand_window = Window.partitionBy(*brand_month_keys).orderBy("dt")
    valid_until = F.coalesce(
        F.date_sub(F.lead("dt").over(brand_window), 1), F.last_day("dt")
    )
    sale_days = (
        sales.filter(days.holds()).select(F.col("dt").alias("stat_date")).distinct()
    )
    return (
        daily_increments.withColumns(
            {name: F.sum(name).over(brand_window) for name in _MIN_LINES_BY_METRIC}
        )
        .withColumn("holds_until", valid_until)
        .withColumn("stat_date", F.explode(F.sequence("dt", "holds_until")))
        .join(sale_days, "stat_date", "left_semi")
        .select(
            "stat_date",
            format_month("stat_date").alias("stat_mn"),
            F.col("tm_id").alias("sku_tm_id"),
            F.col("category1_id").alias("sku_category1_id"),
            F.col("category1_name").alias("sku_category1_name"),
            "buycount",
            "buy_twice",
            F.try_divide("buy_twice", "buycount").alias("buy_twice_ratio"),
            "buy_three",
            F.try_divide("buy_three", "buycount").alias("buy_three_ratio"),
        )
    )


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order's amount with its payments. Exact duplicate payments count once.

    Payments for an unknown order also get a row; those with a null order id are grouped into one.
    """
    order_entries = orders.select(
        F.col("id").alias("order_id"),
        F.col("total_amount").alias("owed"),
        F.lit(True).alias("due"),
    )
    payment_entries = payments.distinct().select(
        "order_id", F.col("total_amount").alias("paid"), F.lit(False).alias("due")
    )
    order_amount = F.max("owed")
    paid_amount = sum_money("paid")
    payment_count = F.count_if(~F.col("due"))
    status = (
        F.when(~F.bool_or("due"), "unknown_order")
        .when(payment_count == 0, "unpaid")
        .when(order_amount.isNull(), "no_amount")
        .when(paid_amount == order_amount, "paid")
        .when(paid_amount < order_amount, "underpaid")
        .otherwise("overpaid")
    )
    ledger = union_by_name(order_entries, payment_entries)
    return ledger.groupBy("order_id").agg(
        order_amount.alias("order_amount"),
        payment_count.alias("payment_count"),
        paid_amount.alias("paid_amount"),
        status.alias("status"),
    )
