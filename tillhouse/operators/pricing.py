"""Coupon costs and the sales impact of price changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sums import line_amount, sum_money, total
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.trade_details import drop_null_ids
from tillhouse.sources.folders import materialize


def daily_discounts(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Summarize daily discounts by comparing each placed order's total with the sum of its lines.

    A lower total indicates a coupon; a higher one is an overcharge to investigate. Orders without
    a total or without a priced line cannot be compared and only count in ``order_count``.
    """
    order_totals = orders.selectExpr("id AS order_id", "dt", "total_amount")
    line_amounts = drop_null_ids(order_lines).select(
        "order_id", line_amount().alias("list_amount")
    )
    per_order = (
        union_by_name(order_totals, line_amounts)
        .groupBy("order_id")
        .agg(
            F.max("dt").alias("dt"),
            F.max("total_amount").alias("total_amount"),
            F.sum("list_amount").alias("list_amount"),
        )
        .filter(F.col("dt").isNotNull())
    )
    discount = F.col("list_amount") - F.col("total_amount")
    daily_totals = per_order.groupBy("dt").agg(
        F.count("*").alias("order_count"),
        F.count_if(discount > 0).alias("discounted_orders"),
        F.count_if(discount < 0).alias("overcharged_orders"),
        sum_money(F.when(discount.isNotNull(), F.col("list_amount"))).alias(
            "list_amount"
        ),
        sum_money(F.when(discount > 0, discount)).alias("discount_amount"),
    )
    discount_rate = F.try_divide(F.col("discount_amount").cast("double"), "list_amount")
    return daily_totals.withColumn("discount_rate", discount_rate)


def price_change_response(
    skus: DataFrame, order_lines: DataFrame, window_days: int = 7
) -> DataFrame:
    """Return each SKU price change with the units sold in the ``window_days`` before and after it.

    The after window starts on the day of the change. Windows are truncated at the first and last
    date of the sales data, so compare the daily averages. These divide by the days a window
    actually covers, and are null if it covers none.
    Prices and daily sales are unioned into one time series per SKU, with at most two rows per day.
    """
    prices = skus.filter(F.col("price").isNotNull()).selectExpr(
        "id AS sku_id", "dt", "price"
    )
    sales = order_lines.groupBy("sku_id", "dt").agg(total("sku_num").alias("units"))
    sales = materialize(sales, "daily-sales")
    first_sale_date, last_sale_date = sales.selectExpr(
        "string(min(dt))", "string(max(dt))"
    ).first()
    sku_window = Window.partitionBy("sku_id").orderBy("day")

    def sum_units(start_offset: int, end_offset: int) -> Column:
        return F.coalesce(
            F.sum("units").over(sku_window.rangeBetween(start_offset, end_offset)),
            F.lit(0),
        )

    def count_covered_days(start_offset: int, end_offset: int) -> Column:
        start = F.greatest(
            F.date_add("dt", start_offset), F.lit(first_sale_date).cast("date")
        )
        end = F.least(F.date_add("dt", end_offset), F.lit(last_sale_date).cast("date"))
        return (
            F.greatest(F.datediff(end, start) + 1, F.lit(0))
            if first_sale_date
            else F.lit(0)
        )

    preceding_window = sku_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        union_by_name(prices, sales)
        .withColumn("day", F.unix_date("dt"))
        .select(
            "sku_id",
            "dt",
            F.last("price", ignorenulls=True).over(preceding_window).alias("old_price"),
            F.col("price").alias("new_price"),
            sum_units(-window_days, -1).alias("units_before"),
            sum_units(0, window_days - 1).alias("units_after"),
            count_covered_days(-window_days, -1).alias("days_before"),
            count_covered_days(0, window_days - 1).alias("days_after"),
        )
        .filter(F.col("new_price") != F.col("old_price"))
        .withColumn("daily_units_before", F.try_divide("units_before", "days_before"))
        .withColumn("daily_units_after", F.try_divide("units_after", "days_after"))
    )
