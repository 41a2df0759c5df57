"""The two daily wide tables that the trade reports read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sums import MONEY_TOTAL_TYPE, line_amount, sum_money, total
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.trade_details import CATEGORY_COLUMNS, join_snapshot

_PRODUCT_COLUMNS = ("price", "sku_name", "tm_id", *CATEGORY_COLUMNS, "spu_id")


def union_user_actions(
    orders: DataFrame, payments: DataFrame, comments: DataFrame | None = None
) -> DataFrame:
    """Union orders, payments and comments, one row each, using the columns of :func:`user_actions`.

    ``user_id`` is cast to string to match how the app logs identify the author of a comment.
    """
    key_exprs = ("dt", "string(user_id) AS user_id")
    trade_actions = union_by_name(
        orders.selectExpr(
            *key_exprs, "1 AS order_count", "total_amount AS order_amount"
        ),
        payments.selectExpr(
            *key_exprs, "1 AS payment_count", "total_amount AS payment_amount"
        ),
    )
    if comments is None:
        return trade_actions.withColumn("comment_count", F.lit(0))
    return union_by_name(
        trade_actions, comments.selectExpr(*key_exprs, "1 AS comment_count")
    )


def user_actions(
    orders: DataFrame, payments: DataFrame, comments: DataFrame | None = None
) -> DataFrame:
    """Aggregate orders, payments and comments per user and day, with missing metrics as zero."""
    actions = union_user_actions(orders, payments, comments)
    return actions.groupBy("dt", "user_id").agg(
        total("order_count").alias("order_count"),
        sum_money("order_amount").alias("order_amount"),
        total("payment_count").alias("payment_count"),
        sum_money("payment_amount").alias("payment_amount"),
        total("comment_count").alias("comment_count"),
    )


def product_sales(order_lines: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Aggregate sales per day, user and SKU, and add the SKU's attributes as of that day.

    ``order_count`` counts order lines. Sales of unlisted SKUs are kept, with null attributes.
    """
    sales = order_lines.groupBy("dt", "user_id", "sku_id").agg(
        F.sum("sku_num").alias("sku_num"),
        F.count("*").alias("order_count"),
        F.sum(line_amount()).cast(MONEY_TOTAL_TYPE).alias("order_amount"),
    )
    return join_snapshot(sales, "sku_id", sku_dim, *_PRODUCT_COLUMNS)


def sale_details(
    order_lines: DataFrame, users: DataFrame, sku_dim: DataFrame
) -> DataFrame:
    """Enrich :func:`product_sales` with buyer gender, level and fractional age on the sale date."""
    sales = product_sales(order_lines, sku_dim)
    age = F.months_between("dt", "birthday", roundOff=False) / 12
    buyer_columns = ("gender", age.alias("age"), "user_level")
    metrics = ("sku_num", "order_count", "order_amount")
    with_buyers = join_snapshot(
        sales, "user_id", users, "gender", "birthday", "user_level"
    )
    return with_buyers.select(
        "dt", "user_id", "sku_id", *buyer_columns, *_PRODUCT_COLUMNS, *metrics
    )
