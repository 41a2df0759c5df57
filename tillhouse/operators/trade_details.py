"""Cleaning trade extracts into detail tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sums import line_amount, sum_money
from tillhouse.operators.grouping import salted_left_join

CATEGORY_COLUMNS = (
    "category3_id",
    "category2_id",
    "category1_id",
    "category3_name",
    "category2_name",
    "category1_name",
)
# Kept low so that a small snapshot stays small when replicated per salt.
_SNAPSHOT_SALTS = 32


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``id``, keeping duplicates and nulls in other columns."""
    return df.filter(F.col("id").isNotNull())


def deduplicate_order_feed(order_feed: DataFrame) -> DataFrame:
    """Deduplicate the order change feed by keeping each order's row from its creation date."""
    return order_feed.filter(F.to_date("create_time") == F.col("dt"))


def sku_dimension(
    skus: DataFrame, category1: DataFrame, category2: DataFrame, category3: DataFrame
) -> DataFrame:
    """Build the daily dimension of listed SKUs, with ids and names for all three category levels.

    A SKU with an incomplete category hierarchy is excluded (unlisted) for that day. Category tables
    with a ``dt`` column are also joined on it; the others apply to every day.
    """
    sku_dim = drop_null_ids(skus)
    for level, categories in ((3, category3), (2, category2), (1, category1)):
        key = f"category{level}_id"
        renamed = categories.withColumnsRenamed(
            {"id": key, "name": f"category{level}_name"}
        )
        sku_dim = sku_dim.join(
            renamed, [key, "dt"] if "dt" in categories.columns else key
        )
    sku_columns = ("id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id")
    return sku_dim.select(*sku_columns, *CATEGORY_COLUMNS, "create_time", "dt")


def join_snapshot(
    df: DataFrame,
    join_key: str,
    snapshots: DataFrame,
    *columns: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join ``columns`` from the same day's snapshot, matching ``join_key`` to its ``id``.

    Snapshots grow with the business, so Spark picks the join strategy from their size. If a key can
    have many rows per day, such as a best seller's order lines, pass a ``spread_by`` column to salt
    the join.
    """
    lookup = snapshots.select(F.col("id").alias(join_key), "dt", *columns)
    if spread_by:
        return salted_left_join(
            df, lookup, [join_key, "dt"], spread_by, _SNAPSHOT_SALTS
        )
    return df.join(lookup, [join_key, "dt"], "left")


def purchases(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return one row per placed order and SKU, with the total ``amount`` of its lines.

    Lines are aggregated first so that a very large order does not skew the join.
    """
    amounts = (
        drop_null_ids(order_lines)
        .filter(F.col("sku_id").isNotNull())
        .groupBy("order_id", "sku_id")
        .agg(sum_money(line_amount()).alias("amount"))
    )
    order_headers = orders.select(
        F.col("id").alias("order_id"), "user_id", "create_time", "dt"
    )
    return amounts.join(order_headers, "order_id")
