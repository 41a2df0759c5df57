"""Sum aggregations for reports: exact to the cent, ignoring nulls and defaulting to zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38, 2)"


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_money(column: Column | str) -> Column:
    """Sum a monetary column, returning 0.00 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def line_amount() -> Column:
    """Return the order line amount: unit price times quantity."""
    return F.col("order_price") * F.col("sku_num")
