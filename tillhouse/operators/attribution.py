"""Attribute purchases to clicks using last-click attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import DAY_MS, epoch_micros
from tillhouse.functions.text import as_integer
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.ordering import with_previous

# Device timestamps can have 18 digits in milliseconds, which overflows a bigint in microseconds.
_MICROS_TYPE = "decimal(21)"


def last_click_attribution(
    purchases: DataFrame, clicks: DataFrame, window_ms: int = DAY_MS
) -> DataFrame:
    """Attribute each purchase to the buyer's last click on that SKU in the preceding ``window_ms``.

    This as-of join avoids generating purchase-click pairs. Both inputs are unioned into one timeline
    per buyer and SKU, and each purchase is matched to the preceding click. Ties between clicks with
    the same timestamp are resolved in favour of the one logged last.
    """
    click_events = clicks.select(
        as_integer("user_id").alias("user_id"),
        "sku_id",
        (F.col("time_ms").cast(_MICROS_TYPE) * 1000).alias("micros"),
        "log_id",
        "position",
        F.struct("time_ms", "mid_id", "place").alias("click"),
    )
    purchase_events = purchases.select(
        "user_id",
        "sku_id",
        epoch_micros("create_time").alias("micros"),
        "order_id",
        "amount",
    )
    timeline = with_previous(
        union_by_name(purchase_events, click_events.dropna()),
        keys=["user_id", "sku_id"],
        # Clicks have a null order_id, so they sort before purchases with the same timestamp.
        order=["micros", "order_id", "log_id", "position"],
        value="click",
        name="last_click",
    )
    last_click = F.col("last_click")
    is_within_window = (
        last_click.time_ms.cast(_MICROS_TYPE) + window_ms
    ) * 1000 >= F.col("micros")
    attributed_click = F.when(is_within_window, last_click)
    return timeline.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        "sku_id",
        "user_id",
        "amount",
        attributed_click.time_ms.alias("click_ms"),
        attributed_click.mid_id.alias("mid_id"),
        attributed_click.place.alias("place"),
    )
