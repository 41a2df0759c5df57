"""Compute engagement metrics for products and in-app ads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sums import total
from tillhouse.functions.text import as_integer, null_if_empty
from tillhouse.operators.events import parse_events
from tillhouse.operators.grouping import union_by_name
from tillhouse.sources.folders import materialize

# Maps each purchase funnel step to its (event name, action code, product ID field).
FUNNEL_STEPS = {
    "shown": ("display", "1", "goodsid"),
    "clicked": ("display", "2", "goodsid"),
    "viewed": ("newsdetail", "2", "goodsid"),
    "favorited": ("favorites", None, "course_id"),
}

# Ad event action codes, followed by the content code for a failed request.
AD_REQUESTED = ("1", "2")
AD_SHOWN = "4"
AD_CLICKED = "5"
AD_FAILED = "2"


def extract_product_steps(
    event_lines: DataFrame,
    steps: Sequence[str] = tuple(FUNNEL_STEPS),
    common: Sequence[str] = (),
) -> DataFrame:
    """Extract the product events that match the given funnel ``steps``.

    The output contains ``step``, ``sku_id``, ``place``, ``log_id``, ``position``, ``dt``, the
    ``common`` columns and ``time_ms`` (the device timestamp, or null if it is not an integer).
    """

    def match_step(step: str) -> Column:
        event_name, action, product_field = FUNNEL_STEPS[step]
        is_match = F.col("event_name") == event_name
        if action:
            is_match &= F.col("kv.action") == action
        sku_id = as_integer(f"kv.{product_field}").alias("sku_id")
        return F.when(is_match, F.struct(F.lit(step).alias("step"), sku_id))

    event_names = sorted({FUNNEL_STEPS[step][0] for step in steps})
    payload_keys = sorted(
        {"action", "place", *(FUNNEL_STEPS[step][2] for step in steps)}
    )
    time_ms = as_integer("ett").alias("time_ms")
    return (
        parse_events(event_lines, event_names, common, payload_keys)
        .select("*", F.inline(F.array(F.coalesce(*map(match_step, steps)))))
        .filter(F.col("sku_id").isNotNull())
        .select(
            "log_id", "position", "dt", *common, "step", "sku_id", "kv.place", time_ms
        )
    )


def product_engagement(funnel_events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count impressions, clicks, page views, favourites and orders per product."""
    step = F.col("step")
    events = union_by_name(
        funnel_events, purchases.select("sku_id", F.lit("ordered").alias("step"))
    )
    counts = events.groupBy("sku_id").agg(
        F.count_if(step == "shown").alias("impressions"),
        F.count_if(step == "clicked").alias("click_count"),
        F.count_if(step == "viewed").alias("page_views"),
        F.count_if(step == "favorited").alias("favorites"),
        F.count_if(step == "ordered").alias("order_count"),
    )
    return counts.withColumn("click_rate", F.try_divide("click_count", "impressions"))


def browse_funnel(funnel_events: DataFrame) -> DataFrame:
    """Count the daily device-product journeys that reach each of the four funnel steps in order.

    Events are never sorted or collected. Each journey only needs its first click after the first
    impression, its last view, and its last view before the last favourite. Impressions make up most
    events and are shuffled only once; later stages process only journeys with a click.
    """
    journey_keys = ["dt", "mid_id", "sku_id"]
    step = F.col("step")
    time_ms = F.col("time_ms")
    is_click = step == "clicked"
    is_view = step == "viewed"
    valid_events = funnel_events.filter((F.col("mid_id") != "") & time_ms.isNotNull())
    valid_events = materialize(
        valid_events.select(*journey_keys, step, time_ms), "funnel-steps"
    )
    journeys = materialize(
        valid_events.groupBy(*journey_keys)
        .agg(
            F.min(F.when(step == "shown", time_ms)).alias("first_shown"),
            F.max(F.when(step == "favorited", time_ms)).alias("last_favorite"),
            F.bool_or(is_click).alias("has_click"),
        )
        .filter(F.col("first_shown").isNotNull()),
        "journeys",
    )
    clicked_journeys = (
        valid_events.filter(is_click | is_view)
        .join(journeys.filter("has_click"), journey_keys)
        .groupBy(*journey_keys)
        .agg(
            F.min(F.when(is_click & (time_ms >= F.col("first_shown")), time_ms)).alias(
                "click"
            ),
            F.max(F.when(is_view, time_ms)).alias("view"),
            F.max(F.when(is_view & (time_ms <= F.col("last_favorite")), time_ms)).alias(
                "favorited_view"
            ),
        )
    )
    return (
        union_by_name(journeys.select("dt", "first_shown"), clicked_journeys)
        .groupBy("dt")
        .agg(
            F.count("first_shown").alias("shown"),
            F.count("click").alias("clicked"),
            F.count_if(F.col("view") >= F.col("click")).alias("viewed"),
            F.count_if(F.col("favorited_view") >= F.col("click")).alias("favorited"),
        )
    )


def ad_performance(ads: DataFrame) -> DataFrame:
    """Aggregate ad requests, failures, impressions, clicks and reach by day, ad network and style."""
    group_keys = ("dt", "ad_source", "show_style")
    action = F.col("action")
    metric_conditions = {
        "requests": action.isin(*AD_REQUESTED),
        "failed_requests": action.isin(*AD_REQUESTED) & (F.col("content") == AD_FAILED),
        "impressions": action == AD_SHOWN,
        "click_count": action == AD_CLICKED,
    }
    return (
        ads.groupBy(
            *group_keys,
            F.when(action == AD_SHOWN, null_if_empty("mid_id")).alias("viewer"),
        )
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        .groupBy(*group_keys)
        .agg(
            *(total(name).alias(name) for name in metric_conditions),
            F.count("viewer").alias("devices_reached"),
        )
        .withColumn("click_rate", F.try_divide("click_count", "impressions"))
    )
