"""App health and user behaviour queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.days import get_latest_day, shift_date
from tillhouse.models import click_through
from tillhouse.operators import (
    app_health,
    browsing,
    click_paths,
    notifications,
    threads,
)
from tillhouse.operators.attribution import last_click_attribution
from tillhouse.operators.events import parse_events
from tillhouse.operators.sketches import delay_percentiles
from tillhouse.queries.inputs import Inputs


def log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, anonymous, duplicate and late-arriving log lines per day."""
    inputs = Inputs(spark, data_dir)
    return app_health.log_quality(inputs.table("start_log"), inputs.table("event_log"))


def release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare app versions by startup failures, startup latency and errors."""
    inputs = Inputs(spark, data_dir)
    starts = inputs.starts("version_name", "mid_id", "action", "loading_time")
    return app_health.release_health(starts, inputs.events("error", "version_name"))


def page_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load failure rates and load times for product lists and pages."""
    return app_health.page_load_health(Inputs(spark, data_dir).table("event_log"))


def top_app_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five errors per app version by number of affected devices."""
    return app_health.top_errors(
        Inputs(spark, data_dir).events("error", "version_name", "mid_id")
    )


def approx_event_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event arrival delay percentiles per day and network."""
    lines = Inputs(spark, data_dir).table("event_log")
    return delay_percentiles(parse_events(lines, common=["network"]))


def product_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impressions, clicks, page views, favourites and orders per product."""
    inputs = Inputs(spark, data_dir)
    steps = browsing.extract_product_steps(inputs.table("event_log"))
    return browsing.product_engagement(steps, inputs.purchases())


def browse_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the device funnel from product impression to click, page view and favourite."""
    lines = Inputs(spark, data_dir).table("event_log")
    return browsing.browse_funnel(
        browsing.extract_product_steps(lines, common=["mid_id"])
    )


def in_app_ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requests, failures, impressions and clicks of in-app ads."""
    return browsing.ad_performance(Inputs(spark, data_dir).events("ad", "mid_id"))


def notification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report notifications created, displayed and opened, per day and type."""
    notification_events = Inputs(spark, data_dir).events("notification", "mid_id")
    return notifications.notification_funnel(notification_events)


def click_to_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last click on that product in the prior 24 hours."""
    inputs = Inputs(spark, data_dir)
    clicks = browsing.extract_product_steps(
        inputs.table("event_log"), ["clicked"], ["user_id", "mid_id"]
    )
    return last_click_attribution(inputs.purchases(), clicks)


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the click transition graph."""
    lines = Inputs(spark, data_dir).table("event_log")
    clicks = browsing.extract_product_steps(lines, ["clicked"], ["mid_id"])
    return click_paths.page_rank(click_paths.count_click_transitions(clicks))


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the thread root and depth of every comment."""
    return threads.resolve_comment_threads(Inputs(spark, data_dir).events("comment"))


def product_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict click probabilities for the final week's impressions, training on earlier weeks."""
    lines = Inputs(spark, data_dir).table("event_log")
    cutoff = shift_date(get_latest_day(lines), -7)
    return click_through.predict_click_probabilities(
        click_through.extract_impressions(lines), cutoff
    )
