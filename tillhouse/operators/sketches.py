"""Approximate metrics from sketches: bounded-size summaries built per task and merged by Spark."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import DayRange
from tillhouse.functions.periods import start_of_week
from tillhouse.functions.text import as_integer
from tillhouse.sources.folders import materialize

# 2**15 registers or hashes give a standard error of 0.6%.
_DISTINCT_SKETCH_LG_K = 15
# A quantile sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def device_sketches(starts: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active devices per day, at most 32 KB each."""
    # The sketch ignores null and empty ids, so encode them to make both count as devices.
    device_key = F.coalesce(F.concat(F.lit("id:"), "mid_id"), F.lit("none"))
    return starts.groupBy("dt").agg(
        F.hll_sketch_agg(device_key, _DISTINCT_SKETCH_LG_K).alias("sketch")
    )


def estimate_devices(sketches: DataFrame, days: DayRange) -> DataFrame:
    """Return one row with the ``estimate`` of distinct devices active on any of ``days``."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.filter(days.holds()).agg(estimate.alias("estimate"))


def running_device_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily, week-to-date, month-to-date and cumulative distinct devices for each day."""

    def estimate_to_date(*period: Column) -> Column:
        # There is one row per day, so even the unpartitioned window is small.
        window = Window.partitionBy(*period).orderBy("dt")
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return sketches.withColumn("total_estimate", estimate_to_date()).select(
        "dt",
        F.hll_sketch_estimate("sketch").alias("day_estimate"),
        estimate_to_date(start_of_week("dt")).alias("wk_estimate"),
        estimate_to_date(F.trunc("dt", "month")).alias("mn_estimate"),
        "total_estimate",
    )


def delay_percentiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay (server time minus device time) per day and network.

    The sketch stores integers exactly, so each percentile is an observed delay.
    """
    delay = as_integer("server_time") - as_integer("ett")
    sketches = (
        events.select("dt", "network", F.explode(F.array(delay)).alias("delay"))
        .filter(F.col("delay").isNotNull())
        .groupBy("dt", "network")
        .agg(
            F.count("*").alias("event_count"),
            F.kll_sketch_agg_bigint("delay", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    percentiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).alias(
            f"p{percent}_ms"
        )
        for percent in (50, 90, 99)
    )
    return sketches.select("dt", "network", "event_count", *percentiles)


def heavy_clickers(clicks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: users with at least ``min_share`` of an ad's clicks.

    False positives are possible, but none has less than half that share. A frequent-items sketch
    has an error of at most 3.5 times the click count divided by its number of counters. With
    ``20 / min_share`` counters that is under a quarter of the share, so the threshold can be set
    midway between half the share and the full share.
    """
    threshold = 0.75 * min_share
    top_users = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(int(2 / min_share)),
        F.lit(int(20 / min_share)),
    )
    return (
        clicks.groupBy("ad_id")
        .agg(F.count("*").alias("ad_clicks"), top_users.alias("top_users"))
        .select(
            "ad_id",
            F.inline("top_users").alias("user_id", "click_estimate"),
            "ad_clicks",
        )
        .filter(F.col("click_estimate") >= threshold * F.col("ad_clicks"))
    )


def audience_overlap(clicks: DataFrame, ads_per_group: int = 16) -> DataFrame:
    """Estimate the audience sizes and their intersection for every pair of ads.

    Clicks are scanned once to build one theta sketch per ad. The report has a row per pair of ads,
    so comparison cost scales with the output, not with the number of users. Ads are hashed into
    groups of about ``ads_per_group``, and each pair of groups has its own join key.
    """
    sketch = F.theta_sketch_agg("user_id", _DISTINCT_SKETCH_LG_K).alias("sketch")
    sketches = materialize(clicks.groupBy("ad_id").agg(sketch), "audiences")
    num_groups = sketches.count() // ads_per_group + 1
    audiences = (
        sketches.withColumn("reach", F.theta_sketch_estimate("sketch"))
        .withColumn("own_group", F.pmod(F.hash("ad_id"), F.lit(num_groups)))
        .withColumn(
            "other_group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
        )
    )
    left = audiences.toDF("ad_a", "sketch_a", "reach_a", "group_a", "group_b")
    right = audiences.toDF("ad_b", "sketch_b", "reach_b", "group_b", "group_a")
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    # Spark's size estimate misses the exploded rows. A sort-merge join can spill at any size.
    return (
        left.join(right.hint("merge"), ["group_a", "group_b"])
        .filter(F.col("ad_a") < F.col("ad_b"))
        .withColumn("shared_users", F.least(overlap, "reach_a", "reach_b"))
        .select("ad_a", "ad_b", "reach_a", "reach_b", "shared_users")
    )
