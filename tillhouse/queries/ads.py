"""Ad click queries: streaming jobs and batch analyses of click history."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.click_fraud import fraud_scores
from tillhouse.models.slow_robots import robot_scores
from tillhouse.operators import clicks, sketches
from tillhouse.queries.inputs import Inputs
from tillhouse.sources.folders import create_scratch_folder
from tillhouse.streaming.ad_clicks import (
    AdClickJob,
    AdRanking,
    ClickFilter,
    BlacklistProcessor,
)
from tillhouse.streaming.click_trend import ClickTrend
from tillhouse.streaming.routing import ClickParser


def _run_streaming_job[Job](
    job_type: type[Job], spark: SparkSession, data_dir: str, **options: str
) -> Job:
    job = job_type(create_scratch_folder(spark, "ad-clicks"), **options)
    job.start(Inputs(spark, data_dir).stream("ad_click_log")).awaitTermination()
    return job


def ad_click_realtime_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming ad job and return accepted click counts by day, location and ad."""
    return _run_streaming_job(AdClickJob, spark, data_dir).running_counts.read()


def click_stream_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the click stream into typed rows and quarantine malformed lines."""
    return _run_streaming_job(ClickParser, spark, data_dir).clicks()


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a blacklist of users who click the same ad five times in a day."""
    return _run_streaming_job(BlacklistProcessor, spark, data_dir).blacklist.read()


def blacklist_click_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks from users who were not blacklisted at the start of the micro-batch."""
    return _run_streaming_job(ClickFilter, spark, data_dir).accepted_clicks()


def user_ad_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain accepted click counts per day, user and ad."""
    return _run_streaming_job(BlacklistProcessor, spark, data_dir).user_counts.read()


def province_top_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top three ads by click count per province and day."""
    return _run_streaming_job(AdRanking, spark, data_dir).top_ads.read()


def province_widest_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top three ads per province and day by number of cities with accepted clicks."""
    counts = _run_streaming_job(AdRanking, spark, data_dir).running_counts.read()
    top_ads = clicks.province_top_ads(counts, measure="cities")
    return top_ads.withColumnRenamed("click_count", "city_count")


def ad_click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute click counts for each ad over the last hour."""
    return _run_streaming_job(ClickTrend, spark, data_dir).trend.read()


def user_click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute ad click counts for each user over the last hour, to detect bursts."""
    return _run_streaming_job(ClickTrend, spark, data_dir, key="user_id").trend.read()


def ban_threshold_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest several blacklist thresholds, comparing rejected clicks with blacklisted buyers."""
    inputs = Inputs(spark, data_dir)
    return clicks.replay_thresholds(inputs.ad_clicks(), inputs.table("order_info"))


def approx_heavy_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who account for at least 1% of an ad's clicks."""
    return sketches.heavy_clickers(Inputs(spark, data_dir).ad_clicks())


def approx_ad_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's audience size and the pairwise audience overlap between ads."""
    return sketches.audience_overlap(Inputs(spark, data_dir).ad_clicks())


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user anomaly scores from click timing, location and ad features."""
    return fraud_scores(Inputs(spark, data_dir).ad_clicks())


def partner_slow_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish low-rate bots from engaged partner-site visitors by timing, locations and ads."""
    return robot_scores(
        clicks.parse_clicks(Inputs(spark, data_dir).table("partner_click_log"))
    )
