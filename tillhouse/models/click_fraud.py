"""Anomaly scoring of users who click ads, to detect fraud that the ban rule misses.

No labels are available, so each user is measured on several automation signals, each scored by its
rarity: 1 for the top 10% of users, 2 for the top 1%, and so on. This is outlier detection by
empirical tail probabilities (Li et al., 2022), which requires no feature scaling or distributional
assumptions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.clicks import BAN_THRESHOLD
from tillhouse.sources.folders import materialize

FRAUD_SIGNALS = ("busiest_minute", "active_hours", "cities", "ads", "near_limit_runs")

# Signals are compared in logarithmic bins that are exact up to about 20 and 5% wide above that.
_BINS_PER_LOG_UNIT = 20

# Grouping sets for per-user click counts, all computed in a single pass.
_GROUPING_SETS = (
    ("click_minute",),
    ("click_date", "hour"),
    ("province", "city"),
    ("ad_id",),
    ("click_date", "ad_id"),
)


def fraud_scores(clicks: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Return each user's features, ``fraud_score`` and top-scoring signal (``main_sign``).

    ``busiest_minute`` is the maximum clicks per minute. ``active_hours``, ``cities`` and ``ads``
    are distinct counts. ``near_limit_runs`` counts the (day, ad) pairs where the user stopped one
    or two clicks below the ban threshold. ``breaks_rule`` flags users that the ban rule catches.
    """
    user_features = materialize(_compute_user_features(clicks, threshold), "clickers")
    signal_scores = {
        signal: F.col("scale")[
            F.struct(F.lit(signal).alias("sign"), _log_bin(signal).alias("size"))
        ]
        for signal in FRAUD_SIGNALS
    }
    top_signal = F.greatest(
        *(
            F.struct(signal_scores[signal].alias("points"), F.lit(signal).alias("sign"))
            for signal in FRAUD_SIGNALS
        )
    )
    return user_features.withColumn("scale", _build_score_map(user_features)).select(
        *user_features.columns,
        sum(signal_scores.values()).alias("fraud_score"),
        F.when(top_signal.points > 0, top_signal.sign).alias("main_sign"),
    )


def _compute_user_features(clicks: DataFrame, threshold: int) -> DataFrame:
    grouping_columns = dict.fromkeys(
        column for keys in _GROUPING_SETS for column in keys
    )
    count = F.col("count")
    has_ad = F.isnotnull("ad_id")
    has_date = F.isnotnull("click_date")
    clicks_per_minute = F.when(F.isnotnull("click_minute"), count)
    daily_ad_clicks = F.when(has_ad & has_date, count)
    is_near_limit = daily_ad_clicks.between(threshold - 2, threshold - 1)
    return (
        clicks.withColumn("hour", F.hour("click_minute"))
        .groupingSets(
            [["user_id", *keys] for keys in _GROUPING_SETS],
            "user_id",
            *grouping_columns,
        )
        .count()
        .groupBy("user_id")
        .agg(
            F.sum(clicks_per_minute).alias("click_count"),
            F.max(clicks_per_minute).alias("busiest_minute"),
            F.count("hour").alias("active_hours"),
            F.count("city").alias("cities"),
            F.count_if(has_ad & ~has_date).alias("ads"),
            F.count_if(is_near_limit).alias("near_limit_runs"),
            (F.max(daily_ad_clicks) >= threshold).alias("breaks_rule"),
        )
    )


def _build_score_map(user_features: DataFrame) -> Column:
    """Build a map from (signal, bin) to score. It stays small, at under 1,000 bins per signal."""
    signal_window = Window.partitionBy("sign")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("size")))
    entry = F.struct(F.struct("sign", "size"), "points")
    return (
        user_features.select(
            *(_log_bin(signal).alias(signal) for signal in FRAUD_SIGNALS)
        )
        .unpivot([], list(FRAUD_SIGNALS), "sign", "size")
        .groupBy("sign", "size")
        .count()
        .withColumn("points", F.log10(F.sum("count").over(signal_window) / tail_count))
        .select(F.map_from_entries(F.collect_list(entry)))
        .scalar()
    )


def _log_bin(signal: str) -> Column:
    return F.floor(F.log1p(signal) * _BINS_PER_LOG_UNIT)
