"""Distinguish low-rate click bots from highly active human users.

These bots stay below the ban threshold and click no more than engaged visitors, so they are
detected by behaviour rather than volume. Each behavioural signal is a number of successes out of a
number of trials, compared with the baseline rate among users with a similar click volume. Its score
is -log10 of the Chernoff bound on the binomial tail probability at that baseline rate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sums import total
from tillhouse.operators.clicks import BAN_THRESHOLD
from tillhouse.operators.grouping import union_by_name
from tillhouse.sources.folders import materialize

# Maps each signal to its (successes, trials) SQL expressions over the user features.
BEHAVIOUR_SIGNALS = {
    "steady_pace": ("steady_pauses", "compared_pauses"),
    "roaming": ("places - 1", "distinct_clicks - 1"),
    "few_ads": ("distinct_clicks - ads", "distinct_clicks - 1"),
}
SUSPECT_SCORE_THRESHOLD = 3.0

# Consecutive pauses count as steady if the shorter is at least this fraction of the longer.
_STEADY_PAUSE_RATIO = 0.75


def robot_scores(
    clicks: DataFrame,
    score_threshold: float = SUSPECT_SCORE_THRESHOLD,
    ban_threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Return one row per user with their features, ``robot_score``, ``habit`` and ``is_suspect``.

    ``distinct_clicks`` deduplicates clicks by minute, location and ad, so redelivered records do
    not affect the signals. ``places`` and ``ads`` are distinct counts. Within a day, a pause between
    a user's active minutes is steady if it is similar in length to the previous one. The score comes
    from the strongest signal, named in ``habit``, which is null if no signal exceeds its baseline.

    A user with far more clicks than anyone else has no peer group and scores close to 0.
    ``breaks_rule`` flags users who trigger the ban rule by clicking one ad at least
    ``ban_threshold`` times in a day.
    """
    grouped_clicks = clicks.groupBy(
        "user_id", "click_date", "click_minute", "province", "city", "ad_id"
    )
    user_features = materialize(
        _compute_user_features(
            materialize(grouped_clicks.count(), "clicks"), ban_threshold
        ),
        "habits",
    )
    bucketed_users = user_features.withColumn(
        "size_class", F.floor(F.log2("distinct_clicks"))
    )
    baseline_rates = bucketed_users.groupBy("size_class").agg(
        *(
            F.expr(f"(sum({successes}) + 1) / (sum({trials}) + 2)").alias(signal)
            for signal, (successes, trials) in BEHAVIOUR_SIGNALS.items()
        )
    )

    def score_signal(signal: str) -> Column:
        score = _log_likelihood_ratio(
            *map(F.expr, BEHAVIOUR_SIGNALS[signal]), F.col(signal)
        )
        return F.struct(score.alias("points"), F.lit(signal).alias("habit"))

    score = F.col("strongest.points")
    # Safe to broadcast: size classes are log2 buckets, so there is at most one per bit of a count.
    return (
        bucketed_users.join(F.broadcast(baseline_rates), "size_class")
        .withColumn("strongest", F.greatest(*map(score_signal, BEHAVIOUR_SIGNALS)))
        .select(
            *user_features.columns,
            score.alias("robot_score"),
            F.when(score > 0, F.col("strongest.habit")).alias("habit"),
            (score >= score_threshold).alias("is_suspect"),
        )
    )


def _compute_user_features(click_counts: DataFrame, ban_threshold: int) -> DataFrame:
    grouping_sets = (["province", "city"], ["ad_id"], ["click_date", "ad_id"])
    grouped_counts = click_counts.groupingSets(
        [["user_id", *keys] for keys in grouping_sets],
        "user_id",
        "province",
        "city",
        "click_date",
        "ad_id",
    ).agg(F.sum("count").alias("clicks"), F.count("*").alias("different"))
    is_location_group = F.isnotnull("city")
    is_daily_group = F.isnotnull("click_date")
    return (
        union_by_name(grouped_counts, _classify_pauses(click_counts))
        .groupBy("user_id")
        .agg(
            total(F.when(is_location_group, F.col("clicks"))).alias("click_count"),
            total(F.when(is_location_group, F.col("different"))).alias(
                "distinct_clicks"
            ),
            F.count_if(is_location_group).alias("places"),
            F.count_if(F.isnotnull("ad_id") & ~is_daily_group).alias("ads"),
            F.count("is_steady").alias("compared_pauses"),
            F.count_if("is_steady").alias("steady_pauses"),
            F.bool_or(is_daily_group & (F.col("clicks") >= ban_threshold)).alias(
                "breaks_rule"
            ),
        )
    )


def _classify_pauses(click_counts: DataFrame) -> DataFrame:
    """Flag pauses with ``is_steady``. Window partitions are bounded by the minutes in a day."""
    minute = (60 * F.hour("click_minute") + F.minute("click_minute")).alias("minute")
    user_day_window = Window.partitionBy("user_id", "click_date").orderBy("minute")
    prev_minute = F.lag("minute").over(user_day_window)
    pause = F.col("minute") - prev_minute
    prev_pause = prev_minute - F.lag("minute", 2).over(user_day_window)
    is_steady = F.least(pause, prev_pause) >= _STEADY_PAUSE_RATIO * F.greatest(
        pause, prev_pause
    )
    active_minutes = click_counts.select("user_id", "click_date", minute).distinct()
    return active_minutes.select(
        "user_id", F.when(prev_pause.isNotNull(), is_steady).alias("is_steady")
    )


def _log_likelihood_ratio(
    successes: Column, trials: Column, baseline_rate: Column
) -> Column:
    """Return the log10 likelihood ratio of observed vs. baseline rate, or 0 if not above baseline."""

    def compute_term(observed: Column, rate: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log10(F.try_divide(observed, trials * rate))
        ).otherwise(0.0)

    log_ratio = compute_term(successes, baseline_rate) + compute_term(
        trials - successes, 1 - baseline_rate
    )
    return F.when(successes > trials * baseline_rate, log_ratio).otherwise(0.0)
