"""Click-through rate (CTR) prediction for product impressions.

The log odds of a click are an intercept plus one effect each for the display context (``setting``),
the category and the product. Effects are stored as tables rather than vectors, so the model scales
to any number of products. Each effect is fitted to the residuals of the preceding ones, and is
shrunk towards zero where there are few impressions.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sums import total
from tillhouse.operators.events import parse_uploads
from tillhouse.sources.folders import materialize

_EFFECT_KEYS = ("setting", "category", "goodsid")

# Prior strength: each effect is smoothed with this many pseudo-impressions at the expected CTR.
_PRIOR_IMPRESSIONS = 25
_MAX_LOG_ODDS = 15.0


def extract_impressions(event_lines: DataFrame) -> DataFrame:
    """Return one row per product impression.

    ``clicked`` is true if the same upload has a later click on the same product and placement.
    """
    event_keys = ["action", "goodsid", "place", "extend1", "category"]
    clicks_sql = """filter(
        transform(et, (event, position) -> struct(position, event.en, event.kv)),
        click -> click.en = 'display' AND click.kv.action = '2'
    )"""
    is_clicked = F.exists(
        "clicks",
        lambda click: (click.position > F.col("position"))
        & (click.kv.goodsid == F.col("event.kv.goodsid"))
        & (click.kv.place == F.col("event.kv.place")),
    )
    signed_in = (F.col("user_id") != "").alias("signed_in")
    return (
        parse_uploads(event_lines, ["user_id"], event_keys)
        .withColumn("clicks", F.expr(clicks_sql))
        .selectExpr("*", "posexplode(et) AS (position, event)")
        .filter("event.en = 'display' AND event.kv.action = '1'")
        .filter("event.kv.goodsid IS NOT NULL AND event.kv.place IS NOT NULL")
        .select(
            "log_id",
            "position",
            "dt",
            F.struct("event.kv.place", "event.kv.extend1", signed_in).alias("setting"),
            "event.kv.category",
            "event.kv.goodsid",
            F.coalesce(is_clicked, F.lit(False)).alias("clicked"),
        )
    )


def predict_click_probabilities(impressions: DataFrame, cutoff: date) -> DataFrame:
    """Train on the impressions up to and including ``cutoff`` and score those after it."""
    training_counts = materialize(
        impressions.filter(F.col("dt") <= cutoff)
        .groupBy(*_EFFECT_KEYS)
        .agg(F.count("*").alias("shown"), F.count_if("clicked").alias("clicks")),
        "impression-counts",
    )
    n_clicks, n_impressions = training_counts.agg(
        total("clicks"), total("shown")
    ).first()
    intercept = F.lit(math.log((n_clicks + 1) / (n_impressions - n_clicks + 1)))
    training_counts = training_counts.withColumn("log_odds", intercept)
    predictions = impressions.filter(F.col("dt") > cutoff).withColumn(
        "log_odds", intercept
    )
    for key in _EFFECT_KEYS:
        effects = materialize(_fit_effects(training_counts, key), "click-effects")
        training_counts, predictions = (
            _apply_effects(df, effects, key) for df in (training_counts, predictions)
        )
    return predictions.select(
        "log_id", "position", "clicked", _probability().alias("click_probability")
    )


def _probability() -> Column:
    clipped_log_odds = F.greatest(
        F.least("log_odds", F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    return 1 / (1 + F.exp(-clipped_log_odds))


def _fit_effects(training_counts: DataFrame, key: str) -> DataFrame:
    expected_ctr = F.sum(F.col("shown") * _probability()) / F.sum("shown")
    smoothed_clicks = F.sum("clicks") + _PRIOR_IMPRESSIONS * expected_ctr
    smoothed_ctr = smoothed_clicks / (F.sum("shown") + _PRIOR_IMPRESSIONS)
    effect = F.log(smoothed_ctr / (1 - smoothed_ctr)) - F.log(
        expected_ctr / (1 - expected_ctr)
    )
    return training_counts.groupBy(key).agg(effect.alias("effect"))


def _apply_effects(df: DataFrame, effects: DataFrame, join_key: str) -> DataFrame:
    log_odds = F.col("log_odds") + F.coalesce("effect", F.lit(0.0))
    return (
        df.join(effects, join_key, "left")
        .withColumn("log_odds", log_odds)
        .drop("effect")
    )
