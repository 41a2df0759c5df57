"""Churn prediction: which recently active devices will be inactive for the next week.

Each device's daily activity is packed into a bitmask, from which its features are derived. A
logistic regression is trained on all earlier weekly snapshots, whose labels are known by the cutoff.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import day_literal
from tillhouse.functions.sums import total
from tillhouse.sources.folders import materialize

HORIZON_DAYS = 7
RECENT_DAYS = 14

# The longest lookback window of any active-day count feature.
_LOOKBACK_DAYS = 28


def predict_churn(start_logs: DataFrame, cutoff: date) -> DataFrame:
    """Score the devices that were active in the two weeks up to ``cutoff``.

    ``churn_probability`` uses no data after the cutoff. ``churned`` is the ground-truth label for
    model evaluation: whether the device was inactive after the cutoff.
    """
    snapshots = materialize(
        _build_weekly_snapshots(start_logs, cutoff), "device-history"
    )
    probability = _fit(
        _extract_features(snapshots.filter("week > 0").drop("mid_id", "week"))
    )
    predictions = _extract_features(snapshots.filter("week = 0")).withColumn(
        "churn_probability", probability
    )
    return predictions.select("mid_id", "idle_days", "churned", "churn_probability")


def _build_weekly_snapshots(start_logs: DataFrame, cutoff: date) -> DataFrame:
    """Build weekly snapshots back from ``cutoff`` for devices active around each snapshot date.

    Bit ``n`` of ``days`` is set if the device was active ``n`` days before the snapshot. ``age`` is
    the number of days since it was first seen, and ``churned`` is the label for the following week.
    """
    days_ago = F.datediff(day_literal(cutoff), "dt")
    # All activity after the cutoff is assigned to week -1.
    active_week = (
        F.greatest(F.floor(days_ago / HORIZON_DAYS), F.lit(-1))
        .cast("int")
        .alias("active_week")
    )
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(days_ago, HORIZON_DAYS)
    )
    previous_week = F.col("active_week") + 1
    snapshot_weeks = F.sequence(
        previous_week - _LOOKBACK_DAYS // HORIZON_DAYS, previous_week
    )
    in_lookback = F.col("active_week") >= F.col("week")
    shifted_mask = F.expr(f"shiftleft(days, (active_week - week) * {HORIZON_DAYS})")
    return (
        start_logs.filter(F.col("mid_id").isNotNull())
        .groupBy("mid_id", active_week)
        .agg(F.bit_or(day_bit).alias("days"), F.max(days_ago).alias("back"))
        .withColumn("back", F.max("back").over(Window.partitionBy("mid_id")))
        .withColumn("week", F.explode(snapshot_weeks))
        .groupBy("mid_id", "week")
        .agg(
            F.bit_or(F.when(in_lookback, shifted_mask)).alias("days"),
            F.max(F.col("back") - F.col("week") * HORIZON_DAYS).alias("age"),
            F.every(in_lookback).alias("churned"),
        )
    )


def _count_active_days(activity_mask: Column, lookback_days: int) -> Column:
    return F.bit_count(activity_mask.bitwiseAND((1 << lookback_days) - 1))


def _extract_features(snapshots: DataFrame) -> DataFrame:
    """Filter to recently active devices and replace the activity bitmask with count features."""
    activity_mask = F.col("days")
    features = {
        "idle_days": F.bit_count(activity_mask.bitwiseXOR(activity_mask - 1)) - 1,
        "age": F.least("age", F.lit(_LOOKBACK_DAYS - 1)),
        "in_week": _count_active_days(activity_mask, 7),
        "in_fortnight": _count_active_days(activity_mask, RECENT_DAYS),
        "in_month": _count_active_days(activity_mask, _LOOKBACK_DAYS),
    }
    return (
        snapshots.filter(features["in_fortnight"] > 0)
        .withColumns(features)
        .drop("days")
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over the feature columns."""
    feature_names = [name for name in examples.columns if name != "churned"]
    activity_rate = (F.col("in_month") - 0.5) / (F.col("age") - F.col("idle_days") + 3)
    expected_missed_days = F.col("idle_days") * activity_rate
    features = [*map(F.log1p, feature_names), expected_missed_days]

    # Small count features bound the number of distinct examples, regardless of the device count.
    # Sorting them in a single partition makes the fit exactly reproducible.
    example_counts = examples.groupBy(*examples.columns).count().repartition(1)
    weighted_examples = materialize(
        example_counts.sortWithinPartitions(*examples.columns), "churn-examples"
    )
    churned_weight = F.when(F.col("churned"), F.col("count"))
    n_churned, n_examples = weighted_examples.agg(
        total(churned_weight), total("count")
    ).first()
    if n_churned in (0, n_examples):
        return F.lit((n_churned + 1) / (n_examples + 2))
    training_data = weighted_examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("churned").cast("double").alias("label"),
        "count",
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=1e-3, tol=1e-4
    ).fit(training_data)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
