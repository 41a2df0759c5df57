"""Models outperform simple baselines on a holdout period, with no data leakage from that period."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_click_line,
    day,
    create_df,
    add_row_ids,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.days import get_latest_day, shift_date
from tillhouse.models import churn, click_through, demand
from tillhouse.models.click_fraud import fraud_scores
from tillhouse.models.recommendations import recommend
from tillhouse.operators.clicks import parse_clicks
from tillhouse.queries import (
    all_queries,
    behaviour,
    devices,
    names_with_sql,
    sales,
    with_shared_ctes,
)
from tillhouse.queries.inputs import Inputs

IMPRESSIONS_SQL = """
    WITH displays AS (
      SELECT log_id, position, dt, kv ->> 'action' AS action, kv ->> 'goodsid' AS goodsid,
        kv ->> 'place' AS place
      FROM events WHERE event_name = 'display'
    )
    SELECT log_id, position, dt > (SELECT max(dt) - 7 FROM event_log) AS held_out,
      EXISTS (
        FROM displays c
        WHERE c.action = '2' AND c.position > s.position
          AND (c.log_id, c.goodsid, c.place) = (s.log_id, s.goodsid, s.place)
      ) AS clicked
    FROM displays s WHERE action = '1' AND goodsid IS NOT NULL AND place IS NOT NULL
"""


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, with_shared_ctes(sql)).df()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives


def log_loss(labels: pd.Series, probabilities: pd.Series | float) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_churn_model_beats_idle_days_baseline(spark, large_dir):
    predictions_pdf = devices.device_churn_model(spark, large_dir).toPandas()
    baseline_auc = roc_auc(predictions_pdf.churned, predictions_pdf.idle_days)
    assert roc_auc(predictions_pdf.churned, predictions_pdf.churn_probability) > max(
        0.8, baseline_auc
    )
    assert predictions_pdf.churn_probability.between(0, 1).all()

    ground_truth_sql = """
        SELECT mid_id, cutoff - max(day) FILTER (day <= cutoff) AS idle_days, max(day) <= cutoff
        FROM device_days, (SELECT max(dt) - 7 AS cutoff FROM start_log)
        WHERE mid_id IS NOT NULL GROUP BY mid_id, cutoff HAVING idle_days < 14
    """
    expected = run_sql(large_dir, with_shared_ctes(ground_truth_sql)).fetchall()
    assert sorted(
        zip(predictions_pdf.mid_id, predictions_pdf.idle_days, predictions_pdf.churned)
    ) == sorted(expected)


def test_churn_model_ignores_data_after_cutoff(spark, data_root):
    starts_df = Inputs(spark, data_root / "sf0.01").starts("mid_id")
    cutoff = shift_date(get_latest_day(starts_df), -7)
    with_holdout, without_holdout = (
        collect_sorted_rows(
            churn.predict_churn(df, cutoff), "mid_id", "churn_probability"
        )
        for df in (starts_df, starts_df.where(F.col("dt") <= cutoff))
    )
    assert with_holdout == without_holdout


def test_churn_model_trains_on_distant_history(spark):
    def predict_probability(day_offsets: range) -> float:
        rows = [
            ("now", day(0)),
            *((f"m{n}", day(offset)) for n in range(9) for offset in day_offsets),
        ]
        predictions_df = churn.predict_churn(
            create_df(spark, "mid_id string, dt date", rows), day(0)
        )
        return predictions_df.first().churn_probability

    assert (
        predict_probability(range(-700, -699))
        > 0.9
        > 0.5
        > predict_probability(range(-700, -200, 7))
    )


def test_click_model_beats_global_ctr_baseline(spark, large_dir):
    predictions_pdf = behaviour.product_click_model(spark, large_dir).toPandas()
    baseline_ctr = (
        query_to_pandas(large_dir, IMPRESSIONS_SQL).query("not held_out").clicked.mean()
    )
    assert predictions_pdf.click_probability.between(0, 1, inclusive="neither").all()
    model_loss = log_loss(predictions_pdf.clicked, predictions_pdf.click_probability)
    assert model_loss < 0.92 * log_loss(predictions_pdf.clicked, baseline_ctr)


def test_click_labels_on_edge_case_lines(spark, awkward_dir):
    expected_pdf = query_to_pandas(awkward_dir, IMPRESSIONS_SQL).query("held_out")
    predictions_df = behaviour.product_click_model(spark, awkward_dir)
    assert collect_sorted_rows(
        predictions_df, "log_id", "position", "clicked"
    ) == sorted(zip(expected_pdf.log_id, expected_pdf.position, expected_pdf.clicked))


def test_click_model_ignores_clicks_after_cutoff(spark, data_root):
    impressions_df = click_through.extract_impressions(
        Inputs(spark, data_root / "sf0.01").table("event_log")
    )
    cutoff = shift_date(get_latest_day(impressions_df), -7)
    relabelled_df = impressions_df.withColumn(
        "clicked", F.col("clicked") | (F.col("dt") > cutoff)
    )
    original_predictions, relabelled_predictions = (
        np.array(
            collect_sorted_rows(
                click_through.predict_click_probabilities(df, cutoff).drop("clicked")
            )
        )
        for df in (impressions_df, relabelled_df)
    )
    assert relabelled_predictions == pytest.approx(original_predictions, rel=1e-12)


def test_demand_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    sql = """
        SELECT category1_id, dt, count(DISTINCT order_id) FROM categorised_lines GROUP BY ALL
    """
    daily_orders = run_sql(large_dir, with_shared_ctes(sql)).fetchall()
    order_counts = Counter(
        {(category, dt): count for category, dt, count in daily_orders}
    )
    rows = sales.category_demand_forecast(spark, large_dir).collect()
    assert all(row.actual == order_counts[row.category1_id, row.dt] for row in rows)
    baseline_error = sum(
        abs(row.actual - order_counts[row.category1_id, shift_date(row.dt, -7)])
        for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) < 0.9 * baseline_error


def test_demand_forecast_keeps_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    days = [at(n).date() for n in range(35)]
    seasonal_demand = {
        (c, d): c * (20 if d.weekday() >= 5 else 10) for c in (1, 2) for d in days
    }
    rows = [
        (c, d, n * (9 if d == days[23] or d > days[27] else 1))
        for (c, d), n in seasonal_demand.items()
    ]
    daily_orders_df = create_df(
        spark, "category1_id bigint, dt date, orders bigint", rows
    )
    forecast_rows = demand.forecast_demand(daily_orders_df, cutoff=days[27]).collect()
    assert len(forecast_rows) == 14
    assert [row.forecast for row in forecast_rows] == pytest.approx(
        [seasonal_demand[row[:2]] for row in forecast_rows]
    )


def test_demand_forecast_adapts_to_level_shift(spark):
    days = [at(n).date() for n in range(28)]
    rows = [(1, d, 5000) for d in days] + [
        (2, d, 900 if d < days[21] else 300) for d in days
    ]
    daily_orders_df = create_df(
        spark, "category1_id bigint, dt date, orders bigint", rows
    )
    forecast_df = demand.forecast_demand(
        daily_orders_df, cutoff=days[-1], horizon_days=1
    )
    assert dict(
        collect_sorted_rows(forecast_df, "category1_id", "forecast")
    ) == pytest.approx({1: 5000, 2: 300}, rel=0.02)


def test_buyer_segments_converge_to_compact_clusters(spark, large_dir):
    buyers_pdf = sales.buyer_segments(spark, large_dir).toPandas()
    log_rfm = np.log1p(
        buyers_pdf[["recency_days", "frequency", "monetary"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled_rfm = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = scaled_rfm.groupby(buyers_pdf.segment).mean()
    squared_distances = (
        (scaled_rfm.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.99
    assert (
        squared_distances[buyers_pdf.index, buyers_pdf.segment].sum()
        <= 0.3 * (scaled_rfm**2).to_numpy().sum()
    )


def get_validated_recommendations(spark, data_dir: str) -> tuple[dict, dict, set]:
    """Return validated recommendations and purchase history per buyer, plus holdout purchases."""
    sql = (
        "SELECT user_id, sku_id, dt FROM sold_lines WHERE user_id + sku_id IS NOT NULL"
    )
    order_lines = run_sql(data_dir, with_shared_ctes(sql)).fetchall()
    cutoff = max(dt for *_, dt in order_lines) - timedelta(days=7)
    history = defaultdict(set)
    recommendations = defaultdict(list)
    for user, sku, dt in order_lines:
        if dt <= cutoff:
            history[user].add(sku)
    for user, rank, sku in collect_sorted_rows(
        sales.product_recommendations(spark, data_dir)
    ):
        recommendations[user].append(sku)
        assert rank == len(recommendations[user])

    assert recommendations.keys() <= history.keys()
    catalogue = set().union(*history.values())
    for user, purchased in history.items():
        assert len(set(recommendations[user]) & catalogue - purchased) == min(
            10, len(catalogue - purchased)
        )
    return (
        recommendations,
        history,
        {(user, sku) for user, sku, dt in order_lines if dt > cutoff},
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    recommendations, history, holdout_purchases = get_validated_recommendations(
        spark, large_dir
    )
    buyer_counts = Counter(sku for purchased in history.values() for sku in purchased)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    popularity_baseline = {
        user: [sku for sku in best_sellers if sku not in purchased][:10]
        for user, purchased in history.items()
    }

    def count_hits(skus_by_user: dict) -> int:
        return sum(
            (user, sku) in holdout_purchases
            for user, skus in skus_by_user.items()
            for sku in skus
        )

    assert count_hits(recommendations) >= 2 * count_hits(popularity_baseline)


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(6)
    purchases = [
        (rng.randrange(40), int(rng.paretovariate(0.4)) % 70) for _ in range(700)
    ]
    purchases += [(99, sku) for sku in range(66)]
    purchase_counts = Counter(purchases)
    buyers = defaultdict(set)
    for user, sku in purchase_counts:
        buyers[sku].add(user)

    def get_ranking_key(user: int, sku: int) -> tuple:
        cooccurrences = {
            purchased_sku: len(buyers[purchased_sku] & buyers[sku])
            for purchased_sku in buyers
            if user in buyers[purchased_sku]
        }
        scores = [
            purchase_counts[user, purchased_sku]
            * (overlap / ((len(buyers[purchased_sku]) + 3) * len(buyers[sku]) ** 0.25))
            for purchased_sku, overlap in cooccurrences.items()
            if overlap > 1
        ]
        return -max(scores, default=0), -len(buyers[sku]), sku

    expected = [
        (user, rank, sku)
        for user in sorted({user for user, _ in purchase_counts})
        for rank, (*_, sku) in enumerate(
            sorted(
                get_ranking_key(user, sku) for sku in buyers if user not in buyers[sku]
            )[:3],
            1,
        )
    ]
    purchases_df = create_df(spark, "user_id bigint, sku_id bigint", purchases)
    assert collect_sorted_rows(recommend(purchases_df, size=3)) == expected


def test_recommends_all_unpurchased_products_for_small_catalogue(spark, awkward_dir):
    recommendations, _, _ = get_validated_recommendations(spark, awkward_dir)
    assert 0 < max(map(len, recommendations.values())) < 10


def test_fraud_below_ban_threshold_scores_highest(spark):
    rng = Random(8)
    normal_clicks = [
        make_click_line(
            f"u{rng.randrange(300)}", rng.randrange(30), at(0, hours=rng.uniform(8, 22))
        )
        for _ in range(700)
    ]
    below_threshold_clicks = [
        make_click_line("careful", ad, at(0, hours=9, minutes=ad)) for ad in range(12)
    ] * 4
    multi_city_clicks = [
        make_click_line("roaming", n, at(0, hours=n), place=f"P city{n}")
        for n in range(20)
    ]
    log_df = create_df(
        spark,
        "ad_click_log",
        add_row_ids(
            (line, at(1))
            for line in normal_clicks + below_threshold_clicks + multi_city_clicks
        ),
    )
    ranked_users = (
        fraud_scores(parse_clicks(log_df)).orderBy(F.desc("fraud_score")).collect()
    )

    assert {row.user_id: row[1:8] for row in ranked_users[:2]} == {
        "careful": (48, 4, 1, 1, 12, 12, False),
        "roaming": (20, 1, 20, 20, 20, 0, False),
    }
    assert (ranked_users[-1].fraud_score, ranked_users[-1].main_sign) == (0, None)


@pytest.mark.parametrize("name", sorted(all_queries().keys() - names_with_sql()))
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).collect() == []
