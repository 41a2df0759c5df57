"""Tests that scoring separates slow robots from equally active humans, using synthetic clicks."""

from math import log10
from random import Random

import pytest

from tests.support import at, make_click_line, create_df, add_row_ids
from tillhouse.models.slow_robots import BEHAVIOUR_SIGNALS, robot_scores
from tillhouse.operators.clicks import parse_clicks


def collect_robot_scores(spark, lines) -> dict:
    log_df = create_df(
        spark, "partner_click_log", add_row_ids((line, at(9)) for line in lines)
    )
    return {row.user_id: row for row in robot_scores(parse_clicks(log_df)).collect()}


def generate_user_clicks(
    user_id: str, rng: Random, signal: str | None = None
) -> list[str]:
    """Generate 24 to 47 human-like clicks over four days, with an optional robot ``signal``."""
    click_count, lines = rng.randrange(24, 48), []
    for index in range(click_count):
        click_time = at(rng.randrange(4), hours=rng.uniform(8, 22))
        ad_id = rng.randrange(80)
        city = int(rng.random() < 0.1)
        if signal == "steady_pace":
            click_time = at(0, hours=96 / click_count * (index + rng.uniform(0, 0.1)))
        elif signal == "roaming":
            city = rng.randrange(48)
        elif signal == "few_ads":
            click_time = at(index % 4, hours=rng.uniform(8, 22))
            ad_id = index // 8
        lines.append(make_click_line(user_id, ad_id, click_time, f"North city{city}"))
    return lines


def test_flags_robots_but_not_active_humans(spark):
    rng = Random(5)
    robots = {f"{signal}{n}": signal for signal in BEHAVIOUR_SIGNALS for n in range(9)}
    users = robots | dict.fromkeys(f"person{n}" for n in range(200))
    lines = [
        line
        for user_id, signal in users.items()
        for line in generate_user_clicks(user_id, rng, signal)
    ]
    scores = collect_robot_scores(
        spark, lines + generate_user_clicks("redelivered", rng) * 2
    )

    assert {
        user_id: row.habit for user_id, row in scores.items() if row.is_suspect
    } == robots
    assert not any(scores[user_id].breaks_rule for user_id in robots)


def test_features_and_scores_match_hand_calculated_values(spark):
    periodic_clicks = [
        make_click_line("ticking", n, at(0, minutes=10 * n)) for n in range(6)
    ]
    irregular_clicks = [
        make_click_line("erratic", n, at(0, minutes=3**n)) for n in range(6)
    ]
    burst_clicks = [make_click_line("hammering", "a", at(0))] * 5
    scores = collect_robot_scores(
        spark,
        [*periodic_clicks, *irregular_clicks, *burst_clicks, None, "", "torn line"],
    )

    # Four of four click intervals are steady, against a baseline rate of (4 + 1) / (8 + 2).
    expected_score = pytest.approx(4 * log10(2))
    assert {user_id: row[1:] for user_id, row in scores.items()} == {
        "ticking": (6, 6, 1, 6, 4, 4, False, expected_score, "steady_pace", False),
        "erratic": (6, 6, 1, 6, 4, 0, False, 0, None, False),
        "hammering": (5, 1, 1, 1, 0, 0, True, 0, None, False),
    }
