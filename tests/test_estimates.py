"""Sketch-based jobs stay within their error bounds of the exact answers."""

import math

import numpy as np
import pytest

from playstrata.definitions import with_shared_ctes
from playstrata.plans import estimates
from playstrata.schema import MEASURES
from tests.helpers import run_sql


def exact_rows(folder: str, query: str) -> list[tuple]:
    rows = run_sql(folder, with_shared_ctes(query)).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=1 if count else 0)


def assert_near_quantile(
    estimate: float, values, quantile: float, rank_error: float
) -> None:
    values, n = np.sort(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
    assert values[min_rank - 1] - 1e-12 <= estimate <= values[max_rank - 1] + 1e-12


def test_persona_quantiles(spark, truth):
    rows = estimates.approx_persona_quantiles(spark, truth.folder).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 4 * 6 * 4
    for persona, measure, percentile, player_count, estimate in rows:
        values = truth.features[truth.personas == persona, MEASURES.index(measure)]
        assert player_count == len(values)
        assert_near_quantile(estimate, values, percentile / 100, 0.001)


def test_persona_game_stats(spark, truth):
    rows = sorted(estimates.approx_persona_game_stats(spark, truth.folder).collect())
    exact = exact_rows(
        truth.folder,
        """SELECT persona_id, game_name, count(*), list(hours), count(DISTINCT user_id)
        FROM labelled_plays WHERE game_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 10""",
    )
    assert [row[:3] for row in rows] == [row[:3] for row in exact]
    for row, (*_, hours, player_count) in zip(rows, exact):
        assert_near_quantile(row.median_hours, hours, 0.5, 0.01)
        assert row.players == approx_count(player_count)


def test_franchise_reach(spark, truth):
    rows = sorted(estimates.approx_franchise_reach(spark, truth.folder).collect())
    exact = exact_rows(
        truth.folder,
        """SELECT
            franchise, count(DISTINCT game_name) AS titles,
            count(DISTINCT user_id) FILTER (behavior = 'play') AS players,
            count(DISTINCT user_id) FILTER (behavior = 'purchase') AS buyers
        FROM franchises LEFT JOIN (
            FROM log WHERE behavior IN ('play', 'purchase') AND user_id IS NOT NULL
        ) ON regexp_matches(game_name, title_pattern)
        GROUP BY franchise""",
    )
    for row, (franchise, title_count, player_count, buyer_count) in zip(
        rows, exact, strict=True
    ):
        assert row[:4] == (
            franchise,
            title_count,
            approx_count(player_count),
            approx_count(buyer_count),
        )
        assert row.pct_of_users == pytest.approx(100 * row.players / len(truth.users))


def test_weekly_active_players(spark, truth):
    rows = sorted(estimates.approx_weekly_active_players(spark, truth.folder).collect())
    exact = exact_rows(
        truth.folder,
        """WITH recent AS (FROM records WHERE behavior = 'play' AND user_id IS NOT NULL)
        SELECT end_date, coalesce(persona_id, -1), count(*), count(DISTINCT user_id)
        FROM (SELECT DISTINCT log_date AS end_date FROM recent)
        JOIN recent ON log_date BETWEEN end_date - 6 AND end_date
        LEFT JOIN labelled USING (user_id)
        GROUP BY ALL""",
    )
    assert rows == [(*row[:3], approx_count(row[3])) for row in exact]
