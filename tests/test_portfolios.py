"""Least-risk weights, held to the condition that proves a convex optimum."""

from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest

from tests.support import collect_sorted_rows, run_sql
from weeklymart.analytics import portfolios
from weeklymart.analytics.portfolios import min_norm_weights
from weeklymart.analytics.queries import minimum_risk_portfolios
from weeklymart.operators.sql import WEEKLY_SERIES

RETURNS_BY_SYMBOL = f"""
WITH {WEEKLY_SERIES} SELECT symbol, week_start, weekly_return
FROM returns JOIN (SELECT symbol, min(company_id) AS company_id FROM dim_company GROUP BY ALL) USING (company_id)"""


def assert_min_norm(points, weights):
    """No mix can be shorter than the least projection of a row on the direction of this one."""
    mix = weights @ points
    risk = np.linalg.norm(mix)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert risk < 1e-8 or risk - (points @ mix).min() / risk < 1e-8


@pytest.mark.parametrize("rows, columns", [(1, 5), (10, 200), (60, 30), (500, 8)])
def test_the_nearest_mix_is_found_for_dependent_and_repeated_rows(rows, columns):
    for seed in range(20):
        rng = np.random.default_rng(seed)
        points = rng.normal(seed % 3 / 2, size=(rows, columns)) * rng.lognormal(
            size=(rows, 1)
        )
        points = np.vstack([points, points[:2], points.mean(axis=0)])
        assert_min_norm(points, min_norm_weights(points))


def test_a_long_list_gets_the_same_mix_without_being_held_whole(spark):
    rng = np.random.default_rng(0)
    weeks = [date(2020, 1, 6) + timedelta(weeks=n) for n in range(45)]
    rows = [
        (n, week, float(rng.normal(0, 0.01 * (1 + n))))
        for n in range(12)
        for week in weeks
        if week != weeks[n]
    ]
    returns = spark.createDataFrame(
        rows, "company_id long, week_start date, weekly_return double"
    )
    companies = spark.createDataFrame(
        [(n, f"S{n}") for n in range(12)], "company_id long, symbol string"
    )
    listed = [
        (list_id, f"S{n}")
        for list_id, size in ((None, 12), (1, 3))
        for n in range(size)
    ]
    universe = spark.createDataFrame(listed, "list_id long, symbol string")
    whole = collect_sorted_rows(
        portfolios.minimum_variance_portfolios(universe, returns, companies)
    )
    solve = portfolios._mix_of_list

    def solve_short(members):
        if len(members) > 6:
            raise MemoryError("a long list reached one task")
        return solve(members)

    with patch.multiple(portfolios, MEMBERS_AT_ONCE=6, _mix_of_list=solve_short):
        shared_out = collect_sorted_rows(
            portfolios.minimum_variance_portfolios(universe, returns, companies)
        )
    assert len(whole) == 15 and shared_out == [
        pytest.approx(row, abs=1e-8) for row in whole
    ]


def test_every_watch_list_of_the_sample_gets_its_least_risk(spark, sample_tables):
    table = run_sql(sample_tables, RETURNS_BY_SYMBOL).to_pandas()
    returns = table.pivot(index="week_start", columns="symbol", values="weekly_return")
    mixes = collect_sorted_rows(
        minimum_risk_portfolios(spark, sample_tables),
        "list_id",
        "symbol",
        "weight",
        "least_risk",
    )
    assert mixes
    for list_id in {row[0] for row in mixes}:
        _, symbols, weights, risks = zip(*(row for row in mixes if row[0] == list_id))
        weeks = returns[list(symbols)].dropna()
        assert_min_norm(
            (weeks - weeks.mean()).to_numpy().T * np.sqrt(52 / (len(weeks) - 1)),
            np.array(weights),
        )
        assert risks == pytest.approx(
            [(weeks @ np.array(weights)).std() * np.sqrt(52)] * len(risks)
        )
