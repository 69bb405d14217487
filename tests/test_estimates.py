"""Validate sketch estimates and the market factor against exact, brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import collect_sorted_rows, run_sql
from weeklymart.analytics import queries as analytics
from weeklymart.analytics.risk import QUANTILES
from weeklymart.analytics.sql import RETURNS_WITH_SECTOR
from weeklymart.quality import queries as quality
from weeklymart.quality.sizing import find_frequent_symbols
from weeklymart.quality.sql import EXACT_ROWS_PER_SYMBOL, EXACT_STAGING_CARDINALITY


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_cardinalities_are_within_five_percent(spark, tables):
    estimates = collect_sorted_rows(quality.approx_staging_cardinality(spark, tables))
    for estimate, exact in zip(
        estimates,
        collect_sorted_rows(run_sql(tables, EXACT_STAGING_CARDINALITY)),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_heavy_hitters_include_all_frequent_symbols_and_no_rare_symbols(spark, tables):
    heavy_hitters = collect_sorted_rows(quality.approx_heavy_symbols(spark, tables))
    reported_counts = {
        (run_no, symbol): counts for run_no, symbol, *counts in heavy_hitters
    }
    for run_no, symbol, exact_count, run_total in collect_sorted_rows(
        run_sql(tables, EXACT_ROWS_PER_SYMBOL)
    ):
        if counts := reported_counts.pop((run_no, symbol), None):
            assert (
                exact_count * 200 >= run_total == counts[1]
                and abs(counts[0] - exact_count) * 200 <= run_total
            )
        else:
            assert exact_count * 100 < run_total
    assert not reported_counts


def test_rejects_frequency_threshold_below_sketch_precision(spark):
    with pytest.raises(ValueError, match="exactly"):
        find_frequent_symbols(spark.range(0), share=1e-6)


def test_quantiles_are_observed_returns_within_rank_tolerance(spark, tables):
    returns_by_group = defaultdict(list)
    for sector, week_start, weekly_return in collect_sorted_rows(
        run_sql(tables, RETURNS_WITH_SECTOR), "sector", "week_start", "weekly_return"
    ):
        returns_by_group[sector, week_start.year].append(weekly_return)
    for sector, year, observations, *estimates in collect_sorted_rows(
        analytics.approx_return_quantiles(spark, tables)
    ):
        returns = np.sort(returns_by_group.pop((sector, year)))
        assert observations == len(returns) and estimates == sorted(estimates)
        for probability, estimate in zip(QUANTILES.values(), estimates, strict=True):
            ranks = np.flatnonzero(returns == estimate) + 1
            assert (
                np.abs(ranks - probability * observations).min()
                <= 0.002 * observations + 1
            )
    assert not returns_by_group


def test_market_factor_matches_leading_singular_vector(spark, tables):
    factor_rows = collect_sorted_rows(analytics.market_factor(spark, tables))
    returns = run_sql(tables, RETURNS_WITH_SECTOR).to_pandas()
    matrix = returns.pivot(
        index="company_id", columns="week_start", values="weekly_return"
    ).clip(-0.5, 0.5)
    assert [row[:2] for row in factor_rows] == list(matrix.count().items())
    if factor_rows:
        _, singular_values, (leading_vector, *_) = np.linalg.svd(
            matrix.fillna(0), full_matrices=False
        )
        leading_vector *= np.sign(leading_vector[np.abs(leading_vector).argmax()])
        explained_share = singular_values[0] ** 2 / (singular_values**2).sum()
        assert np.allclose(
            [row[2:] for row in factor_rows],
            [(value, explained_share) for value in leading_vector],
            rtol=0,
            atol=1e-8,
        )
