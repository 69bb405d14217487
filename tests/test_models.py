"""Model tests using holdout accuracy, brute-force reference fits and events injected into synthetic price series."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.support import (
    make_date_row,
    make_df,
    friday,
    price,
    profile,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from weeklymart.analytics.sql import RETURNS_WITH_SECTOR
from weeklymart.models import queries as models
from weeklymart.models import sectors, styles, volume
from weeklymart.schemas import DIM_COMPANY, PRICE_MEASURES, Table

WEEKS = 60
VOLUME_SCHEMA = {"company_id": "bigint", "week_start": "date", "stock_volume": "bigint"}


def random_bars(seed):
    """Generate realistic weekly OHLCV bars with about 3% weekly volatility."""
    rng = np.random.default_rng(seed)
    closes = 50 * np.exp(rng.normal(0, 0.03, WEEKS + 1).cumsum())
    opens = closes[:-1] * np.exp(rng.normal(0, 0.005, WEEKS))
    return [
        dict(
            open_price=open_price,
            high_price=max(open_price, close_price) * rng.uniform(1, 1.02),
            low_price=min(open_price, close_price) * rng.uniform(0.98, 1),
            close_price=close_price,
            stock_volume=int(1e6 * rng.lognormal(0, 0.25)),
        )
        for open_price, close_price in zip(opens, closes[1:], strict=True)
    ]


def scale_bar(bar, prices=1.0, shares=1.0):
    return {name: bar[name] * prices for name in PRICE_MEASURES} | {
        "stock_volume": int(bar["stock_volume"] * shares)
    }


def write_mart(data_dir, series, **extra_tables):
    """Write mart tables with one company per series of bars, using the series index as its symbol."""
    facts = [
        dict(bar, company_id=n, date_id=week)
        for n, bars in enumerate(series)
        for week, bar in enumerate(bars)
    ]
    dates = [make_date_row(week, friday(week)) for week in range(WEEKS)]
    companies = [profile(str(n), company_id=n) for n in range(len(series))]
    return write_tables(
        data_dir,
        fact_weekly_price=facts,
        dim_date=dates,
        dim_company=companies,
        **extra_tables,
    )


def test_sector_classifier_beats_majority_class_baseline(spark, large_tables):
    predictions_df = models.classify_sector(spark, large_tables)
    rows = collect_sorted_rows(
        predictions_df, "row_role", "known_sector", "predicted_sector"
    )
    label_counts = Counter(label for role, label, _ in rows if role == "train")
    holdout = [(label, predicted) for role, label, predicted in rows if role == "test"]
    accuracy = np.mean([label == predicted for label, predicted in holdout])
    baseline = np.mean(
        [label == label_counts.most_common(1)[0][0] for label, _ in holdout]
    )
    assert accuracy >= baseline + 0.25
    assert {predicted for _, _, predicted in rows} == set(label_counts)
    assert collect_sorted_rows(sectors.held_out_accuracy(predictions_df)) == [
        pytest.approx((len(holdout), accuracy, baseline))
    ]


def test_sector_classifier_uses_full_descriptions_and_fits_on_training_rows_only(spark):
    examples = {
        1: ("drills for oil", "ENERGY"),
        2: ("lends money", "BANKS"),
        5: ("drills for oil", "HELD OUT"),
        6: ("padding " * 20_000 + "DRILLS FOR OIL " * 2_000, "None"),
        7: ("LENDS MONEY", ""),
        8: (None, "BANKS"),
    }
    rows = [
        dict(company_id=n, description=text, sector=sector)
        for n, (text, sector) in examples.items()
    ]
    predictions = collect_sorted_rows(
        sectors.predict_sectors(make_df(spark, DIM_COMPANY, rows)),
        "company_id",
        "predicted_sector",
    )
    assert predictions == [
        (1, "ENERGY"),
        (2, "BANKS"),
        (5, "ENERGY"),
        (6, "ENERGY"),
        (7, "BANKS"),
    ]


def test_sector_classifier_retains_rare_terms_in_large_vocabulary(
    spark, store, tmp_path
):
    shared = " ".join(f"w{n}" for n in range(70_000))
    examples = {
        1: (f"{shared} oil", "ENERGY"),
        2: (f"{shared} loans", "BANKS"),
        5: ("oil", "ENERGY"),
    }
    rows = [
        dict(company_id=n, description=text, sector=sector)
        for n, (text, sector) in examples.items()
    ]
    predictions_df = models.classify_sector(
        spark, write_tables(tmp_path / "data", dim_company=rows), store.location
    )
    assert collect_sorted_rows(predictions_df, "company_id", "predicted_sector")[
        -1
    ] == (5, "ENERGY")
    assert collect_sorted_rows(
        store.read(Table("predicted_sectors_report", {"accuracy": "double"}))
    ) == [(1.0,)]


def test_sector_classifier_predicts_majority_class_for_empty_vocabulary(spark):
    rows = [
        dict(company_id=n, description=" - ", sector=sector)
        for n, sector in enumerate("XABB")
    ]
    assert (
        collect_sorted_rows(
            sectors.predict_sectors(make_df(spark, DIM_COMPANY, rows)),
            "predicted_sector",
        )
        == [("B",)] * 4
    )


def test_volume_forecast_beats_naive_baseline(spark, large_tables):
    forecasts_df = models.forecast_volume(spark, large_tables)
    actual, *predictions = np.array(
        collect_sorted_rows(
            forecasts_df, "log_volume", "predicted_log_volume", "previous_log_volume"
        )
    ).T
    rmses = [np.sqrt(np.mean((predicted - actual) ** 2)) for predicted in predictions]
    assert rmses[0] <= 0.98 * rmses[1]
    assert collect_sorted_rows(volume.forecast_errors(forecasts_df)) == [
        pytest.approx((len(actual), *rmses))
    ]


def test_volume_forecast_has_no_lookahead_bias(spark):
    def run_forecast(volumes, first_week):
        weekly_volumes = enumerate(volumes, start=first_week)
        rows = [
            dict(
                company_id=1, week_start=friday(week).date(), stock_volume=stock_volume
            )
            for week, stock_volume in weekly_volumes
        ]
        forecasts_df = volume.forecast_log_volumes(
            make_df(spark, VOLUME_SCHEMA, rows), train_before=date(2024, 1, 1)
        )
        weekly_forecasts = collect_sorted_rows(
            forecasts_df, "week_start", "predicted_log_volume", "previous_log_volume"
        )
        return np.array([row[1:] for row in weekly_forecasts])

    volumes = [bar["stock_volume"] for bar in random_bars(0)]
    assert np.allclose(
        run_forecast(volumes, 0)[:-2],
        run_forecast([*volumes[:-3], 1, 1, 1], 0)[:-2],
        rtol=1e-12,
    )
    fallback_forecasts = run_forecast(volumes, 52)
    assert (
        len(fallback_forecasts) == WEEKS - 4
        and (fallback_forecasts[:, 0] == fallback_forecasts[:, 1]).all()
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_garch_fit_is_no_worse_than_grid_search(request, spark, tables):
    def evaluate_garch(returns, alpha, beta):
        variance = long_run_variance = np.mean(np.square(returns))
        loss = 0
        for weekly_return in returns:
            loss = loss + np.log(variance) + weekly_return**2 / variance
            variance = (
                long_run_variance * (1 - alpha - beta)
                + alpha * weekly_return**2
                + beta * variance
            )
        return loss, np.sqrt(variance)

    data_dir = request.getfixturevalue(tables)
    returns_by_company = defaultdict(list)
    for company_id, _, weekly_return, _ in collect_sorted_rows(
        run_sql(data_dir, RETURNS_WITH_SECTOR)
    ):
        returns_by_company[company_id].append(weekly_return)
    param_grid = (
        np.array([(alpha, beta) for alpha in range(20) for beta in range(20 - alpha)]).T
        / 20
    )
    fits_df = models.fit_volatility_model(spark, data_dir)
    fits = collect_sorted_rows(
        fits_df, "company_id", "alpha", "beta", "loss", "next_volatility"
    )
    assert fits
    for company_id, alpha, beta, loss, next_volatility in fits:
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert (loss, next_volatility) == pytest.approx(
            evaluate_garch(returns_by_company[company_id], alpha, beta), rel=1e-9
        )
        assert (
            loss
            <= evaluate_garch(returns_by_company[company_id], *param_grid)[0].min()
            + 1e-6
        )


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_trading_style_clusters_are_compact_and_converged(request, spark, tables):
    clustered_df = models.cluster_companies(spark, request.getfixturevalue(tables))
    rows = np.array(collect_sorted_rows(clustered_df, "cluster_id", *styles.FEATURES))
    labels = rows[:, 0].astype(int)
    points = (rows[:, 1:] - rows[:, 1:].mean(axis=0)) / rows[:, 1:].std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    squared_distances = np.array(
        [
            np.square(points - points[labels == label].mean(axis=0)).sum(axis=1)
            for label in range(4)
        ]
    )
    inertia = np.choose(labels, squared_distances).sum()
    assert inertia <= 0.5 * np.square(points).sum()
    assert inertia <= 1.01 * squared_distances.min(axis=0).sum()


def test_identical_companies_share_one_cluster(spark):
    schema = {"company_id": "bigint", "typical_move": "double", "log_volume": "double"}
    features_df = make_df(
        spark,
        schema,
        [dict(company_id=n, typical_move=0.1, log_volume=0.3) for n in range(9)],
    )
    assert set(
        collect_sorted_rows(styles.assign_styles(features_df), "cluster_id")
    ) == {(0,)}


def test_split_inference_adjusts_for_splits_but_ignores_errors_and_crashes(
    spark, tmp_path
):
    true_series = [random_bars(seed) for seed in range(5)]
    raw_series = [
        [
            scale_bar(bar, ratio, 1 / ratio)
            for bar, ratio in zip(true_series[0], [6] * 15 + [3] * 25 + [1] * 20)
        ],
        [
            scale_bar(bar, ratio, 1 / ratio)
            for bar, ratio in zip(true_series[1], [0.1] * 30 + [1] * 30)
        ],
        [
            scale_bar(bar, 10 if week == 30 else 1)
            for week, bar in enumerate(true_series[2])
        ],
        [
            scale_bar(bar, 0.58 if week >= 30 else 1)
            for week, bar in enumerate(true_series[3])
        ],
        [
            bar if n % 7 else dict(bar, close_price=[None, 0.0, np.nan][n % 3])
            for n, bar in enumerate(true_series[4])
        ],
    ]
    history_df = models.infer_share_splits(spark, write_mart(tmp_path, raw_series))
    splits = collect_sorted_rows(
        history_df.dropna(subset="split_ratio"),
        "company_id",
        "week_date",
        "split_ratio",
    )
    assert splits == [(0, friday(15), 2), (0, friday(40), 3), (1, friday(30), 0.1)]
    adjusted_rows = collect_sorted_rows(
        history_df.filter("company_id < 2"), "company_id", "week_date", "adjusted_close"
    )
    assert [close for *_, close in adjusted_rows] == pytest.approx(
        [bar["close_price"] for bar in true_series[0] + true_series[1]]
    )


@pytest.mark.parametrize("ratio", [2, 3, 0.2])
def test_midweek_split_is_adjusted_within_its_bar(spark, tmp_path, ratio):
    true_bars = random_bars(7)
    pre_split_bars = [scale_bar(bar, ratio, 1 / ratio) for bar in true_bars]
    pre_split_columns = ["open_price", "high_price" if ratio > 1 else "low_price"]
    raw_bars = [
        *pre_split_bars[:30],
        true_bars[30] | {name: pre_split_bars[30][name] for name in pre_split_columns},
        *true_bars[31:],
    ]
    history_df = models.infer_share_splits(spark, write_mart(tmp_path, [raw_bars]))

    splits = collect_sorted_rows(
        history_df.dropna(subset="split_ratio"),
        "week_date",
        "split_ratio",
        "split_in_week",
    )
    assert splits == [(friday(30), ratio, True)]
    adjusted_rows = collect_sorted_rows(
        history_df,
        "week_date",
        "adjusted_open",
        "adjusted_high",
        "adjusted_low",
        "adjusted_close",
    )
    assert np.allclose(
        [row[1:] for row in adjusted_rows],
        [[bar[name] for name in PRICE_MEASURES] for bar in true_bars],
    )


def test_price_jump_across_long_trading_halt_is_not_a_split(spark, tmp_path):
    bars = random_bars(0)
    facts = [
        dict(scale_bar(bar, 2, 0.5), company_id=1, date_id=week)
        for week, bar in enumerate(bars[:30])
    ]
    facts += [
        dict(bar, company_id=1, date_id=week)
        for week, bar in enumerate(bars[30:], start=50)
    ]
    dates = [make_date_row(week, friday(week)) for week in range(80)]
    history_df = models.infer_share_splits(
        spark, write_tables(tmp_path, fact_weekly_price=facts, dim_date=dates)
    )
    assert set(collect_sorted_rows(history_df, "split_ratio", "adjustment_factor")) == {
        (None, 1.0)
    }


def test_anomaly_scoring_flags_only_injected_errors(spark, tmp_path):
    series = [random_bars(seed) for seed in range(8)]
    staged_bars = {
        (str(n), week): bars[week]
        for n, bars in enumerate(series)
        for week in range(48, WEEKS)
    }
    staged_bars |= {("NEW", week): bar for week, bar in enumerate(random_bars(8))}
    anomalies = {
        ("0", 55): scale_bar(staged_bars["0", 55], prices=10),
        ("1", 49): scale_bar(staged_bars["1", 49], shares=1000),
        ("2", 55): dict(
            staged_bars["2", 55], high_price=staged_bars["2", 55]["high_price"] * 10
        ),
        **{
            ("3", week): scale_bar(staged_bars["3", week], prices=100)
            for week in range(54, WEEKS)
        },
        ("4", 55): dict(staged_bars["4", 55], close_price=None),
        ("NEW", 20): scale_bar(staged_bars["NEW", 20], prices=0.1),
    }
    prices = [
        price(symbol, week, **bar)
        for (symbol, week), bar in (staged_bars | anomalies).items()
    ]
    data_dir = write_mart(tmp_path, [bars[:52] for bars in series], stock_info=prices)
    scored_df = models.score_price_anomalies(spark, data_dir)

    rows = collect_sorted_rows(
        scored_df, "symbol", "week_date", "needs_review", "main_signal"
    )
    flagged = {
        (symbol, week_date): signal
        for symbol, week_date, needs_review, signal in rows
        if needs_review
    }
    assert len(rows) == len(prices)
    assert set(flagged) == {(symbol, friday(week)) for symbol, week in anomalies}
    assert [
        flagged["1", friday(49)],
        flagged["2", friday(55)],
        flagged["3", friday(57)],
    ] == ["volume", "range", "level"]
