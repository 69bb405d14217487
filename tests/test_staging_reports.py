"""Tests for edge cases and shuffle cost in the staged price reports. All data is synthetic."""

from datetime import timedelta
from math import nan

import pytest

from tests.support import (
    LOAD_TIME,
    make_date_row,
    make_df,
    friday,
    make_measures,
    price,
    profile,
    collect_sorted_rows,
    get_shuffle_write_bytes,
)
from tests.test_plans import explain_plan
from weeklymart.operators import joins
from weeklymart.quality.staging import (
    find_duplicate_keys,
    preview_merge,
    find_restatements,
)
from weeklymart.schemas import (
    BAR_KEY,
    COMPANY_INFO,
    DIM_COMPANY,
    DIM_DATE,
    FACT,
    MEASURES,
    STOCK_INFO,
)

HEAVY_HITTER_ROWS = 500
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
# Broadcast thresholds for `make_redelivered_history`: the first fits its date dimension, the second both dimensions.
FITS_DATES, FITS_COMPANIES = 2_500, 50_000


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with auto-broadcast disabled, and lower the skew thresholds to `HEAVY_HITTER_ROWS`."""
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 4)
    session.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
    for threshold_name in ("HOT_KEY_ROWS", "HOT_KEY_SIGHTINGS", "HEAVY_KEY_ROWS"):
        monkeypatch.setattr(joins, threshold_name, HEAVY_HITTER_ROWS)
    return session


def make_duplicate_bars(symbol, num_rows=HEAVY_HITTER_ROWS):
    """Return identical bars for a week that no other test row uses."""
    return [price(symbol, 99)] * num_rows


def make_mart_tables(session, facts, companies, dates):
    """Build the mart tables from (company_id, date_id, close), (company_id, symbol) and (date_id, week) tuples."""
    return (
        make_df(
            session,
            FACT,
            [
                dict(company_id=c, date_id=d, **make_measures(close))
                for c, d, close in facts
            ],
        ),
        make_df(
            session,
            DIM_COMPANY,
            [
                dict(company_id=company_id, symbol=symbol)
                for company_id, symbol in companies
            ],
        ),
        make_df(
            session,
            DIM_DATE,
            [
                make_date_row(d, None if week is None else friday(week))
                for d, week in dates
            ],
        ),
    )


def make_redelivered_history(session, broadcast_threshold, symbols=200):
    """Set the broadcast threshold and return staged prices with a mart that already contains all of them."""
    session.conf.set(BROADCAST_THRESHOLD_KEY, broadcast_threshold)
    companies = [(n, f"S{n}") for n in range(symbols)]
    dates = [(week, week) for week in range(100)]
    prices = [price(symbol, week) for _, symbol in companies for _, week in dates]
    return prices, make_mart_tables(
        session,
        [(c, d, 10.0) for c, _ in companies for d, _ in dates],
        companies,
        dates,
    )


def count_shuffles(df):
    return explain_plan(df, "simple").count(" Exchange ")


def measure_shuffle_bytes(df):
    bytes_before = get_shuffle_write_bytes(df.sparkSession)
    df.toArrow()
    return get_shuffle_write_bytes(df.sparkSession) - bytes_before


@pytest.mark.parametrize("copies", [2, HEAVY_HITTER_ROWS])
def test_duplicate_counts_are_consistent_with_and_without_skew(session, copies):
    null_measures = dict.fromkeys(MEASURES)
    rows = [
        *(
            price("A", 0, close, run_no)
            for close, run_no in [(1.0, 1), (2.0, 2), (1.0, 2), (1.0, 2), (1.0, 3)]
        ),
        *(
            price("A", 1, close, run_no)
            for close, run_no in [(nan, 1), (-nan, 2), (None, 3), (None, 4)]
        ),
        *(
            price("A", 2, close, stock_volume=volume)
            for close in (0.0, -0.0)
            for volume in (1, 2)
        ),
        *(price("A", 3, run_no=run_no, **null_measures) for run_no in (None, None, 1)),
        *(price(symbol, 4) for symbol in ("A", "a", "A ", "", "")),
        *[price(None, 0), price("A", None)] * 2,
        *make_duplicate_bars("A", copies),
    ]
    assert collect_sorted_rows(
        find_duplicate_keys(make_df(session, STOCK_INFO, rows))
    ) == [
        ("", friday(4), 2, 1, 1, 2),
        ("A", friday(0), 5, 2, 3, 3),
        ("A", friday(1), 4, 2, 4, 1),
        ("A", friday(2), 4, 2, 1, 4),
        ("A", friday(3), 3, 1, 2, 2),
        ("A", friday(99), copies, 1, 1, copies),
    ]


def test_duplicate_report_uses_one_shuffle_without_skew(session):
    assert (
        count_shuffles(
            find_duplicate_keys(
                make_df(session, STOCK_INFO, make_duplicate_bars("A", 2))
            )
        )
        == 1
    )


def test_heavy_hitter_duplicates_are_aggregated_before_shuffle(session):
    small_bytes, large_bytes = (
        measure_shuffle_bytes(
            find_duplicate_keys(
                make_df(session, STOCK_INFO, make_duplicate_bars("A", num_rows))
            )
        )
        for num_rows in (1_000, 50_000)
    )
    assert large_bytes == pytest.approx(small_bytes, rel=0.1)


@pytest.mark.parametrize("copies", [2, HEAVY_HITTER_ROWS])
@pytest.mark.parametrize("limit", [-1, FITS_COMPANIES])
def test_restatements_use_latest_bar_and_skip_null_keys(session, limit, copies):
    session.conf.set(BROADCAST_THRESHOLD_KEY, limit)
    later = LOAD_TIME + timedelta(hours=1)
    prices = [
        *[
            price("A", 0, 9.0, loaded_at=later),
            price("A", 0, 8.0, 2),
            price("A", 0, 2.0, 2, loaded_at=later),
        ],
        *[
            price("A", 1, nan),
            price("A", 1, 5.0),
            price("A", 1, None),
            price("B", 0, None),
            price("B", 1, None),
        ],
        *[
            price("a", 0),
            price("A", None),
            *make_duplicate_bars(None, copies),
            *make_duplicate_bars("A", copies),
        ],
    ]
    companies = [(1, "A"), (2, "A"), (3, "B"), (4, None)]
    dates = [(10, 0), (11, 1), (12, None), (13, 99), (14, 1)]
    unchanged = [
        (1, 11, nan),
        (2, 10, 2.0),
        (3, 10, None),
        (1, 12, 1.0),
        (4, 13, 1.0),
        (5, 10, 1.0),
        (None, 10, 1.0),
    ]
    restated = [(1, 10, 1.0), (1, 10, 1.0), (2, 13, None), (3, 14, 4.0)]
    report_df = find_restatements(
        make_df(session, STOCK_INFO, prices),
        *make_mart_tables(session, unchanged + restated, companies, dates),
    )
    changed_columns = "open_price,high_price,low_price,close_price"
    assert collect_sorted_rows(report_df) == [
        *[(1, 10, "A", friday(0), 2, 1.0, 2.0, 100, 100, changed_columns)] * 2,
        (2, 13, "A", friday(99), 1, None, 10.0, 100, 100, changed_columns),
        (3, 14, "B", friday(1), 1, 4.0, None, 100, 100, changed_columns),
    ]


@pytest.mark.parametrize(
    "companies, dates, expected",
    [
        ([(1, "A"), (1, "A"), (1, "B")], [(10, 0)], [2.0, 2.0, 4.0]),
        ([(1, "A")], [(10, 0), (10, 0), (10, 1)], [2.0, 2.0, 3.0]),
    ],
)
def test_fact_is_restated_once_per_matching_dimension_row(
    session, companies, dates, expected
):
    session.conf.set(BROADCAST_THRESHOLD_KEY, FITS_COMPANIES)
    prices_df = make_df(
        session,
        STOCK_INFO,
        [price("A", 0, 2.0), price("A", 1, 3.0), price("B", 0, 4.0)] * 3,
    )
    report_df = find_restatements(
        prices_df, *make_mart_tables(session, [(1, 10, 1.0)], companies, dates)
    )
    assert [
        close for (close,) in collect_sorted_rows(report_df, "staged_close")
    ] == expected


@pytest.mark.parametrize(
    "limit, shuffled_joins", [(FITS_COMPANIES, 1), (FITS_DATES, 2)]
)
def test_selecting_latest_bars_adds_no_shuffle(session, limit, shuffled_joins):
    prices, mart = make_redelivered_history(session, limit)
    report_df = find_restatements(make_df(session, STOCK_INFO, prices), *mart)
    assert explain_plan(report_df, "simple").count("SortMergeJoin") == shuffled_joins
    assert count_shuffles(report_df) == 2 * shuffled_joins


@pytest.mark.parametrize("limit", [FITS_COMPANIES, FITS_DATES])
def test_heavy_hitter_bars_are_deduplicated_before_shuffle(session, limit):
    _, mart = make_redelivered_history(session, limit)
    batches = (
        [price("S0", 0, close / 7) for close in range(num_rows)]
        for num_rows in (1_000, 50_000)
    )
    small_bytes, large_bytes = (
        measure_shuffle_bytes(
            find_restatements(make_df(session, STOCK_INFO, rows), *mart)
        )
        for rows in batches
    )
    assert large_bytes == pytest.approx(small_bytes, rel=0.1)


@pytest.mark.parametrize("copies", [2, HEAVY_HITTER_ROWS])
@pytest.mark.parametrize("limit", [-1, FITS_COMPANIES])
def test_merge_preview_counts_each_row_once_with_duplicate_and_null_keys(
    session, limit, copies
):
    session.conf.set(BROADCAST_THRESHOLD_KEY, limit)
    prices = [
        *[price(None, 0), price("A", None), price("a", None), price("a", 0)] * copies,
        *[price("A", week, run_no=2) for week in (0, 1, 2, 3)] * copies,
        *[price(symbol, 3, run_no=3) for symbol in ("A", "B", "NEW", "NEW", "")],
        price("A", 0, run_no=None),
    ]
    profiles_df = make_df(
        session, COMPANY_INFO, map(profile, ["NEW", "NEW", "A", None])
    )
    companies = [(1, "A"), (1, "A"), (2, "A"), (3, "B"), (4, None), (5, "")]
    dates = [(10, 0), (10, 0), (11, 1), (11, 2), (12, None), (13, 3), (14, 3)]
    fact_keys = [
        (1, 10),
        (1, 10),
        (2, 10),
        (2, 11),
        (1, 12),
        (3, 15),
        (4, 13),
        (5, 14),
        (6, 13),
        (None, 13),
    ]
    mart = make_mart_tables(
        session, [(*key, 1.0) for key in fact_keys], companies, dates
    )
    assert collect_sorted_rows(
        preview_merge(make_df(session, STOCK_INFO, prices), profiles_df, *mart)
    ) == [
        (None, 1, 0, 0, 1, 0, 0),
        (1, 4 * copies, 3 * copies, copies, 0, 0, 0),
        (2, 4 * copies, 0, 0, 3 * copies, copies, 1),
        (3, 5, 0, 0, 1, 4, 3),
    ]


@pytest.mark.parametrize("limit", [FITS_COMPANIES, FITS_DATES])
def test_merge_preview_shuffle_size_is_bounded_by_staged_keys(session, limit):
    # Use enough symbols to outweigh the fixed overhead of each shuffle block.
    rows, mart = make_redelivered_history(session, limit, symbols=1_000)
    prices_df = make_df(session, STOCK_INFO, rows)
    baseline_bytes = measure_shuffle_bytes(
        prices_df.select(*BAR_KEY, "run_no").repartition(*BAR_KEY)
    )
    assert (
        measure_shuffle_bytes(
            preview_merge(prices_df, make_df(session, COMPANY_INFO, []), *mart)
        )
        < 1.5 * baseline_bytes
    )
