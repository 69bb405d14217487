"""Tests for the scope and idempotency of upserts, compaction, exports, quarantine checks and redrives."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    append,
    collect_mart_closes,
    make_date_row,
    make_df,
    friday,
    make_measures,
    price,
    profile,
    collect_sorted_rows,
    write_files,
)
from weeklymart.feeds import COMPANIES, PRICES
from weeklymart.plans.compact import COMPACTED_FACT, QUARANTINED_FACTS, compact
from weeklymart.plans.export import export_runs, export_years, read_runs, read_years
from weeklymart.plans.increment import load_staged
from weeklymart.plans.reclaim import reclaim
from weeklymart.plans.redrive import held_prices, redrive
from weeklymart.plans.staging import copy_folder
from weeklymart.plans.upsert import upsert_prices, upsert_profiles
from weeklymart.quality.screening import quarantine_invalid_bars, quarantine_null_keys
from weeklymart.schemas import (
    COMPANY_INFO,
    DIM_COMPANY,
    DIM_DATE,
    FACT,
    MART_TABLES,
    QUARANTINED_PRICES,
    STOCK_INFO,
)


@pytest.fixture
def mart(store):
    """Build a mart with a duplicated company A, its 2023, 2024 and null-date facts, and one orphaned fact."""
    append(
        store,
        DIM_DATE,
        [
            make_date_row(1, friday(0)),
            make_date_row(2, friday(60)),
            make_date_row(3, None),
        ],
    )
    append(
        store,
        DIM_COMPANY,
        [profile("A", 1, company_id=7), profile("A", 2, company_id=8)],
    )
    facts = [(7, 1, 1.0), (8, 1, 2.0), (7, 2, 3.0), (7, 3, 4.0), (9, 1, 5.0)]
    append(
        store,
        FACT,
        [
            dict(company_id=company_id, date_id=date_id, **make_measures(close))
            for company_id, date_id, close in facts
        ],
    )
    return store


def test_upsert_rewrites_only_affected_year_partitions(spark, mart):
    updates_df = make_df(
        spark,
        STOCK_INFO,
        [price("A", 60, 6.0), price("A", 60, 7.0, run_no=2), price("Z", 60)],
    )
    outcomes = collect_sorted_rows(
        upsert_prices(mart, updates_df).filter("date_id = 2"),
        "company_id",
        "close_price",
        "outcome",
    )
    assert outcomes == [(7, 7.0, "replaced"), (8, 7.0, "inserted")]

    parts_before = set(mart.parts(FACT))
    rows_before = collect_sorted_rows(mart.read(FACT))
    assert (
        collect_sorted_rows(upsert_prices(mart, updates_df), "outcome")
        == [("kept",)] * 4 + [("replaced",)] * 2
    )
    assert collect_sorted_rows(mart.read(FACT)) == rows_before
    assert {part.partition for part in parts_before - set(mart.parts(FACT))} == {"2024"}


def test_profile_upsert_preserves_company_ids(spark, mart):
    profiles_df = make_df(
        spark,
        COMPANY_INFO,
        [profile("A", 2), profile("B", 3), profile("B", 4, run_no=2)],
    )
    first_run = collect_sorted_rows(
        upsert_profiles(mart, profiles_df), "company_id", "market_cap", "outcome"
    )
    assert first_run == [
        (7, 2, "updated"),
        (8, 2, "kept"),
        (first_run[2][0], 4, "inserted"),
    ]
    second_run = collect_sorted_rows(
        upsert_profiles(mart, profiles_df), "company_id", "market_cap", "outcome"
    )
    assert second_run == [
        (company_id, market_cap, "kept") for company_id, market_cap, _ in first_run
    ]


def test_compaction_is_idempotent(mart):
    for _ in range(2):
        compact(mart)
        assert collect_sorted_rows(mart.read(DIM_COMPANY), "company_id") == [(7,)]
        assert collect_sorted_rows(
            mart.read(COMPACTED_FACT), "company_id", "close_price", "rows_merged"
        ) == [(7, 2, 2), (7, 3, 1)]
        assert collect_sorted_rows(
            mart.read(QUARANTINED_FACTS), "close_price", "reason"
        ) == [(4, "no_date"), (5, "no_symbol")]


def test_reexporting_year_overwrites_only_its_partition(spark, mart, tmp_path):
    export_dir, (facts_df, companies_df, dates_df) = tmp_path / "export", (
        mart.read(table) for table in MART_TABLES
    )
    export_years(str(export_dir), facts_df, companies_df, dates_df)
    files_before = set(export_dir.rglob("*.parquet"))
    export_years(
        str(export_dir),
        facts_df.withColumn("close_price", -facts_df.close_price),
        companies_df,
        dates_df,
        years=[2024],
    )
    assert collect_sorted_rows(
        pq.read_table(export_dir), "cal_year", "close_price"
    ) == [(None, 4), (2023, 1), (2023, 2), (2024, -3)]
    assert {
        file.parent.name for file in files_before ^ set(export_dir.rglob("*.parquet"))
    } == {"year=2024"}
    assert collect_sorted_rows(
        read_years(spark, str(export_dir), [None]), "close_price"
    ) == [(4,)]

    export_years(
        str(export_dir), facts_df.filter("date_id = 1"), companies_df, dates_df
    )
    assert [path.name for path in export_dir.iterdir()] == ["year=2023"]


def test_reexporting_run_overwrites_its_csv_directory(spark, store, tmp_path):
    export_dir = str(tmp_path / "export")
    export_runs(
        export_dir,
        make_df(spark, COMPANY_INFO, [profile("A"), profile("B", run_no=2)]),
        COMPANIES,
    )
    export_runs(
        export_dir,
        make_df(spark, COMPANY_INFO, [profile("C\uffffD", run_no=2)]),
        COMPANIES,
    )
    copy_folder(spark, COMPANIES, export_dir, store.location)
    for df in (read_runs(spark, export_dir, COMPANIES), store.read(COMPANY_INFO)):
        assert collect_sorted_rows(df, "run_no", "symbol", "market_cap") == [
            (1, "A", 1000),
            (2, "C\uffffD", 1000),
        ]


def test_reclaim_deletes_parts_retired_by_current_run_and_only_reports_others(
    spark, mart, tmp_path
):
    def load_file(filename):
        stage_dir = write_files(
            tmp_path / "stage", {filename: "header\nA,2023-01-13,,,,1,"}
        )
        copy_folder(spark, PRICES, stage_dir, mart.location)
        staged_dirs = [part.folder for part in mart.parts(STOCK_INFO)]
        load_staged(spark, mart.location, mart.location)
        return staged_dirs

    with patch("weeklymart.sources.files._OWN_FOLDERS", []):
        previous_run_dirs = load_file("a.csv")
    (current_run_dir,), facts_before = load_file("b.csv"), collect_sorted_rows(
        mart.read(FACT)
    )
    append(mart, STOCK_INFO, [price("UNMERGED", 0)])

    reclaimed, remaining_dirs = reclaim(spark, mart.location)
    assert (
        list(reclaimed) == [STOCK_INFO.name]
        and remaining_dirs == previous_run_dirs
        and not Path(current_run_dir.removeprefix("file:")).exists()
    )
    assert collect_sorted_rows(mart.read(FACT)) == facts_before and reclaim(
        spark, mart.location
    ) == ({}, previous_run_dirs)
    copy_folder(spark, PRICES, str(tmp_path / "stage"), mart.location)
    assert collect_sorted_rows(mart.read(STOCK_INFO), "symbol") == [("UNMERGED",)]


def test_each_row_is_either_retained_or_quarantined(store):
    append(
        store,
        STOCK_INFO,
        [price("", 0), price("", 0), price(None, None), price("A", 0, low_price=11.0)],
    )
    quarantine_null_keys(store)
    quarantine_invalid_bars(store)
    assert collect_sorted_rows(store.read(STOCK_INFO), "symbol") == [("",), ("",)]
    assert collect_sorted_rows(store.read(QUARANTINED_PRICES), "symbol", "reason") == [
        (None, "null_both"),
        ("A", "high_below_low"),
    ]


def test_held_prices_persist_across_loads_and_are_redriven_once(spark, store):
    append(store, STOCK_INFO, [price("LATE", 0), price("LATE", 1), price("NEVER", 0)])
    redrive(store, store.read(DIM_COMPANY))
    assert store.parts(STOCK_INFO) == []

    append(store, STOCK_INFO, [price("LATE", 1, 2.0, run_no=2)])
    append(store, COMPANY_INFO, [profile("LATE", run_no=2)])
    for _ in range(2):
        redrive(store, store.read(DIM_COMPANY))
    load_staged(spark, store.location, store.location)
    assert collect_mart_closes(store) == [("LATE", 0, 10.0), ("LATE", 1, 2.0)]
    held_rows = collect_sorted_rows(
        held_prices(store), "symbol", "released_run", "status"
    )
    assert held_rows == [
        ("LATE", 2, "recovered"),
        ("LATE", 2, "resent"),
        ("NEVER", None, "waiting"),
    ]
