"""Tests for the streaming queries, with restarts between batches and interruptions before and after each commit.

The malformed documents and records are synthetic.
"""

import os
import time
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    LOAD_TIME,
    append,
    collect_mart_closes,
    make_measures,
    price,
    make_price_document,
    profile,
    collect_sorted_rows,
    run_with_interruptions,
    write_files,
    write_rows,
)
from weeklymart.feeds import COMPANIES, PRICES
from weeklymart.plans.staging import copy_folder, get_rejected_records_table
from weeklymart.plans.transform import (
    QUARANTINED_DOCUMENTS,
    get_converted_records_table,
)
from weeklymart.schemas import (
    COMPANY_INFO,
    DAILY_QUOTES,
    DIM_COMPANY,
    QUARANTINED_PRICES,
    QUARANTINED_PROFILES,
    STOCK_INFO,
    WAITING_PRICES,
)
from weeklymart.sources.watch import read_table_stream
from weeklymart.streaming import ingest, mart, quotes


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def deliver(spark, store, tmp_path, progress):
    """Return a helper that streams one batch of rows normally and a second with injected interruptions."""

    def run_batches(start_query, table, first_batch, second_batch):
        stream_df = read_table_stream(spark, str(tmp_path / "feed"), table)
        write_rows(tmp_path / "feed", table, first_batch, "first")
        start_query(stream_df, store, progress).awaitTermination()
        write_rows(tmp_path / "feed", table, second_batch, "second")
        assert (
            run_with_interruptions(
                lambda: start_query(stream_df, store, progress).awaitTermination()
            )
            >= 2
        )

    return run_batches


def make_quote(quote_id, day, close, hours_late=0):
    keys = dict(quote_id=quote_id, symbol="A", trade_date=date(2024, 1, day))
    return dict(
        keys,
        **make_measures(close),
        received_at=LOAD_TIME + timedelta(hours=hours_late),
    )


def test_arrival_gate_keeps_state_across_restarts_and_counts_empty_documents(
    store, tmp_path, progress
):
    raw_dir = tmp_path / "raw"

    def land_and_run_gate(*arrivals):
        for feed, run_no, mtime in arrivals:
            write_files(
                raw_dir, {(key := f"{feed.raw_prefix}run_no={run_no}/a.json"): ""}
            )
            os.utime(raw_dir / key, (mtime, mtime))
        ingest.start_folder_gate(str(raw_dir), store, progress).awaitTermination()
        return collect_sorted_rows(
            store.read(ingest.ARRIVAL_GATES), "run_no", "opened_at", "status"
        )

    assert land_and_run_gate((PRICES, 1, 60), (PRICES, 2, 60)) == [
        (1, None, "waiting"),
        (2, None, "waiting"),
    ]
    gates = land_and_run_gate((COMPANIES, 1, 420), (COMPANIES, 2, 421))
    assert gates == [
        (1, datetime(1970, 1, 1, 0, 7), "open"),
        (2, datetime(1970, 1, 1, 0, 7, 1), "late"),
    ]


def test_raw_documents_are_converted_exactly_once(store, tmp_path, progress):
    bodies = {
        "a b/+.json": make_price_document("A", 0).replace(", ", ",\n"),
        "cut.json": "{",
        "note.txt": "{",
    }
    raw_dir = write_files(
        tmp_path / "raw",
        {PRICES.raw_prefix + name: body for name, body in bodies.items()},
    )
    write_files(raw_dir, {f"{PRICES.raw_prefix}_empty.json": ""})
    run_with_interruptions(
        lambda: ingest.start_folder_conversion(
            raw_dir, PRICES, store, progress
        ).awaitTermination()
    )
    assert collect_sorted_rows(
        store.read(get_converted_records_table(PRICES)), "object_key"
    ) == [(f"{PRICES.raw_prefix}a b/+.json",)]
    assert collect_sorted_rows(store.read(QUARANTINED_DOCUMENTS), "reason") == [
        ("empty_file",),
        ("malformed",),
    ]


def test_ingest_resumes_after_bulk_load_and_accepts_files_of_any_age(
    spark, store, tmp_path, progress
):
    def write_stage_file(symbol):
        return write_files(
            tmp_path / "stage", {f"_{symbol}/_x.csv": f"header\n{symbol},,,,,,\nbroken"}
        )

    def run_ingest():
        ingest.start_ingest(PRICES, stage_dir, store, progress).awaitTermination()

    copy_folder(spark, PRICES, stage_dir := write_stage_file("A"), store.location)
    write_stage_file("B")
    run_with_interruptions(run_ingest)
    os.utime(f"{write_stage_file('C')}/_C/_x.csv", (1, 1))
    run_ingest()
    assert collect_sorted_rows(store.read(STOCK_INFO), "symbol") == [
        ("A",),
        ("B",),
        ("C",),
    ]
    assert store.read(get_rejected_records_table(PRICES)).count() == 3


def test_stream_with_trigger_interval_keeps_running(store, tmp_path, progress):
    query = ingest.start_ingest(
        PRICES, str(tmp_path / "stage"), store, progress, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        os.renames(
            write_files(tmp_path / "upload", {"x.csv": "header\nA,,,,,,"}),
            tmp_path / "stage" / "later",
        )
        deadline = time.monotonic() + 120
        while not store.parts(STOCK_INFO) and time.monotonic() < deadline:
            assert not query.awaitTermination(1)
    finally:
        query.stop()
    assert collect_sorted_rows(store.read(STOCK_INFO), "symbol") == [("A",)]


def test_duplicate_bars_are_dropped_regardless_of_lateness(store, deliver):
    bars = [
        price("A", 0),
        price("A", 0),
        price(None, None, float("nan")),
        price("Z", 0, 0.0),
    ]
    deliver(
        ingest.start_distinct_prices,
        STOCK_INFO,
        bars,
        [*bars, price("A", 0, 2.0), price("Z", 0, -0.0)],
    )
    assert collect_sorted_rows(store.read(ingest.DISTINCT_PRICES), "symbol") == [
        (None,),
        ("A",),
        ("A",),
        ("Z",),
    ]


def test_company_merge_is_insert_only(store, deliver):
    deliver(
        mart.start_company_merge,
        COMPANY_INFO,
        [profile("A", 1)],
        [profile(symbol, 2, 2) for symbol in ("A", "B", None)],
    )
    companies = collect_sorted_rows(
        store.read(DIM_COMPANY), "company_id", "symbol", "market_cap"
    )
    assert [row[1:] for row in companies] == [("A", 1), ("B", 2)] and companies[0][
        0
    ] < companies[1][0]
    assert store.read(QUARANTINED_PROFILES).count() == 1


def test_fact_merge_keeps_first_run_for_each_week(store, deliver):
    append(store, DIM_COMPANY, [profile("A", company_id=1)])
    second_batch = [
        price(symbol, week, 2.0, run_no=2)
        for symbol, week in [("A", 9), ("A", 0), ("Z", 0), (None, 0)]
    ]
    deliver(
        mart.start_fact_merge, STOCK_INFO, [price("A", 9), price("A", 9)], second_batch
    )
    assert collect_mart_closes(store) == [("A", 0, 2.0), ("A", 9, 10.0), ("A", 9, 10.0)]
    assert collect_sorted_rows(store.read(WAITING_PRICES), "symbol") == [("Z",)]
    assert collect_sorted_rows(store.read(QUARANTINED_PRICES), "reason") == [
        ("null_symbol",)
    ]


def test_prices_stay_pending_until_company_arrives(spark, store, tmp_path, progress):
    def run_cycle():
        mart.start_stage_to_mart(
            spark, stage_dir, store.location, progress
        ).awaitTermination()

    first_csv = "header\nA,2023-01-06,,,,1,\nA,2023-01-06,,,,1,\nZ,2023-01-06,,,,1,\n,2023-01-06,,,,1,"
    stage_dir = write_files(
        tmp_path / "stage", {f"{PRICES.stage_prefix}run_no=1/_retry/a.csv": first_csv}
    )
    run_cycle()
    second_csvs = {
        PRICES: "header\nA,2023-01-06,,,,2,\nA,2023-01-13,,,,2,",
        COMPANIES: "header\nA,,,,,,,,,1",
    }
    write_files(
        stage_dir,
        {
            f"{feed.stage_prefix}run_no=2/_a.csv": body
            for feed, body in second_csvs.items()
        },
    )
    run_with_interruptions(run_cycle)
    assert collect_mart_closes(store) == [("A", 0, 1.0), ("A", 1, 2.0)]
    assert collect_sorted_rows(store.read(WAITING_PRICES), "symbol") == [("Z",)]
    assert collect_sorted_rows(
        store.read(get_rejected_records_table(PRICES)), "reason"
    ) == [("null_key",)]


def test_weekly_bars_apply_corrections_and_ignore_stale_quotes(store, deliver):
    first_batch = [
        make_quote(1, 1, 9.0),
        make_quote(2, 2, 5.0, hours_late=1),
        make_quote(3, 8, 7.0),
        dict(make_quote(4, 1, 8.0), symbol="B"),
    ]
    deliver(
        quotes.start_weekly_bars,
        DAILY_QUOTES,
        first_batch,
        [first_batch[1], make_quote(5, 1, 4.0), make_quote(6, 2, 99.0)],
    )
    bars = collect_sorted_rows(
        store.read(quotes.LIVE_BARS), "symbol", "high_price", "stock_volume"
    )
    assert bars == [("A", 5.0, 200), ("A", 7.0, 100), ("B", 8.0, 100)]


def test_late_quote_rewrites_one_bucket_of_one_week(spark, store, tmp_path, progress):
    def run_batch(name, rows):
        write_rows(tmp_path / "feed", DAILY_QUOTES, rows, name)
        stream_df = read_table_stream(spark, str(tmp_path / "feed"), DAILY_QUOTES)
        quotes.start_weekly_bars(
            stream_df, store, progress, buckets=4
        ).awaitTermination()
        return set(store.parts(quotes.LIVE_BARS))

    parts_before = run_batch(
        "first",
        [
            dict(make_quote(n, day, 1.0), symbol=f"S{n}")
            for n in range(40)
            for day in (1, 8)
        ],
    )
    parts_after = run_batch("second", [dict(make_quote(99, 2, 2.0), symbol="S0")])
    assert (
        len(parts_before) == len(parts_after) == 8
        and len(parts_after - parts_before) == 1
        and not (tmp_path / "progress/state").exists()
    )


def test_late_quote_does_not_overwrite_newer_trade_date(store, deliver):
    late_quotes = [
        make_quote(3, 2, 99.0, hours_late=5),
        make_quote(4, 8, 4.0, hours_late=5),
        make_quote(5, 10, -1.0),
    ]
    deliver(
        quotes.start_latest_quotes,
        DAILY_QUOTES,
        [make_quote(1, 5, 2.0), make_quote(2, 9, 5.0)],
        late_quotes,
    )
    latest_quotes = collect_sorted_rows(
        store.read(quotes.LATEST_QUOTES), "quote_id", "previous_date", "price_change"
    )
    assert latest_quotes == [(2, date(2024, 1, 8), 0.25)]
