"""Tests for loading CSV stage files through staging into the mart: reruns, interruptions and late-arriving data.

The malformed records are synthetic.
"""

from datetime import timedelta
from unittest.mock import Mock, patch

import pytest

from tests.support import (
    Stop,
    append,
    collect_mart_closes,
    make_company_document,
    make_date_row,
    friday,
    make_measures,
    price,
    make_price_document,
    profile,
    collect_sorted_rows,
    run_with_interruptions,
    get_shuffle_write_bytes,
    write_files,
)
from weeklymart.feeds import COMPANIES, PRICES
from weeklymart.plans import gate, increment
from weeklymart.plans.build import create_mart
from weeklymart.plans.full_run import load_documents
from weeklymart.plans.increment import load_staged, load_staged_runs
from weeklymart.plans.screened import load_screened
from weeklymart.plans.staging import (
    copy_folder,
    get_loaded_files_table,
    get_loaded_records_table,
    get_rejected_records_table,
)
from weeklymart.schemas import (
    COMPANY_INFO,
    DIM_COMPANY,
    DIM_DATE,
    FACT,
    QUARANTINED_PRICES,
    QUARANTINED_PROFILES,
    STAGING_TABLES,
    STOCK_INFO,
    WAITING_PRICES,
)
from weeklymart.sources import stage
from weeklymart.sources.files import FileSystemClient
from weeklymart.sources.store import TableStore


@pytest.fixture
def mart(store):
    """Return a mart seeded with company A and a close price of 1.0 in week 0."""
    append(store, DIM_DATE, [make_date_row(50, friday(0))])
    append(store, DIM_COMPANY, [profile("A", company_id=70)])
    append(store, FACT, [dict(company_id=70, date_id=50, **make_measures(1.0))])
    return store


def test_second_copy_loads_only_new_files(spark, store, tmp_path):
    csv_text = "header\nA,2023-01-06,1,1,1,1,1\nB,broken\n"
    stage_dir = write_files(
        tmp_path / "stage",
        {"run_no=3/x/a.csv": csv_text, "a.done": "", "_SUCCESS": csv_text},
    )
    with patch.object(stage, "WHOLE_FILE_BYTES", 10):
        copy_folder(spark, PRICES, stage_dir, store.location)
    write_files(stage_dir, {"replay.csv": csv_text})
    copy_folder(spark, PRICES, stage_dir, store.location, default_run=9)

    assert collect_sorted_rows(store.read(STOCK_INFO), "run_no", "symbol") == [
        (3, "A"),
        (9, "A"),
    ]
    assert collect_sorted_rows(
        store.read(get_rejected_records_table(PRICES)), "run_no", "record"
    ) == [(3, "B,broken"), (9, "B,broken")]
    loaded_files = collect_sorted_rows(
        store.read(get_loaded_files_table(PRICES)), "file_path"
    )
    assert loaded_files == [("a.done",), ("replay.csv",), ("run_no=3/x/a.csv",)]


@pytest.mark.parametrize("is_mounted", [False, True])
def test_copy_skips_only_temp_and_metadata_files_on_local_and_viewfs_paths(
    spark, store, tmp_path, is_mounted
):
    data_files = [".hidden/c.csv", "_retry/a.csv", "w/.d.csv", "w/_b.csv", "w/a.csv"]
    ignored_files = [
        "w/_SUCCESS",
        "_temporary/0/a.csv",
        "w/.x.csv.crc",
        "w/e.csv._COPYING_",
        f".{'0' * 32}.draft",
    ]
    stage_dir = write_files(
        tmp_path / "stage",
        {name: f"header\n{name},,,,,," for name in data_files + ignored_files},
    )
    if is_mounted:
        spark.sparkContext._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.lake.link./in", tmp_path.as_uri()
        )
        stage_dir = "viewfs://lake/in/stage"
    copy_folder(spark, PRICES, stage_dir, store.location)
    assert collect_sorted_rows(
        store.read(get_loaded_records_table(PRICES)), "file_path", "symbol"
    ) == [(name, name) for name in data_files]


def test_create_mart_overwrites_mart_and_preserves_staging(spark, mart, tmp_path):
    files = {
        f"{PRICES.stage_prefix}a.csv": "header\nB,2023-01-13,2,2,2,2,1\n",
        f"{COMPANIES.stage_prefix}a.csv": "header\nB,,,,,,,,,1\nB,,,,,,,,,2\nB,,,,,,,,,2\n",
    }
    for _ in range(2):
        create_mart(spark, write_files(tmp_path / "stage", files), mart.location)
    assert collect_mart_closes(mart) == [("B", 1, 2.0)] * 2
    assert len(set(collect_sorted_rows(mart.read(FACT), "company_id"))) == 2
    assert mart.read(STOCK_INFO).count() == 1


def test_interrupted_load_preserves_surrogate_keys_and_staged_rows(spark, mart):
    keys = [("A", 0), ("A", 1), ("B", 1), ("B", 1), ("C", 1), ("A", None)]
    append(mart, STOCK_INFO, [price(*key) for key in keys])
    append(mart, COMPANY_INFO, [profile("A", 5), profile("B"), profile(None)])
    assigned_ids = set()

    def check_intermediate_state():
        assert mart.parts(STOCK_INFO) or len(mart.parts(FACT)) > 1
        assigned_ids.update(
            collect_sorted_rows(mart.read(DIM_COMPANY), "company_id", "symbol")
        )

    assert (
        run_with_interruptions(
            lambda: load_staged(spark, mart.location, mart.location),
            check_intermediate_state,
        )
        >= 8
    )
    assert collect_mart_closes(mart) == [
        ("A", 0, 1.0),
        ("A", 1, 10.0),
        ("B", 1, 10.0),
        ("B", 1, 10.0),
    ]
    assert collect_sorted_rows(mart.read(DIM_COMPANY), "symbol", "market_cap") == [
        (None, 1000),
        ("A", 1000),
        ("B", 1000),
    ]
    assert len(dict(assigned_ids)) == len(assigned_ids) == 3 and min(assigned_ids) == (
        70,
        "A",
    )
    assert collect_sorted_rows(mart.read(DIM_DATE), "week_date") == [
        (None,),
        (friday(0),),
        (friday(1),),
    ]
    assert mart.parts(*STAGING_TABLES) == []


def test_rows_staged_during_load_remain_for_next_load(spark, mart):
    append(mart, STOCK_INFO, [price("A", 1)])
    original_merge_facts = increment.merge_facts

    def merge_then_append_to_staging(*args):
        original_merge_facts(*args)
        append(mart, STOCK_INFO, [price("A", 2)])

    with patch.object(increment, "merge_facts", merge_then_append_to_staging):
        load_staged(spark, mart.location, mart.location)
    assert collect_sorted_rows(mart.read(STOCK_INFO), "week_date") == [(friday(2),)]


def test_interrupted_backlog_load_resumes_from_first_incomplete_run(spark, mart):
    append(
        mart,
        STOCK_INFO,
        [
            price("A", 1, 9.0, run_no=9),
            price("A", 1, run_no=10),
            price("B", 1, run_no=9),
        ],
    )
    append(mart, STOCK_INFO, [price("B", 2, run_no=10)])
    append(mart, COMPANY_INFO, [profile("B", run_no=10)])
    run_with_interruptions(
        lambda: load_staged_runs(spark, mart.location, mart.location)
    )
    assert collect_mart_closes(mart) == [("A", 0, 1.0), ("A", 1, 9.0), ("B", 2, 10.0)]
    assert mart.parts(*STAGING_TABLES) == []


def test_large_fact_load_prunes_partitions_to_staged_years(
    spark, spark_as_if_large, store
):
    append(store, STOCK_INFO, [price("A", 0, 1.0), price("A", 60, 1.0)])
    append(store, COMPANY_INFO, [profile("A")])
    load_staged(spark, store.location, store.location)
    append(store, STOCK_INFO, [price("A", 60), price("A", 61)])
    new_fact_rows_spy = Mock(wraps=increment.new_fact_rows)
    with patch.object(increment, "new_fact_rows", new_fact_rows_spy):
        load_staged(spark_as_if_large, store.location, store.location)

    existing_facts_df = new_fact_rows_spy.call_args.args[-1]
    assert {
        path.split("/")[-2]
        for path in existing_facts_df.inputFiles()
        if FACT.name in path
    } == {"year=2024"}
    assert collect_mart_closes(store) == [
        ("A", 0, 1.0),
        ("A", 60, 1.0),
        ("A", 61, 10.0),
    ]
    assert len(store.parts(DIM_COMPANY)) == 1


def test_small_batch_shuffle_size_does_not_grow_with_mart_size(
    spark_as_if_large, tmp_path
):
    def measure_load_shuffle_bytes(num_companies):
        mart = TableStore(spark_as_if_large, str(tmp_path / str(num_companies)))
        append(
            mart, DIM_DATE, [make_date_row(week, friday(week)) for week in range(60)]
        )
        append(
            mart,
            DIM_COMPANY,
            [profile(f"S{n}", company_id=n) for n in range(num_companies)],
        )
        append(
            mart,
            FACT,
            [
                dict(company_id=n, date_id=week)
                for n in range(num_companies)
                for week in range(59)
            ],
        )
        append(
            mart,
            STOCK_INFO,
            [price(f"S{n}", week) for n in range(10) for week in range(60)],
        )
        bytes_before = get_shuffle_write_bytes(mart.spark)
        load_staged(mart.spark, mart.location, mart.location)
        shuffle_bytes = get_shuffle_write_bytes(mart.spark) - bytes_before
        assert mart.read(FACT).count() == 59 * num_companies + 10
        return shuffle_bytes

    assert measure_load_shuffle_bytes(1_000) == pytest.approx(
        measure_load_shuffle_bytes(100), rel=0.05
    )


def test_screened_load_quarantines_invalid_rows_and_redrives_orphans(
    spark, mart, tmp_path
):
    staging = TableStore(spark, str(tmp_path / "staging"))
    price_versions = [
        price("A", 1, 2.0),
        price("A", 1, 3.0, run_no=2),
        price("A", 1, -4.0, run_no=3),
    ]
    append(staging, STOCK_INFO, [*price_versions, price(None, 1), price("B", 1)])
    append(staging, COMPANY_INFO, [profile(None)])
    load_screened(spark, staging.location, mart.location)
    assert collect_sorted_rows(staging.read(WAITING_PRICES), "symbol") == [("B",)]

    append(staging, COMPANY_INFO, [profile("B", 1), profile("B", 2, run_no=2)])
    load_screened(spark, staging.location, mart.location)
    assert collect_mart_closes(mart) == [("A", 0, 1.0), ("A", 1, 3.0), ("B", 1, 10.0)]
    assert collect_sorted_rows(staging.read(QUARANTINED_PRICES), "reason") == [
        ("bad_price",),
        ("null_symbol",),
    ]
    assert collect_sorted_rows(staging.read(QUARANTINED_PROFILES), "reason") == [
        ("null_symbol",)
    ]
    assert staging.parts(*STAGING_TABLES, WAITING_PRICES) == []


def test_restarted_screened_load_includes_prices_for_late_arriving_company(spark, mart):
    def add_company_after_fact_merge():
        if len(mart.parts(FACT)) > 1 and mart.read(DIM_COMPANY).count() == 1:
            append(mart, DIM_COMPANY, [profile("B", company_id=71)])

    append(mart, STOCK_INFO, [price("A", 1), price("B", 2)])
    run_with_interruptions(
        lambda: load_screened(spark, mart.location, mart.location),
        add_company_after_fact_merge,
    )
    assert collect_mart_closes(mart) == [("A", 0, 1.0), ("A", 1, 10.0), ("B", 2, 10.0)]


def test_full_run_waits_for_both_feeds_retries_steps_and_is_idempotent(
    spark, mart, tmp_path
):
    raw_dir = write_files(
        tmp_path / "raw", {f"{PRICES.raw_prefix}b.json": make_price_document("B", 1)}
    )
    locations = (raw_dir, str(tmp_path / "stage"), mart.location)
    initial_batches = mart.batches()
    assert load_documents(spark, *locations).waits_for == "company"
    assert mart.batches() == initial_batches

    write_files(raw_dir, {f"{COMPANIES.raw_prefix}b.json": make_company_document("B")})
    original_write_text = FileSystemClient.write_text
    failure_markers = {"run-1.consumed", "loaded_price_files", ".facts"}

    def fail_once_per_step(fs, path, text):
        for marker in [
            marker for marker in list(failure_markers) if marker in path + text
        ]:
            failure_markers.remove(marker)
            raise Stop
        original_write_text(fs, path, text)

    with patch.object(FileSystemClient, "write_text", fail_once_per_step):
        load_documents(spark, *locations)
    assert not failure_markers
    assert collect_mart_closes(mart) == [("A", 0, 1.0), ("B", 1, 10.5)]

    batches_after_load = mart.batches()
    assert load_documents(spark, *locations).waits_for == "both"
    assert mart.batches() == batches_after_load


def test_gated_load_raises_on_timeout_and_next_run_recovers_despite_interruptions(
    spark, mart, tmp_path
):
    price_documents = {
        f"{PRICES.raw_prefix}b.json": make_price_document("B", 1, 2),
        f"{PRICES.raw_prefix}cut.json": "{",
    }
    locations = (
        write_files(tmp_path / "raw", price_documents),
        str(tmp_path / "stage"),
        mart.location,
    )
    with pytest.raises(gate.GateTimeout, match="missing: company") as exc_info:
        gate.gated_load(spark, *locations, timedelta(0))
    assert exc_info.value.outcome == (1, "failed", "company", 0, 0, 2, 0)

    def write_company_document_on_sleep(seconds):
        write_files(
            locations[0], {f"{COMPANIES.raw_prefix}b.json": make_company_document("B")}
        )

    with patch.object(gate, "time", Mock(sleep=write_company_document_on_sleep)):
        run_with_interruptions(lambda: gate.gated_load(spark, *locations, run_no=2))
    assert gate.gated_load(spark, *locations, run_no=2) == (
        2,
        "loaded",
        None,
        2,
        1,
        0,
        2,
    )
    assert collect_mart_closes(mart) == [("A", 0, 1.0), ("B", 1, 10.5), ("B", 2, 10.5)]
    with pytest.raises(gate.GateTimeout):
        gate.gated_load(spark, *locations, run_no=1)
