"""Tests for extracting watch lists to raw documents and staging them as CSV. The malformed documents are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    LOAD_TIME,
    make_company_document,
    make_df,
    make_measures,
    make_price_document,
    profile,
    collect_sorted_rows,
    run_with_interruptions,
    write_files,
)
from weeklymart.feeds import COMPANIES, PRICES, PROFILE_KEYS
from weeklymart.plans.extract import extract_companies, extract_prices
from weeklymart.plans.transform import (
    CONSUMED_OBJECTS,
    QUARANTINED_DOCUMENTS,
    InvalidDocumentsError,
    claim_documents,
    build_recovery_report,
    transform,
    transform_log,
)
from weeklymart.schemas import COMPANY_INFO, DAILY_QUOTES, SYMBOL_UNIVERSE

PRICE_DELIVERY = {f"{PRICES.raw_prefix}w/a.json": make_price_document("A", 0)}
COMPANY_DELIVERY = {
    f"{COMPANIES.raw_prefix}a.json": make_company_document("A", Name=' say "hi", ok ')
}
PRICE_LINE = "A,2023-01-06,10.5,10.5,10.5,10.5,100"
COMPANY_LINE = 'A,x," say ""hi"", ok ",x,x,x,x,x,x,7'


def read_staged_lines(stage_dir, feed):
    files = [
        path.read_text().splitlines()
        for path in Path(feed.stage_folder(stage_dir)).rglob("*.csv")
    ]
    assert all(lines[0] == ",".join(feed.header) for lines in files)
    return sorted(line for lines in files for line in lines[1:])


def landed(raw_dir):
    return {
        str(path.relative_to(raw_dir)): path.read_text()
        for path in Path(raw_dir).rglob("*")
        if path.is_file()
    }


def test_extract_is_idempotent_and_writes_one_document_per_watch_list_symbol(
    spark, tmp_path
):
    universe_df = make_df(
        spark,
        SYMBOL_UNIVERSE,
        [dict(list_id=1, symbol=symbol) for symbol in ("../A", "../A", "Z")],
    )
    quote = dict(
        trade_date=date(2023, 1, 5), **make_measures(), received_at=LOAD_TIME
    ) | {"low_price": None}
    quotes_df = make_df(
        spark,
        DAILY_QUOTES,
        [dict(quote, quote_id=1, symbol="../A"), dict(quote, quote_id=2, symbol="B")],
    )
    profiles_df = make_df(
        spark,
        COMPANY_INFO,
        [profile("../A", 1), profile("../A", 2, run_no=2), profile("B")],
    )
    for _ in range(2):
        price_prefix = extract_prices(quotes_df, universe_df, str(tmp_path), "today")
    company_prefix = extract_companies(profiles_df, universe_df, str(tmp_path), "today")

    (price_json,), (company_json,) = (
        landed(tmp_path / prefix).values() for prefix in (price_prefix, company_prefix)
    )
    metrics = {
        "1. open": "10.0",
        "2. high": "10.0",
        "4. close": "10.0",
        "5. volume": "100",
    }
    assert json.loads(price_json) == {
        "Meta Data": {"2. Symbol": "../A"},
        "Weekly Time Series": {"2023-01-05": metrics},
    }
    populated_fields = {
        "Symbol": "../A",
        "Name": "../A Ltd",
        "MarketCapitalization": "2",
    }
    assert (
        json.loads(company_json)
        == dict.fromkeys(PROFILE_KEYS.values()) | populated_fields
    )


def test_interrupted_transform_stages_each_record_exactly_once(spark, tmp_path):
    extra_files = {
        f"{PRICES.raw_prefix}empty.json": "",
        f"{PRICES.raw_prefix}b.JSON": make_price_document("B", 0),
    }
    files = PRICE_DELIVERY | COMPANY_DELIVERY | extra_files
    raw_dir = write_files(tmp_path / "raw", files)
    stage_dir = str(tmp_path / "stage")
    log = transform_log(spark, stage_dir)

    def assert_consumed_only_after_both_feeds_staged():
        assert not log.parts(CONSUMED_OBJECTS) or (
            read_staged_lines(stage_dir, PRICES)
            and read_staged_lines(stage_dir, COMPANIES)
        )

    assert (
        run_with_interruptions(
            lambda: transform(spark, raw_dir, stage_dir),
            assert_consumed_only_after_both_feeds_staged,
        )
        >= 8
    )
    assert (
        read_staged_lines(stage_dir, PRICES),
        read_staged_lines(stage_dir, COMPANIES),
    ) == ([PRICE_LINE], [COMPANY_LINE])
    assert collect_sorted_rows(
        log.read(QUARANTINED_DOCUMENTS), "object_key", "reason"
    ) == [(next(iter(extra_files)), "empty_file")]
    assert landed(raw_dir) == files


def test_incremental_run_processes_only_new_documents(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", PRICE_DELIVERY)
    stage_dir = str(tmp_path / "stage")
    assert (
        claim_documents(spark, raw_dir, stage_dir, require_both_kinds=True) == "company"
    )
    assert transform(spark, raw_dir, stage_dir) == 1
    write_files(raw_dir, COMPANY_DELIVERY)
    assert transform(spark, raw_dir, stage_dir) == 2
    assert (
        read_staged_lines(stage_dir, PRICES),
        read_staged_lines(stage_dir, COMPANIES),
    ) == ([PRICE_LINE], [COMPANY_LINE])


def test_strict_mode_stages_nothing_until_invalid_document_is_fixed(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", dict.fromkeys(PRICE_DELIVERY, "{"))
    stage_dir = str(tmp_path / "stage")
    with pytest.raises(InvalidDocumentsError):
        transform(spark, raw_dir, stage_dir, strict=True)
    assert read_staged_lines(stage_dir, PRICES) == []
    write_files(
        raw_dir,
        {
            key: json.dumps(json.loads(body), indent=1)
            for key, body in PRICE_DELIVERY.items()
        },
    )
    assert transform(spark, raw_dir, stage_dir, strict=True) == 1
    assert read_staged_lines(stage_dir, PRICES) == [PRICE_LINE]


def test_redelivered_quarantined_document_is_staged_exactly_once(spark, tmp_path):
    def write_raw_documents(**bodies):
        return write_files(
            tmp_path / "raw",
            {f"{PRICES.raw_prefix}{name}.json": body for name, body in bodies.items()},
        )

    raw_dir = write_raw_documents(a="{", b="", c="[]", d=make_price_document("D", 0))
    stage_dir = str(tmp_path / "stage")
    transform(spark, raw_dir, stage_dir)
    write_raw_documents(
        a=make_price_document("A", 0), b="{}", d=make_price_document("D", 0, 1)
    )
    run_with_interruptions(lambda: transform(spark, raw_dir, stage_dir))
    assert transform(spark, raw_dir, stage_dir) is None
    assert read_staged_lines(stage_dir, PRICES) == [
        PRICE_LINE,
        PRICE_LINE.replace("A", "D"),
    ]
    assert [
        row[2:] for row in collect_sorted_rows(build_recovery_report(spark, stage_dir))
    ] == [
        ("recovered", "malformed", None, 1),
        ("quarantined", "empty_file", "missing_keys", 0),
        ("quarantined", "malformed", "malformed", 0),
        ("converted", None, None, 1),
    ]
