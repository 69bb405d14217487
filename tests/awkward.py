"""Generate small versions of all source tables, filled with valid edge-case values.

All data is synthetic, including the malformed documents and files.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan

from tests.support import (
    LOAD_TIME,
    make_company_document,
    make_date_row,
    friday,
    make_price_document,
    write_tables,
)
from weeklymart.feeds import COMPANIES, METRIC_KEYS, PRICES
from weeklymart.schemas import PRICE_MEASURES, PROFILE_COLUMNS

MART_SYMBOLS = [
    "HOT",
    "AAA",
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FLAT",
    "",
    "ＡＢ",
    None,
    None,
    "IDLE",
]
PROFILE_SYMBOLS = ["HOT", "AAA", "BBB", "NEW", "LATE", "𝔸B", 'N/A, "x"', "NULL", None]
PRICE_SYMBOLS = [
    *PROFILE_SYMBOLS,
    "HOT",
    "HOT",
    "HOT",
    "CCC",
    "",
    " aaa ",
    "new",
    "ZZZ",
    "ＡＣ",
    "é",
]
NULL_PLACEHOLDERS = [None, "", "None", "NULL", "null", "Null"]
EDGE_CASE_STRINGS = [
    *NULL_PLACEHOLDERS,
    " padded ",
    'say "hi", ok',
    "a\\",
    "a\r\nb\nc",
    "Ünï",
    "ünï ",
    "#x",
    "y" * 101,
]
EDGE_CASE_PRICES = [None, 0.0, -1.5, nan, inf, 1e-7, 123456789.125]
NUMERIC_STRINGS = ["None", "-", "", "123.7", "-0.9", "1.2E11", " 12 ", "+5", ".5", "5."]
NUMERIC_STRINGS += ["1e999", "NaN", "1d", "0x10", "9" * 20, "1,5"]
DATE_STRINGS = [
    "2024-13-01",
    "2023-02-29",
    "2024-02-29",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05T00:00",
    "",
    "2024-09-08",
]
MALFORMED_BODIES = [
    "",
    " \n\t",
    "{}",
    "[]",
    "null",
    "12",
    "<html>",
    '{"Note": "slow down"}',
    "{'Symbol': 'A'}",
    '{"a": 1',
]
RUN_NUMBERS = [1, 2, 10]
WEEKS = 120


def write_edge_case_tables(folder, seed=0):
    rng = random.Random(seed)
    dates = _make_date_rows()
    companies = [
        dict(_random_profile(rng, symbol), company_id=3 * index + 5)
        for index, symbol in enumerate(MART_SYMBOLS)
    ]
    return write_tables(
        folder,
        symbol_universe=[
            dict(list_id=list_id, symbol=symbol)
            for list_id in (1, 1, 2)
            for symbol in [
                "HOT",
                "IDLE",
                *rng.sample(
                    [symbol for symbol in PRICE_SYMBOLS if symbol is not None], 7
                ),
            ]
        ],
        daily_quotes=_with_duplicates(
            rng, [_random_quote(rng, quote_id) for quote_id in range(500)]
        ),
        price_documents=_make_archive_rows(
            rng, "object_key", _raw_key_factory(PRICES), _random_price_bodies(rng)
        ),
        company_documents=_make_archive_rows(
            rng, "object_key", _raw_key_factory(COMPANIES), _random_company_bodies(rng)
        ),
        price_stage_files=_make_archive_rows(
            rng,
            "file_path",
            _stage_path_factory(PRICES),
            _random_stage_bodies(rng, PRICES, _random_price_record),
        ),
        company_stage_files=_make_archive_rows(
            rng,
            "file_path",
            _stage_path_factory(COMPANIES),
            _random_stage_bodies(rng, COMPANIES, _random_company_record),
        ),
        stock_info=_with_duplicates(
            rng, [_random_staged_price(rng, dates) for _ in range(600)]
        ),
        company_info=_with_duplicates(
            rng,
            [
                _random_staged_profile(rng, rng.choice(PROFILE_SYMBOLS))
                for _ in range(30)
            ],
        ),
        dim_date=dates,
        dim_company=companies,
        fact_weekly_price=_with_duplicates(
            rng, _random_fact_rows(rng, companies, dates)
        ),
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_measures(rng, close, edge_case_rate=0.05):
    row = dict(
        open_price=close, high_price=close + 1, low_price=close / 2, close_price=close
    )
    row = {
        name: (
            rng.choice(EDGE_CASE_PRICES) if rng.random() < edge_case_rate else row[name]
        )
        for name in PRICE_MEASURES
    }
    edge_case_volume = rng.choice([None, 0, -5, 2**40, 900])
    return row | dict(
        stock_volume=(
            edge_case_volume
            if rng.random() < edge_case_rate
            else rng.choice([100, 200, 300])
        )
    )


def _make_date_rows():
    wednesdays = [friday(week) - timedelta(days=2) for week in range(0, WEEKS, 9)]
    edge_cases = [
        None,
        None,
        friday(WEEKS - 1),
        friday(WEEKS - 2) + timedelta(hours=16),
        datetime(2024, 9, 8),
    ]
    timestamps = [*wednesdays, *map(friday, range(WEEKS)), *edge_cases]
    rows = [
        make_date_row(1000 - 2 * index, timestamp)
        for index, timestamp in enumerate(timestamps)
    ]
    rows[20]["cal_year"] = None
    return rows


def _random_profile(rng, symbol):
    row = {column: rng.choice(EDGE_CASE_STRINGS[:-1]) for column in PROFILE_COLUMNS}
    return row | dict(
        symbol=symbol,
        company_name=rng.choice(
            [*EDGE_CASE_STRINGS, *(f"{symbol} {number}" for number in range(9))]
        ),
        sector=rng.choice(["TOOLS"] * 6 + ["", "None", None]),
        industry=rng.choice(["SAWS"] * 6 + ["", None]),
        market_cap=rng.choice([None, 0, -1, 5, 5, 5, 7, 7, 40, 40, 2**62, 2**62 + 1]),
    )


def _random_fact_rows(rng, companies, dates):
    rows = []
    for company in [*companies[:-1], dict(company_id=2, symbol="GONE")]:
        close, is_flat = 50.0, company["symbol"] == "FLAT"
        for date_row in [*dates, dict(date_id=1)]:
            close = 0.1 if is_flat else max(1.0, close + rng.choice([-2, -1, 0, 1, 2]))
            if rng.random() < 0.95:
                measures = _random_measures(rng, close, 0 if is_flat else 0.02)
                rows.append(
                    dict(
                        company_id=company["company_id"],
                        date_id=date_row["date_id"],
                        **measures,
                    )
                )
    return rows


def _random_load_metadata(rng, run_numbers=RUN_NUMBERS):
    return dict(
        run_no=rng.choice(run_numbers),
        loaded_at=LOAD_TIME + timedelta(hours=rng.randrange(4)),
    )


def _random_staged_price(rng, dates):
    week_dates = [row.get("week_date") for row in dates[-9:]] + [
        friday(WEEKS),
        friday(WEEKS + 1) + timedelta(hours=9),
    ]
    keys = dict(symbol=rng.choice(PRICE_SYMBOLS), week_date=rng.choice(week_dates))
    return (
        keys
        | _random_measures(rng, rng.choice([49.0, 50.0]), 0.1)
        | _random_load_metadata(rng)
    )


def _random_staged_profile(rng, symbol):
    profile_variant = _random_profile(
        random.Random(f"{symbol}{rng.randrange(2)}"), symbol
    )
    return profile_variant | _random_load_metadata(
        rng, RUN_NUMBERS[1:] if symbol == "LATE" else RUN_NUMBERS
    )


def _random_quote(rng, quote_id):
    trade_date = (
        None
        if rng.random() < 0.03
        else date(2024, 12, 22) + timedelta(days=rng.randrange(17))
    )
    keys = dict(
        quote_id=quote_id, symbol=rng.choice(PRICE_SYMBOLS), trade_date=trade_date
    )
    measures = _random_measures(rng, rng.choice([49.0, 50.0]), 0.2)
    return (
        keys
        | measures
        | dict(received_at=LOAD_TIME + timedelta(days=31 * rng.randrange(3)))
    )


def _make_archive_rows(rng, key_column, make_key, bodies):
    return [
        {
            key_column: make_key(index),
            "run_no": rng.choice(RUN_NUMBERS),
            "landed_at": LOAD_TIME + timedelta(minutes=3 * rng.randrange(40)),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]


def _raw_key_factory(feed):
    prefix = feed.raw_prefix.rstrip("/")
    edge_case_keys = {
        0: f"{prefix}/0.JSON",
        1: f"{prefix}/1.json.tmp",
        2: f"{prefix}_old/2.json",
    }
    return lambda index: edge_case_keys.get(
        index, f"{feed.raw_prefix}{['', 'a b/', 'a/_b/c%20+/'][index % 3]}{index}.json"
    )


def _stage_path_factory(feed):
    return (
        lambda index: f"{feed.stage_prefix}{['', 'a b/', 'a/b=1/c%20+/'][index % 3]}{index}.csv"
    )


def _random_price_bodies(rng):
    def make_entry():
        week = f"{friday(rng.randrange(WEEKS - 3, WEEKS + 3)):%Y-%m-%d}"
        values = [*NUMERIC_STRINGS, None, 12.5, 7, True, *["50.25"] * 30]
        metrics = {
            key: rng.choice(values)
            for key in METRIC_KEYS.values()
            if rng.random() < 0.9
        }
        value = rng.choice([None, "n/a", [1], 3, {}]) if rng.random() < 0.1 else metrics
        return f"{json.dumps(rng.choice(DATE_STRINGS) if rng.random() < 0.2 else week)}:\n {json.dumps(value)}"

    def make_document(symbol):
        entries = ", ".join(make_entry() for _ in range(rng.randrange(8)))
        return f'{{"Weekly Time Series": {{{entries}}}, "Meta Data": {json.dumps({"2. Symbol": symbol})}}}\n'

    valid_body = make_price_document("AAA", WEEKS)
    wrong_schema_bodies = [
        json.dumps({"Meta Data": {"2. Symbol": "A"}, "Weekly Time Series": series})
        for series in ([1], "x", None)
    ]
    corrupt_bodies = [
        valid_body * 2,
        valid_body + " x",
        f"[{valid_body}]",
        valid_body[:-1],
    ]
    return [
        *[valid_body] * 4,
        *map(make_document, PRICE_SYMBOLS * 2),
        *MALFORMED_BODIES,
        *wrong_schema_bodies,
        *corrupt_bodies,
    ]


def _random_company_bodies(rng):
    def make_document(symbol):
        text_fields = dict(
            Name=rng.choice(EDGE_CASE_STRINGS),
            Description=rng.choice(EDGE_CASE_STRINGS),
        )
        return make_company_document(
            symbol,
            **text_fields,
            MarketCapitalization=rng.choice([*NUMERIC_STRINGS, None, 12]),
        )

    valid_body = make_company_document("NEW")
    duplicate_key_bodies = [
        valid_body[:-1] + ', "Name": "last", "Extra": 1, "Extra": null}',
        valid_body[:-1] + ', "Symbol": null}',
    ]
    length_limit_bodies = [
        make_company_document("𝔸" * 50),
        make_company_document("A" * 51),
        make_company_document("A", Country="c" * 71),
    ]
    corrupt_bodies = [valid_body.replace("Sector", "sector"), valid_body * 2]
    return [
        *[valid_body] * 4,
        *map(make_document, PROFILE_SYMBOLS * 2),
        *MALFORMED_BODIES,
        *duplicate_key_bodies,
        *length_limit_bodies,
        *corrupt_bodies,
    ]


def _random_price_record(rng):
    week = f"{friday(rng.randrange(4)):%Y-%m-%d}"
    fields = [
        rng.choice(PRICE_SYMBOLS),
        week,
        "1.5",
        "2",
        "1e0",
        rng.choice(["1.5", "1.75"]),
        "100",
    ]
    if rng.random() < 0.3:
        fields[rng.randrange(1, 7)] = rng.choice(
            [*NUMERIC_STRINGS, *DATE_STRINGS, "NULL", "null"]
        )
    return fields


def _random_company_record(rng):
    row = _random_staged_profile(rng, rng.choice(PROFILE_SYMBOLS))
    market_cap = (
        rng.choice(NUMERIC_STRINGS) if rng.random() < 0.2 else row["market_cap"]
    )
    return [*(row[column] for column in PROFILE_COLUMNS[:-1]), market_cap]


def _random_stage_bodies(rng, feed, make_record):
    def make_csv_body():
        buffer = io.StringIO()
        line_terminator = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_terminator,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(rng.choice([feed.header, feed.header, [], ["renamed"]]))
        for _ in range(rng.randrange(30 if feed is PRICES else 4)):
            record = make_record(rng)
            writer.writerow(
                rng.choice([record[:-1], [*record, ""], [], [" "]])
                if rng.random() < 0.15
                else record
            )
        return buffer.getvalue().removesuffix(rng.choice(["", line_terminator]))

    bodies = [make_csv_body() for _ in range(16)]
    return [*bodies, *bodies[:4], bodies[0], "", ""]
