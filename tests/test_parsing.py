"""Tests for parsing scalar values, CSV files and JSON documents. All malformed input is synthetic."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import (
    make_company_document,
    make_df,
    friday,
    make_price_document,
    collect_sorted_rows,
)
from weeklymart.feeds import COMPANIES, PRICES
from weeklymart.functions.parsing import (
    decimal_number,
    iso_date,
    truncated_number,
    whole_number,
)
from weeklymart.operators.documents import (
    flatten_documents,
    parse_company_documents,
    parse_price_documents,
)
from weeklymart.operators.records import parse_stage_files
from weeklymart.schemas import PROFILE_COLUMNS


def parse_texts(spark, parser, texts):
    df = make_df(spark, {"text": "string"}, [{"text": text} for text in texts])
    return dict(collect_sorted_rows(df.withColumn("value", parser(F.col("text")))))


def make_bodies_df(spark, texts):
    return make_df(spark, {"body": "string"}, [{"body": text} for text in texts])


def test_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    invalid_inputs = [
        "2023-02-29",
        "2024-13-01",
        "2024-1-5",
        "2024-01",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        "",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs)
    assert parse_texts(spark, iso_date, expected) == expected


def test_decimal_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "1.5": 1.5,
        "-.5": -0.5,
        "+5.": 5.0,
        "1.2E11": 1.2e11,
        "1e308": 1e308,
        "5e-324": 5e-324,
    }
    expected = valid_cases | dict.fromkeys(
        ["NaN", "Infinity", "1e999", "-1e999", "1d", "0x10", "1,5", ".", "-", ""]
    )
    assert parse_texts(spark, decimal_number, [*expected, " 12 "]) == expected | {
        " 12 ": None
    }
    padded_cases = {" 12\n": 12.0, "1 2": None}
    assert (
        parse_texts(spark, lambda text: decimal_number(text, padded=True), padded_cases)
        == padded_cases
    )


def test_whole_number_accepts_only_64_bit_integers(spark):
    expected = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "+7": 7}
    expected |= dict.fromkeys([str(2**63), "1.0", "1e3", " 1"])
    assert parse_texts(spark, whole_number, expected) == expected


def test_truncated_number_matches_exact_arithmetic(spark):
    rng = random.Random(1)

    def digits():
        return "".join(rng.choices("0019", k=rng.randrange(1, 22)))

    signs = ["", "-", " +"]
    endings = ["", " ", "e3", "E-4"]
    texts = [
        f"{rng.choice(signs)}{digits()}.{digits()}{rng.choice(endings)}"
        for _ in range(300)
    ]
    texts += [
        "0." + "9" * 50,
        f"{2**63 - 1}.99",
        f"{2**63}.0",
        " 12 ",
        ".5e1",
        "0e99",
        "1e-999",
    ]
    exact_values = {text: int(Decimal(text)) for text in texts}
    expected = {
        text: value if -(2**63) <= value < 2**63 else None
        for text, value in exact_values.items()
    }
    assert parse_texts(spark, truncated_number, texts) == expected


def test_only_first_line_is_skipped_as_header(spark):
    record = "A,2023-01-06,1,2,3,4,5"
    files_df = make_bodies_df(
        spark,
        [
            f"{record}\n{record}",
            f"\n{record}\n",
            f"header\r\n\r\n{record}\r\n\n",
            record,
            "",
        ],
    )
    parsed_df = parse_stage_files(files_df, PRICES)
    assert (
        collect_sorted_rows(parsed_df, "symbol", "week_date", "stock_volume", "reason")
        == [("A", friday(0), 5, None)] * 3
    )


def test_invalid_records_are_rejected_independently(spark):
    expected = {
        '"A, ""B""",NULL,null,"","NULL",1e2,"5"': "null_key",
        "A,2023-01-06,1,2,3,4,5": None,
        "A,2023-01-06,1,2,3,4": "field_count",
        "A,2023-01-06,1,2,3,4,5,": "field_count",
        " ": "field_count",
        "," * 21_000: "field_count",
        '"x",' * 21_000: "field_count",
        "\r".join(["A,2023-01-06,1,2,3,4,5"] * 4_000): "field_count",
        '"A,2023-01-06,1,2,3,4,5': "field_count",
        "A\uffff,2023-01-06,1,2,3,4,5": None,
        "A,2023-01-06,None,2,3,4,5": "unreadable_value",
        "A,2023-01-06,1,2,3,4,5.0": "unreadable_value",
    }
    parsed_df = parse_stage_files(
        make_bodies_df(spark, ["\n".join(["header", *expected])]),
        PRICES,
        require_keys=True,
    )
    assert dict(collect_sorted_rows(parsed_df, "record", "reason")) == expected


def test_free_text_round_trips_from_csv_writer(spark):
    rng = random.Random(2)
    alphabet = 'a ,"\\\n\r#é𝔸\uffff\0'
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(9)] + [n]
        for n in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([COMPANIES.header, *records])
    parsed_df = parse_stage_files(make_bodies_df(spark, [buffer.getvalue()]), COMPANIES)
    expected = [
        (record[-1], None, *(field or None for field in record[:-1]))
        for record in records
    ]
    assert (
        collect_sorted_rows(parsed_df, "market_cap", "reason", *PROFILE_COLUMNS[:-1])
        == expected
    )


def test_price_document_rejection_reasons(spark):
    valid_doc = make_price_document("A", 0)
    expected = {
        f"\n{valid_doc}\n": None,
        " \n": "empty_file",
        **dict.fromkeys(
            [
                valid_doc[:-1],
                valid_doc * 2,
                f"{valid_doc},{valid_doc}",
                f"[{valid_doc}]",
                "<html>",
                "null",
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [
                valid_doc + suffix
                for suffix in ('],"x":[1', "]}", ',{}],"x":[1', ',{"seal":""}]}')
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [prefix + valid_doc for prefix in ('{}],"items":[', '{}],"items":[{},')],
            "malformed",
        ),
        **dict.fromkeys(
            ['{"Note": "slow down"}', make_price_document(None, 0)], "missing_keys"
        ),
        make_price_document("A"): "empty_series",
    }
    assert (
        dict(
            collect_sorted_rows(
                parse_price_documents(make_bodies_df(spark, expected)), "body", "reason"
            )
        )
        == expected
    )


def test_company_document_rejection_reasons(spark):
    expected = {
        make_company_document("𝔸" * 50, Sector=None): None,
        make_company_document("A" * 51): "too_long",
        make_company_document(None): "missing_keys",
        make_company_document("A").replace("Sector", "sector"): "missing_keys",
        make_company_document("A").replace('"', "'"): "malformed",
    }
    assert (
        dict(
            collect_sorted_rows(
                parse_company_documents(make_bodies_df(spark, expected)),
                "body",
                "reason",
            )
        )
        == expected
    )


def test_flatten_keeps_last_duplicate_week_and_retains_malformed_weeks(spark):
    body = """{"Meta Data": {"2. Symbol": " a "}, "Weekly Time Series": {
        "2023-01-06": {"1. open": "1", "4. close": "1"}, "2023-01-13": "n/a", "2023-02-30": {"4. close": " 3 "},
        "2023-01-06": {"4. close": 2.5, "5. volume": "123.7"}}}"""
    documents_df = make_df(
        spark,
        PRICES.document_archive,
        [dict(object_key=f"{PRICES.raw_prefix}a.json", body=body)],
    )
    columns = ("symbol", "week_date", "open_price", "close_price", "stock_volume")
    assert collect_sorted_rows(flatten_documents(documents_df, PRICES), *columns) == [
        (" a ", None, None, 3.0, None),
        (" a ", date(2023, 1, 6), None, 2.5, 123),
        (" a ", date(2023, 1, 13), None, None, None),
    ]
