"""Test helpers for building small tables, interrupting jobs and comparing results."""

import json
import math
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException

from weeklymart import schemas
from weeklymart.feeds import METRIC_KEYS, PROFILE_KEYS
from weeklymart.plans.views import enrich_facts
from weeklymart.sources.files import FileSystemClient
from weeklymart.sources.store import Part

SOURCE_TABLES = (*schemas.INPUT_TABLES, *schemas.STAGING_TABLES, *schemas.MART_TABLES)
ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
LOAD_TIME = datetime(2025, 1, 4, 8)


class Stop(Exception):
    """Raised by tests to interrupt a job at a chosen point."""


def friday(week):
    return datetime(2023, 1, 6) + timedelta(weeks=week)


def make_measures(close=10.0):
    return dict(
        open_price=close,
        high_price=close,
        low_price=close,
        close_price=close,
        stock_volume=100,
    )


def price(symbol, week, close=10.0, run_no=1, **others):
    week_date = None if week is None else friday(week)
    return (
        dict(
            symbol=symbol,
            week_date=week_date,
            **make_measures(close),
            run_no=run_no,
            loaded_at=LOAD_TIME,
        )
        | others
    )


def profile(symbol, market_cap=1000, run_no=1, **others):
    row = dict(
        symbol=symbol,
        company_name=f"{symbol} Ltd",
        market_cap=market_cap,
        run_no=run_no,
        loaded_at=LOAD_TIME,
    )
    return row | others


def make_date_row(date_id, timestamp):
    if timestamp is None:
        return dict(date_id=date_id)
    fields = dict(
        cal_year=timestamp.year,
        cal_month=timestamp.month,
        cal_day=timestamp.day,
        day_of_week=timestamp.isoweekday() % 7,
    )
    return dict(date_id=date_id, week_date=timestamp, **fields)


def make_price_document(symbol, *weeks, close="10.5"):
    metrics = dict.fromkeys(METRIC_KEYS.values(), close) | {"5. volume": "100"}
    series = {f"{friday(week):%Y-%m-%d}": metrics for week in weeks}
    return json.dumps(
        {"Meta Data": {"2. Symbol": symbol}, "Weekly Time Series": series}
    )


def make_company_document(symbol, **others):
    fields = dict.fromkeys(PROFILE_KEYS.values(), "x") | {
        "Symbol": symbol,
        "MarketCapitalization": "7",
    }
    return json.dumps(fields | others)


def make_arrow_table(column_types, rows):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_df(spark, table, rows):
    """Create a DataFrame from a table definition or column-to-type mapping. Missing columns default to null."""
    return spark.createDataFrame(make_arrow_table(getattr(table, "types", table), rows))


def write_rows(folder, table, rows, name="rows"):
    """Write rows to a Parquet file in the folder without running a Spark job."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table.types, rows),
        f"{folder}/{name}.parquet",
        write_statistics=False,
    )


def append(store, table, rows):
    folder = store.new_folder(table.name)
    write_rows(folder.removeprefix("file:"), table, rows)
    store.publish([Part.of(table.name, folder)])


def write_tables(folder, **rows_by_table):
    """Write all source tables to the folder and return its path. Unspecified tables are empty."""
    for table in SOURCE_TABLES:
        write_rows(folder, table, rows_by_table.get(table.name, []), table.name)
    return str(folder)


def write_files(root, files):
    for relative_path, content in files.items():
        path = Path(root) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(root)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(table[column].to_pylist() for column in columns or table.column_names))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets on the expected table's columns, within floating-point tolerance."""
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    columns = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )
    actual_rows = collect_sorted_rows(actual, *columns)
    expected_rows = collect_sorted_rows(expected, *columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns}:\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_schema_and_unique_key(table, schema_ddl, unique_key):
    """Assert that an Arrow table matches the DDL schema (e.g. "a int, b string") and has no duplicate keys."""
    expected_types = {
        name: ARROW_TYPES[dtype]
        for name, dtype in map(str.split, schema_ddl.split(", "))
    }
    assert {field.name: field.type for field in table.schema} == expected_types
    assert not unique_key or len(
        set(collect_sorted_rows(table, *unique_key.split(", ")))
    ) == len(table)


def collect_mart_closes(mart):
    """Return the mart's fact rows as sorted (symbol, week number, close price) tuples."""
    facts_df = enrich_facts(mart, mart.read(schemas.FACT), ["symbol"])
    rows = collect_sorted_rows(facts_df, "symbol", "week_date", "close_price")
    return [
        (symbol, (week_date - friday(0)).days // 7, close)
        for symbol, week_date, close in rows
    ]


def get_shuffle_write_bytes(spark):
    """Return the cumulative shuffle bytes written by all tasks in the application."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def run_with_interruptions(job, on_interruption=lambda: None):
    """Interrupt a job immediately before and after each commit, restarting it until it completes.

    Returns the number of interruptions.
    """
    original_write_text = FileSystemClient.write_text
    for interruptions in count():
        allowed_writes = [True] * (interruptions % 2)

        def interrupt_write(fs, path, text, allowed_writes=allowed_writes):
            if allowed_writes:
                allowed_writes.clear()
                original_write_text(fs, path, text)
            raise Stop

        try:
            with patch.object(FileSystemClient, "write_text", interrupt_write):
                job()
            return interruptions
        except (Stop, StreamingQueryException) as error:
            assert isinstance(error, Stop) or "support.Stop" in str(error), error
            assert interruptions < 100, "the job does not get anywhere"
        on_interruption()


def _sort_key(value):
    if value is None:
        return (0, 0)
    return (2, 0) if value != value else (1, value)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted and type(got) is type(wanted)
