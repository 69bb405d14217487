"""Exports for downstream consumers: the mart as a denormalized table by year, and staged rows as CSV by run.

An export is a plain partitioned folder that any reader can use. Partitions are written to a temporary folder and then
swapped in. Replaced partitions are archived in `<folder>.replaced`, since the library never deletes earlier output.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.feeds import Feed
from weeklymart.operators.frames import union_all
from weeklymart.operators.records import parse_trusted_files
from weeklymart.operators.star import with_company, with_date
from weeklymart.schemas import DIM_DATE, MEASURE_TYPES, Table
from weeklymart.sources.files import FileSystemClient
from weeklymart.sources.scratch import materialize
from weeklymart.sources.stage import (
    list_stage_files,
    read_stage_files,
    extract_run_no,
    write_stage_files,
)
from weeklymart.sources.store import read_folders
from weeklymart.sources.years import UNKNOWN_YEAR, year_partition_value

_COMPANY_COLUMNS = [
    "symbol",
    "company_name",
    "exchange_code",
    "currency",
    "country",
    "sector",
    "industry",
]
_DATE_COLUMNS = ["week_date", "cal_year", "cal_month"]

FLAT_PRICES = Table(
    "weekly_prices",
    {"company_id": "bigint", "date_id": "bigint"}
    | dict.fromkeys(_COMPANY_COLUMNS, "string")
    | {column: DIM_DATE.types[column] for column in _DATE_COLUMNS}
    | MEASURE_TYPES,
)

Years = Collection[int | None] | None


def export_years(
    folder: str,
    facts: DataFrame,
    companies: DataFrame,
    dates: DataFrame,
    years: Years = None,
) -> None:
    """Write the denormalized star schema to `year=<cal_year>` partitions, overwriting all years or only the given ones.

    A None in `years` selects the rows without a year. Rows are not shuffled by year, so every task writes.
    """
    year = year_partition_value(F.col("cal_year"))
    if years is not None:
        dates = dates.filter(year.isin(_year_partition_values(years)))
    denormalized = with_company(
        with_date(facts, dates, _DATE_COLUMNS), companies, _COMPANY_COLUMNS
    )
    writer = denormalized.select(
        *FLAT_PRICES.columns, year.alias("year")
    ).write.partitionBy("year")
    _overwrite_partitions(
        facts.sparkSession,
        folder,
        writer.parquet,
        _list_year_partitions(FileSystemClient(facts.sparkSession, folder), years),
    )


def read_years(spark: SparkSession, folder: str, years: Years = None) -> DataFrame:
    """Read the exported rows for all years or only the given ones, without accessing other partitions."""
    fs = FileSystemClient(spark, folder)
    return read_folders(
        spark,
        FLAT_PRICES,
        [f"{fs.root}/{name}" for name in _list_year_partitions(fs, years)],
    )


def export_runs(folder: str, df: DataFrame, feed: Feed) -> None:
    """Write staged rows in the stage's CSV format, partitioned by `run_no`, overwriting those runs' partitions."""
    _overwrite_partitions(
        df.sparkSession,
        folder,
        lambda temp_dir: write_stage_files(df, feed, temp_dir, by_run=True),
    )


def read_runs(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the exported rows with their partition's `run_no`. Values round-trip, except the stage's null markers."""
    files = union_all(
        read_stage_files(
            materialize(list_stage_files(spark, folder), "listing"), feed, folder
        )
    )
    records = parse_trusted_files(
        files.select("body", extract_run_no("file_path").alias("run_no")), feed
    )
    return records.select(*feed.record_types, "run_no")


def _overwrite_partitions(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], None],
    stale_partitions: Collection[str] = (),
) -> None:
    """Swap in the partitions produced by `write`, archiving those they replace and any `stale_partitions`."""
    fs = FileSystemClient(spark, folder)
    fs.make_folder(fs.root)
    with FileSystemClient(spark, f"{fs.root}.replaced").temporary_folder(
        "draft"
    ) as temp_dir:
        write(f"{temp_dir}/rows")
        new_partitions = {name for name in fs.names(f"{temp_dir}/rows") if "=" in name}
        archive_dir = f"{fs.root}.replaced/{uuid4().hex}"
        for name in sorted({*new_partitions, *stale_partitions}):
            if fs.exists(f"{fs.root}/{name}"):
                fs.move_folder(f"{fs.root}/{name}", f"{archive_dir}/{name}")
            if name in new_partitions:
                fs.move_folder(f"{temp_dir}/rows/{name}", f"{fs.root}/{name}")


def _year_partition_values(years: Collection[int | None]) -> list[str]:
    return [UNKNOWN_YEAR if year is None else str(year) for year in years]


def _list_year_partitions(fs: FileSystemClient, years: Years) -> list[str]:
    names = [name for name in fs.names(fs.root) if name.startswith("year=")]
    return [
        name
        for name in names
        if years is None or name.removeprefix("year=") in _year_partition_values(years)
    ]
