"""Partitioning for bar tables: one folder per load and calendar year, so queries on recent weeks prune older years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.schemas import Table
from weeklymart.sources.store import Part, TableStore

UNKNOWN_YEAR = "unknown"


def year_partition_value(year: Column) -> Column:
    """Return the partition value for a year, or `UNKNOWN_YEAR` if it is null."""
    return F.coalesce(year.cast("string"), F.lit(UNKNOWN_YEAR))


def write_by_year(store: TableStore, table: Table, df: DataFrame) -> list[Part]:
    """Write rows partitioned by the year of `week_date`, without shuffling or committing them.

    Each file is sorted by the table's first column (company or symbol), the key batches use to look up stored rows.
    """
    return store.write_partitions(
        table, df, table.columns[:1], year=year_partition_value(F.year("week_date"))
    )


def find_parts_for_years(store: TableStore, table: Table, df: DataFrame) -> list[Part]:
    """Return the table's parts for the `week_date` years in `df`, plus any unpartitioned parts."""
    parts = store.parts(table)
    if all(part.partition is None for part in parts):
        return parts
    years = {
        year
        for (year,) in df.select(year_partition_value(F.year("week_date")))
        .distinct()
        .collect()
    }
    return [part for part in parts if part.partition is None or part.partition in years]
