"""Post-load storage cleanup: delete consumed staging rows, replaced facts and other unreferenced folders.

The library only deletes data it wrote in the same run, so reclaim at the end of the run that staged and merged it.
Folders from earlier runs are reported and left to the storage retention policy. External tables are never modified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.operators.frames import union_all
from weeklymart.schemas import Table
from weeklymart.sources.store import TableStore


class ReclaimResult(NamedTuple):
    """Bytes deleted per table (`bytes_freed`) and the unreferenced folders remaining from earlier runs (`left`)."""

    bytes_freed: Counter[str]
    left: list[str]


def reclaim(spark: SparkSession, *locations: str) -> ReclaimResult:
    """Delete the retired folders that this run wrote under the given locations, such as staging and the mart.

    Live rows and all commit records are retained, so an interruption leaves every table readable and cannot cause a
    duplicate load. DataFrames created before their rows were retired can no longer be read afterwards.
    """
    stores = [TableStore(spark, location) for location in dict.fromkeys(locations)]
    bytes_freed = sum((store.remove_own_retired() for store in stores), Counter())
    return ReclaimResult(
        bytes_freed, [folder for store in stores for folder in store.retired_folders()]
    )


def storage_report(
    store: TableStore, tables: Sequence[Table], bytes_freed: Mapping[str, int]
) -> DataFrame:
    """Return `live_rows`, `stored_rows` (including undeleted retired files) and `bytes_freed` per `table_name`."""

    def compute_table_stats(table: Table) -> DataFrame:
        live = store.read(table)
        retired = store.read(table, retired_parts)
        stored_rows = live.select(F.lit(True).alias("is_live")).union(
            retired.select(F.lit(False))
        )
        return stored_rows.select(
            F.lit(table.name).alias("table_name"),
            F.count_if("is_live").alias("live_rows"),
            F.count("*").alias("stored_rows"),
            F.lit(bytes_freed.get(table.name, 0)).cast("bigint").alias("bytes_freed"),
        )

    retired_parts = store.retired_parts()
    return union_all(map(compute_table_stats, tables))
