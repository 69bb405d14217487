"""Read and clone the tables in a data folder: plain `<name>.parquet` datasets or tables managed by a `TableStore`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weeklymart.schemas import INPUT_TABLES, Table
from weeklymart.session import run_concurrently
from weeklymart.sources.scratch import new_scratch_folder
from weeklymart.sources.store import Part, TableStore


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a data folder as of the same point in time."""
    source = TableStore(spark, data_dir)
    parts = _find_parts(source, tables)
    return [source.read(table, parts) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from a data folder."""
    return read_tables(spark, data_dir, table)[0]


def attach_tables(store: TableStore, data_dir: str, *tables: Table) -> None:
    """Register a data folder's tables in a store. Their files are read in place and never modified."""
    parts = _find_parts(TableStore(store.spark, data_dir), tables)
    store.publish(Part.of(part.table, part.folder, part.partition) for part in parts)


def create_scratch_store(spark: SparkSession, purpose: str) -> TableStore:
    """Create an empty store in the shared scratch folder."""
    return TableStore(spark, new_scratch_folder(spark, purpose))


def shallow_clone_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> TableStore:
    """Create a scratch store that references the tables' files, so a job can run without modifying the originals."""
    store = create_scratch_store(spark, "copy")
    attach_tables(store, data_dir, *tables)
    return store


def deep_clone_tables(spark: SparkSession, data_dir: str, *tables: Table) -> TableStore:
    """Like `shallow_clone_tables`, but copy the data so that a job can also delete it."""
    store = create_scratch_store(spark, "copy")
    copy_tables(store, data_dir, *tables)
    return store


def copy_tables(store: TableStore, data_dir: str, *tables: Table) -> None:
    """Append the rows of a data folder's tables to a store."""
    pairs = zip(tables, read_tables(store.spark, data_dir, *tables), strict=True)
    store.publish(
        run_concurrently(store.spark, *(partial(store.write, *pair) for pair in pairs))
    )


def _find_parts(source: TableStore, tables: tuple[Table, ...]) -> list[Part]:
    def make_parquet_part(table: Table) -> Part:
        return Part.of(table.name, f"{source.location}/{table.name}.parquet")

    if not source.exists():
        return [make_parquet_part(table) for table in tables]
    # A managed table that has not been populated yet is empty, but a missing input must fail rather than look empty.
    input_parts = [
        make_parquet_part(table) for table in tables if table in INPUT_TABLES
    ]
    return input_parts + source.parts(
        *(table for table in tables if table not in INPUT_TABLES)
    )
