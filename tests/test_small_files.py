"""Tests for ingesting many small files. All file contents, including the invalid bytes, are synthetic."""

import json
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.support import make_company_document, collect_sorted_rows, write_files
from tests.test_plans import explain_plan
from weeklymart.feeds import COMPANIES, PRICES, PROFILE_KEYS
from weeklymart.plans import queries
from weeklymart.plans.staging import copy_folder, get_loaded_records_table
from weeklymart.plans.transform import build_recovery_report, transform
from weeklymart.sources import objects
from weeklymart.sources.objects import list_objects, read_objects


@pytest.fixture
def named_files():
    """Capture the file names that the driver passes to DataFrameReader.load during a test."""
    filenames = []
    original_load = DataFrameReader.load

    def spy_load(reader, paths):
        filenames.extend(path.rpartition("/")[2] for path in paths)
        return original_load(reader, paths)

    with patch.object(DataFrameReader, "load", spy_load):
        yield filenames


@pytest.fixture
def written_plans():
    """Capture the physical plan of each DataFrame written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(explain_plan(writer._df))
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", spy_parquet):
        yield plans


@pytest.mark.parametrize("files_per_group", [15, 100])
def test_only_large_file_paths_pass_through_driver(
    spark, tmp_path, named_files, files_per_group
):
    files = {f"{n % 3}/{n}.json": "é" * n for n in range(40)} | {
        "0/larger.json": "x" * 2_000_000
    }
    root = write_files(tmp_path, files)
    with patch.object(objects, "FILES_PER_GROUP", files_per_group):
        rows = [
            row
            for group_df in read_objects(list_objects(spark, root), root)
            for row in collect_sorted_rows(group_df)
        ]
    assert sorted(rows) == sorted(files.items())
    assert named_files == ["larger.json"]


def test_invalid_utf8_decodes_identically_in_small_and_large_files(spark, tmp_path):
    invalid_utf8 = b"\xef\xbb\xbfa\xff\xed\xa0\x80\x00b\xf0\x9d"
    (tmp_path / "small").write_bytes(invalid_utf8)
    (tmp_path / "larger").write_bytes(b" " * 2_000_000 + invalid_utf8)
    (group_df,) = read_objects(list_objects(spark, str(tmp_path)), str(tmp_path))
    bodies = dict(collect_sorted_rows(group_df))
    assert bodies["small"] == bodies["larger"].lstrip(" ") and "�" in bodies["small"]


def test_file_reader_respects_batch_byte_limit(tmp_path):
    files = {f"{n}.json": f"{n:010d}" for n in range(20)}
    listing = pa.record_batch({"object_key": list(files), "size": [10] * len(files)})
    with patch.object(objects, "BYTES_PER_BATCH", 30):
        batches = list(
            objects._read_files(
                f"file:{write_files(tmp_path, files)}", iter([listing[:0], listing])
            )
        )
    assert {
        row["object_key"]: row["content"].decode()
        for batch in batches
        for row in batch.to_pylist()
    } == files
    assert max(map(len, batches)) == 3


@pytest.mark.parametrize(
    "query", ["transform_and_consume", "documents_to_mart", "create_mart_from_stage"]
)
def test_job_does_not_pass_small_files_to_spark_reader(
    spark, awkward_tables, named_files, query
):
    assert getattr(queries, query)(spark, awkward_tables).count() > 0
    assert named_files == []


def test_repaired_document_is_recovered_without_spark_reader(
    spark, tmp_path, named_files
):
    key = f"{COMPANIES.raw_prefix}a.json"
    stage_dir = str(tmp_path / "stage")
    for body in ("{", json.dumps(dict.fromkeys(PROFILE_KEYS.values(), "1"))):
        transform(spark, write_files(tmp_path / "raw", {key: body}), stage_dir)
    assert collect_sorted_rows(
        build_recovery_report(spark, stage_dir), "object_key", "outcome", "rows_written"
    ) == [(key, "recovered", 1)]
    assert named_files == []


@pytest.mark.parametrize("sizes", [[15, 15, 10], [1, 1, 1, 1]])
def test_listing_is_grouped_without_range_partitioning_or_broadcast(
    spark, tmp_path, written_plans, sizes
):
    files = {f"{n % 3}/{n}.json": str(n) for n in range(sum(sizes))}
    root = write_files(tmp_path, files)
    with patch.object(objects, "FILES_PER_GROUP", sizes[0]):
        groups = [
            collect_sorted_rows(group_df)
            for group_df in read_objects(list_objects(spark, root), root)
        ]
    assert (
        list(map(len, groups)) == sizes
        and dict(row for group in groups for row in group) == files
    )
    assert written_plans and not any(
        "rangepartitioning" in plan or "Broadcast" in plan for plan in written_plans
    )


def test_incremental_transform_does_not_broadcast_object_listing(
    spark, tmp_path, written_plans
):
    malformed_key = f"{COMPANIES.raw_prefix}a.json"
    valid_key = f"{COMPANIES.raw_prefix}b.json"
    stage_dir = str(tmp_path / "stage")
    for files in (
        {malformed_key: "{", valid_key: make_company_document("B")},
        {malformed_key: make_company_document("A")},
    ):
        transform(spark, write_files(tmp_path / "raw", files), stage_dir)
    report_df = build_recovery_report(spark, stage_dir)
    assert not any(
        "Broadcast" in plan for plan in [*written_plans, explain_plan(report_df)]
    )
    assert collect_sorted_rows(report_df, "object_key", "outcome") == [
        (malformed_key, "recovered"),
        (valid_key, "converted"),
    ]


@pytest.mark.parametrize("files_per_group", [10, 20, 40])
def test_task_count_is_independent_of_file_group_count(
    spark, tmp_path, files_per_group
):
    session = spark.newSession()
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", num_tasks)
    files = {f"{n}.csv": "x" for n in range(40)}
    listing_df = session.createDataFrame(
        pa.table({"object_key": list(files), "size": [1] * len(files)})
    )
    with patch.object(objects, "FILES_PER_GROUP", files_per_group):
        group_dfs = list(read_objects(listing_df, write_files(tmp_path, files)))
    assert sum(group_df.rdd.getNumPartitions() for group_df in group_dfs) == num_tasks
    assert sorted(
        row for group_df in group_dfs for row in collect_sorted_rows(group_df)
    ) == sorted(files.items())


def test_incremental_load_does_not_broadcast_loaded_file_list(
    spark, store, tmp_path, written_plans
):
    for symbol in "AB":
        stage_dir = write_files(
            tmp_path / "stage", {f"{symbol}.csv": f"header\n{symbol},,,,,,"}
        )
        copy_folder(spark, PRICES, stage_dir, store.location)
    assert written_plans and not any("Broadcast" in plan for plan in written_plans)
    assert collect_sorted_rows(
        store.read(get_loaded_records_table(PRICES)), "file_path", "symbol"
    ) == [("A.csv", "A"), ("B.csv", "B")]
