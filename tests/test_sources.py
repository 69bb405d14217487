"""Tests for object storage, the table store and the scratch folder."""

import shutil
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tests.support import append, make_df, collect_sorted_rows, write_files, write_rows
from weeklymart.feeds import PRICES
from weeklymart.operators.records import parse_stage_files
from weeklymart.schemas import STOCK_INFO, SYMBOL_UNIVERSE, Table
from weeklymart.sources.files import FileSystemClient
from weeklymart.sources.objects import write_objects, list_objects, read_objects
from weeklymart.sources.scratch import (
    CHECKPOINT_SETTING,
    interim_table,
    materialize,
    new_scratch_folder,
)
from weeklymart.sources.store import COMMITS_PER_SNAPSHOT, Part, TableStore
from weeklymart.sources.tables import read_table, shallow_clone_tables

NUMBERS_TABLE = Table("numbers", {"n": "bigint"})


def objects(spark, files):
    rows = [dict(object_key=key, body=body) for key, body in files.items()]
    return make_df(spark, {"object_key": "string", "body": "string"}, rows)


def test_objects_round_trip_unchanged(spark, tmp_path):
    files = {
        "top.json": "a\r\nb\n",
        "a b/c%20+/d=1/é.json": "𝔸" * 70_000,
        "deep/er/empty.json": "",
        "x/y.json.gz": "z",
    }
    files |= dict.fromkeys(
        ["_retry/a.json", "w/_b.json", "w/.c.json", "12:30:00.json", "[a]{b}*.json"],
        "odd name",
    )
    root = str(tmp_path / "raw folder")
    assert write_objects(objects(spark, files), root) == len(files)
    with patch("weeklymart.sources.objects.FILES_PER_GROUP", 5):
        groups = [
            dict(collect_sorted_rows(group))
            for group in read_objects(list_objects(spark, root), root)
        ]
    assert [len(group) for group in groups] == [5, 4] and groups[0] | groups[1] == files
    assert collect_sorted_rows(
        list_objects(spark, root, ["deep/", "absent/"]), "object_key", "size"
    ) == [("deep/er/empty.json", 0)]


def test_skewed_directory_tree_is_listed_in_parallel(spark, tmp_path):
    keys = [
        "only/child/small/a.json",
        *(f"only/child/large/{shard}/deeper/still/a.json" for shard in range(40)),
    ]
    listing_df = list_objects(spark, write_files(tmp_path, dict.fromkeys(keys, "")))
    partition_by_key = dict(
        collect_sorted_rows(listing_df.select("object_key", F.spark_partition_id()))
    )
    assert (
        sorted(partition_by_key) == sorted(keys)
        and len(set(partition_by_key.values())) > 4
    )


def test_write_objects_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain path"):
        write_objects(objects(spark, {"../outside.json": "x"}), str(tmp_path / "raw"))
    assert not (tmp_path / "outside.json").exists()


@pytest.mark.parametrize("split_bytes", [7, 64, 10_000])
def test_file_splits_skip_header_and_read_each_line_once(spark, tmp_path, split_bytes):
    lines = ["header", *(f"é𝔸{'x' * (n % 9)},{n}" for n in range(20)), "header", "last"]
    body = (
        "header\r\n"
        + "".join(
            line + ["\r\n", "\n", "\n\n"][n % 3] for n, line in enumerate(lines)
        ).rstrip()
    )
    root = write_files(tmp_path, {"large.csv": body, "blank first.csv": "\nkept"})
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    (splits_df,) = read_objects(list_objects(session, root), root, whole_bytes=1)
    assert collect_sorted_rows(parse_stage_files(splits_df, PRICES), "record") == [
        (line,) for line in sorted([*lines, "kept"])
    ]


def test_snapshots_bound_commit_log_reads(spark, store):
    parts = [
        Part.of(NUMBERS_TABLE.name, f"{store.location}/{n}")
        for n in range(5 * COMMITS_PER_SNAPSHOT)
    ]
    for n, part in enumerate(parts):
        store.publish([part], parts[n // 2 : n // 2 + n % 2], f"load-{n:03d}.step")

    reader = TableStore(spark, store.location)
    with patch.object(
        reader.files, "read_text", wraps=reader.files.read_text
    ) as read_text:
        assert reader.parts(NUMBERS_TABLE) == parts[len(parts) // 2 :]
    assert read_text.call_count <= COMMITS_PER_SNAPSHOT + 1
    assert (
        len(reader.files.names(f"{store.location}/_receipts"))
        <= 2 * COMMITS_PER_SNAPSHOT + 2
    )
    assert reader.is_published("load-000.step") and len(reader.batches()) == len(parts)
    assert reader.parts(NUMBERS_TABLE, batch="load-130") == [parts[130]]


def test_only_folders_created_by_current_run_can_be_removed(spark, tmp_path):
    fs = FileSystemClient(spark, write_files(tmp_path, {"given/a": ""}))
    for folder in (f"{fs.root}/given", fs.root, f"{fs.new_folder('own-')}/../given"):
        with pytest.raises(PermissionError):
            fs.remove_own(folder)


def test_writes_are_invisible_until_published_and_publish_is_idempotent(spark, store):
    first_part, second_part = (
        store.write(NUMBERS_TABLE, spark.range(n, n + 1).toDF("n")) for n in (1, 2)
    )
    assert store.parts(NUMBERS_TABLE) == []
    store.publish([first_part], batch="load")
    store.publish([second_part], batch="load")
    assert collect_sorted_rows(
        TableStore(spark, store.location).read(NUMBERS_TABLE)
    ) == [(1,)]


def test_replace_preserves_snapshot_isolation(spark, store):
    append(store, NUMBERS_TABLE, [{"n": 1}])
    before_df, (old_part,) = store.read(NUMBERS_TABLE), store.parts(NUMBERS_TABLE)
    after_df = store.replace(NUMBERS_TABLE, before_df.withColumn("n", before_df.n + 1))
    assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
        [(1,)],
        [(2,)],
    )
    assert store.retired_folders() == [old_part.folder]


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    append(store, NUMBERS_TABLE, [{"n": 1}])
    copy_path = shutil.copytree(store.location.removeprefix("file:"), tmp_path / "copy")
    copied_df = read_table(spark, str(copy_path), NUMBERS_TABLE)
    assert collect_sorted_rows(copied_df) == [(1,)]
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_read_table_finds_input_table_in_mart_folder_and_raises_if_missing(
    spark, store, tmp_path
):
    append(store, NUMBERS_TABLE, [{"n": 1}])
    assert read_table(spark, store.location, STOCK_INFO).isEmpty()
    with pytest.raises(AnalysisException, match=SYMBOL_UNIVERSE.name):
        read_table(spark, store.location, SYMBOL_UNIVERSE)
    write_rows(
        tmp_path / "store",
        SYMBOL_UNIVERSE,
        [dict(list_id=1, symbol="A")],
        SYMBOL_UNIVERSE.name,
    )
    assert collect_sorted_rows(read_table(spark, store.location, SYMBOL_UNIVERSE)) == [
        (1, "A")
    ]


def test_shallow_clone_does_not_modify_source(spark, store):
    append(store, NUMBERS_TABLE, [{"n": 1}])
    clone = shallow_clone_tables(spark, store.location, NUMBERS_TABLE)
    clone.replace(NUMBERS_TABLE, spark.range(0).toDF("n"))
    assert collect_sorted_rows(store.read(NUMBERS_TABLE)) == [(1,)]
    assert clone.retired_folders() == []


def test_materialize_writes_to_shared_checkpoint_folder(spark, tmp_path):
    df = spark.range(3)
    with patch.object(spark.conf, "get", {CHECKPOINT_SETTING: str(tmp_path)}.get):
        materialized_df = materialize(df, "numbers")
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_interim_table_deletes_only_its_own_files_on_exit(spark, tmp_path):
    write_files(tmp_path, {"weeklymart/other-job/state": ""})
    df = spark.range(3)
    with patch.object(
        spark.conf, "get", {CHECKPOINT_SETTING: str(tmp_path)}.get
    ), interim_table(df, "n") as interim_df:
        assert interim_df.count() == 3
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["state"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    no_checkpoint_dir = patch.multiple(
        spark.sparkContext, master="yarn", getCheckpointDir=lambda: None
    )
    with no_checkpoint_dir, patch.object(spark.conf, "get", {}.get), pytest.raises(
        ValueError, match=CHECKPOINT_SETTING
    ):
        new_scratch_folder(spark, "anything")
