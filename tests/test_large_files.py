"""Tests for stage files too large for a single task. All file contents, including malformed quoting, are synthetic."""

import random
from unittest.mock import patch

from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, write_files
from weeklymart.feeds import COMPANIES, PRICES
from weeklymart.operators.records import parse_stage_files
from weeklymart.session import get_task_count
from weeklymart.sources import stage


def test_split_and_whole_file_reads_return_same_company_records(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    valid_csv = "".join(
        f'S{n},a,b,"one\r\n\n""two"",\n",c,d,e,f,g,{n}\r\n' for n in range(300)
    )
    fuzzed_csv = "".join(
        rng.choices(['"', '""', ",", ',"', "\n", "\r\n", "\r", "é", "\u2028"], k=8_000)
    )
    stage_dir = write_files(
        tmp_path / "stage",
        {"sound.csv": f'"open header\n{valid_csv}', "soup.csv": f"{fuzzed_csv}\n"},
    )

    def read_records():
        (files_df,) = stage.read_stage_files(
            stage.list_stage_files(session, stage_dir), COMPANIES, stage_dir
        )
        return parse_stage_files(
            files_df.withColumn("held", F.length("body")), COMPANIES
        )

    columns = ["file_path", "record", "reason", "description", "market_cap"]
    with patch.object(stage, "WHOLE_FILE_BYTES", 10):
        split_rows = collect_sorted_rows(read_records(), *columns, "held")
    assert [row[:-1] for row in split_rows] == collect_sorted_rows(
        read_records(), *columns
    )
    assert sum(row[2:4] == (None, 'one\r\n\n"two",\n') for row in split_rows) == 300
    assert max(row[-1] for row in split_rows) < 1_000


def test_whole_file_reads_respect_max_partition_bytes(spark, tmp_path):
    session = spark.newSession()
    max_partition_bytes = 2_000_000
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    file_sizes = [1_200_000] * (get_task_count(session) + 1) + [10] * 40
    stage_dir = write_files(
        tmp_path / "stage",
        {f"{n}.csv": "x" * size for n, size in enumerate(file_sizes)},
    )
    (files_df,) = stage.read_stage_files(
        stage.list_stage_files(session, stage_dir), PRICES, stage_dir
    )
    partition_sizes = [
        size
        for _, size in files_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("body")))
        .collect()
    ]
    assert (
        sum(partition_sizes) == sum(file_sizes)
        and max(partition_sizes) <= max_partition_bytes
    )
