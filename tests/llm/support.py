"""Helpers that build synthetic text and small tables for the corpus tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    ),
    "pages": dict(page_id=pa.int64(), url=pa.string(), html=pa.string()),
    "embeddings": dict(vec_id=pa.int64(), embedding=pa.list_(pa.float32())),
    "labels": dict(doc_id=pa.int64(), toxic=pa.int32()),
    "benchmark": dict(item_id=pa.int64(), text=pa.string()),
    "files": dict(doc_id=pa.int64(), path=pa.string(), text=pa.string()),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "basis bucket copies count file fingerprint host identity ids item_id key license origin original part payload "
    "rank row rows salt score sha1 shard size start steps target total votes weight"
).split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ye zi on ar".split()


def random_text(seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def rows_to_arrow(name, rows):
    """Convert tuples to an Arrow table, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def table(spark, name, rows):
    """Create a DataFrame from tuples, adding columns whose names collide with the operators' internal columns."""
    extra_columns = {
        column: F.lit("extra")
        for column in CONFLICTING_COLUMN_NAMES
        if column not in SCHEMAS[name]
    }
    return spark.createDataFrame(rows_to_arrow(name, rows)).withColumns(extra_columns)


def write_corpus(folder, **tables):
    for name in SCHEMAS:
        pq.write_table(
            rows_to_arrow(name, tables.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def stored_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()
