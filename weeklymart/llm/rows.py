"""Row selection helpers: draw bounded training samples and apply selections computed on a narrow table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.operators.joins import join_lookup, anti_join
from weeklymart.operators.running import running_sums
from weeklymart.sources.scratch import materialize

_HASH_BUCKETS = 1 << 53


def seeded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` rows, or all if they fit. The result depends only on the unique `key` and the seed."""
    # Pre-filter so that the final merge handles about `max_rows` rows, regardless of the number of tasks.
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(in_seeded_sample(key, fraction, seed))
        .orderBy(_hash_bucket(key, seed), key)
        .limit(max_rows)
    )


def in_seeded_sample(key: str, fraction: Column | float, seed: int) -> Column:
    """Return a deterministic predicate that selects approximately `fraction` of the keys."""
    return _hash_bucket(key, seed) < fraction * _HASH_BUCKETS


def identity(*extra_columns: str) -> Column:
    """Build a null-safe composite join key that distinguishes documents even when ids are duplicated or null."""
    return F.struct(
        "doc_id", F.xxhash64("text").alias("text_hash"), *extra_columns
    ).alias("identity")


def select_rows_by_identity(
    documents: DataFrame,
    key: Column,
    copy_counts: DataFrame,
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Replicate or drop documents according to `copy_counts`, preserving all columns.

    `copy_counts` has one row per row of `documents`, with its `identity` (computed by `key`) and its `copies`. Rows
    with the same identity are interchangeable: their copies are aggregated with `agg_func` and distributed evenly
    among them. Only identities whose row count changes are joined, so the texts are not shuffled if that lookup table
    can be broadcast, and are shuffled once otherwise.
    """
    totals = copy_counts.groupBy("identity").agg(
        agg_func("copies").alias("total"), F.count("*").alias("rows")
    )
    changed = materialize(totals.filter(F.col("total") != F.col("rows")), "changed")
    joined = join_lookup(
        documents.select(key, F.struct("*").alias("row")), changed, ["identity"], "left"
    )
    base_copies = F.coalesce(F.expr("total div rows"), F.lit(1))
    remainder = F.coalesce(F.expr("total % rows"), F.lit(0))

    selected = joined.filter(remainder == 0).select("row", base_copies.alias("copies"))
    if not changed.filter(remainder > 0).isEmpty():
        # Give each duplicate a unique id so that a large group can be distributed across tasks.
        duplicates = materialize(
            joined.filter(remainder > 0).withColumn(
                "number", F.monotonically_increasing_id()
            ),
            "ties",
        )
        ranked = running_sums(duplicates, {"place": F.lit(1)}, ["number"], ["identity"])
        selected = selected.union(
            ranked.select(
                "row", base_copies + (F.col("place") <= remainder).cast("long")
            )
        )
    return selected.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def drop_rows_by_identity(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop documents whose `identity` appears in `exclusions`, preserving all columns."""
    return anti_join(
        documents.select(identity(), F.struct("*").alias("row")),
        exclusions,
        ["identity"],
    ).select("row.*")


def _hash_bucket(key: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_HASH_BUCKETS))
