"""Equi-joins that handle skewed join keys.

The `compression_ratio` parameter is the lookup table's in-memory size divided by its size on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.operators.frames import fits_broadcast, with_shuffle_hint
from weeklymart.sources.scratch import materialize

# Approximate row count at which a key is hot, and the corresponding count in the skew detection sample.
HOT_KEY_ROWS = 500_000
HOT_KEY_SIGHTINGS = 100
# Approximate row count at which a key is heavy. No weekly series is that long, so such a symbol is mostly duplicates.
HEAVY_KEY_ROWS = 10_000
# Maximum number of batch keys to inline in an IN filter on the stored table.
LISTED_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
    compression_ratio: int = 1,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` with few rows per key. Supports `inner`, `left`, `semi` and `anti`.

    The result matches a plain join. A lookup within the session's broadcast threshold is broadcast. Otherwise the join
    is shuffled, with each hot key salted across all partitions and its lookup rows replicated per salt. The join keys
    must have the same types on both sides.

    Detecting hot keys scans the key columns of `df`. If those come from a shuffle, pass the same plan built on
    `sample_for_skew` of its input as `sample` to avoid running the shuffle twice.
    """
    keys = list(keys)
    if fits_broadcast(lookup, compression_ratio):
        return df.join(F.broadcast(lookup), keys, how)
    if fits_broadcast(lookup):
        lookup = with_shuffle_hint(lookup)
    key_hash = F.xxhash64(*keys)
    hot_hashes = (
        []
        if fits_broadcast(df)
        else _find_hot_values(
            sample_for_skew(df) if sample is None else sample, key_hash
        )
    )
    if not hot_hashes:
        return df.join(lookup, keys, how)

    num_salts = F.when(
        key_hash.isin(hot_hashes), _get_shuffle_partitions(df)
    ).otherwise(1)
    # Salting by partition id also spreads identical rows and, unlike a random salt, is stable across task retries.
    salted = df.withColumn("salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The sample only affects a join's partitioning, never its result."""
    return df.sample(min(1.0, HOT_KEY_SIGHTINGS / HOT_KEY_ROWS), seed=0)


def split_skewed_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into normal keys, which are safe to partition by `key`, and heavy keys, which need pre-aggregation.

    All rows for a key, including null, go to the same side; sampling only decides which. Sampling scans the key column
    once, and each side then reads the input. If there are no heavy keys, the optimizer prunes the second side.
    """
    key_hash = F.xxhash64(key)
    sample = df.sample(min(1.0, HOT_KEY_SIGHTINGS / HEAVY_KEY_ROWS), seed=0)
    is_heavy = key_hash.isin(_find_hot_values(sample, key_hash))
    return df.filter(~is_heavy), df.filter(is_heavy)


def repartition_for_agg_and_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle by `keys` once for an aggregation and a join, doubling the partitions because each task runs both."""
    return df.repartition(2 * _get_shuffle_partitions(df), *keys)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions. Spark otherwise uses too few for highly compressed data."""
    return df.repartition(_get_shuffle_partitions(df), *keys)


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: str, compression_ratio: int = 1
) -> DataFrame:
    """Return a superset of the stored rows whose `key`, including null, occurs in `batch`, without shuffling `stored`.

    Joining to the result makes the shuffle scale with the batch rather than the table. A short key list is pushed down
    to the scan, and a longer one is broadcast. A batch with more keys is itself large, so the full table is returned.
    """
    if fits_broadcast(stored, compression_ratio):
        return stored
    key_expr = key if dict(stored.dtypes)[key] == "bigint" else f"xxhash64({key})"
    batch_keys = batch.selectExpr(f"{key_expr} AS mark").distinct()
    key_values = batch_keys.limit(LISTED_KEYS + 1).toArrow()["mark"].to_pylist()
    if len(key_values) <= LISTED_KEYS:
        in_list = (
            ", ".join(f"{value}L" for value in key_values if value is not None)
            or "NULL"
        )
        return stored.filter(
            f"{key_expr} IN ({in_list})"
            + f" OR {key_expr} IS NULL" * (None in key_values)
        )
    if fits_broadcast(batch_keys := materialize(batch_keys, "keys")):
        return stored.join(
            F.broadcast(batch_keys), F.expr(key_expr).eqNullSafe(F.col("mark")), "semi"
        )
    return stored


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`, preserving duplicates. Null keys never match."""
    return join_lookup(df, _select_join_keys(other, keys), keys, "semi")


def anti_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    sample: DataFrame | None = None,
    compression_ratio: int = 1,
) -> DataFrame:
    """Return the rows whose key is not in `other`, as for an insert-only merge. Duplicates and null keys are kept."""
    return join_lookup(
        df,
        _select_join_keys(other, keys, compression_ratio),
        keys,
        "anti",
        sample,
        compression_ratio,
    )


def flag_matched(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in `other`."""
    return join_lookup(
        df, distinct_keys_with_flag(other, keys, flag_col), keys, "left"
    ).fillna({flag_col: False})


def distinct_keys_with_flag(
    df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Return the distinct keys with `flag_col` set to true. After an outer join, it is null for unmatched rows."""
    return df.select(*keys).distinct().withColumn(flag_col, F.lit(True))


def _select_join_keys(
    df: DataFrame, keys: Sequence[str], compression_ratio: int = 1
) -> DataFrame:
    keys_df = df.select(*keys)
    return keys_df if fits_broadcast(keys_df, compression_ratio) else keys_df.distinct()


def _find_hot_values(sample: DataFrame, value: Column) -> list[int]:
    """Return the hot values, capped at the partition count since no more can exceed one partition's share of rows."""
    counts = (
        sample.groupBy(value.alias("value"))
        .count()
        .filter(F.col("count") >= HOT_KEY_SIGHTINGS)
    )
    return [
        row.value
        for row in counts.orderBy(F.desc("count")).take(_get_shuffle_partitions(sample))
    ]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
