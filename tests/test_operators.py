"""Compare the operators that distribute skewed keys and large sorts across tasks with reference implementations."""

import random
from collections import Counter
from itertools import accumulate, groupby
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_sorted_rows
from weeklymart.operators import joins
from weeklymart.operators.asof import join_as_of
from weeklymart.operators.components import component_roots
from weeklymart.operators.joins import join_lookup, prefilter_by_batch_keys
from weeklymart.operators.keys import assign_dense_keys, assign_keys
from weeklymart.operators.running import running_sums
from weeklymart.operators.star import new_fact_rows
from weeklymart.schemas import FACT, FACT_KEY, MART_TABLES, STOCK_INFO
from weeklymart.sources.tables import read_tables


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, F.lit(0).cast("bigint")).when(row_id % 6 != 1, row_id)
    return spark.range(2_400, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark_as_if_large, how):
    skewed_df = make_skewed_df(spark_as_if_large)
    lookup_rows = [
        dict(key=key, label=label)
        for label, key in enumerate([0, 0, 2, 4, 4, None, -1])
    ]
    lookup_df = make_df(
        spark_as_if_large, {"key": "bigint", "label": "int"}, lookup_rows
    )
    assert collect_sorted_rows(
        join_lookup(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark_as_if_large):
    lookup_df = spark_as_if_large.range(2_400).select(
        F.col("id").alias("key"), F.lit("x").alias("label")
    )
    joined_df = join_lookup(
        make_skewed_df(spark_as_if_large), lookup_df, ["key"], "left"
    )
    key_partitions = collect_sorted_rows(
        joined_df.select("key", F.spark_partition_id())
    )
    for hot_key in (0, None):
        rows_per_partition = Counter(
            partition_id for key, partition_id in key_partitions if key == hot_key
        )
        assert max(rows_per_partition.values()) <= rows_per_partition.total() / 2


def test_prefiltered_fact_merge_matches_plain_joins(spark_as_if_large, awkward_tables):
    prices_df, facts_df, companies_df, dates_df = read_tables(
        spark_as_if_large, awkward_tables, STOCK_INFO, *MART_TABLES
    )
    reference_df = (
        prices_df.join(dates_df, "week_date")
        .join(companies_df, "symbol")
        .join(facts_df, FACT_KEY, "anti")
    )
    expected = reference_df.select(*FACT.columns).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(
        new_fact_rows(prices_df, companies_df, dates_df, facts_df), expected
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize(
    "listed_keys, broadcast_bytes, kept",
    [(3, -1, 1_201), (2, 10_000, 1_201), (2, -1, 2_400)],
)
def test_prefilter_retains_all_rows_matching_batch_keys(
    spark, key_type, listed_keys, broadcast_bytes, kept
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    existing_df = make_skewed_df(session).withColumn("key", F.col("key").cast(key_type))
    with patch.object(joins, "LISTED_KEYS", listed_keys):
        assert (
            prefilter_by_batch_keys(
                existing_df, existing_df.filter("id < 3"), "key"
            ).count()
            == kept
        )
        assert prefilter_by_batch_keys(
            existing_df, existing_df.filter("id < 0"), "key"
        ).isEmpty()


def test_running_sums_carry_across_buckets_and_reset_per_group(spark_as_if_large):
    groups = [None] * 150 + ["few"] * 3 + ["many"] * 300 + ["one"]
    rows = [
        dict(group=group, place=position, value=position % 7)
        for position, group in enumerate(groups)
    ]
    input_df = make_df(
        spark_as_if_large, {"group": "string", "place": "int", "value": "int"}, rows
    )
    totals_df = running_sums(input_df, {"total": F.col("value")}, ["place"], ["group"])
    grouped = groupby(rows, key=lambda row: row["group"])
    expected = [
        total
        for _, group_rows in grouped
        for total in accumulate(row["value"] for row in group_rows)
    ]
    assert collect_sorted_rows(totals_df, "place", "total") == list(enumerate(expected))


def test_dense_keys_follow_code_point_order_regardless_of_partitioning(
    spark_as_if_large,
):
    symbols = ["", " a", "B", "a", "Ａ", "𝔸", *(f"S{n}" for n in range(500))]
    symbols_df = make_df(
        spark_as_if_large,
        {"symbol": "string"},
        [{"symbol": symbol} for symbol in symbols],
    )
    existing_df = make_df(spark_as_if_large, {"id": "bigint"}, [{"id": 40}, {"id": 7}])
    for num_partitions in (1, 5):
        keyed_df = assign_dense_keys(
            symbols_df.repartition(num_partitions), "id", ["symbol"], existing_df
        )
        assert collect_sorted_rows(keyed_df, "id", "symbol") == list(
            enumerate(sorted(symbols), start=41)
        )


def test_surrogate_keys_are_unique_deterministic_and_above_existing_keys(
    spark_as_if_large,
):
    existing_df = spark_as_if_large.range(100).toDF("key")
    first_run, second_run = (
        collect_sorted_rows(
            assign_keys(
                spark_as_if_large.range(20_000, numPartitions=num_partitions),
                "key",
                ["id"],
                existing_df,
            )
        )
        for num_partitions in (2, 7)
    )
    keys = {key for _, key in first_run}
    assert first_run == second_run
    assert len(keys) == 20_000 and min(keys) >= 100


def test_as_of_join_matches_brute_force_lookup(spark_as_if_large):
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["cold", None]
    rows = [
        dict(key=rng.choice([*keys, "lone"]), time=rng.randrange(200), value=n)
        for n in range(400)
    ]
    versions = [
        dict(key=rng.choice(keys), time=rng.randrange(20, 200, 30), value=n)
        for n in range(30)
    ]
    schema = {"key": "string", "time": "int", "value": "int"}
    joined_df = join_as_of(
        *(make_df(spark_as_if_large, schema, side) for side in (rows, versions)),
        "key",
        "time",
        ["value"],
    )

    def get_value_as_of(row):
        candidates = [
            (version["time"], version["value"])
            for version in versions
            if row["key"] is not None and version["key"] == row["key"]
        ]
        return max(
            (candidate for candidate in candidates if candidate[0] <= row["time"]),
            default=(None, None),
        )[1]

    actual_df = joined_df.select("value", F.col("version.value").alias("version"))
    assert collect_sorted_rows(actual_df) == [
        (row["value"], get_value_as_of(row)) for row in rows
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(300), 300)
    star = [(1_100, leaf) for leaf in range(1_000, 1_100)]
    cycle = [
        (2_000, 2_001),
        (2_001, 2_002),
        (2_002, 2_000),
        (2_001, 2_000),
        (3_000, 3_000),
    ]
    edges = [dict(a=a, b=b) for a, b in [*zip(chain, chain[1:]), *star, *cycle]]
    roots_df = component_roots(
        make_df(spark, {"a": "int", "b": "int"}, edges).repartition(8)
    )
    nodes_by_root = {
        0: range(1, 300),
        1_000: range(1_001, 1_101),
        2_000: (2_001, 2_002),
    }
    assert collect_sorted_rows(roots_df) == [
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    ]
