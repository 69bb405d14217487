"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tests.support import make_date_row, make_df, friday, price, collect_sorted_rows
from weeklymart.catalog import all_queries
from weeklymart.operators.frames import estimated_bytes
from weeklymart.operators.star import new_company_rows, new_date_rows, new_fact_rows
from weeklymart.schemas import (
    DIM_COMPANY,
    DIM_DATE,
    FACT_KEY,
    MART_TABLES,
    STAGING_TABLES,
    STOCK_INFO,
)
from weeklymart.sources.scratch import materialize
from weeklymart.sources.tables import read_tables

# The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
JIT_METHOD_SIZE_LIMIT = 8_000


def explain_plan(df, mode="formatted"):
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_merge_plans(spark, data_dir):
    prices_df, profiles_df, facts_df, companies_df, dates_df = read_tables(
        spark, data_dir, *STAGING_TABLES, *MART_TABLES
    )
    dimension_dfs = new_date_rows(prices_df, dates_df), new_company_rows(
        profiles_df, companies_df
    )
    return [
        explain_plan(df)
        for df in (
            *dimension_dfs,
            new_fact_rows(prices_df, companies_df, dates_df, facts_df),
        )
    ]


def test_fact_merge_prunes_existing_tables_to_key_columns(spark, sample_tables):
    plan = get_merge_plans(spark, sample_tables)[-1]
    assert "ReadSchema: struct<company_id:bigint,date_id:bigint>" in plan
    assert "ReadSchema: struct<company_id:bigint,symbol:string>" in plan


def test_merges_do_not_broadcast_above_threshold(spark_as_if_large, sample_tables):
    assert not any(
        "Broadcast" in plan
        for plan in get_merge_plans(spark_as_if_large, sample_tables)
    )


@pytest.mark.parametrize("room, is_broadcast", [(2, False), (20, True)])
def test_existing_fact_keys_are_broadcast_only_if_uncompressed_size_fits(
    spark, room, is_broadcast
):
    session = spark.newSession()
    facts_df = materialize(
        session.range(20_000).selectExpr(
            "id DIV 100 AS company_id", "id % 100 AS date_id"
        ),
        "facts",
    )
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", room * estimated_bytes(facts_df)
    )
    prices_df = make_df(
        session, STOCK_INFO, [price("A", week) for week in (99, 100, 100)]
    )
    companies_df = make_df(session, DIM_COMPANY, [dict(company_id=7, symbol="A")])
    dates_df = make_df(
        session, DIM_DATE, [make_date_row(week, friday(week)) for week in (99, 100)]
    )
    new_facts_df = new_fact_rows(prices_df, companies_df, dates_df, facts_df)
    assert ("BroadcastHashJoin LeftAnti" in explain_plan(new_facts_df)) == is_broadcast
    assert collect_sorted_rows(new_facts_df, *FACT_KEY) == [(7, 100)] * 2


def test_surrogate_key_window_is_partitioned_by_hash_bucket(spark, sample_tables):
    for plan in get_merge_plans(spark, sample_tables)[:2]:
        assert (
            "row_number() windowspecdefinition(_w0" in plan
            and "hashpartitioning(_w0" in plan
        )


def test_top_movers_applies_partial_limit_before_shuffle(spark, sample_tables):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain_plan(all_queries()["top_movers"](spark, sample_tables)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "weekly_bars",
        "weekly_returns",
        "market_beta",
        "sector_index",
        "merge_preview",
        "reconcile_weekly_with_daily",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark_as_if_large, sample_tables, name
):
    plan = explain_plan(all_queries()[name](spark_as_if_large, sample_tables))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize("name", ["rejected_stage_records", "cast_failure_report"])
def test_parsing_codegen_stays_below_jit_method_size_limit(spark, sample_tables, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain_plan(all_queries()[name](session, sample_tables), "codegen"),
    )
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
