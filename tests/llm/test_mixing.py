"""Tests for source mixing: targets are checked against SQL, and the knapsack solver against brute force."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import run_corpus_sql, stored_rows, table, write_corpus
from tests.support import assert_same_rows, collect_sorted_rows
from weeklymart.llm import queries
from weeklymart.llm.mixing import (
    cyclic_weights,
    fit_budget,
    compute_source_mix,
    resample_documents,
)
from weeklymart.llm.sql import SOURCE_TARGETS


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
def test_fit_budget_matches_brute_force_optimum(counts_by_length, fraction):
    lengths = np.array(list(counts_by_length), np.int64)
    counts = np.array(list(counts_by_length.values()), np.int64)
    budget = int(fraction * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget, np.full(len(counts_by_length), 0.5))
    min_error = min(
        abs(np.dot(choice, lengths) - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(selected @ lengths - budget) == min_error
        and ((0 <= selected) & (selected <= counts)).all()
    )


def test_fit_budget_is_exact_and_proportional_for_trillion_word_budget():
    rng = np.random.default_rng(0)
    lengths = np.arange(7, 20_000, 3)
    counts = rng.integers(1, 100_000, 6_665)
    selected = fit_budget(lengths, counts, 10**12 + 1, rng.random(len(lengths)))
    assert selected @ lengths == 10**12 + 1
    assert np.abs(selected - counts * (10**12 / (lengths @ counts))).max() < 4


def test_source_mix_meets_per_source_targets(spark, sample_tables, tmp_path):
    rows = [tuple(row.values()) for row in stored_rows(sample_tables, "documents")]
    rows += [
        (-1, None, None, "src1"),
        (-2, " \x0b", None, "blank"),
        (-3, "a\u00a0b c"),
        (-4, "w " * 200_000, None, "𝔸"),
    ]
    rows += [(-5, "x y", None, "\uffff"), (-6, "x y z", None, "")]
    mix = queries.source_mix(
        spark, data_dir := write_corpus(tmp_path, documents=rows)
    ).toArrow()
    assert_same_rows(mix, run_corpus_sql(data_dir, SOURCE_TARGETS))

    by_source = defaultdict(list)
    for row in mix.to_pylist():
        assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3 * (
            row["size"] > 0
        )
        by_source[row["source"]].append(row)
    assert by_source.pop("𝔸")[0]["copies"] == 0
    for source_rows in by_source.values():
        assert sum(row["taken"] for row in source_rows) == round(
            source_rows[0]["target"]
        )
        assert np.ptp([row["copies"] for row in source_rows if row["size"]] or [0]) <= 1


def test_ties_are_broken_by_seed_and_resampling_follows_the_mix(spark_as_if_large):
    rows = [(n, "one two", "en", "hot") for n in range(100)] + [
        (None, "a b c", None, None)
    ] * 2
    documents = table(
        spark_as_if_large,
        "documents",
        [*rows, (200, "", None, "hot"), (201, "x y", None, "unweighted")],
    )
    weights = spark_as_if_large.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 1)], "source string, weight int"
    )
    plan = collect_sorted_rows(
        compute_source_mix(documents, weights, 0.5, seed=1), "doc_id", "copies"
    )
    assert plan[:2] == [(None, 3)] * 2 and plan[-2:] == [(200, 0), (201, 0)]
    assert Counter(copies for _, copies in plan[2:-2]) == {1: 43, 0: 57} and plan[
        2:45
    ] != [(n, 1) for n in range(43)]

    resampled = resample_documents(documents.repartition(3), weights, 0.5, seed=1)
    assert resampled.columns == documents.columns
    assert collect_sorted_rows(resampled, "doc_id") == [
        (doc_id,) for doc_id, copies in plan for _ in range(copies)
    ]


def test_empty_input_returns_empty_mix(spark):
    documents = table(spark, "documents", [])
    assert compute_source_mix(documents, cyclic_weights(documents, [1])).isEmpty()
