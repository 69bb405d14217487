"""Test decontamination on synthetically edited benchmark passages against an unfiltered, unbanded reference alignment."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.support import random_text, stored_rows, table
from tests.support import collect_sorted_rows
from weeklymart.llm import decontamination, queries
from weeklymart.llm.decontamination import (
    QGramIndex,
    MatchTolerance,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_ITEM = random_text("item", 30)


def min_edit_distance(pattern, text):
    text_chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (text_chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def reference_match(item, text, tolerance):
    window = min(len(item), tolerance.window)
    max_edits = tolerance.edits + (window - tolerance.window) // tolerance.q
    distances = [
        min_edit_distance(item[start : start + window], text)
        for start in range(len(item) - window + 1)
    ]
    covered = {
        start + offset
        for start, distance in enumerate(distances)
        if distance <= max_edits
        for offset in range(window)
    }
    return (
        (min(distances), len(covered) / len(item))
        if covered and len(item) >= tolerance.min_chars
        else None
    )


@pytest.mark.parametrize(
    "tolerance",
    [
        MatchTolerance(20, 3, 4, 10),
        MatchTolerance(15, 4, 3, 9),
        MatchTolerance(12, 0, 5, 12),
    ],
)
@pytest.mark.parametrize("hits_at_once", [50, 1_000_000])
def test_qgram_filter_and_banded_alignment_match_reference(tolerance, hits_at_once):
    rng = random.Random(tolerance.window)

    def random_string(length):
        return "".join(rng.choices("abcd", k=length))

    def apply_random_edits(text):
        for _ in range(rng.randrange(8)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + random_string(rng.randrange(2))
                + text[position + rng.randrange(2) :]
            )
        return text

    items = [random_string(length) for length in (8, 13, 17, 20, 26, 33)] + ["a" * 25]
    texts = [
        random_string(rng.randrange(12))
        + apply_random_edits(rng.choice(items))
        + random_string(rng.randrange(1, 3))
        for _ in range(40)
    ]
    texts += [items[3][:10], items[3][10:]]
    index = QGramIndex(
        list(range(len(items))), [item.encode() for item in items], tolerance
    )
    with patch.object(decontamination, "_HITS_AT_ONCE", hits_at_once):
        actual = index.matches([text.encode() for text in texts])
    for text, matches in zip(texts, actual, strict=True):
        expected = (
            (item_id, reference_match(item, text, tolerance))
            for item_id, item in enumerate(items)
        )
        assert [match[:3] for match in matches] == [
            (item_id, *match) for item_id, match in expected if match
        ]
    assert any(actual)


def test_exact_13_word_overlap_matches_regardless_of_char_length():
    words = "if a is to b as c is to d and e is to f then how is g to h or i".split()
    item = " ".join(words)
    index = QGramIndex(
        [1, 2, 3],
        [BENCHMARK_ITEM.encode(), item.encode(), item.upper().encode()],
        MatchTolerance(),
    )
    for start in range(len(words) - 12):
        ngram = " ".join(words[start : start + 13])
        first_12_words, _, last_word = ngram.rpartition(" ")
        actual = index.matches(
            [
                text.encode()
                for text in (
                    f"Élan: {ngram}! {random_text(1)}",
                    first_12_words,
                    last_word,
                    "",
                )
            ]
        )
        assert actual == [
            [
                (item_id, 0, len(ngram) / len(item), 6, 6 + len(ngram))
                for item_id in (2, 3)
            ],
            [],
            [],
            [],
        ]


def test_rejects_edit_limit_too_large_for_qgram_filter():
    with pytest.raises(ValueError, match="q-grams"):
        MatchTolerance(window=50, edits=8, q=8)


@pytest.mark.parametrize("block_bytes", [200, 1_000_000])
def test_handles_edge_case_rows(spark, block_bytes):
    reworded = " ".join(
        "um" if i % 12 == 6 else word for i, word in enumerate(BENCHMARK_ITEM.split())
    )
    long_text = random_text(1, 150_000)
    rows = [
        (1, f"𝔸É! {BENCHMARK_ITEM} ..."),
        (2, BENCHMARK_ITEM.upper().replace(" ", ",\n")),
        (3, reworded),
        (4, f"{long_text} {BENCHMARK_ITEM}"),
    ]
    rows += [(None, random_text("other", 8))] * 2 + [
        (5, None),
        (6, ""),
        (7, f"{BENCHMARK_ITEM[:50]} {random_text(2)}"),
        (8, "too short"),
    ]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, random_text("other", 8)),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    documents_df = table(spark, "documents", rows)
    benchmark_df = table(spark, "benchmark", items)

    matches = collect_sorted_rows(
        find_contamination(documents_df, benchmark_df, block_bytes=block_bytes)
    )
    assert [row[:2] for row in matches] == [
        (None, None),
        (None, None),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert (
        matches[2] == (1, 1, 0, 1.0, 4, 4 + len(BENCHMARK_ITEM))
        and matches[4][2] > 0
        and matches[5][4] == len(long_text) + 1
    )
    clean_df = drop_contaminated(documents_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == documents_df.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(5,), (6,), (7,), (8,)]


def test_empty_tables_return_no_matches(spark):
    assert find_contamination(
        table(spark, "documents", []), table(spark, "benchmark", [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert find_contamination(
        table(spark, "documents", [(1, BENCHMARK_ITEM)]), table(spark, "benchmark", [])
    ).isEmpty()


def test_detects_all_verbatim_leaks_in_sample_data(spark, sample_tables):
    documents, items = (
        stored_rows(sample_tables, name) for name in ("documents", "benchmark")
    )
    verbatim_leaks = {
        (row["doc_id"], item["item_id"])
        for row in documents
        for item in items
        if item["text"] in row["text"]
    }
    detected_leaks = set(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_tables), "doc_id", "item_id"
        )
    )
    assert verbatim_leaks <= detected_leaks and 0 < len(detected_leaks) <= 1.1 * len(
        verbatim_leaks
    )
