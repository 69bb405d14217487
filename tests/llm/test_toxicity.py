"""Tests for toxicity scoring. The toxic texts are synthetic."""

import math
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.support import random_text, stored_rows, table
from tests.support import collect_sorted_rows
from weeklymart.llm import queries, toxicity
from weeklymart.llm.blockmax import BlockMaxIndex
from weeklymart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

INSULTS = ("scoundrel", "blockhead")
TOXIC_EXAMPLES = [
    (n, f"{random_text(n, 20 + n)} {f'{INSULTS[n % 2]} ' * (1 + n % 3)}")
    for n in range(30)
]
TOXIC_EXAMPLES += [(n, random_text(n)) for n in range(30, 150)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id < 30)) for doc_id, _ in TOXIC_EXAMPLES] + [
        (0, 0),
        (None, 1),
        (40, None),
        (999, 1),
    ]
    return fit_toxicity(
        table(spark, "documents", TOXIC_EXAMPLES), table(spark, "labels", labels)
    )


@pytest.mark.parametrize("count", [1, 10, 5_000])
def test_block_max_search_is_exact_and_breaks_ties_by_row_index(count):
    rng = np.random.default_rng(count)
    vectors = rng.integers(1, 4, (3_000, 40)) * (rng.random((3_000, 40)) < 0.08) / 4
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], 41)
    for query in vectors[:50]:
        dot_products = vectors @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(count, np.count_nonzero(dot_products))
        ]
        actual, scores = index.nearest(np.flatnonzero(query), query[query > 0], count)
        assert (
            actual.tolist() == expected.tolist()
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_evidence_lists_nearest_examples_by_cosine_similarity(spark, model):
    def count_terms(text):
        return Counter(word if word in INSULTS else "other" for word in text.split())

    def compute_tfidf(text):
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    doc_frequencies = Counter(
        term for _, text in TOXIC_EXAMPLES for term in count_terms(text)
    )
    idf = {
        term: 1 + math.log((1 + len(TOXIC_EXAMPLES)) / (1 + count))
        for term, count in doc_frequencies.items()
    }
    query = f"{random_text('query')} scoundrel blockhead scoundrel"
    similarities = {
        n: sum(
            weight * compute_tfidf(text)[term]
            for term, weight in compute_tfidf(query).items()
        )
        for n, text in TOXIC_EXAMPLES[:30]
    }
    ((evidence,),) = (
        score_toxicity(table(spark, "documents", [(1, query)]), model)
        .select("evidence")
        .collect()
    )
    nearest = sorted(similarities, key=similarities.get, reverse=True)[:10]
    assert [tuple(example) for example in evidence] == [
        (n, True, pytest.approx(similarities[n])) for n in nearest
    ]


def test_scores_and_filters_edge_case_rows(spark, model):
    toxic_rows = [
        (1, "You SCOUNDRELS!"),
        (None, "blockhead"),
        (None, "blockhead"),
        (2, f"{random_text(1, 100_000)} blockhead"),
    ]
    documents = table(
        spark, "documents", [*toxic_rows, (3, None), (4, ""), (5, random_text("clean"))]
    )
    scores = collect_sorted_rows(score_toxicity(documents, model), "doc_id", "score")
    assert [doc_id for doc_id, score in scores if 0.7 <= score <= 1] == [
        None,
        None,
        1,
        2,
    ]
    assert (
        scores[0] == scores[1]
        and 0 < scores[4][1] == scores[5][1] == scores[6][1] < 0.1
    )
    filtered = drop_toxic(documents, model, 0.7)
    assert filtered.columns == documents.columns and collect_sorted_rows(
        filtered, "doc_id"
    ) == [(3,), (4,), (5,)]


def test_near_duplicate_examples_do_not_make_benign_words_toxic(spark):
    rows = [
        *TOXIC_EXAMPLES,
        *((200 + n, f"{random_text('copied')} scoundrel {n}") for n in range(60)),
        (None, None),
        TOXIC_EXAMPLES[0],
    ]
    labels = [(doc_id, int(not 30 <= doc_id < 200)) for doc_id, _ in rows[:-2]]
    model = fit_toxicity(
        table(spark, "documents", rows),
        table(spark, "labels", labels),
        max_examples=190,
    )
    (benign_score, _), (toxic_score, _) = model.assess(
        [random_text("copied").encode(), b"scoundrel"]
    )
    assert benign_score < 0.1 < 0.7 < toxic_score and len(model.doc_ids) < 35


def test_examples_sharing_only_a_footer_are_not_deduplicated(spark):
    rows = [(n, f"{text} {random_text('footer')}") for n, text in TOXIC_EXAMPLES]
    model = fit_toxicity(
        table(spark, "documents", rows),
        table(spark, "labels", [(n, int(n < 30)) for n, _ in rows]),
    )
    assert sorted(model.doc_ids[model.toxic]) == list(range(30))


def test_deduplication_requires_same_label_and_80_percent_shingle_overlap(spark):
    words = random_text("original", 104).split()
    unspaced = random_text("unspaced").replace(" ", "")
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[-83:]),
        unspaced,
        unspaced,
        "",
        " ".join(words),
    ]
    rows = [(n, n < 6, text.encode()) for n, text in enumerate(texts)]
    with patch.object(toxicity, "_COPY_BLOCK_BYTES", 1_000):
        deduplicated = toxicity._deduplicate_examples(
            spark.createDataFrame(rows, "doc_id long, toxic boolean, text binary")
        )
    assert collect_sorted_rows(deduplicated, "doc_id") == [(0,), (2,), (3,), (5,), (6,)]


def test_score_depends_on_term_frequency(spark):
    rows = [
        (n, f"{random_text(n)} {'swine ' * (4 if n < 15 else n % 2)}")
        for n in range(150)
    ]
    model = fit_toxicity(
        table(spark, "documents", rows),
        table(spark, "labels", [(n, int(n < 15)) for n, _ in rows]),
    )
    (single_score, _), (repeated_score, _) = model.assess(
        [f"{random_text('new')} {'swine ' * count}".encode() for count in (1, 5)]
    )
    assert single_score < 0.1 < 0.7 < repeated_score


def test_score_defaults_to_one_half_without_training_examples(spark):
    model = fit_toxicity(table(spark, "documents", []), table(spark, "labels", []))
    assert list(model.assess([b"", b"scoundrel"])) == [(0.5, [])] * 2
    assert score_toxicity(table(spark, "documents", []), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, large_tables):
    labels = {
        row["doc_id"]: row["toxic"] for row in stored_rows(large_tables, "labels")
    }
    rows = queries.toxicity_scores(spark, large_tables).collect()
    held_out = {
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 3 == 1
    }
    assert held_out == {row.doc_id for row in rows if row.held_out}
    assert not held_out & {doc_id for row in rows for doc_id in row.nearest_examples}

    eval_set = [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = sum(row.predicted * label for row, label in eval_set)
    assert true_positives >= 0.85 * sum(label for _, label in eval_set)
    assert true_positives >= 0.95 * sum(row.predicted for row, _ in eval_set)
    assert np.mean([(row.score - label) ** 2 for row, label in eval_set]) < 0.02
