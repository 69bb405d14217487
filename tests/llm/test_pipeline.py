"""End-to-end pipeline tests on a synthetic corpus with toxic, duplicate and benchmark-contaminated documents."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import random_text, table, write_corpus
from tests.support import collect_sorted_rows

BENCHMARK_TEXT = random_text("leak", 30)
CLEAN_DOCS = [
    (n, random_text(n, 30 + n), "en", ("a", "b", None)[n % 3], 1) for n in range(150)
]
TOXIC_DOCS = [
    (200 + n, f"{random_text(200 + n)} scoundrel blockhead", "en", "a", 1)
    for n in range(30)
]
EDGE_CASE_DOCS = [
    (300, None),
    (301, ""),
    (None, random_text("no id")),
    (302, random_text("long", 30_000), None, "a"),
]
DUPLICATE_DOCS = [CLEAN_DOCS[5], (400, CLEAN_DOCS[6][1].upper(), "en", "b", 1)]
CONTAMINATED_DOCS = [
    (500, f"{random_text(500)} {BENCHMARK_TEXT} {random_text(501)}", "en", "a", 1)
]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    labels = [(row[0], 0) for row in CLEAN_DOCS] + [
        (row[0], 1) for row in TOXIC_DOCS[:25]
    ]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, BENCHMARK_TEXT)])
    docs = table(
        spark,
        "documents",
        CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert not outputs or docs.columns == corpus_pipeline.COLUMNS
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = docs.collect()

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(outputs["toxicity"]) == count_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert count_ids(outputs["near_duplicates"]) == count_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS
    ) - Counter([301])
    assert count_ids(outputs["decontamination"]) == count_ids(
        CLEAN_DOCS + EDGE_CASE_DOCS
    ) - Counter([301])
    assert (
        count_ids(outputs["token_output"]) == count_ids(outputs["mixing"])
        and 1 < max(count_ids(outputs["mixing"]).values()) <= 3
    )

    total_words = sum(
        len((row.text or "").split()) for row in outputs["decontamination"]
    )
    for source, weight in (("b", 2), (None, 1)):
        assert sum(
            len(row.text.split()) for row in outputs["mixing"] if row.source == source
        ) == round(total_words * weight / 8)


def test_empty_corpus_writes_empty_token_output_with_manifest(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(tmp_path), str(tmp_path / "tokens"))
        )
        == []
    )
    assert (tmp_path / "tokens" / "manifest.json").exists()
