"""From raw documents to a token stream for training: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing `labels` and
`benchmark`. Every stage except the last returns the `documents` schema and drops any extra columns. Null text is
treated as empty, long texts are not truncated, nulls in other columns are preserved, and empty input gives empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from weeklymart.llm import queries
from weeklymart.llm.decontamination import drop_contaminated
from weeklymart.llm.mixing import cyclic_weights, resample_documents
from weeklymart.llm.simhash import drop_near_duplicates
from weeklymart.llm.toxicity import drop_toxic
from weeklymart.session import build_session
from weeklymart.sources.scratch import materialize, new_scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours.

    Empty documents are kept, and identical texts get the same result.
    """
    return drop_toxic(
        docs.select(COLUMNS),
        queries.train_toxicity_model(docs, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id in each cluster. Empty texts form one cluster."""
    return drop_near_duplicates(
        docs.select(COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark passage.

    Empty documents are kept, and identical texts get the same result.
    """
    return drop_contaminated(
        docs.select(COLUMNS), queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Repeated documents keep their id, and empty documents are dropped.
    """
    weights = cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return resample_documents(
        docs.select(COLUMNS), weights, queries.BUDGET_SHARE, queries.MAX_REPEATS
    )


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files.

    Return each row's position, length and checksum, as read back from those files.
    """
    return queries.write_and_audit_tokens(
        docs, folder or new_scratch_folder(spark, "tokens")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Intermediate results are materialized as Parquet in the shared checkpoint directory. Token files are also written
    there, unless `token_folder` specifies a new directory.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, output_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return output_stage(spark, docs, sf_dir, token_folder)


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--tokens", required=True, help="a new folder for the token files"
    )
    args = parser.parse_args()
    audit_df = run(build_session("corpus pipeline"), args.data, args.tokens)
    audit_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
