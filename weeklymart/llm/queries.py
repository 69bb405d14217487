"""Run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.llm.archiving import archive_pages, base32, read_pages
from weeklymart.llm.decontamination import find_contamination
from weeklymart.llm.extraction import extract_main_text
from weeklymart.llm.language import (
    fit_language_model,
    identify_document_languages,
    identify_languages,
)
from weeklymart.llm.mixing import cyclic_weights, compute_source_mix
from weeklymart.llm.neighbours import build_index, search
from weeklymart.llm.simhash import near_duplicate_groups
from weeklymart.llm.token_files import read_token_files, write_token_files
from weeklymart.llm.tokenizing import TextEncoder, get_tokenizer_path
from weeklymart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from weeklymart.sources.scratch import new_scratch_folder

NEIGHBOURS, QUERY_EVERY = 10, 100
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.0
MAX_REPEATS = 3
TOKENIZER, END_ID = "word_bpe_49k.json", 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOXICITY_THRESHOLD = 0.7
MIN_REVISIT_BYTES = 0


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search the full table for the ten approximate nearest neighbours of every hundredth embedding."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return search(
        build_index(embeddings, NEIGHBOURS),
        embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def text_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each page and document using a text model trained on the documents."""
    documents, pages = (
        read_corpus_table(spark, sf_dir, table_name)
        for table_name in ("documents", "pages")
    )
    model = fit_language_model(documents)
    page_languages = identify_languages(pages, model)
    return identify_document_languages(documents, model).unionByName(
        page_languages, allowMissingColumns=True
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return compute_source_mix(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_REPEATS
    )


def token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    return write_and_audit_tokens(
        read_corpus_table(spark, sf_dir, "documents"),
        new_scratch_folder(spark, "tokens"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting labelled examples, holding out a third of the labels."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    scores = score_toxicity(documents, train_toxicity_model(documents, sf_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    nearest_examples = F.col("evidence.doc_id").alias("nearest_examples")
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted, nearest_examples
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that contain a passage from a benchmark item, with the matched item and position."""
    return find_contamination(
        *(
            read_corpus_table(spark, sf_dir, table_name)
            for table_name in ("documents", "benchmark")
        )
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then read back each page's record type, payload size and payload digest."""
    archive_dir = new_scratch_folder(spark, "archive")
    archive_pages(
        read_corpus_table(spark, sf_dir, "pages"), archive_dir, MIN_REVISIT_BYTES
    )

    def summarize_payload(payload: Column) -> Column:
        size = F.length(payload).cast("long")
        return F.struct(
            size.alias("payload_bytes"), base32(F.sha1(payload)).alias("payload_digest")
        )

    return read_pages(spark, archive_dir, summarize_payload).select(
        "page_id", "content.*", "record_type", "refers_to"
    )


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def train_toxicity_model(documents: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on `documents` using the labels in `sf_dir`, excluding the holdout set."""
    return fit_toxicity(
        documents,
        read_corpus_table(documents.sparkSession, sf_dir, "labels").filter(
            ~_is_holdout()
        ),
    )


def write_and_audit_tokens(
    documents: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new directory, then read back `doc_id`, `start`, `n_tokens` and `ids_crc32`."""
    write_token_files(
        documents,
        output_dir,
        TextEncoder(get_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID, by_word=True),
    )
    token_records = read_token_files(documents.sparkSession, output_dir)
    return token_records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
