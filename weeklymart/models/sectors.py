"""Predict a company's sector from its description to fill in sectors missing from the provider's data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.conditions import first_matching_label
from weeklymart.operators.joins import join_lookup
from weeklymart.sources.scratch import materialize

# Sector values treated as missing.
PLACEHOLDER_SECTORS = ("", "None")
SMOOTHING = 0.1
HOLDOUT_MODULUS = 5

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Sentinel key for a description's in-vocabulary word count. It cannot collide with a sector name.
_KNOWN_WORDS_KEY = ""


def predict_sectors(companies: DataFrame) -> DataFrame:
    """Return a `predicted_sector` for every company with a description, using multinomial naive Bayes on all words.

    Labelled companies whose id is a multiple of five are held out as `test` rows; the model is fitted on `train` rows.
    """
    sector = F.col("sector")
    known_sector = F.when(~sector.isin(*PLACEHOLDER_SECTORS), sector)
    role_conditions = {
        "unlabelled": known_sector.isNull(),
        "test": F.col("company_id") % HOLDOUT_MODULUS == 0,
    }
    examples = companies.filter(F.isnotnull("description")).select(
        "company_id",
        first_matching_label(role_conditions, otherwise="train").alias("row_role"),
        known_sector.alias("known_sector"),
        _words("description").alias("words"),
    )
    train = examples.filter(F.col("row_role") == "train").withColumnRenamed(
        "known_sector", "sector"
    )
    words = train.select("sector", F.explode("words").alias("word"))
    word_counts = materialize(words.groupBy("sector", "word").count(), "word-counts")
    scored = examples.drop("words").join(
        _log_likelihood_gains(examples, word_counts), "company_id", "left"
    )
    return scored.withColumn(
        "predicted_sector", _most_probable_sector(word_counts)
    ).drop("gains")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and for a baseline that predicts the most frequent training sector."""
    role = F.col("row_role")
    known_sector = F.col("known_sector")
    majority_sector = (
        predictions.filter(role == "train")
        .select(F.mode(known_sector, deterministic=True))
        .scalar()
    )
    return (
        predictions.filter(role == "test")
        .withColumn("commonest", majority_sector)
        .agg(
            F.count("*").alias("test_rows"),
            F.avg((F.col("predicted_sector") == known_sector).cast("int")).alias(
                "accuracy"
            ),
            F.avg((F.col("commonest") == known_sector).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
    )


def _words(text_col: str) -> Column:
    """Tokenize a text column, appending one empty token whose count gives the number of documents."""
    # Uppercase first so that spellings such as "Straße" and "STRASSE" normalise to the same token.
    return F.array_append(
        F.regexp_extract_all(F.lower(F.upper(text_col)), F.lit(_WORD_PATTERN), 0), ""
    )


def _log_likelihood_gains(examples: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Compute the log-likelihood gain of each company's words per sector, relative to words unseen in that sector."""
    gain = F.struct("sector", F.log1p(F.col("count") / SMOOTHING).alias("gain"))
    known_word_entry = F.struct(
        F.lit(_KNOWN_WORDS_KEY).alias("sector"), F.lit(1.0).alias("gain")
    )
    gains_by_word = (
        word_counts.filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.collect_list(gain).alias("gains"))
    )
    words = join_lookup(
        examples.select("company_id", F.explode("words").alias("word")),
        gains_by_word,
        ["word"],
    )
    # Decimal sums are order-independent, so identical descriptions always get identical scores.
    return (
        words.select("company_id", F.inline(F.array_append("gains", known_word_entry)))
        .groupBy("company_id", "sector")
        .agg(F.sum(F.col("gain").cast("decimal(8, 6)")).cast("double").alias("gain"))
        .groupBy("company_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("sector", "gain"))).alias(
                "gains"
            )
        )
    )


def _most_probable_sector(word_counts: DataFrame) -> Column:
    """Return the most probable sector for a row's `gains`, breaking ties by name, or null without training rows."""
    is_doc_marker = F.col("word") == ""
    vocab_size = max(
        word_counts.filter(~is_doc_marker).select("word").distinct().count(), 1
    )
    num_docs, num_words = (
        F.sum(F.when(cond, F.col("count")).otherwise(0))
        for cond in (is_doc_marker, ~is_doc_marker)
    )
    unseen_log_prob = F.log(SMOOTHING / (num_words + SMOOTHING * vocab_size))
    if not (
        sector_stats := word_counts.groupBy("sector")
        .agg(F.log(num_docs), unseen_log_prob)
        .collect()
    ):
        return F.lit(None).cast("string")
    sectors, log_priors, unseen_log_probs = (
        F.lit(list(column)) for column in zip(*sector_stats, strict=True)
    )

    def get_gain(sector: Column) -> Column:
        return F.coalesce(F.try_element_at("gains", sector), F.lit(0.0))

    def build_sort_key(sector: Column, index: Column) -> Column:
        score = (
            log_priors[index]
            + unseen_log_probs[index] * get_gain(F.lit(_KNOWN_WORDS_KEY))
            + get_gain(sector)
        )
        return F.struct((-score).alias("cost"), sector.alias("sector"))

    return F.array_min(F.transform(sectors, build_sort_key))["sector"]
