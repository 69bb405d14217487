"""Bayesian language identification for web pages, based on their text, markup and URL.

    P(language | page)  ~  P(text | language)  *  P(declared language | language)  *  P(language | host)

The first factor is a naive Bayes model over character n-grams. The other two, the reliability of declarations and each
host's language distribution, are estimated from that model's predictions on all pages. A host with few pages backs off
to its domain, the domain to its top-level domain (TLD), and the TLD to its country and the whole crawl. The text
likelihood dominates for long texts; the other factors matter for short, mixed-language and empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.llm.extraction import extract_page_text
from weeklymart.llm.grams import SPACE, NormalisedTexts
from weeklymart.llm.tasks import (
    Batches,
    prepare_for_udf,
    limit_arrow_batch_size,
    map_texts,
    broadcast_value,
    slice_text_batches,
    to_utf8,
)
from weeklymart.operators.frames import evaluate_once
from weeklymart.operators.joins import join_lookup
from weeklymart.sources.scratch import materialize

NGRAM_LENGTHS = (1, 2, 3)
BUCKET_BITS = 16
MAX_LANGUAGES = 256
UNDETERMINED = "und"
# Pseudo-count, in pages, given to the parent prior at each level of the host/domain/TLD hierarchy.
PRIOR_PAGES = 5.0
# Prior confidence in a declared language and in a country-code TLD, before any pages are observed.
DECLARATION_TRUST, SUFFIX_TRUST = 0.9, 0.8
# Country-code TLDs, keyed by the country's main language.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_LIKELIHOODS_TYPE = pa.list_(pa.float64())
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*[^/?#:\s.])"
)
# The registrable domain, allowing for second-level country suffixes such as co.uk.
_DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"
_SUFFIX = r"\.([a-z][^.]*)$"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with one row of n-gram bucket log-probabilities for each of the `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's per-language log-likelihoods. All are zero for a text without letters or digits."""
        normalised = NormalisedTexts(texts)
        scores = np.zeros((len(self.languages), len(texts)))
        for buckets, is_valid in _ngram_buckets(normalised):
            for language_scores, log_probs in zip(
                scores, self.log_probabilities, strict=True
            ):
                language_scores += np.add.reduceat(
                    log_probs[buckets] * is_valid, normalised.starts[:-1]
                )
        # Divide by the number of n-grams each character appears in, so that it counts as evidence only once.
        return list(scores.T / sum(NGRAM_LENGTHS))


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model by counting the n-grams of `text` per `lang`. Rows with a null in either column are ignored.

    With no labels, the model contains only `UNDETERMINED`. Raises `ValueError` for more than `MAX_LANGUAGES` languages.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    training_data = labelled.select("lang", "text").filter(F.col("lang").isNotNull())
    languages = sorted(
        row.lang
        for row in training_data.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    num_cells = len(languages) << BUCKET_BITS

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(num_cells, np.int64)
        for batch in slice_text_batches(batches):
            normalised = NormalisedTexts(batch["text"].to_pylist())
            row_offsets = np.repeat(
                batch["number"].to_numpy() << BUCKET_BITS, np.diff(normalised.starts)
            )
            for buckets, is_valid in _ngram_buckets(normalised):
                np.add.at(counts, row_offsets + buckets, is_valid.astype(np.int64))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    texts = training_data.select(
        language_index.alias("number"), to_utf8("text").alias("text")
    )
    cell_counts = (
        texts.mapInArrow(count_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.bincount(
        cell_counts[0].to_numpy(), cell_counts[1].to_numpy(), num_cells
    ).reshape(len(languages), -1)
    # Smooth all languages with the same floor so that unseen n-grams do not favour those with little training text.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(0.99 * frequencies + 0.01 / counts.shape[1]))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most probable `language` and its `confidence` for each row of `pages` (`page_id`, `url`, `html`).

    The output also has `page_id`, `url` and the prediction from each signal alone: `text_language` (null without text),
    `declared_language` (null without a declaration) and `host_language` (from other pages on its host, domain and TLD).

    Missing evidence is neutral: a null or empty page, a null or hostless URL, or a declared language that is not in the
    model. A page with no evidence gets the crawl's most common language. Long pages are not truncated, and ties are
    broken by language name. Null ids pass through, duplicate rows are kept and each is counted, other columns are
    ignored, and empty input gives empty output. Page content is not shuffled, only a few scores per page.
    """
    broadcast_model = broadcast_value(pages.sparkSession, model)

    def score_pages(htmls: list[bytes]) -> list[np.ndarray]:
        return broadcast_model.value.log_likelihoods(
            [extract_page_text(html).encode() for html in htmls]
        )

    declared_language = F.coalesce(
        *(
            F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
            for pattern in _DECLARATION_PATTERNS
        )
    )
    evidence = prepare_for_udf(
        pages.select("page_id", "url", "html"), "page_id"
    ).select(
        "page_id",
        "url",
        F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit("")).alias("host"),
        F.lower(declared_language).alias("declared_language"),
        F.explode(F.array(map_texts("html", score_pages, _LIKELIHOODS_TYPE))).alias(
            "text"
        ),
    )
    return _combine_evidence(evidence, model, "page_id", "url")


def identify_document_languages(
    documents: DataFrame, model: LanguageModel
) -> DataFrame:
    """Like `identify_languages`, but for plain text (`doc_id`, `text`, `source`), using `source` as the host."""
    broadcast_model = broadcast_value(documents.sparkSession, model)
    likelihoods = map_texts(
        "text",
        lambda texts: broadcast_model.value.log_likelihoods(texts),
        _LIKELIHOODS_TYPE,
    )
    evidence = prepare_for_udf(
        documents.select("doc_id", "text", "source"), "doc_id"
    ).select(
        "doc_id",
        F.col("source").alias("host"),
        F.lit(None).cast("string").alias("declared_language"),
        F.explode(F.array(likelihoods)).alias("text"),
    )
    return _combine_evidence(evidence, model, "doc_id")


def _combine_evidence(
    df: DataFrame, model: LanguageModel, *passthrough_cols: str
) -> DataFrame:
    """Predict each row's language from its `text` log-likelihoods, `declared_language` and `host` prior."""
    language_names = F.lit(model.languages)
    has_text = F.exists("text", lambda value: value != 0)
    # `votes` holds the text-only language probabilities, or zeros for a row without text.
    with_votes = _with_softmax(df, "votes", F.col("text"))
    evidence = materialize(
        with_votes.withColumn(
            "votes", F.when(has_text, with_votes.votes).otherwise(with_votes.text)
        ),
        "evidence",
    )
    crawl_prior, declaration_probs = _crawl_statistics(evidence, model.languages)
    joined = join_lookup(
        evidence, _host_priors(evidence, crawl_prior, model.languages), ["host"], "left"
    )

    prior = F.coalesce(
        _smoothed_leave_one_out_prior("host_votes", "votes", F.col("domain_prior")),
        F.lit(crawl_prior.tolist()),
    )
    declaration_log_probs = F.lit(np.log(declaration_probs).tolist())[
        _declared_language_index(model.languages)
    ]
    log_joint = F.zip_with(
        _add_arrays("text", declaration_log_probs),
        "prior",
        lambda log_likelihood, prob: log_likelihood + F.log(prob),
    )
    scored = _with_softmax(
        evaluate_once(joined, "prior", prior), "posterior", log_joint
    )

    def argmax_language(scores_col: str) -> Column:
        return F.element_at(
            language_names,
            F.array_position(scores_col, F.array_max(scores_col)).cast("int"),
        )

    return scored.select(
        *passthrough_cols,
        argmax_language("posterior").alias("language"),
        F.array_max("posterior").alias("confidence"),
        F.when(F.array_max("votes") > 0, argmax_language("text")).alias(
            "text_language"
        ),
        "declared_language",
        argmax_language("prior").alias("host_language"),
    )


def _ngram_buckets(
    normalised: NormalisedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash bucket at each position and a mask of the valid n-grams."""
    for length in NGRAM_LENGTHS:
        buckets = (normalised.hashes(length) >> np.uint64(64 - BUCKET_BITS)).view(
            np.int64
        )
        yield buckets, (
            normalised.within_texts(length) if length > 1 else normalised.codes > SPACE
        )


def _declared_language_index(languages: list[str]) -> Column:
    """Return the 1-based index of the declared language, or 0 if it is missing or unknown."""
    return F.coalesce(
        F.array_position(F.lit(languages), F.col("declared_language")), F.lit(0)
    ).cast("int")


def _crawl_statistics(
    evidence: DataFrame, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the crawl-wide language prior, and P(declaration | language) indexed by `_declared_language_index`."""
    num_languages = len(languages)
    votes = np.zeros((num_languages + 1, num_languages))
    for declared_index, vote_totals in (
        evidence.groupBy(_declared_language_index(languages))
        .agg(_sum_arrays("votes", num_languages))
        .collect()
    ):
        votes[declared_index] = vote_totals
    smoothed_votes = votes[1:] + PRIOR_PAGES * (
        DECLARATION_TRUST * np.eye(num_languages)
        + (1 - DECLARATION_TRUST) / num_languages
    )
    return (votes.sum(axis=0) + 1) / (votes.sum() + num_languages), np.vstack(
        [np.ones(num_languages), smoothed_votes / smoothed_votes.sum(axis=0)]
    )


def _host_priors(
    evidence: DataFrame, crawl_prior: np.ndarray, languages: list[str]
) -> DataFrame:
    """Return each `host` with its `host_votes` and a `domain_prior` estimated from all other hosts."""
    num_languages = len(languages)
    hosts = (
        evidence.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(_sum_arrays("votes", num_languages).alias("host_votes"))
    )
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN, 1), F.lit("")), "host"
    )
    hosts = materialize(hosts.withColumn("domain", domain), "hosts")
    domains = hosts.groupBy("domain").agg(
        _sum_arrays("host_votes", num_languages).alias("domain_votes")
    )
    domains = materialize(
        domains.withColumn("suffix", F.regexp_extract("domain", _SUFFIX, 1)), "domains"
    )

    country_prior = F.lit(crawl_prior.tolist())
    for language_index, language in enumerate(languages):
        if language in COUNTRY_SUFFIXES:
            country_probs = (
                SUFFIX_TRUST * np.eye(num_languages)[language_index]
                + (1 - SUFFIX_TRUST) * crawl_prior
            )
            matches_suffix = F.col("suffix").isin(COUNTRY_SUFFIXES[language].split())
            country_prior = F.when(
                matches_suffix, F.lit(country_probs.tolist())
            ).otherwise(country_prior)
    suffixes = domains.groupBy("suffix").agg(
        _sum_arrays("domain_votes", num_languages).alias("suffix_votes")
    )
    suffixes = materialize(suffixes.withColumn("country", country_prior), "suffixes")

    suffix_prior = _smoothed_leave_one_out_prior(
        "suffix_votes", "domain_votes", F.col("country")
    ).alias("suffix_prior")
    domains = join_lookup(domains, suffixes, ["suffix"]).select(
        "domain", "domain_votes", suffix_prior
    )
    domain_prior = _smoothed_leave_one_out_prior(
        "domain_votes", "host_votes", F.col("suffix_prior")
    ).alias("domain_prior")
    return materialize(
        join_lookup(hosts, domains, ["domain"]).select(
            "host", "host_votes", domain_prior
        ),
        "priors",
    )


def _sum_arrays(array_col: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(array_col)[i]) for i in range(size)))


def _add_arrays(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def _normalise_array(values: Column) -> Column:
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(values, lambda x: x / total),
    )


def _smoothed_leave_one_out_prior(
    group_votes_col: str, member_votes_col: str, parent_prior: Column
) -> Column:
    """Return a group's vote shares, smoothed towards `parent_prior`. Excludes the member to avoid double counting."""
    other_votes = F.zip_with(
        group_votes_col,
        member_votes_col,
        lambda group, member: F.greatest(group - member, F.lit(0.0)),
    )
    return _normalise_array(
        _add_arrays(
            other_votes, F.transform(parent_prior, lambda prob: PRIOR_PAGES * prob)
        )
    )


def _with_softmax(df: DataFrame, output_col: str, logits: Column) -> DataFrame:
    with_max = evaluate_once(
        evaluate_once(df, output_col, logits), "top", F.array_max(output_col)
    )
    exp_logits = F.transform(output_col, lambda value: F.exp(value - F.col("top")))
    return with_max.withColumn(output_col, _normalise_array(exp_logits)).drop("top")
