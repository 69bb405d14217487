"""Detect each file's licence from its own notice, falling back to the licence file in the nearest ancestor directory.

Passages are matched to templates by the cosine similarity of their sparse TF-IDF vectors, computed as a join on terms.
Two upper bounds on the similarity prune passages with too little overlap, without false negatives. Passages are
deduplicated across files before scoring. Inheritance is resolved by joining each distinct directory's ancestors to the
directories that contain a licence file. No Python runs on the executors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from weeklymart.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from weeklymart.operators.frames import evaluate_once
from weeklymart.operators.joins import join_lookup
from weeklymart.session import get_task_count
from weeklymart.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"
MAX_TEMPLATE_CHARS = 10_000_000
LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"

_WORD = r"[\p{L}\p{N}]++(?:\.\d++)?"
# A version number dominates some licence names, but a standalone one is the file's own version.
_BARE_VERSION = r"\A[^\p{L}\p{N}]*+version\P{L}*+\z"
# Each text is split separately on each of these: block comment markers, blank lines, line breaks and sentence ends.
_PASSAGE_DELIMITERS = (
    r'/\*|\*/|<!--|-->|"""',
    r"\n\s*\n",
    r"[\r\n]",
    r"[\r\n]|(?<=[.!?])\s",
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the licence of each row of `files` (`doc_id`, `path`, `text`).

    Returns `doc_id`, `path`, `license`, `similarity`, `basis` and `license_path`. `basis` is `license_file`, `notice`,
    `inherited` or `none`, and `license_path` is the file the licence came from.

    `templates` are (licence, text) pairs. The full text is searched for notices. Among matches that reach
    `min_similarity`, a licence grant takes precedence over "all rights reserved", then the highest term overlap wins;
    ties are broken by licence name. A licence file with no match is `UNRECOGNISED` and still overrides those in parent
    directories. If a directory has several licence files, the one with the highest similarity is inherited.

    Null or empty text has no notice. A bare version number is not a notice, nor is a single word of a longer template
    outside a licence file. A file without a path is excluded from inheritance. Null ids pass through, rows with the
    same id and path get the same result, other columns are ignored, and empty input gives empty output.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates are broadcast, and must not exceed {MAX_TEMPLATE_CHARS} characters"
        )
    path_segments = F.filter(
        F.split("path", "/"), lambda segment: ~segment.isin("", ".")
    )
    parsed_files = evaluate_once(
        files.select("doc_id", "path", "text"), "steps", path_segments
    ).select(
        F.struct("doc_id", "path").alias("file"),
        F.slice("steps", 1, F.greatest(F.size("steps") - 1, F.lit(0))).alias(
            "directory"
        ),
        F.coalesce(
            F.try_element_at("steps", F.lit(-1)).rlike(LICENSE_FILE_PATTERN),
            F.lit(False),
        ).alias("is_license_file"),
        "text",
    )
    template_vectors = materialize(
        _template_vectors(files.sparkSession, templates), "templates"
    )
    notices = materialize(
        _candidate_passages(parsed_files, template_vectors, min_similarity), "notices"
    )
    best_templates = _best_templates(notices, template_vectors, len(dict(templates)))
    matches = materialize(
        best_templates.filter(F.col("similarity") >= min_similarity), "matches"
    )

    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("overlap"),
        "license",
        "similarity",
    )
    file_matches = join_lookup(
        notices.select("file", "passage_id"), matches, ["passage_id"]
    )
    best_matches = (
        file_matches.groupBy("file")
        .agg(F.min(sort_key).alias("own"))
        .select("file", "own.license", "own.similarity")
    )
    declared_licenses = parsed_files.drop("text").join(best_matches, "file", "left")
    fallback_license = F.when(F.col("is_license_file"), UNRECOGNISED)
    declared_licenses = materialize(
        declared_licenses.withColumn(
            "license", F.coalesce("license", fallback_license)
        ),
        "declared",
    )

    has_own_license = F.col("license").isNotNull()
    effective_license = F.when(has_own_license, _license_match_struct()).otherwise(
        F.col("inherited")
    )
    basis = F.when(F.col("is_license_file"), "license_file").when(
        has_own_license, "notice"
    )
    basis = basis.when(F.col("inherited").isNotNull(), "inherited").otherwise("none")
    with_inherited = join_lookup(
        declared_licenses,
        _resolve_inherited_licenses(declared_licenses),
        ["directory"],
        "left",
    )
    return with_inherited.select(
        "file.*", effective_license.alias("finding"), basis.alias("basis")
    ).select(
        "doc_id",
        "path",
        "finding.license",
        "finding.similarity",
        "basis",
        "finding.license_path",
    )


def _license_match_struct() -> Column:
    return F.struct("license", "similarity", F.col("file.path").alias("license_path"))


def _cues(vector: list[Row], min_squared_similarity: float) -> set[str]:
    """Return a template's cue words: a passage must contain at least one to reach `min_squared_similarity`.

    Cosine similarity is bounded by the norm of the shared part of the template's unit vector (Bayardo, Ma and Srikant,
    WWW 2007). Words are therefore pruned, short and common ones first, as long as the squared norm of the terms made
    up only of pruned words stays below the threshold.
    """
    terms_by_word = defaultdict(list)
    for row in vector:
        for word in (words := set(row.term.split(" "))):
            terms_by_word[word].append((words, row.factor**2))
    pruned_words, pruned_squared_norm = set(), 0.0
    for _, word in sorted(
        (row.idf * len(row.term), row.term)
        for row in vector
        if row.term in terms_by_word
    ):
        increment = sum(
            squared_weight
            for words, squared_weight in terms_by_word[word]
            if words - {word} <= pruned_words
        )
        if pruned_squared_norm + increment < min_squared_similarity:
            pruned_words.add(word)
            pruned_squared_norm += increment
    return terms_by_word.keys() - pruned_words


def _to_sql_list(terms: Iterable[str]) -> str:
    """Format terms as a SQL list literal, which takes one JVM call instead of thousands."""
    return "('" + "', '".join(terms) + "')"


def _filter_to_terms(array_expr: str, terms: list[str]) -> Column:
    """Filter an array to the elements that are in `terms`."""
    return F.expr(f"filter({array_expr}, term -> term IN {_to_sql_list(terms)})")


def _in_vocabulary_terms(vocabulary: list[str]) -> Column:
    """Return the in-vocabulary terms of a passage's `words`, with duplicates. Only known words start a bigram."""
    unigrams_sql = _to_sql_list(term for term in vocabulary if " " not in term)
    positions_sql = f"filter(sequence(0, size(words)), place -> get(words, place) IN {unigrams_sql})"
    ngrams_sql = "array(words[place], concat(words[place], ' ', get(words, place + 1)))"
    return _filter_to_terms(
        f"flatten(transform({positions_sql}, place -> {ngrams_sql}))", vocabulary
    )


def _is_familiar(min_squared_similarity: float, min_distinct_terms: Column) -> Column:
    """Check whether a passage's `shared` terms can account for `min_squared_similarity` of its squared norm.

    `min_distinct_terms` is a lower bound on the passage's distinct term count. The check is safe because no term
    outweighs an out-of-vocabulary one, and the sum of squared log frequencies is largest when they are all equal.
    """
    num_distinct_shared = F.col("distinct_shared")
    max_squared_norm = (
        num_distinct_shared
        * (1 + F.log(F.try_divide(F.size("shared"), num_distinct_shared))) ** 2
    )
    return max_squared_norm * (1 - min_squared_similarity) >= min_squared_similarity * (
        min_distinct_terms - num_distinct_shared
    )


def _candidate_passages(
    files: DataFrame, known: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the passages of each `file` that could reach `min_similarity`. A whole licence file is also a passage."""
    vectors = [
        rows
        for _, rows in known.groupBy("number")
        .agg(F.collect_list(F.struct(*known.columns)))
        .collect()
    ]
    # Allow for similarities being rounded to six decimal places.
    min_squared_similarity = max(min_similarity - 1e-6, 0.0) ** 2
    cues = sorted(
        {cue for vector in vectors for cue in _cues(vector, min_squared_similarity)}
    )
    vocabulary = sorted({row.term for vector in vectors for row in vector})
    single_word_templates = [vector[0].term for vector in vectors if len(vector) == 1]

    def has_cue(passage: Column) -> Column:
        return F.exists("cues", lambda cue: passage.contains(cue))

    def count_distinct(terms: Column) -> Column:
        return F.size(F.array_distinct(terms))

    lowercased = evaluate_once(
        files.select("file", "is_license_file", "text"), "text", F.lower("text")
    )
    with_cues = lowercased.withColumn("cues", _words(F.col("text")))
    with_cues = evaluate_once(
        with_cues, "cues", F.array_distinct(_filter_to_terms("cues", cues))
    ).filter(F.size("cues") > 0)
    full_text = F.array_compact(
        F.array(F.when(F.col("is_license_file"), F.col("text")))
    )
    passage_array = F.array_union(
        full_text,
        F.filter(
            F.concat(
                *(F.split("text", delimiter) for delimiter in _PASSAGE_DELIMITERS)
            ),
            has_cue,
        ),
    )
    passages = with_cues.select(
        "file", "is_license_file", "cues", F.explode(passage_array).alias("passage")
    )
    # The filter above also matches cues inside longer words, so now require a whole-word match.
    passages = evaluate_once(passages, "words", _words(F.col("passage"))).filter(
        F.arrays_overlap("cues", "words")
    )
    passages = evaluate_once(passages, "shared", _in_vocabulary_terms(vocabulary))
    passages = evaluate_once(
        passages, "distinct_shared", count_distinct(F.col("shared"))
    )
    # Every word but the last starts a bigram. This lower bound prunes most passages before all their bigrams are built.
    passages = passages.filter(
        _is_familiar(min_squared_similarity, 2 * count_distinct(F.col("words")) - 1)
    )
    passages = evaluate_once(
        passages,
        "distinct_terms",
        count_distinct(_unigrams_and_bigrams(F.col("words"))),
    )
    passages = passages.filter(
        _is_familiar(min_squared_similarity, F.col("distinct_terms"))
    )

    # A single word of a longer name, such as the German "mit" on its own line, is not a licence reference.
    is_partial_name = (
        (F.size("words") == 1)
        & ~F.get("words", 0).isin(single_word_templates)
        & ~F.col("is_license_file")
    )
    notices = passages.filter(~is_partial_name & ~F.col("passage").rlike(_BARE_VERSION))
    return notices.select(
        "file", "passage", F.unhex(F.sha1("passage")).alias("passage_id")
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _unigrams_and_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.array_compact(
        F.zip_with(
            words,
            next_words,
            lambda word, next_word: F.concat(word, F.lit(" "), next_word),
        )
    )
    return F.concat(words, bigrams)


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled frequency `tf` of each `term` (unigram or bigram) in each lowercase `passage`."""
    tokenised = evaluate_once(passages, "words", _words(F.col("passage")))
    terms = tokenised.select(
        *keys, F.explode(_unigrams_and_bigrams(F.col("words"))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _idf(document_frequency: Column, licenses: int) -> Column:
    """Compute the smoothed IDF over licences, so that a file's result does not depend on other files."""
    return 1 + F.log((1 + licenses) / (1 + document_frequency))


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build each template's unit TF-IDF vector as rows of `number`, `license`, `term`, `idf` and weight (`factor`)."""
    rows = [
        (template_index, license_id, text.lower())
        for template_index, (license_id, text) in enumerate(templates)
    ]
    templates_df = spark.createDataFrame(
        rows, "number int, license string, passage string"
    ).coalesce(1)
    document_frequency = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    templates_df = _term_frequencies(templates_df, "number", "license").withColumn(
        "idf", _idf(document_frequency, len(dict(templates)))
    )
    weight = F.col("tf") * F.col("idf")
    normalised_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("number"))
    )
    return templates_df.select(
        "number", "license", "term", "idf", normalised_weight.alias("factor")
    )


def _best_templates(notices: DataFrame, known: DataFrame, licenses: int) -> DataFrame:
    """Return the best template's `license`, cosine `similarity` and `overlap` (dot product) for each `passage_id`."""
    spark = notices.sparkSession
    weight = F.col("tf") * F.col("idf")
    postings = known.select(
        "term", "idf", F.struct("number", "license", "factor").alias("posting")
    )
    postings = postings.groupBy("term", "idf").agg(
        F.collect_list("posting").alias("postings")
    )

    # Every aggregation below groups by passage, so partitioning by it here avoids shuffling the terms.
    distinct_passages = (
        notices.select("passage_id", "passage")
        .distinct()
        .repartition(get_task_count(spark), "passage_id")
    )
    terms = _term_frequencies(distinct_passages, "passage_id").join(
        F.broadcast(postings), "term", "left"
    )
    terms = terms.withColumn("idf", F.coalesce("idf", _idf(F.lit(1), licenses)))
    # Sentinel template -1 gives the passage's dot product with itself, which is its squared norm.
    self_posting = F.array(
        F.struct(
            F.lit(-1).alias("number"),
            F.lit("").alias("license"),
            weight.alias("factor"),
        )
    )
    all_postings = F.coalesce(F.concat("postings", self_posting), self_posting)
    factors = terms.select("passage_id", weight.alias("weight"), F.inline(all_postings))
    dot_products = factors.groupBy("passage_id", "number", "license").agg(
        F.round(F.sum(F.col("weight") * F.col("factor")), 9).alias("overlap")
    )
    best_match = F.min(
        F.when(F.col("number") >= 0, F.struct(-F.col("overlap"), "license", "overlap"))
    ).alias("best")
    passage_norm = F.sqrt(F.max(F.when(F.col("number") < 0, F.col("overlap")))).alias(
        "length"
    )
    similarity = F.round(F.col("best.overlap") / F.col("length"), 6).alias("similarity")
    scored = dot_products.groupBy("passage_id").agg(best_match, passage_norm)
    return scored.select("passage_id", "best.license", "best.overlap", similarity)


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return each `directory` that has a licence file in or above it, with the nearest one's match as `inherited`."""
    sort_key = F.struct(
        -F.coalesce("similarity", F.lit(0.0)), _license_match_struct().alias("finding")
    )
    directory_licenses = files.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    directory_licenses = materialize(
        directory_licenses.agg(F.min(sort_key)["finding"].alias("finding")), "licensed"
    )

    directories = materialize(
        files.select("directory").dropna().distinct(), "directories"
    )
    depths = directories.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("directory")))
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
    nearest_license = F.max_by("finding", "depth").alias("inherited")
    return (
        join_lookup(ancestors, directory_licenses, ["ancestor"])
        .groupBy("directory")
        .agg(nearest_license)
    )
