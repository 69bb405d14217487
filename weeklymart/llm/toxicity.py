"""Toxicity scoring with k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Abusive language is usually a few words in a text on any topic, so with a full vocabulary the nearest neighbours would
match on topic instead. The vocabulary is therefore built by feature selection (Yang and Pedersen, ICML 1997): it holds
all words, stems and character n-grams that are significantly associated with the label. Each word in a text is counted
once, under its most discriminative term, and all remaining words map to a single out-of-vocabulary (OOV) term, so a
vector captures both the presence and the density of discriminative words. The nearest-neighbour search is exact.

Neighbours cast a similarity-weighted vote, which is converted to a probability by Platt scaling (Platt, 1999) fitted on
the examples' leave-one-out votes. Scoring is a single pass over the documents with no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.llm.blockmax import BlockMaxIndex
from weeklymart.llm.grams import NormalisedTexts, NGramSet
from weeklymart.llm.rows import seeded_sample
from weeklymart.llm.tasks import (
    Batches,
    prepare_for_udf,
    limit_arrow_batch_size,
    map_texts,
    broadcast_value,
    slice_text_batches,
    to_utf8,
)
from weeklymart.session import get_task_count
from weeklymart.sources.scratch import interim_table

STEM_CHARS, GRAM_CHARS = (3, 20), 5
MAX_EXAMPLES = 30_000
# Feature selection thresholds: a term's minimum log-likelihood ratio against independence from the label, and its
# minimum lift (frequency in toxic examples relative to non-toxic ones).
MIN_TERM_EVIDENCE, MIN_TERM_LIFT = 10.0, 3.0
# Neighbour weight is cosine / (cosine distance + this offset). A non-toxic prior of weight 1 is added to every vote.
DISTANCE_OFFSET = 0.01
# Bottom-k sketch size and character n-gram length. Examples that share a sketch hash are near-duplicate candidates.
COPY_HASHES, COPY_CHARS = 3, 32
# Words per shingle, and the minimum Jaccard similarity of two shingle sets that confirms a near-duplicate.
COPY_WORDS, COPY_SIMILARITY = 5, 0.8
_COPY_BLOCK_BYTES = 8_000_000

EVIDENCE = pa.struct(
    {"doc_id": pa.int64(), "toxic": pa.bool_(), "cosine": pa.float64()}
)
ASSESSMENT = pa.struct({"score": pa.float64(), "evidence": pa.list_(EVIDENCE)})
_VECTOR = pa.struct({"terms": pa.list_(pa.int32()), "weights": pa.list_(pa.float64())})


class Vocabulary:
    """Selected terms, indexed most discriminative first, and their IDF weights. The last index, `other`, is OOV."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = NGramSet(hashes)
        self.numbers = np.argsort(hashes)
        self.other = len(hashes)
        self.idf = np.ones(len(hashes) + 1)

    def counts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term frequencies as (text index, term index, count) arrays, sorted by text and term."""
        normalised = NormalisedTexts(texts)
        word_starts, (positions, hashes) = (
            normalised.word_starts(),
            _extract_candidate_terms(normalised),
        )
        matched, slots = self.hashes.find(hashes)
        terms = np.full(len(word_starts), self.other)
        np.minimum.at(
            terms,
            np.searchsorted(word_starts, positions[matched], side="right") - 1,
            self.numbers[slots],
        )
        pairs, counts = np.unique(
            normalised.text_at(word_starts) * len(self.idf) + terms, return_counts=True
        )
        return *np.divmod(pairs, len(self.idf)), counts

    def vectors(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's terms and L2-normalised sublinear TF-IDF weights. OOV-only texts get an empty vector."""
        text_ids, terms, counts = self.counts(texts)
        has_vocab_term = (
            np.bincount(text_ids[terms != self.other], minlength=len(texts))[text_ids]
            > 0
        )
        text_ids, terms, counts = (
            text_ids[has_vocab_term],
            terms[has_vocab_term],
            counts[has_vocab_term],
        )
        weights = (1 + np.log(counts)) * self.idf[terms]
        weights /= np.sqrt(np.bincount(text_ids, weights**2))[text_ids]
        bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return [
            (terms[start:end], weights[start:end]) for start, end in pairwise(bounds)
        ]


class ToxicityModel:
    """A calibrated k-NN classifier over an index of labelled examples. Created by `fit_toxicity`."""

    def __init__(
        self, vocabulary: Vocabulary, examples: pa.Table, neighbours: int
    ) -> None:
        self.vocabulary = vocabulary
        self.neighbours = neighbours
        self.doc_ids = examples["doc_id"].to_numpy()
        self.toxic = examples["toxic"].to_numpy()
        terms, weights = (
            examples[name].combine_chunks() for name in ("terms", "weights")
        )
        postings = (
            column.to_numpy()
            for column in (
                terms.value_parent_indices(),
                terms.flatten(),
                weights.flatten(),
            )
        )
        self.index = BlockMaxIndex(*postings, len(vocabulary.idf))
        self.intercept = self.slope = 0.0

    def assessment(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column with the text's `score` and `evidence` (the voting neighbours, nearest first)."""
        model = broadcast_value(spark, self)
        return map_texts(
            text, lambda texts: list(model.value.assess(texts)), ASSESSMENT
        )

    def assess(self, texts: list[bytes]) -> Iterator[tuple[float, list[tuple]]]:
        for terms, weights in self.vocabulary.vectors(texts):
            vote, evidence = self.vote(terms, weights)
            yield float(_sigmoid(self.intercept + self.slope * vote)), evidence

    def vote(
        self, terms: np.ndarray, weights: np.ndarray, exclude_id: int | None = None
    ) -> tuple[float, list[tuple]]:
        """Return the weighted fraction of toxic neighbours and the neighbour list, excluding example `exclude_id`."""
        if not len(terms):
            return 0.0, []
        hits, cosines = self.index.nearest(
            terms, weights, self.neighbours + (exclude_id is not None)
        )
        top_k = np.flatnonzero(self.doc_ids[hits] != exclude_id)[: self.neighbours]
        hits = hits[top_k]
        cosines = np.minimum(cosines[top_k], 1)
        vote_weights = cosines / (1 - cosines + DISTANCE_OFFSET)
        evidence = list(
            zip(
                self.doc_ids[hits].tolist(),
                self.toxic[hits].tolist(),
                cosines.tolist(),
                strict=True,
            )
        )
        return (
            float(vote_weights[self.toxic[hits]].sum() / (vote_weights.sum() + 1)),
            evidence,
        )


class ShingleIndex:
    """An inverted index from shingles to examples, used for near-duplicate detection."""

    def __init__(self, examples: pa.Table) -> None:
        self.doc_ids = examples["doc_id"].to_numpy()
        slices = slice_text_batches(examples.to_batches())
        self.sets = [
            shingles
            for batch in slices
            for shingles in _extract_shingles(batch["text"].to_pylist())
        ]
        hashes = np.concatenate(self.sets)
        order = np.argsort(hashes, kind="stable")
        postings = np.repeat(
            np.arange(len(self.sets), dtype=np.int32),
            [len(shingles) for shingles in self.sets],
        )
        self.hashes = hashes[order]
        self.holders = postings[order]

    def has_original(self, doc_id: int, shingles: np.ndarray) -> bool:
        """Return whether an example with a lower id has Jaccard similarity >= `COPY_SIMILARITY` with `shingles`."""
        starts, ends = (
            np.searchsorted(self.hashes, shingles, side) for side in ("left", "right")
        )
        # Prefix filtering: any match must contain at least one of these shingles. Using the rarest avoids boilerplate.
        rarest = np.argsort(ends - starts)[
            : len(shingles) - int(COPY_SIMILARITY * len(shingles)) + 1
        ]
        excluded = self.doc_ids >= doc_id
        for shingle in rarest[ends[rarest] > starts[rarest]]:
            candidates = self.holders[starts[shingle] : ends[shingle]]
            for candidate in candidates[~excluded[candidates]]:
                overlap = len(
                    np.intersect1d(shingles, self.sets[candidate], assume_unique=True)
                )
                if (
                    overlap / (len(shingles) + len(self.sets[candidate]) - overlap)
                    >= COPY_SIMILARITY
                ):
                    return True
            excluded[candidates] = True
        return False


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a seeded sample of up to `max_examples` labelled documents. IDF is computed over all `documents`.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). Null labels, null ids and labels with no matching document
    are ignored. A document with conflicting labels is treated as toxic, and near-duplicate examples are deduplicated.
    With no examples, every text scores 0.5.
    """
    limit_arrow_batch_size(spark := documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text")
    )
    with interim_table(
        _sample_examples(texts, labels, max_examples, seed), "examples"
    ) as sampled:
        examples = _deduplicate_examples(sampled)
        vocabulary = Vocabulary(_select_discriminative_terms(examples))
        vocabulary.idf = _compute_idf(prepare_for_udf(texts, "doc_id"), vocabulary)

        broadcast_vocab = broadcast_value(spark, vocabulary)
        vector = map_texts(
            "text", lambda texts: broadcast_vocab.value.vectors(texts), _VECTOR
        )
        with interim_table(
            examples.select("doc_id", "toxic", F.inline(F.array(vector))), "vectors"
        ) as vectors:
            top_term = F.array_max(F.arrays_zip("weights", "terms"))["terms"]
            non_empty = (
                vectors.filter(F.size("terms") > 0)
                .withColumn("heaviest", top_term)
                .toArrow()
            )
            sorted_vectors = non_empty.sort_by(
                [("heaviest", "ascending"), ("doc_id", "ascending")]
            )
            model = ToxicityModel(vocabulary, sorted_vectors, neighbours)
            votes = vectors.mapInArrow(
                partial(_leave_one_out_votes, broadcast_value(spark, model)),
                "vote double, toxic boolean",
            )
            model.intercept, model.slope = _calibrate(votes.toArrow())
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (the probability of being toxic) and `evidence` for every row of `documents`.

    The score depends only on the full text. Texts with no discriminative terms, including null and empty ones, get no
    evidence and the minimum score. Ties between neighbours are broken deterministically. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    texts = prepare_for_udf(documents.select("doc_id", "text"), "doc_id")
    return texts.select(
        "doc_id", F.inline(F.array(model.assessment(documents.sparkSession, "text")))
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows whose `score_toxicity` score is below `threshold`, preserving all columns."""
    score = model.assessment(documents.sparkSession, "text")["score"]
    return prepare_for_udf(documents, "doc_id").filter(score < threshold)


def _extract_candidate_terms(
    normalised: NormalisedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of all words, word prefixes and within-word character n-grams."""
    positions, hashes = normalised.stems(*STEM_CHARS)
    ngram_positions = np.flatnonzero(normalised.within_words(GRAM_CHARS))
    return np.append(positions, ngram_positions), np.append(
        hashes, normalised.hashes(GRAM_CHARS)[ngram_positions]
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, size: int, seed: int
) -> DataFrame:
    doc_labels = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with interim_table(
        doc_labels.join(texts.select("doc_id"), "doc_id", "semi"), "labels"
    ) as matched_labels:
        sampled_labels = seeded_sample(matched_labels, "doc_id", size, seed).toArrow()
    examples = texts.join(
        F.broadcast(texts.sparkSession.createDataFrame(sampled_labels)), "doc_id"
    )
    repartitioned = examples.repartition(get_task_count(texts.sparkSession), "doc_id")
    return repartitioned.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per group of near-duplicates, whose words would otherwise all seem correlated with the label."""
    sketch = map_texts("text", _bottom_k_sketches, pa.list_(pa.int64()))
    sketches = sorted(
        examples.select("doc_id", "toxic", F.length("text"), sketch).collect()
    )
    hash_counts = Counter(
        (toxic, value) for _, toxic, _, hashes in sketches for value in set(hashes)
    )
    blocks = defaultdict(list)
    size_by_label = Counter()
    for doc_id, toxic, size, hashes in sketches:
        if any(hash_counts[toxic, value] > 1 for value in hashes):
            blocks[toxic, size_by_label[toxic] // _COPY_BLOCK_BYTES].append(doc_id)
            size_by_label[toxic] += size

    def filter_by_ids(doc_ids: list[int], how: str) -> DataFrame:
        ids_df = examples.sparkSession.createDataFrame(
            pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
        )
        return examples.join(F.broadcast(ids_df), "doc_id", how)

    # Index and broadcast the candidates one block at a time; tasks compare same-label candidates against each block.
    duplicate_ids = []
    for (toxic, block_idx), doc_ids in blocks.items():
        index = broadcast_value(
            examples.sparkSession,
            ShingleIndex(filter_by_ids(doc_ids, "semi").toArrow()),
        )
        probe_ids = [
            doc_id
            for (label, i), ids in blocks.items()
            if label == toxic and i >= block_idx
            for doc_id in ids
        ]
        duplicates = filter_by_ids(probe_ids, "semi").mapInArrow(
            partial(_find_near_duplicates, index), "doc_id long"
        )
        duplicate_ids += duplicates.toArrow()["doc_id"].to_pylist()
    return filter_by_ids(duplicate_ids, "anti")


def _find_near_duplicates(index: Broadcast, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        is_duplicate = map(
            index.value.has_original,
            batch["doc_id"].to_pylist(),
            _extract_shingles(batch["text"].to_pylist()),
        )
        yield batch.select(["doc_id"]).filter(pa.array(is_duplicate, pa.bool_()))


def _extract_shingles(texts: list[bytes]) -> list[np.ndarray]:
    """Return each text's distinct word shingles, or character n-grams if it has too few words (e.g. unspaced scripts)."""
    normalised = NormalisedTexts(texts)
    positions, _, hashes = normalised.word_runs(COPY_WORDS)
    by_text = np.split(
        hashes.view(np.int64), np.searchsorted(positions, normalised.starts[1:-1])
    )
    return [
        np.unique(shingles if len(shingles) else _bottom_k_sketches([text], None)[0])
        for shingles, text in zip(by_text, texts)
    ]


def _bottom_k_sketches(
    texts: list[bytes], size: int | None = COPY_HASHES
) -> list[np.ndarray]:
    normalised = NormalisedTexts(texts)
    hashes = normalised.hashes(COPY_CHARS).view(np.int64)
    in_bounds = normalised.within_texts(COPY_CHARS)
    return [
        np.sort(hashes[start:end][in_bounds[start:end]])[:size]
        for start, end in pairwise(normalised.starts)
    ]


def _select_discriminative_terms(examples: DataFrame) -> np.ndarray:
    """Return the hashes of terms associated with the toxic label, by descending log-likelihood ratio (Dunning, 1993).

    A term qualifies on either its presence or its repetition; the latter catches words that are often harmless.
    """
    total, total_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    counts = examples.select("text", "toxic").mapInArrow(
        _count_terms, "term long, least long, texts long, toxic long"
    )
    terms = counts.groupBy("term", "least").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )

    def log_likelihood(hits: Column, trials: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in (hits, trials - hits)
        )

    toxic, texts = F.col("toxic"), F.col("texts")
    alt_log_likelihood = log_likelihood(toxic, texts) + log_likelihood(
        total_toxic - toxic, total - texts
    )
    llr = alt_log_likelihood - log_likelihood(F.lit(total_toxic), F.lit(total))
    has_min_lift = (
        toxic * (total - total_toxic) >= MIN_TERM_LIFT * (texts - toxic) * total_toxic
    )
    selected = (
        terms.filter(has_min_lift & (llr >= MIN_TERM_EVIDENCE))
        .groupBy("term")
        .agg(F.max(llr).alias("best"))
    )
    ranked = selected.toArrow().sort_by([("best", "descending"), ("term", "ascending")])
    return ranked["term"].to_numpy().view(np.uint64)


def _count_terms(batches: Batches) -> Batches:
    """Count the examples, total and toxic, that contain each term `least` or more times, for `least` of 1 and 2."""
    for batch in batches:
        hashes, repeated, is_toxic = map(
            np.concatenate,
            zip(*map(_extract_example_terms, slice_text_batches([batch]))),
        )
        for min_tf, term_hashes, toxic_mask in (
            (1, hashes, is_toxic),
            (2, hashes[repeated], is_toxic[repeated]),
        ):
            terms, texts = np.unique(term_hashes, return_counts=True)
            toxic = np.bincount(
                np.searchsorted(terms, np.sort(term_hashes[toxic_mask])),
                minlength=len(terms),
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "least": np.full(len(terms), min_tf),
                    "texts": texts,
                    "toxic": toxic,
                }
            )


def _extract_example_terms(
    examples: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (term hash, is repeated, is toxic) arrays with one entry per distinct term in each example."""
    normalised = NormalisedTexts(examples["text"].to_pylist())
    positions, hashes = _extract_candidate_terms(normalised)
    order = np.argsort(positions, kind="stable")
    by_text = np.split(
        hashes[order].view(np.int64),
        np.searchsorted(positions[order], normalised.starts[1:-1]),
    )
    terms, counts = zip(*map(np.unique_counts, by_text))
    is_toxic = np.repeat(
        examples["toxic"].to_pylist(), [len(example_terms) for example_terms in terms]
    )
    return np.concatenate(terms), np.concatenate(counts) > 1, is_toxic


def _compute_idf(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    broadcast_vocab = broadcast_value(texts.sparkSession, vocabulary)
    vocab_size = len(vocabulary.idf)

    def count_doc_frequencies(batches: Batches) -> Batches:
        # The extra slot after the last term holds the total document count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in slice_text_batches(batches):
            np.add.at(
                counts, broadcast_vocab.value.counts(batch["text"].to_pylist())[1], 1
            )
            counts[vocab_size] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "term long, texts long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.bincount(
        totals["term"].to_numpy(), totals["texts"].to_numpy(), vocab_size + 1
    )
    return 1 + np.log((1 + frequencies[vocab_size]) / (1 + frequencies[:vocab_size]))


def _leave_one_out_votes(model: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        vectors = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("terms", "weights", "doc_id")
        )
        votes = [vote for vote, _ in map(model.value.vote, *vectors)]
        yield pa.record_batch(
            {"vote": pa.array(votes, pa.float64()), "toxic": batch["toxic"]}
        )


def _calibrate(votes: pa.Table) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope using Newton's method on Laplace-smoothed labels."""
    votes = votes.sort_by([("vote", "ascending"), ("toxic", "ascending")])
    toxic = votes["toxic"].to_numpy()
    targets = np.where(
        toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2)
    )
    features = np.column_stack([np.ones(len(votes)), votes["vote"].to_numpy()])
    coefficients, ridge = np.zeros(2), 1e-4
    for _ in range(50):
        fitted = _sigmoid(features @ coefficients)
        hessian = features.T * (fitted * (1 - fitted)) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - fitted) - ridge * coefficients
        )
        coefficients += step / max(1, np.abs(step).max() / 4)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _sigmoid(value: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2
