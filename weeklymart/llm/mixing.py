"""Resample sources to match target weights with word-level precision.

Each source's target is split into full passes over the source plus a remainder. Filling the remainder is a subset-sum
problem over lengths only: documents are counted by exact length, a bounded knapsack decides how many of each length
get an extra copy, and a seeded ordering selects which ones. Planning tasks only load a source's length histogram,
never its documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.llm.rows import identity, select_rows_by_identity
from weeklymart.operators.frames import repartition_small_input
from weeklymart.operators.joins import join_lookup
from weeklymart.operators.running import running_sums
from weeklymart.sources.scratch import materialize

# All lengths are first sampled at the same rate, leaving about this many words for the knapsack solver.
KNAPSACK_WORDS = 1 << 17
WORD = r"[^\x20\x09-\x0D]+"


def compute_source_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` for each row of `documents`.

    `size` defaults to the word count of the full text. The budget is `budget_share` of the total size, allocated to
    sources by `weights` (`source`, `weight`). Each `target` is capped at `max_repeats` times its `source_size`, and the
    excess is redistributed to the other sources by weight. `copies` is the number of times a document is sampled and
    varies by at most one within a source; `taken` is `copies * size`. A source's total equals its rounded target if
    the knapsack has an exact solution, and the closest reachable sum otherwise. The result is deterministic for a
    given seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and multiple weights for a
    source are summed. Null and empty texts have size 0 and are not sampled. Null ids are preserved, duplicate rows
    count as separate documents, other columns are ignored, and empty input produces empty output.
    """
    mix = _assign_copy_counts(documents, weights, budget_share, max_repeats, seed, size)
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "identity.source",
        "copies",
    )


def resample_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Replicate each row by its copy count from `compute_source_mix`, preserving all columns."""
    return select_rows_by_identity(
        documents,
        identity("source"),
        _assign_copy_counts(documents, weights, budget_share, max_repeats, seed, size),
    )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with null last."""
    sources = documents.select(
        F.col("source").isNull().alias("last"), "source"
    ).distinct()
    ranked = running_sums(sources, {"rank": F.lit(1)}, ["last", "source"])
    cycle_idx = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(weight) for weight in cycle])[cycle_idx].alias("weight")
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, offsets: np.ndarray
) -> np.ndarray:
    """Return how many documents of each length to select so that their total length best matches `budget`.

    `lengths` must be positive, and `counts` holds the number of documents available at each length. `offsets`, between
    0 and 1, apply stochastic rounding to each length's allocation so that rare lengths are not undersampled.
    """
    low, high = 0.0, 1.0
    for _ in range(60):
        fraction = (low + high) / 2
        within_budget = (
            np.floor(fraction * counts + offsets) @ lengths <= budget - KNAPSACK_WORDS
        )
        low, high = (fraction, high) if within_budget else (low, fraction)
    selected_counts = np.minimum(
        np.floor(low * counts + offsets).astype(np.int64), counts
    )
    remainder = budget - int(selected_counts @ lengths)

    # Binary splitting: bundles of 1, 2, 4, ... documents can represent any count. Bundles are sorted by the sampling
    # fraction at which they would be selected.
    max_sum = remainder + min(remainder, int(lengths.max(initial=0)))
    bundles = []
    for i in np.flatnonzero(lengths <= max_sum).tolist():
        available = int(min(counts[i] - selected_counts[i], max_sum // lengths[i]))
        bundled = 0
        while bundled < available:
            num_docs = min(bundled + 1, available - bundled)
            bundled += num_docs
            bundles.append(
                ((selected_counts[i] + bundled - offsets[i]) / counts[i], i, num_docs)
            )
    bundles.sort()
    for bundle_idx in _closest_subset_sum(
        [int(lengths[i]) * num_docs for _, i, num_docs in bundles], remainder, max_sum
    ):
        selected_counts[bundles[bundle_idx][1]] += bundles[bundle_idx][2]
    return selected_counts


def _closest_subset_sum(sizes: list[int], target: int, max_sum: int) -> list[int]:
    """Return the indices of the sizes whose sum is closest to `target`, up to `max_sum`. Prefer earlier entries."""
    reachable = np.zeros(max_sum + 1, bool)
    backpointers = np.zeros(max_sum + 1, np.int32)
    reachable[0] = True
    for i, size in enumerate(sizes):
        if reachable[target]:
            break
        new_sums = np.flatnonzero(reachable[:-size] & ~reachable[size:]) + size
        reachable[new_sums], backpointers[new_sums] = True, i
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - target).argmin()]
    indices = []
    while total:
        indices.append(int(backpointers[total]))
        total -= sizes[indices[-1]]
    return indices


def _assign_copy_counts(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: int,
    seed: int,
    size: Column | None,
) -> DataFrame:
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "budget_share must not be negative, and max_repeats must be at least 1"
        )
    size = F.regexp_count("text", F.lit(WORD)) if size is None else size
    doc_sizes = repartition_small_input(documents, "doc_id").select(
        identity("source"),
        _null_safe_source_key(),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    lengths = materialize(doc_sizes.groupBy("key", "size").count(), "lengths")

    totals = lengths.groupBy("key").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    rounding_offset = F.pmod(F.xxhash64("key", "size", F.lit(seed)), F.lit(1 << 30)) / (
        1 << 30
    )
    plan_input = lengths.withColumn("phase", rounding_offset).join(
        _compute_source_targets(totals, weights, budget_share, max_repeats), "key"
    )
    schema = plan_input.withColumns(
        {"passes": F.lit(0).cast("long"), "extra": F.lit(0).cast("long")}
    ).schema
    plan = plan_input.groupBy("key").applyInArrow(
        _plan_source_sampling, schema.toNullable()
    )

    hashed = doc_sizes.withColumn("draw", F.xxhash64("identity", F.lit(seed)))
    ranked = materialize(
        running_sums(hashed, {"rank": F.lit(1)}, ["draw", "identity"], ["key", "size"]),
        "ranks",
    )
    copies = F.col("passes") + (F.col("rank") <= F.col("extra")).cast("long")
    return join_lookup(ranked, materialize(plan, "plan"), ["key", "size"]).withColumn(
        "copies", copies
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _compute_source_targets(
    totals: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling: each source gets its weight times a common level, up to its cap."""
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_null_safe_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(totals.join(source_weights, "key", "left"), "sources")
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")

    # Sources reach their caps in order of cap / weight. Each source gives a candidate level by assuming that only the
    # preceding sources are capped. A wrong assumption underestimates the level, so take the maximum.
    weighted = sources.filter(weight > 0).withColumn("room", cap / weight)
    cumulative = running_sums(
        weighted, {"caps": cap, "weights": weight}, ["room", "key"]
    )
    remaining_budget = (total_size or 0) * budget_share - F.col("caps") + cap
    level = cumulative.agg(
        F.max(
            remaining_budget
            / (F.greatest(F.lit(total_weight) - F.col("weights"), F.lit(0)) + weight)
        )
    ).first()[0]
    target = F.least(cap, F.coalesce(weight, F.lit(0)) * (level or 0.0)).cast("double")
    return sources.select("key", "source_size", target.alias("target"))


def _plan_source_sampling(lengths: pa.Table) -> pa.Table:
    """Append `passes` (full passes) and `extra` (documents that get one more copy) to a source's length histogram."""
    lengths = lengths.sort_by("size")
    sizes, counts, offsets = (
        lengths[name].to_numpy() for name in ("size", "count", "phase")
    )
    passes, remainder = divmod(
        round(lengths["target"][0].as_py()), max(lengths["source_size"][0].as_py(), 1)
    )
    has_words = sizes > 0
    extra = np.zeros(len(sizes), np.int64)
    extra[has_words] = fit_budget(
        sizes[has_words], counts[has_words], remainder, offsets[has_words]
    )
    return lengths.append_column("passes", pa.array(passes * has_words)).append_column(
        "extra", pa.array(extra)
    )
