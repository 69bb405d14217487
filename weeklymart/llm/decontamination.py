"""Detect benchmark contamination in documents with q-gram filtering (Rasmussen, Stoye and Myers, RECOMB 2005).

If a window of `w` characters occurs in a text with at most `k` edits, the two share at least `w + 1 - q (k + 1)`
q-grams, all on `k + 1` adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal bands, and
only the windows and bands that reach this threshold are aligned. The filter has no false negatives. A quotation of
short words can be shorter than any window, so exact word n-grams are also looked up by hash.

The benchmark is indexed and broadcast in blocks of bounded size, and the search never shuffles the documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.llm.grams import BREAK, NormalisedTexts, NGramSet, expand_ranges
from weeklymart.llm.rows import drop_rows_by_identity, identity
from weeklymart.llm.tasks import prepare_for_udf, map_texts, broadcast_value, to_utf8
from weeklymart.operators.frames import union_all
from weeklymart.operators.running import running_sums
from weeklymart.sources.scratch import materialize

BLOCK_BYTES = 2_000_000
MATCH = pa.struct(
    {
        "item_id": pa.int64(),
        "edits": pa.int32(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_HITS_AT_ONCE = 1_000_000
_WINDOWS_AT_ONCE = 8_192


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item against a text.

    A text matches if it contains any `window` consecutive characters of the item with at most `edits` edits, or
    `words` consecutive words of the item exactly, regardless of their length.

    Case, punctuation and whitespace are ignored. An item shorter than `window` is treated as a single window, and its
    edit budget drops by one for every `q` missing characters, rounded up. Items under `min_chars` are too short to
    indicate contamination and never match.
    """

    window: int = 80
    edits: int = 8
    q: int = 8
    min_chars: int = 24
    words: int = 13

    def __post_init__(self) -> None:
        if self.q < 1 or self.edits < 0 or self.shared_grams < 1:
            raise ValueError(
                "the window must hold at least edits + 1 q-grams side by side"
            )
        if self.min_chars < self.window - self.q * self.edits:
            raise ValueError("min_chars must be at least window - q * edits")
        if self.words < 1:
            raise ValueError("a run must hold at least one word")

    @property
    def shared_grams(self) -> int:
        """The minimum number of q-grams that a matching window shares with the text."""
        return self.window + 1 - self.q * (self.edits + 1)

    @property
    def band_bits(self) -> int:
        """Log2 of the band width in diagonals. Bands overlap by half, so every match fits entirely within one."""
        return max(self.edits - 1, 0).bit_length() + 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per pair of document row and matching benchmark item (`item_id`, `text`).

    The output columns are `doc_id`, `item_id`, `edits` (the minimum over all windows), `coverage` (the fraction of the
    item covered by matching windows), and `start` and `end` (the span of those windows in the text, in code points,
    accurate to within their edit distance).

    Null or empty texts on either side never match, and long texts are not truncated. Null IDs pass through. Duplicate
    documents are each reported, while duplicate items are deduplicated. Tied items are all reported, and if an item
    occurs twice, its span covers both occurrences. Other columns are ignored, and the result is empty if either input
    is. A benchmark larger than `block_bytes` requires one pass over the documents per block.
    """
    prepared = prepare_for_udf(documents.select("doc_id", "text"), "doc_id")
    blocks = _split_benchmark(benchmark, block_bytes)
    block_matches = (
        prepared.select("doc_id", F.inline(_match_benchmark_block(block, tolerance)))
        for block in blocks
    )
    return (
        next(block_matches)
        if len(blocks) == 1
        else union_all(materialize(df, "matches") for df in block_matches)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents that `find_contamination` would report, preserving all columns.

    With multiple blocks, each pass materializes only the keys of contaminated documents, and a single join drops them.
    """
    prepared = prepare_for_udf(documents, "doc_id")
    blocks = _split_benchmark(benchmark, block_bytes)
    match_conditions = (
        F.size(_match_benchmark_block(block, tolerance)) > 0 for block in blocks
    )
    if len(blocks) == 1:
        return prepared.filter(~next(match_conditions))
    # Run the passes sequentially so that a worker holds only one index at a time.
    contaminated = union_all(
        materialize(prepared.filter(has_match).select(identity()), "leaked")
        for has_match in match_conditions
    )
    return drop_rows_by_identity(documents, contaminated)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into one or more blocks of at most `block_bytes` plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("long"), to_utf8("text").alias("text")
    ).distinct()
    item_bytes = F.length("text") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    items_with_offsets = running_sums(items, {"end": item_bytes}, ["item_id", "text"])
    block_id = F.floor((F.col("end") - 1) / block_bytes)
    return [
        items_with_offsets.filter(block_id == i)
        for i in range(math.ceil(total_bytes / block_bytes))
    ]


def _match_benchmark_block(block: DataFrame, tolerance: MatchTolerance) -> Column:
    items = block.select("item_id", "text").toArrow()
    index = broadcast_value(
        block.sparkSession,
        QGramIndex(items["item_id"].to_pylist(), items["text"].to_pylist(), tolerance),
    )
    return map_texts("text", lambda texts: index.value.matches(texts), pa.list_(MATCH))


class QGramIndex:
    """Inverted index from each q-gram to its positions in the concatenated benchmark items."""

    def __init__(
        self, item_ids: list[int | None], texts: list[bytes], tolerance: MatchTolerance
    ) -> None:
        self.item_ids = item_ids
        self.tolerance = tolerance
        items = NormalisedTexts(texts)
        self.codes = items.codes
        self.starts = items.starts[:-1] + 1
        self.ends = items.starts[1:] - 2
        self.windows = np.minimum(self.ends - self.starts, tolerance.window)
        self.budgets = (
            tolerance.edits + (self.windows - tolerance.window) // tolerance.q
        )

        is_eligible = self.ends - self.starts >= tolerance.min_chars
        positions, _ = expand_ranges(
            self.starts[is_eligible], self.ends[is_eligible] - tolerance.q + 1
        )
        hashes = items.hashes(tolerance.q)[positions]
        order = np.argsort(hashes)
        self.grams = NGramSet(hashes)
        self.positions = positions[order]
        self.firsts = np.append(
            np.searchsorted(hashes[order], self.grams.hashes), len(order)
        )

        positions, _, hashes = items.word_runs(tolerance.words)
        order = np.flatnonzero(is_eligible[items.text_at(positions)])
        order = order[np.argsort(hashes[order])]
        self.runs = NGramSet(hashes[order])
        self.run_positions = positions[order]
        self.run_firsts = np.append(
            np.searchsorted(hashes[order], self.runs.hashes), len(order)
        )

    def matches(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return a list for each text, with one `MATCH` tuple per matching item."""
        normalised = NormalisedTexts(texts)
        text_positions, gram_ids = self.grams.find(normalised.hashes(self.tolerance.q))
        verified = [self._quoted_runs(normalised)]
        for batch in self._parts(text_positions, gram_ids):
            candidates = self._filter(
                normalised, text_positions[batch], gram_ids[batch]
            )
            for start in range(0, candidates.shape[1], _WINDOWS_AT_ONCE):
                verified.append(
                    self._align(
                        normalised, *candidates[:, start : start + _WINDOWS_AT_ONCE]
                    )
                )
        return self._summarise(normalised, np.concatenate(verified, axis=1))

    def _quoted_runs(self, normalised: NormalisedTexts) -> np.ndarray:
        """Find word n-grams shared by the texts and the items, and return them as aligned windows with zero edits."""
        text_positions, lengths, hashes = normalised.word_runs(self.tolerance.words)
        hits, ngram_ids = self.runs.find(hashes)
        postings, range_indices = expand_ranges(
            self.run_firsts[ngram_ids], self.run_firsts[ngram_ids + 1]
        )
        start = self.run_positions[postings]
        text_start = text_positions[hits[range_indices]]
        length = lengths[hits[range_indices]]
        item = np.searchsorted(self.starts, start, side="right") - 1
        return np.stack(
            [
                normalised.text_at(text_start),
                item,
                start,
                np.zeros_like(start),
                text_start + length,
                length,
            ]
        )

    def _parts(self, text_positions: np.ndarray, gram_ids: np.ndarray) -> list[slice]:
        """Split the shared q-grams into batches with a bounded hit count, overlapping by the maximum match length."""
        cumulative_hits = np.cumsum(self.firsts[gram_ids + 1] - self.firsts[gram_ids])
        boundaries = [
            *np.flatnonzero(np.diff(cumulative_hits // _HITS_AT_ONCE, prepend=-1)),
            len(text_positions),
        ]
        return [
            slice(start, end + self.tolerance.window + self.tolerance.edits)
            for start, end in pairwise(boundaries)
        ]

    def _filter(
        self,
        normalised: NormalisedTexts,
        text_positions: np.ndarray,
        gram_ids: np.ndarray,
    ) -> np.ndarray:
        """Return (text, item, window start, first diagonal) for each window and band with enough shared q-grams."""
        window = self.tolerance.window
        q = self.tolerance.q
        min_shared = self.tolerance.shared_grams
        postings, range_indices = expand_ranges(
            self.firsts[gram_ids], self.firsts[gram_ids + 1]
        )
        item_positions = self.positions[postings]
        diagonals = text_positions[range_indices] - item_positions

        # Bit-pack each hit into one integer: band, position in the items, and diagonal within the band.
        diagonal_bits = self.tolerance.band_bits
        position_bits = (len(self.codes) + window).bit_length()
        diagonal_mask = (1 << diagonal_bits) - 1
        position_mask = (1 << position_bits) - 1
        candidates = []
        for shift in (0, 1 << diagonal_bits - 1):
            shifted = diagonals + shift
            hits = np.sort(
                (
                    (shifted >> diagonal_bits << position_bits | item_positions)
                    << diagonal_bits
                )
                | (shifted & diagonal_mask)
            )
            keys = hits >> diagonal_bits
            lookahead_keys = keys[min_shared - 1 :]
            dense_starts = np.flatnonzero(
                lookahead_keys - keys[: len(lookahead_keys)] <= window - q
            )

            first = keys[dense_starts] & position_mask
            last = lookahead_keys[dense_starts] & position_mask
            band = (keys[dense_starts] >> position_bits << diagonal_bits) - shift
            text = normalised.text_at(
                first + band + (hits[dense_starts] & diagonal_mask)
            )
            item = np.searchsorted(self.starts, first, side="right") - 1
            begin = np.maximum(last + q - self.windows[item], self.starts[item])
            end = np.minimum(first, self.ends[item] - self.windows[item]) + 1
            # Consecutive regions in a band overlap, so emit each window only from the first region that contains it.
            continuations = (
                np.flatnonzero((band[1:] == band[:-1]) & (text[1:] == text[:-1])) + 1
            )
            begin[continuations] = np.maximum(
                begin[continuations], end[continuations - 1]
            )
            starts, regions = expand_ranges(begin, end)
            candidates.append(
                np.stack([text[regions], item[regions], starts, band[regions]])
            )
        return np.concatenate(candidates, axis=1)

    def _align(
        self,
        normalised: NormalisedTexts,
        text: np.ndarray,
        item: np.ndarray,
        start: np.ndarray,
        band: np.ndarray,
    ) -> np.ndarray:
        """Verify candidate windows with banded edit distance.

        Returns (text, item, window start, edits, end in the text, length) for each window within its edit budget.
        """
        width = 1 << self.tolerance.band_bits
        length = self.windows[item]
        item_codes = self.codes.take(
            start + np.arange(length.max())[:, None], mode="clip"
        )
        text_positions = start + band + np.arange(length.max() + width)[:, None]
        in_bounds = (text_positions >= normalised.starts[text]) & (
            text_positions < normalised.starts[text + 1]
        )
        text_codes = np.where(
            in_bounds, normalised.codes.take(text_positions, mode="clip"), BREAK
        )

        # Vectorised across windows, one character per iteration. `cost` has a row for each diagonal of the band.
        cost, final_cost = np.zeros((2, width, len(start)), np.int16)
        distinct_lengths = set(length.tolist())
        for row in range(length.max()):
            prev_cost = cost
            cost = cost + (text_codes[row : row + width] != item_codes[row])
            np.minimum(cost[:-1], prev_cost[1:] + 1, out=cost[:-1])
            for gap in (1 << bit for bit in range(self.tolerance.band_bits)):
                np.minimum(cost[gap:], cost[:-gap] + gap, out=cost[gap:])
            if row + 1 in distinct_lengths:
                np.copyto(final_cost, cost, where=length == row + 1)
        edits = final_cost.min(axis=0)
        end = start + band + length + final_cost.argmin(axis=0)
        return np.stack([text, item, start, edits, end, length])[
            :, edits <= self.budgets[item]
        ]

    def _summarise(
        self, normalised: NormalisedTexts, windows: np.ndarray
    ) -> list[list[tuple]]:
        windows = windows[:, np.lexsort(windows[2::-1])]
        group_starts = np.flatnonzero(np.diff(windows[:2], prepend=-1).any(axis=0))
        matches = [[] for _ in normalised.starts[1:]]
        for group_start, group_end in pairwise([*group_starts, windows.shape[1]]):
            (text, item), (starts, edits, ends, lengths) = (
                windows[:2, group_start],
                windows[2:, group_start:group_end],
            )
            running_max_end = np.maximum.accumulate(starts + lengths)
            covered_chars = np.minimum(
                np.diff(running_max_end, prepend=starts[0]), lengths
            ).sum()
            coverage = covered_chars / (self.ends[item] - self.starts[item])
            span = [(ends - lengths).min(), ends.max() - 1]
            span = np.clip(
                span, normalised.starts[text] + 1, normalised.starts[text + 1] - 3
            )
            start, last = normalised.original_offsets(span).tolist()
            matches[text].append(
                (
                    self.item_ids[item],
                    int(edits.min()),
                    float(coverage),
                    start,
                    last + 1,
                )
            )
        return matches
