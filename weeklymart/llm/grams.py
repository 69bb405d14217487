"""Vectorised character n-gram extraction for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

BREAK, SPACE = 0, ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NormalisedTexts:
    """Lowercased texts, with each run of characters other than letters, marks and digits collapsed to one space.

    `codes` holds the concatenated code points of all texts. Text `i` starts at `starts[i]`, is padded with a space on
    both sides and is terminated by `BREAK`.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        padded = [f" {text.decode(errors='replace')}  " for text in texts]
        raw_codes = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self._raw_starts = np.cumsum([0, *map(len, padded)])

        translation_table = np.zeros(raw_codes.max(initial=SPACE) + 1, np.uint32)
        translation_table[raw_codes] = SPACE
        for code in np.flatnonzero(translation_table).tolist():
            if unicodedata.category(chr(code))[0] in "LMN":
                translation_table[code] = ord(chr(code).lower()[0])
        codes = translation_table[raw_codes]
        codes[self._raw_starts[1:] - 1] = BREAK

        is_non_space = codes != SPACE
        self._origins = np.flatnonzero(is_non_space | np.roll(is_non_space, 1))
        self.codes = codes[self._origins]
        self.starts = np.searchsorted(self._origins, self._raw_starts)

    def hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each position. Only the high bits are well mixed."""
        codes = np.concatenate(
            [self.codes, np.zeros(length, np.uint32)], dtype=np.uint64
        )
        hashes = np.zeros(len(self.codes), np.uint64)
        for offset in range(length):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes

    def within_texts(self, length: int) -> np.ndarray:
        """Return a mask of the positions whose n-gram does not cross a text boundary."""
        mask = np.ones(len(self.codes), bool)
        mask[np.maximum(self.starts[1:, None] - np.arange(1, length + 1), 0)] = False
        return mask

    def within_words(self, length: int) -> np.ndarray:
        """Return a mask of the positions whose n-gram fits within one word and its trailing space."""
        is_word_char = self.codes > SPACE
        mask = is_word_char.copy()
        for offset in range(1, length - 1):
            mask[:-offset] &= is_word_char[offset:]
        return mask

    def word_starts(self) -> np.ndarray:
        """Return the position of each word's first character."""
        return np.flatnonzero((self.codes[:-1] == SPACE) & (self.codes[1:] > SPACE)) + 1

    def word_runs(self, num_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, length and 64-bit hash of every shingle of `num_words` words within a single text."""
        starts = self.word_starts()
        ends = np.flatnonzero((self.codes[:-1] > SPACE) & (self.codes[1:] == SPACE)) + 1
        lengths = ends - starts
        num_shingles = max(len(starts) - num_words + 1, 0)
        chars = self.codes[self.codes > SPACE]
        word_offsets = np.cumsum(lengths) - lengths
        powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_MULTIPLIER))
        word_hashes = np.add.reduceat(
            chars * powers[np.arange(len(chars)) - np.repeat(word_offsets, lengths)],
            word_offsets,
        )
        # Mix each word's hash; otherwise characters could move between words without changing the sum.
        word_hashes ^= word_hashes >> np.uint64(32)
        hashes = np.zeros(num_shingles, np.uint64)
        for offset in range(num_words):
            hashes += word_hashes[offset : offset + num_shingles]
            hashes *= _HASH_MULTIPLIER
        text_indices = self.text_at(starts)
        valid_indices = np.flatnonzero(
            text_indices[:num_shingles] == text_indices[num_words - 1 :]
        )
        return (
            starts[valid_indices],
            ends[valid_indices + num_words - 1] - starts[valid_indices],
            hashes[valid_indices],
        )

    def stems(self, min_length: int, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of each word prefix in the length range. Whole words include a trailing space."""
        positions, prefixes = self.word_starts(), []
        hashes = np.full(len(positions), SPACE, np.uint64) * _HASH_MULTIPLIER
        for length in range(1, max_length + 1):
            codes = self.codes[positions + (length - 1)]
            hashes = (hashes + codes) * _HASH_MULTIPLIER
            if length >= min_length:
                prefixes.append((positions, hashes))
            active_indices = np.flatnonzero(codes != SPACE)
            positions = positions[active_indices]
            hashes = hashes[active_indices]
        return tuple(np.concatenate(column) for column in zip(*prefixes))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def original_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Map each position to its code point offset in the original text, before normalisation."""
        return self._origins[positions] - self._raw_starts[self.text_at(positions)] - 1


class NGramSet:
    """Sorted, distinct n-gram hashes with a Bloom-style prefilter that quickly rejects most non-members."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        filter_bits = len(self.hashes).bit_length() + 4
        self._shift = np.uint64(64 - filter_bits)
        self._possible = np.zeros(1 << filter_bits, bool)
        self._possible[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of the `hashes` found in the set, and their indices in the set."""
        positions = np.flatnonzero(
            self._possible[(hashes >> self._shift).view(np.int64)]
        )
        set_indices = np.minimum(
            np.searchsorted(self.hashes, hashes[positions]), len(self) - 1
        )
        is_match = self.hashes[set_indices] == hashes[positions]
        return positions[is_match], set_indices[is_match]


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every integer in each range [start, end), along with the index of the range it came from."""
    counts = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
        range_indices,
    )
