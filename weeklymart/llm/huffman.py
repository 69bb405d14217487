"""Canonical, length-limited Huffman coding for arrays of ids.

Bits are written most significant first. A checkpoint is the bit offset at which a block of ids starts, so any block
can be decoded independently of the preceding ones.
"""

from __future__ import annotations

import numpy as np

# A code plus its bit offset within its first byte must fit in 32 bits.
MAX_CODE_LENGTH = 24
_IDS_PER_BATCH = 1 << 16
_BLOCKS_PER_BATCH = 4_096


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to `max_bits` with package-merge (Larmore and Hirschberg, 1990); 0 if unused."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of {max_bits} bits; the most is {MAX_CODE_LENGTH}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    # Each level merges the ids (leaves) with the packages from the level below. Only the leaf mask needs to be stored.
    leaf_masks, weights = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        merged = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(used_ids))
    num_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class Encoder:
    """Canonical Huffman encoder for the given code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray) -> None:
        order = _canonical_order(lengths)
        spans = np.uint64(1) << (64 - lengths[order]).astype(np.uint64)
        # Codes are left-aligned in 64 bits.
        self.lengths = lengths
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = np.cumsum(spans) - spans

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bitstream and a checkpoint for each block of `block_size` ids."""
        words = np.zeros(
            len(ids) * int(self.lengths.max(initial=0)) // 32 + 2, np.uint32
        )
        checkpoints = [np.zeros(0, np.int64)]
        bits_written = 0
        batch_size = max(_IDS_PER_BATCH // block_size, 1) * block_size
        for start in range(0, len(ids), batch_size):
            batch = ids[start : start + batch_size].astype(np.intp)
            lengths = self.lengths[batch]
            if not lengths.all():
                raise ValueError(f"id {batch[lengths == 0][0]} has no code")
            ends = bits_written + np.cumsum(lengths, dtype=np.int64)
            offsets = ends - lengths
            bits_written = int(ends[-1])
            checkpoints.append(offsets[::block_size].copy())

            # Codes starting in the same 32-bit word do not overlap, so their sum is that word and the start of the next.
            word_indices = offsets >> 5
            prefix_sums = np.cumsum(self.codes[batch] >> (offsets & 31).view(np.uint64))
            word_pairs = np.diff(
                prefix_sums[np.append(word_indices[1:] != word_indices[:-1], True)],
                prepend=np.uint64(0),
            )
            words[word_indices[0] : word_indices[-1] + 1] |= (
                word_pairs >> np.uint64(32)
            ).astype(np.uint32)
            words[word_indices[0] + 1 : word_indices[-1] + 2] |= word_pairs.astype(
                np.uint32
            )
        return words[: bits_written // 32 + 1].astype(">u4").tobytes()[
            : (bits_written + 7) // 8
        ], np.concatenate(checkpoints)


class Decoder:
    """Table-driven Huffman decoder. The lookup table maps each bit window to the id and length of its first code."""

    def __init__(self, lengths: np.ndarray) -> None:
        order = _canonical_order(lengths)
        self.bits = int(lengths.max(initial=1))
        entries = (order << 5 | lengths[order]).astype(np.uint32)
        self.table = np.resize(
            np.repeat(entries, 1 << self.bits - lengths[order].astype(np.int64)),
            1 << self.bits,
        )

    def decode(
        self, bitstream: bytes | memoryview, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of `block_size` ids per checkpoint. Values past the last encoded id are padding."""
        padded = bytes(bitstream) + bytes(4)
        # Overlapping 32-bit windows, one per byte offset.
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        ids = np.empty((len(checkpoints), block_size), np.uint32)
        for start in range(0, len(checkpoints), _BLOCKS_PER_BATCH):
            # Blocks are independent, so vectorise across them and decode one id from each per iteration.
            offsets = checkpoints[start : start + _BLOCKS_PER_BATCH].astype(np.int64)
            entries = np.empty((block_size, len(offsets)), np.uint32)
            for entry_row in entries:
                window = lookahead.take(offsets >> 3, mode="clip") << (
                    offsets & 7
                ).astype(np.uint32)
                self.table.take(window >> 32 - self.bits, out=entry_row, mode="clip")
                offsets += entry_row & 31
            ids[start : start + _BLOCKS_PER_BATCH] = entries.T
        ids >>= 5
        return ids


def _canonical_order(lengths: np.ndarray) -> np.ndarray:
    used_ids = np.flatnonzero(lengths)
    return used_ids[np.argsort(lengths[used_ids], kind="stable")]
