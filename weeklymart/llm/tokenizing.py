"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# About 80 MB per worker.
MAX_CACHED_WORDS = 500_000
_PROBE_TEXT = "Two  WORDS,\tit's\n\n12 Cafés etc. \r\n".encode()
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("give the tokenizer's folder, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class TextEncoder:
    """Encodes whole texts without special tokens and appends `end_id`.

    The tokenizer definition is serialized with the encoder, so tasks do not need the file.

    Set `by_word` for a case-insensitive tokenizer that discards whitespace and tokenizes each word independently.
    Each worker then tokenizes every distinct word once and caches the result, producing the same ids much faster.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.by_word = by_word
        tokenizer = _load_tokenizer(self.definition)
        self.id_count = max(end_id, *tokenizer.get_vocab().values()) + 1
        # Type code for token ids, valid for both `array` and NumPy.
        self.id_type = "H" if self.id_count <= 1 << 16 else "I"
        self._words: _WordIdCache | None = None

        cache = _WordIdCache(tokenizer, self.id_type)
        if by_word and cache.encode_texts(pa.array([_PROBE_TEXT])).to_pylist() != [
            cache.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                "case or white space matters to this tokenizer, so it cannot be run word by word"
            )

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each UTF-8 text as a packed array of `id_type` token ids."""
        if self._words is None:
            self._words = _WordIdCache(_load_tokenizer(self.definition), self.id_type)
        if self.by_word:
            ids = self._words.encode_texts(texts.cast(pa.binary()))
        else:
            ids = pa.array(map(self._words.encode, texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(
            ids, array(self.id_type, [self.end_id]).tobytes(), b""
        )


def _load_tokenizer(definition: str) -> Tokenizer:
    # Default to single-threaded tokenization, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_piecewise(
    texts: pa.BinaryArray, encode: Callable[[pa.BinaryArray], pa.BinaryArray]
) -> pa.BinaryArray:
    """Split texts on whitespace, encode each distinct piece once, and concatenate the results for each text."""
    split = pc.ascii_split_whitespace(texts.view(pa.string()))
    pieces = split.values.view(pa.binary()).dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            split.offsets, encode(pieces.dictionary).take(pieces.indices)
        ),
        b"",
    )


def _normalise_words(words: pa.BinaryArray) -> pa.BinaryArray:
    """Lowercase plain words and split off a trailing comma or period, so that variants share one cache entry."""
    words = words.view(pa.string())
    normalised = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalised, words
    ).view(pa.binary())


class _WordIdCache(dict):
    """Cache of token ids by word. Evicts the newest entries first (LIFO), since frequent words tend to appear early."""

    LONGEST_WORD = 64
    WORDS_AT_ONCE = 200
    SEPARATOR = b" ~ "

    def __init__(self, tokenizer: Tokenizer, id_type: str) -> None:
        self.tokenizer, self.id_type = tokenizer, id_type

    def encode(self, text: bytes) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return array(self.id_type, encoding.ids).tobytes()

    def encode_texts(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        return _encode_piecewise(
            texts,
            lambda words: _encode_piecewise(_normalise_words(words), self._look_up),
        )

    def _look_up(self, distinct_words: pa.BinaryArray) -> pa.BinaryArray:
        """Return each word's token ids. Cache misses are encoded, and cached unless longer than `LONGEST_WORD`."""
        while len(self) > MAX_CACHED_WORDS:
            self.popitem()
        words = distinct_words.to_numpy(zero_copy_only=False)
        word_ids = list(map(self.get, words))
        miss_indices = [idx for idx, ids in enumerate(word_ids) if ids is None]
        for start in range(0, len(miss_indices), self.WORDS_AT_ONCE):
            batch_indices = miss_indices[start : start + self.WORDS_AT_ONCE]
            batch_words = words[batch_indices].tolist()
            for idx, word, ids in zip(
                batch_indices, batch_words, self._encode_each(batch_words), strict=True
            ):
                word_ids[idx] = ids
                if len(word) <= self.LONGEST_WORD:
                    self[word] = ids
        return pa.array(word_ids, pa.binary())

    def _encode_each(self, words: list[bytes]) -> list[bytes]:
        """Encode the words as one text to amortize call overhead, then split the ids on the separator token."""
        separator_ids = np.frombuffer(self.encode(self.SEPARATOR), self.id_type)
        encoded = self.encode(self.SEPARATOR.join(words))
        id_bytes = separator_ids.itemsize
        split_offsets = id_bytes * np.flatnonzero(
            np.isin(np.frombuffer(encoded, self.id_type), separator_ids, kind="sort")
        )
        if len(separator_ids) != 1 or len(split_offsets) != len(words) - 1:
            return [self.encode(word) for word in words]
        return [
            encoded[start + id_bytes : end]
            for start, end in pairwise(
                [-id_bytes, *split_offsets.tolist(), len(encoded)]
            )
        ]
