"""Tests for Huffman coding and token files, checked against the reference tokenizer. Some files are corrupted on purpose."""

import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import random_text, stored_rows, table
from tests.support import collect_sorted_rows
from weeklymart.llm import queries
from weeklymart.llm.huffman import Decoder, Encoder, code_lengths
from weeklymart.llm.token_files import MANIFEST, read_token_files, write_token_files
from weeklymart.llm.tokenizing import TextEncoder, get_tokenizer_path

EDGE_CASE_WORDS = ["'s", "'S", "The", "ß", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        get_tokenizer_path(queries.TOKENIZER), queries.END_ID, by_word=True
    )


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 1_000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    codes = (
        code
        for code in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in code) <= 1
    )
    lengths = code_lengths(np.array([0, *counts]), max_bits)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:].astype(float)).sum() == 1
    )
    assert lengths[1:] @ counts == min(
        sum(map(int.__mul__, code, counts)) for code in codes
    )


def test_codes_are_canonical():
    encoded, checkpoints = Encoder(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.array([0, 1, 2, 3]), 2
    )
    assert encoded == bytes([0b10_0_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@pytest.mark.parametrize(
    "count, kinds, max_bits",
    [(1, 1, 1), (700, 1, 8), (999, 256, 8), (200_000, 70_000, 24)],
)
def test_blocks_decode_independently(count, kinds, max_bits):
    ids = np.random.default_rng(0).zipf(1.3, count) % kinds
    lengths = code_lengths(np.bincount(ids) ** 2, max_bits)
    encoded, checkpoints = Encoder(lengths).encode(ids, 7)
    assert len(encoded) == -(-int(lengths[ids].sum()) // 8)
    assert np.array_equal(
        Decoder(lengths).decode(encoded, checkpoints[::-1], 7)[::-1].ravel()[:count],
        ids,
    )


def test_rejects_insufficient_max_bits_and_unknown_ids():
    with pytest.raises(ValueError, match="cannot have codes"):
        code_lengths(np.ones(5, np.int64), 2)
    with pytest.raises(ValueError, match="no code"):
        Encoder(np.array([1, 0], np.uint8)).encode(np.array([1]), 4)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=3)
        | st.sampled_from([*" \n\x0b\x1c\u00a0\u0301ΑΣ~.,ÉW\u030a", *EDGE_CASE_WORDS])
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    encoder, plain_ids, fragments
):
    (ids,) = encoder.encode(
        pa.array([b"skipped", "".join(fragments).encode()])[1:]
    ).to_pylist()
    assert (
        np.frombuffer(ids, encoder.id_type).tolist()
        == plain_ids("".join(fragments)).tolist()
    )


def test_whitespace_preserving_tokenizer_requires_full_text_mode():
    path = get_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(path, 0, by_word=True)
    (ids,) = TextEncoder(path, 70_000).encode(pa.array([b"a  b"])).to_pylist()
    assert np.frombuffer(ids, np.uint32).tolist() == [
        *Tokenizer.from_file(path).encode("a  b").ids,
        70_000,
    ]


def test_edge_case_rows_round_trip_in_order_across_files(
    spark_as_if_large, tmp_path, encoder, plain_ids
):
    rows = [
        (None, "first"),
        (-5, None),
        (0, ""),
        *[(1, "É 𝔸 <|endoftext|>")] * 20,
        (2, random_text(0, 40_000)),
    ]
    rows += [(3 + n, random_text(n)) for n in range(50)]
    write_token_files(
        table(spark_as_if_large, "documents", rows[::-1]),
        str(tmp_path),
        encoder,
        12,
        16,
        file_ids=500,
    )
    actual = collect_sorted_rows(
        read_token_files(spark_as_if_large, str(tmp_path)),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    expected_ids = [plain_ids(text) for _, text in rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert actual == [
        (offset, row[0], len(ids), ids.tobytes())
        for offset, row, ids in zip(offsets, rows, expected_ids)
    ]
    assert len(list(tmp_path.glob("*.huf"))) > 8


def test_existing_corrupt_or_incomplete_output_raises(spark, tmp_path, encoder):
    documents = table(spark, "documents", [(1, "text")])
    write_token_files(documents, str(tmp_path), encoder)
    with pytest.raises(FileExistsError):
        write_token_files(documents, str(tmp_path), encoder)

    (token_file,) = tmp_path.glob("*.huf")
    token_file.write_bytes(token_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()
    for path, message in (
        (token_file, "0 token files"),
        (tmp_path / MANIFEST, "not written to the end"),
    ):
        path.unlink()
        with pytest.raises(FileNotFoundError, match=message):
            read_token_files(spark, str(tmp_path))


def test_empty_input_returns_empty_token_stream(spark, tmp_path):
    assert queries.write_and_audit_tokens(
        table(spark, "documents", []), str(tmp_path / "new")
    ).isEmpty()


def test_sample_data_checksums_match_reference_tokenizer(
    spark, sample_tables, plain_ids
):
    ids = {
        row["doc_id"]: plain_ids(row["text"])
        for row in stored_rows(sample_tables, "documents")
    }
    offsets = accumulate((len(ids[doc_id]) for doc_id in sorted(ids)), initial=0)
    expected = [
        (doc_id, offset, len(ids[doc_id]), zlib.crc32(ids[doc_id]))
        for doc_id, offset in zip(sorted(ids), offsets)
    ]
    assert collect_sorted_rows(queries.token_stream(spark, sample_tables)) == expected
