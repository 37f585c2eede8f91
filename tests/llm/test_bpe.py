"""Tests for byte-level BPE: parity with tiktoken and the tokenizers library, and encode/decode round trips."""

import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import Encoder, decode, encode
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_clashing_columns,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "\0",
    "'s",
    "'",
    "ll",
    "the",
    "A",
    "é",
]
FRAGMENTS += ["7", "2024", ".", "...", "—", "日本", "🪁", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text("ab \n."),
    max_size=6,
)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir) -> Encoder:
    return Encoder.from_file(tokenizer_dir / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    entries = map(
        bytes.split, (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


@settings(deadline=None, max_examples=600)
@given(TEXTS)
def test_pretokenization_preserves_ids_and_offsets(
    encoder, expected_ids, library, texts
):
    batch = pa.array(texts, pa.string())
    ids, bounds = encoder.ids(batch)
    offsets = list(zip(*encoder.offsets(batch, ids, bounds), strict=True))
    for text, start, stop in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[start:stop].tolist() == expected_ids(text)
        assert (
            offsets[start:stop]
            == library.encode(text, add_special_tokens=False).offsets
        )


def test_cache_eviction_preserves_ids(tokenizer_dir, expected_ids, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.bpe._CACHE_SLOTS", 4)
    encoder = Encoder.from_file(tokenizer_dir / "byte_bpe_50k.json")
    for text in [
        "one two three four five six",
        "six five <|endoftext|>",
        "one two three four five six",
    ]:
        assert encoder.ids(pa.array([text]))[0].tolist() == expected_ids(text)
    assert len(encoder.known_words) < 10


def test_edge_case_rows_round_trip(spark, encoder, expected_ids):
    encoded_df = encode(
        with_clashing_columns(make_documents_df(spark, make_edge_case_rows())), encoder
    )
    assert_rows_equal(
        decode(encoded_df, encoder).select("doc_id", "ids", "decoded_text"),
        [
            (doc_id, expected_ids(text or ""), text or "")
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_decode_preserves_bytes_of_partial_characters(spark, encoder, expected_ids):
    ids = expected_ids("a🪁")
    rows = [
        (1, ids[:-1], "old"),
        (2, ids[-1:], "old"),
        (3, None, "old"),
        (4, [None, *ids], "old"),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "part int, ids array<int>, decoded_text string"),
        encoder,
    )
    prefix_row, suffix_row, null_row, full_row = sorted(decoded_df.collect())
    assert prefix_row.decoded_bytes + suffix_row.decoded_bytes == "a🪁".encode()
    assert [row.decoded_text for row in (prefix_row, null_row, full_row)] == [
        "a\ufffd",
        "",
        "a🪁",
    ]
    with pytest.raises(PythonException, match="out of bounds"):
        decode(spark.sql("SELECT array(99999) AS ids"), encoder).collect()


def test_rejects_lossy_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        Encoder.from_file(tokenizer_dir / "word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark, encoder):
    assert (
        decode(encode(make_documents_df(spark, []), encoder), encoder).collect() == []
    )


def test_query_digests_match_tiktoken(spark, corpus_dir, expected_ids):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (doc_id, text, expected_ids(text))
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text), len(text))
        for doc_id, text, ids in rows
    ]
    assert_rows_equal(queries.byte_bpe(spark, corpus_dir), expected)
