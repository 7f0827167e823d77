"""Test that BPE encoding matches tiktoken for any chunking and decoding restores the bytes."""

import hashlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.llm import byte_bpe, queries
from farelake.llm.bpe_vocabulary import TOKEN_DTYPE, Encoder, Vocabulary
from farelake.llm.pre_tokens import PreTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_documents_df,
    make_edge_case_rows,
    table,
)

FRAGMENTS = [*" \n\t'\u00a0\u2003😀é漢.17", "  ", "'re", "'ll", "s", "the"]
FRAGMENTS += ["aaaa", "=" * 30, "ab" * 30]
# Two letters and a digit added in Unicode 17.
FRAGMENTS += [*"\ua7ce\U000323b0\U00011de0"]


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(PreTokenizer(vocabulary.pattern), **vocabulary.tables())


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_encoder_matches_tiktoken(encoder, expected_ids, texts):
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    actual = [np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded]
    assert actual == list(map(expected_ids, texts))


def test_encoder_matches_tiktoken_on_assigned_unicode_planes(encoder, expected_ids):
    characters = [
        chr(codepoint)
        for codepoint in range(0x40000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        "'s ".join(characters[start : start + 4096])
        for start in range(0, 0x40000, 4096)
    ]
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    actual = (np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded)
    assert not [
        ord(text[0]) for text, ids in zip(texts, actual) if ids != expected_ids(text)
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    rows = [*make_edge_case_rows(), (1, "=" * 70_000 + " end")]
    docs = create_documents_df(spark, rows).withColumns(
        {"ids": F.lit("extra"), "scans": F.lit(1)}
    )
    decoded_col = byte_bpe.decode("ids", vocabulary)
    encoded_df = byte_bpe.encode(docs, vocabulary).withColumn("decoded", decoded_col)
    expected = [
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(7, 0), (16, 9)])
def test_chunk_boundaries_do_not_affect_encoding(
    spark, vocabulary, expected_ids, chunk_chars, overlap
):
    rng = np.random.default_rng(chunk_chars)
    random_texts = ("".join(rng.choice(FRAGMENTS, 60)) for _ in range(60))
    rows = list(enumerate([*EDGE_CASE_TEXTS, *random_texts]))
    rows += [rows[-1], (rows[-1][0], rows[-2][1]), (None, rows[-3][1])]
    encoded_df = byte_bpe.encode(
        create_documents_df(spark, rows), vocabulary, chunk_chars, overlap
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (doc_id, expected_ids(text)) for doc_id, text in rows
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    id_lists = [
        None,
        [],
        [lead_byte_id],
        [lead_byte_id, None],
        [-1],
        [lead_byte_id, 10**6],
        [lead_byte_id, lead_byte_id],
    ]
    df = table(spark, zip(id_lists), pa.schema({"ids": pa.list_(pa.int32())}))
    actual = [row[0] for row in df.select(byte_bpe.decode("ids", vocabulary)).collect()]
    assert actual == [None, b"", b"\xc3", None, None, None, b"\xc3\xc3"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert byte_bpe.encode(create_documents_df(spark, []), vocabulary).collect() == []


def test_both_file_formats_load_same_vocabulary(tokenizer_dir, vocabulary):
    assert (
        Vocabulary.from_tokenizer_file(tokenizer_dir / "byte_bpe_50k.json")
        == vocabulary
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.from_tokenizer_file(tokenizer_dir / "word_bpe_49k.json")


def test_sample_corpus_digests_match_reference(spark, sample_dir, expected_ids):
    def compute_digests(doc_id, text):
        ids = expected_ids(text)
        payloads = " ".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    rows = duckdb.sql(
        f"SELECT doc_id, text FROM '{sample_dir}/documents.parquet'"
    ).fetchall()
    actual = queries.token_digests(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(compute_digests(*row) for row in rows)
