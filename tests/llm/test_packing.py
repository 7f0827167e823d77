"""Test that packing places every token exactly once in a near-minimal number of sequences."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelake.llm import packing, queries
from farelake.llm.bpe_vocabulary import TOKEN_DTYPE
from farelake.llm.packing_plan import plan_packing
from farelake.llm.token_pieces import tokenize_into_pieces
from tests.llm.corpus import sort_rows, create_documents_df, make_edge_case_rows, table


def count_sequences(patterns):
    return sum(pattern.repeats for pattern in patterns)


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        if candidate_gaps := [gap for gap in gaps if gap >= length]:
            gaps[gaps.index(min(candidate_gaps))] -= length
        else:
            gaps.append(capacity - length)
    return len(gaps)


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9)))
def test_plan_places_every_piece_exactly_once(counts):
    planned_counts = Counter()
    for pattern in plan_packing(counts, 30):
        assert sum(pattern.lengths) <= 30
        planned_counts.update(pattern.lengths * pattern.repeats)
    assert planned_counts == counts


@pytest.mark.parametrize(
    "lengths", [[10, 8, 6, 6, 5, 5], [11, 10, 8, 5, 5, 3, 3, 3, 6, 6]]
)
def test_pairs_and_triples_fill_gaps_left_by_best_fit(lengths):
    assert count_sequences(plan_packing(Counter(lengths), 20)) == sum(lengths) / 20
    assert best_fit_decreasing(lengths, 20) > sum(lengths) / 20


@pytest.mark.parametrize("middle", [4.0, 6.0, 6.8])
def test_lognormal_lengths_need_no_more_sequences_than_best_fit(middle):
    rng = Random(1)
    lengths = [int(rng.lognormvariate(middle, 0.8)) % 2048 + 1 for _ in range(2000)]
    assert count_sequences(plan_packing(Counter(lengths), 2048)) <= best_fit_decreasing(
        lengths, 2048
    )


def test_plan_stays_compact_for_billions_of_pieces():
    counts = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    patterns = plan_packing(counts, 2048)
    assert len(patterns) < 3 * 2048
    assert count_sequences(patterns) < 1.0001 * sum(map(np.prod, counts.items())) / 2048


def test_packed_token_ids_match_reference_tokenizer(spark, vocabulary, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = [*make_edge_case_rows(), (1, " a" * 63), (2, " a" * 64), (3, " a" * 127)]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = reversed(range(len(ids), 0, -64))
        expected += [
            (doc_id, piece, ids[max(end - 64, 0) : end])
            for piece, end in enumerate(ends)
        ]

    packed_df = packing.pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, rows), vocabulary, 64, 0), 64
    )
    actual = [
        (
            doc_id,
            piece,
            np.frombuffer(sequence.ids, TOKEN_DTYPE)[offset : offset + length].tolist(),
        )
        for sequence in packing.assemble_sequences(packed_df).collect()
        for offset, length, doc_id, piece in sequence.pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_packs_skewed_lengths_and_leaves_invalid_rows_unassigned(spark):
    lengths = [None, 0, -3, 11, *[3] * 600, *range(1, 11), *[7] * 300]
    df = table(
        spark, enumerate(lengths), pa.schema({"rank": pa.int64(), "length": pa.int64()})
    )
    packed = packing.pack_pieces(
        df.withColumns({"offset": F.lit("x"), "lane": F.lit(1)}), 10
    ).collect()
    assert sort_rows((row.rank, row.length) for row in packed) == sort_rows(
        enumerate(lengths)
    )
    assert {row.length for row in packed if row.sequence_id is None} == {
        None,
        0,
        -3,
        11,
    }
    assert_contiguous_packing(
        [row for row in packed if row.sequence_id is not None], 10
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_manifest(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert_contiguous_packing(pieces, 2048)
    assert all(row.length == 2048 for row in pieces if row.piece)
    total_tokens = sum(row.length for row in pieces)
    assert max(row.sequence_id for row in pieces) <= 1.002 * total_tokens / 2048
