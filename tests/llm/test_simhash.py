"""Compare SimHash fingerprints and groups with a brute-force reference implementation."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from farelake.llm import gray_index, queries, simhash
from farelake.llm.components import connected_components
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    find_connected_components,
    table,
)

FINGERPRINT_SCHEMA = pa.schema({"id": pa.int64(), "code": pa.int64()})


def compute_reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_groups(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def generate_near_duplicates():
    rng = Random(5)
    originals = [generate_text(rng, 1500) for _ in range(4)]
    variants = [
        f"{text} {generate_text(rng, length)}"
        for text in originals
        for length in (1, 2, 5, 9, 400)
    ]
    return list(
        enumerate(
            [*originals, *variants, originals[0].upper(), *["so many copies"] * 40]
        )
    )


def test_groups_match_brute_force(spark):
    rows = generate_near_duplicates() + make_edge_case_rows()
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in rows
    }
    groups = compute_reference_groups(
        {doc_id: code for doc_id, code in fingerprints.items() if doc_id is not None}
    )
    assert len(set(groups.values())) < len(set(fingerprints.values())) - 5

    docs_df = create_documents_df(spark, rows).withColumns(
        {"code": F.lit(1), "component_id": F.lit("x")}
    )
    actual = simhash.group_near_duplicates(docs_df).collect()
    expected = [
        (doc_id, fingerprints[doc_id], groups.get(doc_id)) for doc_id, _ in rows
    ]
    assert sort_rows(
        (doc_id, code % 2**64, group) for doc_id, code, group in actual
    ) == sort_rows(expected)


@pytest.mark.parametrize(("distance", "page_size"), [(3, 24), (6, 200)])
def test_index_preserves_connectivity_across_pages(spark, distance, page_size):
    rng = Random(distance)
    unsigned_codes = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(550):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        unsigned_codes.append(
            rng.choice(unsigned_codes) ^ sum(1 << bit for bit in flipped_bits)
        )
    codes = dict(
        enumerate(
            np.array(list(set(unsigned_codes)), np.uint64).view(np.int64).tolist()
        )
    )
    codes_df = table(spark, codes.items(), FINGERPRINT_SCHEMA)
    edges_df = gray_index.find_spanning_edges(codes_df, len(codes), distance, page_size)
    assert find_connected_components(
        codes, edges_df.collect()
    ) == compute_reference_groups(codes, distance)


def test_dense_group_yields_one_spanning_tree_per_half(spark):
    codes = [1 << bit for bit in range(63)]
    assert (
        gray_index.find_spanning_edges(
            table(spark, enumerate(codes), FINGERPRINT_SCHEMA), 63, 3
        ).count()
        == 2 * 62
    )


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes = [
        row.id
        for row in spark.range(64).orderBy(gray_index.gray_rank(F.col("id"))).collect()
    ]
    assert {(a ^ b).bit_count() for a, b in zip(codes, codes[1:])} == {1}


def test_connected_components_of_chain_and_star_across_partitions(spark):
    chain = Random(2).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 160)), (7, 7)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(
        table(spark, [*edges, (None, 3)], FINGERPRINT_SCHEMA).repartition(3), 45
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A  B"),
        (5, "c"),
        (5, "c"),
        (7, None),
        (6, ""),
        (None, "c"),
        (9, "d"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        create_documents_df(spark, rows).withColumn("row", F.lit(1))
    )
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[i] for i in (1, 2, 5, 6, 7)]
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    actual = queries.simhash_groups(spark, sample_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in actual)
    expected = compute_reference_groups(
        {row.doc_id: int(row.fingerprint, 16) for row in actual}
    )
    assert {row.doc_id: row.component_id for row in actual} == expected
