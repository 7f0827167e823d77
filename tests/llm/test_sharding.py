"""Test weighted shard assignment, minimal data movement on resharding and contiguous slots."""

import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from farelake.llm import queries, sharding
from farelake.llm.sharding import equal_weights
from tests.llm.corpus import sort_rows, create_documents_df, make_edge_case_rows


@pytest.fixture
def keys(spark):
    return spark.range(20_000).toDF("doc_id")


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_slots)


def test_shard_sizes_are_proportional_to_weights(keys):
    sizes_df = keys.groupBy(
        sharding.shard_for_key("doc_id", {0: 1, 4: 2, 9: 5})
    ).count()
    assert dict(sizes_df.collect()) == pytest.approx(
        {0: 2500, 4: 5000, 9: 12_500}, rel=0.05
    )


def test_resharding_moves_rows_only_to_new_or_upweighted_shard(keys):
    for new_weights, shard, moved_fraction in (equal_weights(9), 8, 1 / 9), (
        equal_weights(8) | {3: 3},
        3,
        0.175,
    ):
        moves_df = (
            sharding.find_shard_moves(keys, equal_weights(8), new_weights)
            .groupBy("to_shard")
            .count()
        )
        assert dict(moves_df.collect()) == pytest.approx(
            {shard: 20_000 * moved_fraction}, rel=0.06
        )


def test_slots_for_edge_cases_and_hot_key_are_independent_of_partitioning(
    spark, tmp_path
):
    rows = [*make_edge_case_rows(), *((7, f"text {number}") for number in range(100))]
    docs = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["slot", "row", "lane"], F.lit("x"))
    )
    assigned_df = sharding.assign_shards(docs, equal_weights(3))
    actual = assigned_df.collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert_contiguous_slots(actual)

    repartitioned_df = sharding.assign_shards(docs.repartition(5), equal_weights(3))
    sharding.write_shards(repartitioned_df, str(tmp_path / "shards"), rows_per_part=40)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(stored_df.select(assigned_df.columns).collect()) == sort_rows(
        actual
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shards(
            create_documents_df(spark, []), equal_weights(2)
        ).collect()
        == []
    )


@pytest.mark.parametrize("weights", [{}, {0: 1, 1: 0}, {0: float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        sharding.shard_for_key("doc_id", weights)


def test_sample_corpus_has_expected_checksums_and_shard_assignments(spark, sample_dir):
    actual = queries.document_shards(spark, sample_dir).collect()
    rows = duckdb.sql(
        f"SELECT doc_id, encode(text) FROM '{sample_dir}/documents.parquet'"
    )
    expected = [
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes))
        for doc_id, text_bytes in rows.fetchall()
    ]
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)
    assert all(row.grown_shard in (row.shard, 8) for row in actual)
    assert_contiguous_slots(actual)
