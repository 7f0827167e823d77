"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

A single plan covers the whole corpus, so padding does not grow with the number of partitions. Only
a length histogram is collected to the driver; pieces are assigned by their rank within each length.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.grouping import add_group_index
from farelake.llm.packing_plan import PackingPattern, plan_packing
from farelake.sources.storage import materialize

CAPACITY = 2048

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_UNFIT = 0


def _runs(patterns: list[PackingPattern]) -> pa.Table:
    """Map rank ranges to sequences and offsets, with one row per pattern and piece length."""
    runs, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in Counter(pattern.lengths).items():
            end_rank = next_rank[length] + count * pattern.repeats
            runs.append(
                dict(
                    zip(
                        _RUN_COLUMNS,
                        (
                            length,
                            next_rank[length],
                            end_rank,
                            count,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length], offset = end_rank, offset + count * length
        sequence_id += pattern.repeats
    return pa.Table.from_pylist(
        runs, pa.schema(dict.fromkeys(_RUN_COLUMNS, pa.int64()))
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within it, based on `length`.

    Pieces in a sequence are contiguous from offset 0 and fit within `capacity`. The result is
    independent of file layout and partitioning. The input is computed once and shuffled once with
    all its columns; the broadcast plan has a few rows per possible length.

    Rows whose length is null, less than 1 or greater than `capacity` get null in both columns.
    Duplicate rows are each assigned their own position. Empty input returns no rows.
    """
    length = F.col("length").cast("long")
    length_key = (
        F.when(length.between(1, capacity), length).otherwise(_UNFIT).alias("length")
    )
    keyed_df = pieces.drop("sequence_id", "offset").select(
        length_key, F.struct("*").alias("piece")
    )
    materialized_df = materialize(keyed_df)
    length_counts = dict(materialized_df.groupBy("length").count().collect())
    patterns = plan_packing(
        {size: count for size, count in length_counts.items() if size != _UNFIT},
        capacity,
    )
    runs_df = F.broadcast(pieces.sparkSession.createDataFrame(_runs(patterns)))

    ranked_df = add_group_index(materialized_df, "length", length_counts, "rank")
    in_rank_range = (F.col("rank") >= F.col("first_rank")) & (
        F.col("rank") < F.col("end_rank")
    )
    return ranked_df.join(
        runs_df, (ranked_df["length"] == runs_df["length"]) & in_rank_range, "left"
    ).select(
        "piece.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr(
            "first_offset + (rank - first_rank) % per_sequence * piece.length"
        ).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into `ids`, `length` and `pieces` per sequence.

    `pieces` lists `offset`, `length`, `doc_id` and `piece` in order, for building attention masks.
    """
    placement = F.struct("offset", "length", "doc_id", "piece").alias("place")
    sorted_parts = F.sort_array(F.collect_list(F.struct(placement, "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            "length",
            F.col("parts.place").alias("pieces"),
        )
    )
