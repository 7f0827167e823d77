"""Near-duplicate detection on embeddings using an exact range join.

Pivots partition the vectors into cells. Vectors close to a boundary are replicated to the
neighbouring cell, and each cell is joined independently. Pivot selection affects only the cost,
not the result. Clustered vectors need little replication. Uniformly distributed high-dimensional
vectors are close to every boundary, which makes the cost quadratic, as for any exact method.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import is_finite
from farelake.llm import pivots
from farelake.llm.components import UnionFind, connected_components
from farelake.llm.grouping import skew_aware_join, hash_key
from farelake.sources.storage import materialize, materialize_with_metrics

MIN_COSINE = 0.9

_TILE_ROWS = 256
_BLOCKS_PER_LANE = 4

# Target average cell size as a fraction of the block size, so most cells fit in one block.
_CELL_FILL_FACTOR = 0.8

# Bound on the floating-point error of matrix multiplication, which varies with the matrix shapes.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class JoinSizing:
    """Partitioning settings for the join. None of them affects the result.

    The join uses about one pivot per `block_size` vectors, clamped between `min_pivots` and
    `max_pivots` and chosen from a sample of `sample_per_pivot` vectors per pivot. In larger cells,
    the build side is split into blocks of `block_size`, and the probe side into buckets (`lane`)
    four times that size. Each task holds one block and one bucket.
    """

    block_size: int = 8192
    min_pivots: int = 8
    max_pivots: int = 2048
    sample_per_pivot: int = 16


def _assign_cells(
    distinct_df: DataFrame, min_cosine: float, sizing: JoinSizing
) -> DataFrame:
    vector_count = distinct_df.count()
    cell_count = math.ceil(vector_count / (_CELL_FILL_FACTOR * sizing.block_size))
    pivot_count = min(max(cell_count, sizing.min_pivots), sizing.max_pivots)
    sample_size = pivot_count * sizing.sample_per_pivot
    sampled_df = distinct_df.filter(
        F.pmod("key.low", F.lit(vector_count // (2 * sample_size) + 1)) == 0
    )
    sample = sampled_df.orderBy("key").limit(sample_size).toArrow()["vector"]
    pivot_vectors = pivots.choose_pivots(sample.combine_chunks(), pivot_count)

    @F.arrow_udf("home long, visits array<long>")
    def route(vectors: pa.Array) -> pa.Array:
        return pivots.route_vectors(vectors, pivot_vectors, min_cosine)

    return distinct_df.withColumn("route", route("vector")).select(
        *distinct_df.columns, "route.*"
    )


def _replicate_to_blocks(routed_df: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to every `cell`, `block` and `lane` in which it is compared.

    In its primary cell (`home`), a vector is on the build side (`is_host`) in every bucket (`lane`)
    of its own block, and probes all later blocks. In neighbouring cells (`visits`), it probes every
    block. A probe row goes to only one bucket per block.
    """
    assignments_df = routed_df.withColumn(
        "cell", F.explode(F.array_append("visits", F.col("home")))
    )
    is_primary = F.col("cell") == F.col("home")
    cell_sizes_df = assignments_df.groupBy("cell").agg(
        F.ceil(F.count_if(is_primary) / block_size).alias("blocks"),
        F.ceil(F.count("*") / (block_size * _BLOCKS_PER_LANE)).alias("lanes"),
    )
    assigned_block = F.pmod("key.high", "blocks")
    assigned_bucket = F.pmod("key.low", "lanes")
    blocks, buckets = (
        F.sequence(F.lit(0), F.col(count_col) - 1) for count_col in ("blocks", "lanes")
    )

    def make_replica(block: Column, bucket: Column, is_build: bool) -> Column:
        return F.struct(
            block.alias("block"), bucket.alias("lane"), F.lit(is_build).alias("is_host")
        )

    build_buckets = F.filter(buckets, lambda _: is_primary)
    probe_blocks = F.filter(
        blocks, lambda block: ~is_primary | (block > assigned_block)
    )
    replicas = F.concat(
        F.transform(
            build_buckets, lambda bucket: make_replica(assigned_block, bucket, True)
        ),
        F.transform(
            probe_blocks, lambda block: make_replica(block, assigned_bucket, False)
        ),
    )
    joined_df = assignments_df.join(
        F.broadcast(cell_sizes_df.filter("blocks > 0")), "cell"
    )
    return joined_df.select("key", "id", "copies", "vector", "cell", F.inline(replicas))


def _links(
    vectors: np.ndarray,
    unit_vectors: np.ndarray,
    tile: slice,
    build_count: int,
    min_cosine: float,
):
    """Return index pairs matching rows in `tile` to earlier rows among the first `build_count`."""
    cosines = unit_vectors[tile] @ unit_vectors[: min(build_count, tile.stop)].T
    candidates = np.flatnonzero(cosines >= min_cosine - _ROUNDING_TOLERANCE)
    probe_idx, build_idx = np.divmod(candidates, cosines.shape[1])
    probe_idx += tile.start
    is_match = build_idx < probe_idx
    for pair in np.flatnonzero(
        is_match & (cosines.ravel()[candidates] < min_cosine + _ROUNDING_TOLERANCE)
    ):
        left = vectors[probe_idx[pair]]
        right = vectors[build_idx[pair]]
        norm_product = math.sqrt(math.fsum(left * left) * math.fsum(right * right))
        is_match[pair] = math.fsum(left * right) / norm_product >= min_cosine
    return probe_idx[is_match], build_idx[is_match]


def _join_block(table: pa.Table, min_cosine: float) -> pa.Table:
    """Join a build block with one probe bucket. The first bucket also self-joins the block.

    Returns one row per matched vector, with its local match count (`links`) and component `root`.
    """
    table = table.sort_by([("is_host", "descending")])
    build_count = pc.sum(table["is_host"]).as_py()
    copies = table["copies"].to_numpy()
    vectors = pivots.to_scaled_matrix(table["vector"].combine_chunks())
    unit_vectors = pivots.normalise_rows(vectors)
    union_find = UnionFind(len(vectors))
    degrees = np.zeros(len(vectors), np.int64)
    for start in range(
        build_count if table["lane"][0].as_py() else 0, len(vectors), _TILE_ROWS
    ):
        probe_idx, build_idx = _links(
            vectors,
            unit_vectors,
            slice(start, start + _TILE_ROWS),
            build_count,
            min_cosine,
        )
        np.add.at(degrees, probe_idx, copies[build_idx])
        np.add.at(degrees, build_idx, copies[probe_idx])
        union_find.link(probe_idx, build_idx)
    result_cols = {"links": degrees, "root": table["id"].take(union_find.roots)}
    return pa.table({"key": table["key"], "id": table["id"]} | result_cols).filter(
        degrees > 0
    )


def _find_linked_vectors(
    distinct_df: DataFrame, min_cosine: float, sizing: JoinSizing
) -> DataFrame:
    """Return `key`, `copies`, `n_links` and `root` per distinct vector with a duplicate or match."""

    def join_block(table: pa.Table) -> pa.Table:
        return _join_block(table, min_cosine)

    matches_df = materialize(
        _replicate_to_blocks(
            materialize(_assign_cells(distinct_df, min_cosine, sizing)),
            sizing.block_size,
        )
        .withColumn("dimensions", F.size("vector"))
        .groupBy("cell", "block", "lane", "dimensions")
        .applyInArrow(
            join_block, "key struct<high:long,low:long>, id long, links long, root long"
        )
    )
    components_df = connected_components(matches_df.select("id", "root"))
    return (
        distinct_df.join(
            matches_df.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter("n_links > 0")
        .join(components_df, F.col("id") == F.col("node"), "left")
        .select("key", "copies", "n_links", F.coalesce("root", "id").alias("root"))
    )


def group_near_duplicates(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    sizing: JoinSizing = JoinSizing(),
) -> DataFrame:
    """Group rows with `vec_id` and `embedding` into connected components of near-duplicates.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for every row. Two rows match if and only
    if their double-precision cosine similarity is at least `min_cosine`. Each component is labelled
    with its smallest ID, and the row with that ID is marked `kept`. Identical vectors are
    deduplicated first, and tasks return match counts and a spanning forest instead of all pairs.

    Null, empty and zero vectors never match, nor do those with null or non-finite elements. Vectors
    of different lengths do not match each other. A row with a null ID has no matches or component
    and is marked `kept`. Duplicate rows are all returned and count as matches of each other, and
    vectors with the same smallest ID share a component. Empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vec_id, vector = F.col("vec_id"), F.col("vector")
    vectors_df = embeddings_df.select(
        vec_id.cast("long"), F.col("embedding").alias("vector")
    )
    is_valid = (
        vec_id.isNotNull()
        & F.forall(vector, is_finite)
        & F.exists(vector, lambda x: x != 0)
    )
    distinct_df = materialize(
        vectors_df.filter(is_valid)
        .groupBy("vector")
        .agg(F.min(vec_id).alias("id"), F.count("*").alias("copies"))
        .withColumn("key", hash_key(vector))
    )
    matched_df = materialize(_find_linked_vectors(distinct_df, min_cosine, sizing))

    # Give invalid rows non-matching join keys that spread across partitions to avoid skew.
    join_key = F.when(is_valid, hash_key(vector)).otherwise(
        hash_key(F.to_json(F.struct(vec_id)))
    )
    keyed_df, metrics = materialize_with_metrics(
        vectors_df.select(vec_id, join_key.alias("key"))
    )
    component_id = F.coalesce("root", vec_id)
    return skew_aware_join(keyed_df, matched_df, "key", metrics["count"]).select(
        vec_id,
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(vec_id).alias("kept"),
    )
