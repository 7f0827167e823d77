"""Connected components of a graph given as edges between integer IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.storage import IterationCheckpointer, broadcast_if_small

_EDGES_PER_TASK = 500_000


class UnionFind:
    """Disjoint sets over `range(size)`. `roots` maps each element to the smallest one in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for every i."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    ids, node_idx = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(len(ids))
    union_find.link(*node_idx.reshape(2, -1))
    roots = ids[union_find.roots]
    return pa.record_batch({"node": ids, "root": roots}).filter(ids != roots)


def _contract_edges(edges_df: DataFrame, chunk_size: int) -> DataFrame:
    """Link each node to the smallest reachable ID in each local chunk of about `chunk_size` edges."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield _to_star_edges(buffer)
                buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    return edges_df.mapInArrow(contract_partition, "node long, root long")


def _find_unconverged_nodes(stars_df: DataFrame) -> DataFrame:
    """Return the smallest root of each node that has multiple roots or is both a child and a root."""
    roots_df = stars_df.select(
        F.col("root").alias("node"), F.lit(None).cast("long").alias("root")
    )
    star_count = F.count("root") + F.max(F.col("root").isNull().cast("int"))
    return (
        stars_df.unionByName(roots_df)
        .groupBy("node")
        .agg(F.min("root").alias("parent"), star_count.alias("roles"))
        .filter("roles > 1")
        .select(F.col("node").alias("root"), "parent")
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to `root`, its component's smallest ID.

    Two steps alternate until every component is a star, taking a logarithmic number of iterations:
    each task contracts its local edges, then each edge is redirected to its root's parent. Edges
    are partitioned by child node, so a giant component is spread across all tasks. Each step is
    checkpointed to shared scratch storage. Duplicate edges, self-loops and edges with a null
    endpoint do not affect the result.
    """
    edges_df = (
        edges_df.toDF("node", "root")
        .selectExpr("bigint(node)", "bigint(root)")
        .dropna()
    )
    star_checkpointer = IterationCheckpointer()
    update_checkpointer = IterationCheckpointer()
    while True:
        stars_df, star_metrics = star_checkpointer.advance(
            _contract_edges(edges_df, 2 * edges_per_task)
        )
        updates_df, update_metrics = update_checkpointer.advance(
            _find_unconverged_nodes(stars_df)
        )
        if not update_metrics["count"]:
            return stars_df
        edges_df = (
            stars_df.join(
                broadcast_if_small(updates_df, update_metrics["count"]), "root", "left"
            )
            .select("node", F.coalesce("parent", "root").alias("root"))
            .repartition(star_metrics["count"] // edges_per_task + 1, "node")
        )
