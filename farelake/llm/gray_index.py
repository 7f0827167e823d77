"""Find all 64-bit codes within a given Hamming distance of each other using a Gray-order index.

Codes that are adjacent in Gray order share many bits. Each index node represents a contiguous range
of codes as one `code` and a `free` mask of the bits that vary; the remaining bits form the node's
shared pattern. The distance between two nodes' patterns never decreases at lower levels, so once
it exceeds the threshold, all descendant pairs are pruned (Tang et al., 2015).

Consecutive nodes are stored in pages. Each page becomes a node in the next level, up to a single
root page. Candidate pairs at one level determine which pages are compared at the level below.

Two codes within distance d differ by at most d // 2 bits in one of their halves. The index is
therefore built for two rotations (the `turn` column), one with each half in the high bits, and each
also prunes on that tighter bound. For distance 3, this reduces the candidates per page from
O(log^3 n) to O(log n), where n is the number of pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.components import UnionFind
from farelake.sources.storage import materialize

PAGE_SIZE = 32_768

_PAGES_PER_TASK = 4
_PAIRS_PER_BATCH = 1 << 16
_NODE_COLUMNS = ("id", "code", "free")
_PAGE_SCHEMA = "turn int, id long, code long, free long, nodes array<struct<id:long,code:long,free:long>>"


def gray_rank(code: Column) -> Column:
    """Return the code's position in the reflected Gray sequence as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


@dataclass(frozen=True)
class _Tree:
    """A binary tree index over a page, storing codes and free-bit masks per level, leaves first."""

    ids: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def over(cls, nodes: pa.StructArray) -> "_Tree":
        ids, codes, masks = (field.to_numpy() for field in nodes.flatten())
        codes = codes.view(np.uint64)
        masks = masks.view(np.uint64)
        levels = [(codes, masks)]
        while len(codes) > 1:
            right_idx = np.minimum(np.arange(1, len(codes) + 1, 2), len(codes) - 1)
            codes, masks = codes[::2], masks[::2] | masks[right_idx] | (
                codes[::2] ^ codes[right_idx]
            )
            levels.append((codes, masks))
        return cls(ids, levels)

    def children(self, level: int, node_idx: np.ndarray, paired_idx: np.ndarray):
        """Expand nodes at `level` to their children, repeating the paired index for each child."""
        has_right = 2 * node_idx + 1 < len(self.levels[level - 1][0])
        return (
            np.r_[2 * node_idx, 2 * node_idx[has_right] + 1],
            np.r_[paired_idx, paired_idx[has_right]],
        )


def _iter_candidate_pairs(
    left: _Tree, right: _Tree, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run a dual-tree traversal and yield the unpruned leaf pairs in bounded batches."""
    is_same_page = left.levels[0][0][0] == right.levels[0][0][0]
    root_idx = np.zeros(1, np.int64)
    stack = [(len(left.levels) - 1, len(right.levels) - 1, root_idx, root_idx)]
    while stack:
        left_level, right_level, left_idx, right_idx = stack.pop()
        (left_codes, left_masks), (right_codes, right_masks) = (
            left.levels[left_level],
            right.levels[right_level],
        )
        diff_bits = (left_codes[left_idx] ^ right_codes[right_idx]) & ~(
            left_masks[left_idx] | right_masks[right_idx]
        )
        is_candidate = np.bitwise_count(diff_bits) <= max_distance
        is_candidate &= np.bitwise_count(diff_bits >> 32) <= max_distance // 2
        if is_same_page and left_level == right_level:
            is_candidate &= left_idx <= right_idx
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if left_level == right_level == 0:
            yield left_idx, right_idx
            continue
        if left_level >= right_level:
            (left_idx, right_idx), left_level = (
                left.children(left_level, left_idx, right_idx),
                left_level - 1,
            )
        else:
            (right_idx, left_idx), right_level = (
                right.children(right_level, right_idx, left_idx),
                right_level - 1,
            )
        for start in range(0, len(left_idx), _PAIRS_PER_BATCH):
            chunk = slice(start, start + _PAIRS_PER_BATCH)
            stack.append((left_level, right_level, left_idx[chunk], right_idx[chunk]))


def _compare_pages(
    page_pairs_df: DataFrame, max_distance: int, as_forest: bool
) -> DataFrame:
    """Return matching node ID pairs for each page pair, or just a spanning forest if `as_forest`."""

    def iter_all_pairs(left: _Tree, right: _Tree):
        for left_idx, right_idx in _iter_candidate_pairs(left, right, max_distance):
            yield left.ids[left_idx], right.ids[right_idx]

    def iter_spanning_edges(left: _Tree, right: _Tree):
        ids, node_idx = np.unique(np.r_[left.ids, right.ids], return_inverse=True)
        union_find = UnionFind(len(ids))
        for left_idx, right_idx in _iter_candidate_pairs(left, right, max_distance):
            union_find.link(node_idx[left_idx], node_idx[len(left.ids) + right_idx])
        roots = ids[union_find.roots]
        yield ids[ids != roots], roots[ids != roots]

    def compare_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, *pages in zip(*batch.columns):
                trees = (_Tree.over(page.values) for page in pages)
                for left_ids, right_ids in (
                    iter_spanning_edges if as_forest else iter_all_pairs
                )(*trees):
                    rotations = pa.repeat(rotation, len(left_ids))
                    yield pa.record_batch(
                        {"turn": rotations, "left": left_ids, "right": right_ids}
                    )

    return page_pairs_df.mapInArrow(
        compare_page_pairs, "turn int, left long, right long"
    )


def _build_pages(nodes_df: DataFrame, node_count: int, page_size: int) -> DataFrame:
    """Split each rotation's nodes into pages in Gray order. A page's ID is its first code."""

    def split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffer := list(batches)):
            return
        rows = pa.concat_batches(buffer)
        rotations = rows["turn"].to_numpy()
        all_nodes = rows.select(_NODE_COLUMNS).to_struct_array()
        for rotation in np.unique(rotations):
            nodes = all_nodes.filter(rotations == rotation)
            for node_idx in np.array_split(
                np.arange(len(nodes)), -(-len(nodes) // page_size)
            ):
                page = nodes.take(node_idx)
                code, mask = (
                    bits.view(np.int64) for bits in _Tree.over(page).levels[-1]
                )
                parent_node = {
                    "turn": np.array([rotation]),
                    "id": code,
                    "code": code,
                    "free": mask,
                }
                child_nodes = pa.ListArray.from_arrays([0, len(page)], page)
                yield pa.record_batch(parent_node | {"nodes": child_nodes})

    partition_count = 2 * node_count // (page_size * _PAGES_PER_TASK) + 1
    sorted_df = nodes_df.repartitionByRange(
        partition_count, "turn", "rank"
    ).sortWithinPartitions("turn", "rank")
    return sorted_df.select("turn", *_NODE_COLUMNS).mapInArrow(
        split_into_pages, _PAGE_SCHEMA
    )


def _find_candidate_node_pairs(
    nodes_df: DataFrame,
    node_count: int,
    max_distance: int,
    page_size: int,
    as_forest: bool,
) -> DataFrame:
    """Return candidate node pairs as `turn`, `left` and `right`.

    `node_count` is an upper bound on the number of nodes per rotation.
    """
    nodes_df = nodes_df.select(
        "turn", *_NODE_COLUMNS, gray_rank(F.col("code")).alias("rank")
    )
    if node_count <= page_size:
        sorted_nodes = F.sort_array(
            F.collect_list(F.struct("rank", F.struct(*_NODE_COLUMNS).alias("node")))
        )
        root_pages_df = nodes_df.groupBy("turn").agg(
            sorted_nodes["node"].alias("these")
        )
        return _compare_pages(
            root_pages_df.withColumn("those", F.col("these")), max_distance, as_forest
        )

    pages_df = materialize(_build_pages(nodes_df, node_count, page_size))
    page_count = pages_df.groupBy("turn").count().agg(F.max("count")).first()[0]
    left_df = pages_df.selectExpr("turn", "id AS left", "nodes AS these")
    right_df = pages_df.selectExpr("turn", "id AS right", "nodes AS those")
    # The pairs come from few tasks. A sort-merge join redistributes them even if pages are small.
    page_pairs_df = (
        _find_candidate_node_pairs(
            pages_df, page_count, max_distance, page_size, as_forest=False
        )
        .join(left_df, ["turn", "left"])
        .join(right_df.hint("merge"), ["turn", "right"])
    )
    return _compare_pages(
        page_pairs_df.select("turn", "these", "those"), max_distance, as_forest
    )


def find_spanning_edges(
    codes_df: DataFrame, row_count: int, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`left` and `right` IDs) connecting all codes at most `max_distance` bits apart.

    `codes_df` must have `row_count` rows with a unique `code` and an `id`, both non-null longs. Two
    IDs are connected in the result if and only if a path of matching codes exists between them.
    Each task holds a few pages of at most `page_size` nodes and returns a spanning forest of their
    matches instead of all pairs.
    """
    if page_size < 8:
        raise ValueError("a page must hold at least 8 nodes")
    rotated_code = F.shiftleft("code", 32).bitwiseOR(F.shiftrightunsigned("code", 32))
    rotations = F.posexplode(F.array("code", rotated_code)).alias("turn", "code")
    nodes_df = codes_df.select(rotations, "id", F.lit(0).cast("long").alias("free"))
    return _find_candidate_node_pairs(
        nodes_df, row_count, max_distance, page_size, as_forest=True
    ).drop("turn")
