"""Pivot-based Voronoi partitioning of the unit sphere for cosine similarity search."""

from statistics import mode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_REFINEMENT_ITERATIONS = 3
_VECTORS_PER_BATCH = 2048

# Well above the floating-point error of a distance, so rounding can only add candidate cells.
_TOLERANCE = 1e-6


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two to avoid overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    """Convert the cosine similarity of unit vectors to Euclidean distance, a true metric."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def choose_pivots(sample: pa.Array, max_pivots: int) -> np.ndarray:
    """Fit up to `max_pivots` unit pivots by spherical k-means, seeded with the first vectors."""
    if not len(sample):
        return np.ones((1, 1))
    dims = pc.list_value_length(sample).to_numpy()
    points = normalise_rows(to_scaled_matrix(sample.filter(dims == mode(dims))))
    pivots = points[:max_pivots].copy()
    for _ in range(_REFINEMENT_ITERATIONS):
        cell_sums = np.zeros_like(pivots)
        for batch in np.array_split(points, len(points) // _VECTORS_PER_BATCH + 1):
            np.add.at(cell_sums, (batch @ pivots.T).argmax(axis=1), batch)
        update_mask = np.linalg.norm(cell_sums, axis=1) > _TOLERANCE
        pivots[update_mask] = normalise_rows(cell_sums[update_mask])
    return pivots


def _cosine_similarities(vectors: pa.Array, pivots: np.ndarray) -> np.ndarray:
    """Compute vector-to-pivot cosine similarities, zero-padding where dimensions differ."""
    dims = pc.list_value_length(vectors).to_numpy()
    similarities = np.zeros((len(vectors), len(pivots)))
    for dim in np.unique(dims):
        points = normalise_rows(to_scaled_matrix(vectors.filter(dims == dim)))
        similarities[dims == dim] = points[:, : pivots.shape[1]] @ pivots[:, :dim].T
    return similarities


def route_vectors(vectors: pa.Array, pivots: np.ndarray, min_cosine: float) -> pa.Array:
    """Assign each vector its nearest pivot's cell (`home`) and other cells to probe (`visits`).

    If x in the cell of pivot h has a neighbour within radius r in the cell of pivot c, the triangle
    inequality gives d(x, c) <= d(x, h) + 2r. The segment to that neighbour also crosses the
    boundary between the cells, so x is within r of it. Both bounds hold for either vector of a
    pair, so each pair of cells is probed in one direction only and the vectors are compared
    exactly once.
    """
    radius = _cosine_to_euclidean(min_cosine) + _TOLERANCE
    pivot_distances = _cosine_to_euclidean(pivots @ pivots.T) + _TOLERANCE
    cell_ids, batches = np.arange(len(pivots)), []
    for start in range(0, len(vectors), _VECTORS_PER_BATCH):
        cosines = _cosine_similarities(
            vectors[start : start + _VECTORS_PER_BATCH], pivots
        )
        home_cells = cosines.argmax(axis=1)
        max_cosines = cosines.max(axis=1, keepdims=True)
        probe_mask = (
            _cosine_to_euclidean(cosines)
            <= _cosine_to_euclidean(max_cosines) + 2 * radius
        )
        probe_mask &= max_cosines - cosines <= radius * pivot_distances[home_cells]
        id_deltas = cell_ids - home_cells[:, None]
        probe_mask &= (id_deltas != 0) & ((id_deltas > 0) == (id_deltas % 2 == 1))
        offsets = np.r_[0, np.cumsum(probe_mask.sum(axis=1))]
        probe_cells = pa.ListArray.from_arrays(
            offsets, np.ascontiguousarray(probe_mask.nonzero()[1])
        )
        batches.append(
            pa.record_batch(
                {"home": home_cells, "visits": probe_cells}
            ).to_struct_array()
        )
    return pa.concat_arrays(batches)
