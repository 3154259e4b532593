"""Approximate nearest neighbour search with early pruning on partial distances.

After a random rotation, the first d of D dimensions account for about d / D of any squared
distance. A candidate is pruned as soon as its partial distance indicates that it is outside the
query's current radius (Gao and Long, "High-dimensional approximate nearest neighbor search: with
reliable and efficient distance comparison operations", SIGMOD 2023).

Vectors are passed as column blocks: one matrix per `BLOCK_DIMENSIONS` consecutive dimensions.
"""

from typing import NamedTuple

import numpy as np

BLOCK_DIMENSIONS = 16

_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 256
# Rotated vectors may be single precision, with rounding error up to this fraction of their norm.
_ROUNDING_TOLERANCE = 1e-6

Blocks = list[np.ndarray]


class Hits(NamedTuple):
    """The query row index, candidate row index and distance for each neighbour found."""

    queries: np.ndarray
    candidates: np.ndarray
    distances: np.ndarray


def split_column_blocks(matrix: np.ndarray) -> Blocks:
    """Split a matrix into contiguous column blocks."""
    starts = range(0, matrix.shape[1], BLOCK_DIMENSIONS)
    return [matrix[:, start : start + BLOCK_DIMENSIONS].copy() for start in starts]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of two matrices."""
    return _squared_norms(left)[:, None] - 2 * left @ right.T + _squared_norms(right)


def add_rounding_tolerance(distance, query_norm):
    """Pad `distance` to allow for rounding error in rotated vectors, given the query's norm."""
    return distance + _ROUNDING_TOLERANCE * (query_norm + distance)


def scan_nearest(
    queries: Blocks,
    radii: np.ndarray,
    k_per_query: np.ndarray,
    candidates: Blocks,
    margin: float,
) -> Hits:
    """Return each query's k nearest candidates within its radius, including possible ties.

    The probability of pruning a true neighbour decays like exp(-`margin`**2).
    """
    results = []
    for query_start in range(0, len(radii), _QUERY_BATCH_SIZE):
        query_slice = slice(query_start, query_start + _QUERY_BATCH_SIZE)
        query_batch = [block[query_slice] for block in queries]
        batch_radii = radii[query_slice].copy()
        nearest = Hits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for start in range(0, len(candidates[0]), _CANDIDATE_BATCH_SIZE):
            candidate_batch = [
                block[start : start + _CANDIDATE_BATCH_SIZE] for block in candidates
            ]
            hits = prune_candidates(query_batch, batch_radii, candidate_batch, margin)
            nearest = _concat_hits(
                [nearest, hits._replace(candidates=hits.candidates + start)]
            )
            _shrink_radii(batch_radii, nearest, k_per_query[query_slice])
            in_radius = (
                nearest.distances
                <= add_rounding_tolerance(batch_radii, _norms(query_batch))[
                    nearest.queries
                ]
            )
            nearest = Hits(*(column[in_radius] for column in nearest))
        results.append(nearest._replace(queries=nearest.queries + query_start))
    return _concat_hits(results)


def prune_candidates(
    queries: Blocks, radii: np.ndarray, candidates: Blocks, margin: float
) -> Hits:
    """Return the query-candidate pairs that stay within the distance limit after every block."""
    dims_scanned = np.cumsum([block.shape[1] for block in queries])
    max_fractions = np.minimum(
        dims_scanned / dims_scanned[-1] * (1 + margin / np.sqrt(dims_scanned)) ** 2, 1
    )
    limits = (
        add_rounding_tolerance(np.outer(np.sqrt(max_fractions), radii), _norms(queries))
        ** 2
    )

    partial_sq_dists = squared_distances(queries[0], candidates[0])
    in_range = partial_sq_dists <= limits[0][:, None]
    (rows, columns), partial_sq_dists = np.nonzero(in_range), partial_sq_dists[in_range]
    for query_block, candidate_block, limit in zip(
        queries[1:], candidates[1:], limits[1:]
    ):
        partial_sq_dists += _squared_norms(
            query_block.take(rows, axis=0) - candidate_block.take(columns, axis=0)
        )
        in_range = partial_sq_dists <= limit[rows]
        rows = rows[in_range]
        columns = columns[in_range]
        partial_sq_dists = partial_sq_dists[in_range]
    return Hits(rows, columns, np.sqrt(np.maximum(partial_sq_dists, 0)))


def _shrink_radii(radii: np.ndarray, hits: Hits, k_per_query: np.ndarray) -> None:
    """Shrink each query's radius in place to its k-th nearest distance, once it has k hits."""
    order = np.lexsort((hits.distances, hits.queries))
    queries = hits.queries[order]
    kth_indices = order[
        np.arange(len(order)) - np.searchsorted(queries, queries)
        == k_per_query[queries] - 1
    ]
    np.minimum.at(radii, hits.queries[kth_indices], hits.distances[kth_indices])


def _concat_hits(parts: list[Hits]) -> Hits:
    return Hits(*map(np.concatenate, zip(*parts)))


def _norms(vectors: Blocks) -> np.ndarray:
    return np.sqrt(sum(map(_squared_norms, vectors)))


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
