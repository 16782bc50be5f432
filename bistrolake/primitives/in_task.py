"""Helpers that run in Python workers, on one batch of rows at a time.

This module is pickled by value and shipped with the tasks, so executors do not need the package
installed. It must therefore not import anything from the package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_of_each_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on a non-null integer key, keeping the first row."""
    for batch in batches:
        _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def find_nearest_in_blocks(table: pa.Table, k: int, leaf_size: int) -> pa.Table:
    """Find each row's `k` nearest neighbours within `radius` among other members of its `block`.

    Only rows with a `radius` are queried and returned.
    """
    table = table.sort_by([("block", "ascending"), ("id", "ascending")])
    positions = (
        table["position"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    radii = table["radius"].to_numpy()
    is_member = table["is_member"].to_numpy()
    is_query = ~np.isnan(radii)
    knn_indices = np.zeros((len(table), k), np.int64)
    knn_distances = np.full((len(table), k), np.inf)
    _, block_starts = np.unique(table["block"].to_numpy(), return_index=True)
    for block in np.split(np.arange(len(table)), block_starts[1:]):
        queries = block[is_query[block]]
        members = block[is_member[block]]
        for batch, candidates in _iter_candidate_batches(
            positions, radii, queries, members, k, leaf_size
        ):
            distances = _pairwise_distances(positions, batch, candidates)
            # `candidates` are sorted by id, so argmin breaks distance ties by lowest id.
            for rank in range(min(k, len(candidates))):
                nearest = np.arange(len(batch)), distances.argmin(axis=1)
                knn_indices[batch, rank], knn_distances[batch, rank] = (
                    candidates[nearest[1]],
                    distances[nearest],
                )
                distances[nearest] = np.inf

    is_match = np.isfinite(knn_distances) & (knn_distances <= radii[:, None])
    offsets = np.append(0, is_match.sum(axis=1)[is_query].cumsum())
    ids = table["id"].combine_chunks().take(knn_indices[is_match])
    return (
        table.select(["id", "group", "position", "block"])
        .filter(is_query)
        .append_column("neighbours", pa.ListArray.from_arrays(offsets, ids))
        .append_column(
            "gaps", pa.ListArray.from_arrays(offsets, knn_distances[is_match])
        )
    )


def _iter_candidate_batches(
    positions: np.ndarray,
    radii: np.ndarray,
    queries: np.ndarray,
    members: np.ndarray,
    k: int,
    leaf_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of `queries`, each with the `members` that may be among their `k` nearest."""
    if not len(queries) or not len(members):
        return
    leaves = list(
        _partition_by_longest_axis(positions, members, max(leaf_size, 2 * (k + 1)))
    )
    if len(leaves) == 1:
        yield queries, members
        return
    box_mins = np.array([positions[leaf].min(axis=0) for leaf in leaves])
    box_maxs = np.array([positions[leaf].max(axis=0) for leaf in leaves])
    for batch in _partition_by_longest_axis(positions, queries, leaf_size):
        points = positions[batch, None]
        box_distances = np.linalg.norm(points - points.clip(box_mins, box_maxs), axis=2)
        initial_candidates = np.concatenate(
            [leaves[i] for i in np.unique(box_distances.argmin(axis=1))]
        )
        knn_bounds = np.partition(
            _pairwise_distances(positions, batch, initial_candidates), k - 1
        )[:, k - 1]
        search_radii = np.minimum(knn_bounds, radii[batch]) * (1 + 1e-9)
        if len(
            leaves_in_range := np.flatnonzero(
                (box_distances <= search_radii[:, None]).any(axis=0)
            )
        ):
            yield batch, np.sort(np.concatenate([leaves[i] for i in leaves_in_range]))


def _partition_by_longest_axis(
    positions: np.ndarray, indices: np.ndarray, leaf_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect rows along their longest axis into leaves of at most `leaf_size` rows."""
    if len(indices) <= leaf_size:
        yield indices
        return
    axis_values = positions[indices, np.ptp(positions[indices], axis=0).argmax()]
    for half in np.array_split(indices[axis_values.argsort()], 2):
        yield from _partition_by_longest_axis(positions, half, leaf_size)


def _pairwise_distances(
    positions: np.ndarray, queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the query-to-candidate distance matrix, with self-distances set to infinity."""
    squared_distances = sum(
        np.square(axis[queries, None] - axis[candidates]) for axis in positions.T
    )
    return np.where(queries[:, None] == candidates, np.inf, np.sqrt(squared_distances))
