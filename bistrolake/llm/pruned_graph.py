"""Vamana graph index (Subramanya et al., NeurIPS 2019) for one vector shard, built in batches.

The graph is stored as a matrix with one adjacency list per row, padded with -1. Searches are
vectorised across queries, so each step takes only a few array operations.
"""

import numpy as np

# Number of leading nodes used as entry points: the largest-norm vector plus a random sample.
_N_ENTRY_POINTS = 16
# Approximate number of vector components gathered per chunk.
_GATHERED_VALUES = 2**20
# Keeps distances between inverted vectors within float32 range.
_MIN_SQUARED_NORM = 1e-30


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, relaxation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Index distinct vectors, returning a permutation and the graph over the permuted indices.

    Nodes in the same batch cannot find each other, so each batch grows the graph by only a quarter
    and a second pass relinks all nodes. Each node also links to the next to ensure connectivity.
    """
    points = _invert_norms(vectors)
    order = np.random.default_rng(0).permutation(len(points))
    order = np.roll(order, -np.linalg.norm(points[order], axis=1).argmin())
    points, n_nodes = points[order], len(points)
    graph = np.full((n_nodes, degree), -1, np.int32)
    n_linked = 1
    while n_linked < n_nodes:
        batch = np.arange(n_linked, min(n_linked + n_linked // 4 + 1, n_nodes))
        _link_batch(
            points, graph, batch, min(n_linked, _N_ENTRY_POINTS), beam, relaxation
        )
        n_linked += len(batch)
    for batch in np.array_split(np.arange(n_nodes), 2):
        _link_batch(points, graph, batch, _N_ENTRY_POINTS, beam, relaxation)
    return order, np.column_stack(
        [graph, np.roll(np.arange(n_nodes, dtype=np.int32), -1)]
    )


def search_graph(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the approximate top `beam` nodes by inner product for each query."""
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
        np.float32
    )
    zero_bias = np.zeros(len(points), np.float32)
    chunks = _chunk_rows(scaled_queries, graph.shape[1] * points.shape[1])
    return np.vstack(
        [
            _beam_search(points, zero_bias, graph, chunk, _N_ENTRY_POINTS, beam)
            for chunk in chunks
        ]
    )


def _invert_norms(vectors: np.ndarray) -> np.ndarray:
    """Rescale each vector to the reciprocal of its norm (Zhou et al., NeurIPS 2019).

    Nearest neighbours in the inverted space provide the edges needed for inner product search.
    Large-norm vectors, which rank highest for most queries, end up near the origin.
    """
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.maximum((scaled**2).sum(axis=1, keepdims=True), _MIN_SQUARED_NORM)
    return (scaled / sq_norms).astype(np.float32)


def _chunk_rows(rows: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    chunk_size = int(np.clip(_GATHERED_VALUES // values_per_row, 1, 512))
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.matmul(points.take(nodes, axis=0), queries[:, :, None])[:, :, 0]


def _beam_search(
    points: np.ndarray,
    bias: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    n_entry_points: int,
    beam: int,
) -> np.ndarray:
    """Run a greedy beam search for the nodes that minimise `bias - dot(point, query)`."""
    results = np.full((len(queries), beam), -1, np.int32)
    # The -1 padding indexes the extra last column, so it always counts as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, -1] = True
    active = np.arange(len(queries))
    nodes, costs = results.copy(), np.full(results.shape, np.inf, np.float32)
    is_open = np.zeros(results.shape, bool)
    candidates = np.tile(
        np.arange(min(n_entry_points, len(points)), dtype=np.int32), (len(queries), 1)
    )
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        new_costs = np.where(
            is_new,
            bias[candidates] - _inner_products(points, candidates, queries[active]),
            np.inf,
        )
        merged = [
            np.hstack(pair)
            for pair in ((nodes, candidates), (costs, new_costs), (is_open, is_new))
        ]
        rows = np.arange(len(active))
        best = (
            np.argpartition(merged[1], beam - 1)[:, :beam]
            + rows[:, None] * merged[1].shape[1]
        )
        nodes, costs, is_open = (values.take(best) for values in merged)

        nearest = np.where(is_open, costs, np.inf).argmin(axis=1)
        has_open = is_open[rows, nearest]
        is_open[rows, nearest] = False
        candidates = graph[nodes[rows, nearest]]
        if not has_open.all():
            results[active[~has_open]] = np.where(np.isfinite(costs), nodes, -1)[
                ~has_open
            ]
            state = active, nodes, costs, is_open, candidates
            active, nodes, costs, is_open, candidates = (
                values[has_open] for values in state
            )
    return results


def _link_batch(
    points: np.ndarray,
    graph: np.ndarray,
    batch: np.ndarray,
    n_entry_points: int,
    beam: int,
    relaxation: float,
) -> None:
    """Link each node in the batch to neighbours found by beam search, then add reverse edges."""
    (n_nodes, degree), n_dims = graph.shape, points.shape[1]
    half_sq_norms = (points**2).sum(axis=1) / 2
    for nodes in _chunk_rows(batch, degree * n_dims):
        candidates = _beam_search(
            points, half_sq_norms, graph, points[nodes], n_entry_points, beam
        )
        _prune(points, graph, nodes, candidates, relaxation)

    # Column-major order prioritises incoming edges from the sources that rank the target highest.
    sources = np.tile(batch, degree)
    targets = graph[batch].T.ravel()
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
    sources, targets = sources[order], targets[order]
    slots = np.arange(len(targets)) - np.searchsorted(targets, targets)
    incoming = np.full((n_nodes, degree), -1, np.int32)
    incoming[targets[slots < degree], slots[slots < degree]] = sources[slots < degree]
    for nodes in _chunk_rows(np.unique(targets), degree * n_dims):
        _prune(points, graph, nodes, incoming[nodes], relaxation)


def _prune(
    points: np.ndarray,
    graph: np.ndarray,
    nodes: np.ndarray,
    new_candidates: np.ndarray,
    relaxation: float,
) -> None:
    """Reselect each node's neighbours from its current ones and `new_candidates`, nearest first.

    A candidate is *occluded* if it is closer to a selected neighbour than to the node. Occluded
    candidates only fill leftover slots, and are dropped if at least `relaxation` times closer.
    """
    candidates = np.hstack([graph[nodes], new_candidates])
    offsets = points.take(candidates, axis=0) - points[nodes, None]
    sq_dists = np.einsum("ncd,ncd->nc", offsets, offsets)
    ranks = sq_dists.argsort(axis=1, kind="stable").argsort(axis=1).astype(np.int32)
    is_excluded = (candidates < 0) | (candidates == nodes[:, None])
    is_occluded = np.zeros_like(is_excluded)
    rows = np.arange(len(nodes))
    n_candidates = np.int32(candidates.shape[1])
    for slot in range(graph.shape[1]):
        priorities = np.where(
            is_excluded, 2 * n_candidates, ranks + is_occluded * n_candidates
        )
        best = priorities.argmin(axis=1)
        selected = candidates[rows, best]
        graph[nodes, slot] = np.where(is_excluded[rows, best], -1, selected)
        products = np.matmul(offsets, offsets[rows, best, :, None])[:, :, 0]
        sq_dists_to_selected = sq_dists + sq_dists[rows, best, None] - 2 * products
        is_occluded |= sq_dists_to_selected < sq_dists
        is_excluded |= (relaxation**2 * sq_dists_to_selected <= sq_dists) | (
            candidates == selected[:, None]
        )
