"""Approximate maximum inner product search (MIPS) over sharded, robust-pruned graphs.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each task
builds one shard's graph or searches it for one block of queries. Identical vectors within a shard
are deduplicated into a single node with multiple ids.

Vectors that are null, empty or all zeros, have a null or non-finite component, or have a null id
are ignored. For duplicate ids, the lexicographically smallest vector is kept. Only vectors of the
same dimension are compared.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, size

from bistrolake.llm.batches import sizes_to_offsets
from bistrolake.llm.frames import materialize
from bistrolake.llm.pruned_graph import build_graph, search_graph
from bistrolake.primitives.ranking import top_k_per_group

QUERY_BLOCK_ROWS = 16_384

# Ensures that even small tables are indexed and searched in parallel.
_MIN_SHARDS = 6
_MAX_TASKS = 200_000
_NODES_SCHEMA = (
    "shard int, n_values int, node int, vec_ids array<long>, vector array<double>, "
    "neighbours array<int>"
)

# Takes a shard's vectors, its graph and the query vectors; returns one row of candidates per query.
_SearchFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """A graph index backed by a `nodes` DataFrame that can be saved and reloaded."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 32_768,
        degree: int = 32,
        beam: int = 64,
        alpha: float = 1.2,
    ) -> "GraphIndex":
        """Build an index over `(vec_id, embedding)` rows, with up to about `shard_rows` per shard.

        Every query searches every shard, so larger shards reduce total work but need more memory
        per task.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        n_shards = max(_MIN_SHARDS, math.ceil(vectors.count() / shard_rows))

        def build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            ids, matrix = _deduplicate_by_id(table)
            unique_vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
            order, graph = build_graph(unique_vectors, degree, beam, alpha)
            node_ids = np.argsort(order)[inverse]
            ids_by_node = ids[np.argsort(node_ids, kind="stable")]
            columns = {
                "shard": pa.repeat(key[0], len(graph)),
                "n_values": pa.repeat(key[1], len(graph)),
                "node": np.arange(len(graph), dtype=np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(node_ids)), ids_by_node
                ),
                "vector": _as_lists(unique_vectors[order]),
                "neighbours": _as_lists(graph),
            }
            return pa.table(columns)

        sharded = valid_vectors.withColumn(
            "shard", expr(f"int(pmod(xxhash64(id), {n_shards}))")
        )
        shards = sharded.repartitionById(n_shards, "shard").groupBy("shard", "n_values")
        return cls(materialize(shards.applyInArrow(build_shard, _NODES_SCHEMA)))

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = 128,
        block_rows: int = QUERY_BLOCK_ROWS,
    ) -> DataFrame:
        """Return the approximate top `k` matches for each `(vec_id, embedding)` query.

        The output columns are `(query_id, rank, vec_id, score)`. A query never matches its own id.
        `score` is the double-precision inner product of the input vectors, `rank` is one-based,
        and ties are broken by smallest id. A wider `beam` improves recall.
        """
        beam_width = max(beam, k + 1)
        return self._best(
            queries, k, block_rows, lambda *args: search_graph(*args, beam_width)
        )

    def recall(self, queries: DataFrame, k: int, beam: int = 128) -> float:
        """Return the recall@k of `search` against brute-force ground truth."""

        def search_exact(
            vectors: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return np.array(
                [np.argsort(-(vectors @ q))[: k + 1].copy() for q in query_vectors]
            )

        ground_truth = self._best(queries, k, QUERY_BLOCK_ROWS, search_exact).select(
            "query_id", "vec_id"
        )
        joined = ground_truth.join(
            self.search(queries, k, beam), ground_truth.columns, "left"
        )
        return joined.selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1D)").first()[0]

    def _best(
        self, queries: DataFrame, k: int, block_rows: int, search_fn: _SearchFn
    ) -> DataFrame:
        """Search every shard with every query block and merge the hits into a top `k` per query."""
        n_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        n_blocks = max(1, math.ceil(queries.count() / block_rows))
        n_tasks = min(n_shards * n_blocks, _MAX_TASKS)

        def group_by_task(df: DataFrame):
            task_id = expr(f"int((bigint(block) * {n_shards} + shard) % {n_tasks})")
            partitioned = df.withColumn("task", task_id).repartitionById(
                n_tasks, "task"
            )
            return partitioned.groupBy("task", "shard", "block", "n_values")

        def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
            if not len(nodes) or not len(block):
                return _build_hits_table(
                    np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
                )
            nodes = nodes.sort_by("node")
            vectors, (query_ids, query_vectors) = _as_matrix(
                nodes["vector"]
            ), _deduplicate_by_id(block)
            candidates = search_fn(
                vectors, _as_matrix(nodes["neighbours"]), query_vectors
            )
            return _rerank(
                nodes["vec_ids"], vectors, query_ids, query_vectors, candidates, k
            )

        shards = self.nodes.withColumn(
            "block", expr(f"explode(sequence(0, {n_blocks - 1}))")
        )
        query_blocks = _filter_valid_vectors(queries).selectExpr(
            "*",
            f"int(pmod(xxhash64(id), {n_blocks})) AS block",
            f"explode(sequence(0, {n_shards - 1})) AS shard",
        )
        cogrouped = group_by_task(shards).cogroup(group_by_task(query_blocks))
        hits = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        top_k = top_k_per_group(
            hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    valid_vectors = typed.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_vectors.withColumn("n_values", size("vector"))


def _as_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    ids = table["id"].to_numpy()
    matrix = _as_matrix(table["vector"])
    order = (
        np.lexsort(matrix.T[::-1])
        if len(np.unique(ids)) < len(ids)
        else np.arange(len(ids))
    )
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, matrix[order[first_indices]]


def _build_hits_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def _rerank(
    ids_by_node: pa.ChunkedArray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> pa.Table:
    """Rerank each query's candidate nodes by exact inner product and return its top `k` hits."""
    # Sum in a fixed order so that identical vectors get exactly the same score in every shard.
    scores = np.zeros(candidates.shape)
    for node_components, query_components in zip(
        vectors.T, query_vectors.T, strict=True
    ):
        scores += node_components.take(candidates) * query_components[:, None]
    scores[candidates < 0] = -np.inf
    threshold = np.sort(scores, axis=1)[:, -min(k + 1, candidates.shape[1]), None]
    rows, cols = np.nonzero((scores >= threshold) & (candidates >= 0))

    ids = pc.list_slice(ids_by_node.combine_chunks(), 0, k + 1).take(
        candidates[rows, cols]
    )
    parent_idx = pc.list_parent_indices(ids).to_numpy()
    hits = _build_hits_table(
        query_ids[rows[parent_idx]],
        ids.flatten().to_numpy(),
        scores[rows, cols][parent_idx],
    )
    hits = hits.filter(pc.not_equal(hits["query_id"], hits["vec_id"]))
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    hits = hits.sort_by(sort_keys)
    hit_query_ids = hits["query_id"].to_numpy()
    return hits.filter(
        np.arange(len(hits)) - np.searchsorted(hit_query_ids, hit_query_ids) < k
    )
