"""Tests for graph-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bistrolake.llm import jobs
from bistrolake.llm.pruned_graph import build_graph, search_graph
from bistrolake.llm.vector_search import GraphIndex
from tests.llm.corpus import records, with_conflicting_columns
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def test_job_has_high_recall_and_exact_scores(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], map(np.array, table["embedding"])))
    result = records(
        jobs.nearest_neighbours(spark, sample_dir).orderBy("query_id", "rank")
    )
    query_ids = sorted(n for n in vectors if n % 20 == 0)
    n_hits = 0
    assert [(row["query_id"], row["rank"]) for row in result] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    for query_id in query_ids:
        scores = {
            n: vector @ vectors[query_id]
            for n, vector in vectors.items()
            if n != query_id
        }
        retrieved = {
            row["vec_id"]: row["score"] for row in result if row["query_id"] == query_id
        }
        exact_scores = sorted(map(scores.get, retrieved), reverse=True)
        assert list(retrieved.values()) == pytest.approx(exact_scores, abs=1e-12)
        n_hits += len(retrieved.keys() & sorted(scores, key=scores.get)[-20:])
    assert n_hits / len(result) >= 0.95


@pytest.mark.parametrize("kind", ["even", "lengths vary", "a third crowded"])
def test_narrow_beam_has_high_recall_on_large_shard(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3100, 32))
    if kind == "lengths vary":
        vectors *= rng.lognormal(0, 0.7, (len(vectors), 1))
    if kind == "a third crowded":
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    queries, vectors = vectors[:100], vectors[100:]
    order, graph = build_graph(vectors, degree=24, beam=48, relaxation=1.2)
    retrieved = search_graph(vectors[order], graph, queries, beam=48)
    ground_truth = np.argsort(-queries @ vectors[order].T)[:, :5]
    assert (
        np.mean(
            [np.isin(top_k, nodes) for top_k, nodes in zip(ground_truth, retrieved)]
        )
        >= 0.9
    )


def test_pruning_drops_occluded_neighbours():
    angles = np.linspace(0, 2 * np.pi, 200, endpoint=False)
    order, graph = build_graph(
        np.column_stack([np.cos(angles), np.sin(angles)]), 8, 16, 1.0
    )
    for node, neighbours in enumerate(graph[:, :-1]):
        offsets = (order[neighbours[neighbours >= 0]] - order[node]) % 200
        assert sorted(offsets) == [1, 199]


def test_query_batching_and_index_reload_preserve_recall(shuffling_spark, tmp_path):
    matrix = np.random.default_rng(1).normal(size=(4000, 16))
    table = pa.table({"vec_id": range(4000), "embedding": [*matrix]})
    vectors = shuffling_spark.createDataFrame(table)
    original_index = GraphIndex.build(vectors, shard_rows=500, degree=12, beam=24)
    original_index.nodes.write.parquet(f"{tmp_path}/i")
    index = GraphIndex(shuffling_spark.read.parquet(f"{tmp_path}/i"))
    assert_rows(index.nodes.selectExpr("explode(vec_ids)"), [(n,) for n in range(4000)])
    queries = vectors.filter("vec_id % 40 = 0")
    assert 0.9 <= index.recall(queries, k=10, beam=24) <= 1
    unbatched_rows = map(tuple, index.search(queries, 10, beam=24).collect())
    assert_rows(index.search(queries, 10, beam=24, block_rows=30), unbatched_rows)


def test_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    input_rows = [
        *((n, [1.0, 0.0]) for n in range(100, 400)),
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        *[(1, [2.0, 1.0])] * 2,
        (1, [5.0, 5.0]),
        (2, [-1.0, 0.0]),
        (3, [1.0, 1.0, 1.0]),
        (4, [1.0, 2.0, 3.0]),
        (5, [7.0]),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(input_rows, VECTOR_SCHEMA), "shard", "score"
    )
    assert_rows(
        GraphIndex.build(vectors).search(
            vectors.filter("coalesce(vec_id, 0) <= 100"), k=3
        ),
        [
            *((1, rank, 99 + rank, 2.0) for rank in (1, 2, 3)),
            *((2, rank, 99 + rank, -1.0) for rank in (1, 2, 3)),
            (3, 1, 4, 6.0),
            (4, 1, 3, 6.0),
            (100, 1, 1, 2.0),
            (100, 2, 101, 1.0),
            (100, 3, 102, 1.0),
        ],
    )


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert records(GraphIndex.build(empty_df).search(empty_df, k=3)) == []
