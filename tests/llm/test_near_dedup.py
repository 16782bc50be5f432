"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrame

from bistrolake.llm import jobs, near_dedup
from bistrolake.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from bistrolake.llm.shingles import CirculantMinHash, Similarity, Sketch
from tests.llm.corpus import (
    documents,
    records,
    run_sql,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, rows


def brute_force(texts: list[str], shingle_size: int, threshold_pct: int) -> list[tuple]:
    tokenized = [text.split() for text in texts]
    shingles = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, 1))
        }
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def generate_near_duplicates(seed: int, n_texts: int) -> list[str]:
    """Repeatedly copy and mutate texts so that many pairs lie near the similarity threshold."""
    rng = random.Random(seed)
    texts = [random_words(rng, length) for length in (60, 90, 1030)]
    while len(texts) < n_texts:
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, len(variant) // 25)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + 1] = random_words(rng, rng.randint(0, 1))
        texts.append(variant)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def no_central_pairs(suspects: DataFrame, _: Similarity) -> DataFrame:
    """Stub `_central_pairs` with an empty result, so all edges must be found in tiles."""
    return suspects.selectExpr("node", "node AS partner").limit(0)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(jobs.defining_sql("near_duplicates"), sample_dir)
    result = jobs.near_duplicates(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_rows(result, rows(expected))


def test_splitting_buckets_into_many_tiles_preserves_groups(shuffling_spark):
    texts = generate_near_duplicates(seed=1, n_texts=300)
    result = near_duplicate_groups(
        documents(shuffling_spark, enumerate(texts)), tile_side=8
    )
    assert_rows(result, brute_force(texts, 5, 80))


def test_excess_candidate_pairs_are_deferred_to_next_pass(spark, monkeypatch):
    # All-zero sketches prune nothing, so most candidate pairs in each pass fail verification.
    monkeypatch.setattr(Sketch, "bitmap", staticmethod(lambda _: bytes(256)))
    monkeypatch.setattr(near_dedup, "_FORESTS_FACTOR", 3)
    texts = generate_near_duplicates(seed=2, n_texts=60)
    result = near_duplicate_groups(
        documents(spark, enumerate(texts)), Similarity(3, 90, 1)
    )
    assert_rows(result, brute_force(texts, 3, 90))


def test_finds_duplicates_in_templated_pages_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    tile_dfs = []
    build_tiles = near_dedup._tiles
    template = random_words(rng, 104)
    pages = [template + random_words(rng, rng.randint(26, 30)) for _ in range(500)]
    # Each truncated page is a near-duplicate of its original only.
    texts = [" ".join(page) for page in [*pages, *(page[10:-12] for page in pages[:3])]]
    monkeypatch.setattr(near_dedup, "_central_pairs", no_central_pairs)
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(build_tiles(*args)) or tile_dfs[-1],
    )
    result = near_duplicate_groups(documents(spark, enumerate(texts)), tile_side=8)
    assert_rows(result, brute_force(texts, 5, 80))
    assert result.filter("NOT kept").count() == 3
    assert sum(df.count() for df in tile_dfs) < (len(pages) / 8) ** 2 / 2


def test_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(3)
    long_doc = random_words(rng, 150_000)
    at_threshold = random_words(rng, 22)
    below_threshold = random_words(rng, 21)
    data = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two Words"),
        (5, "two\twords "),
        (None, "two words"),
        (6, "É"),
        (7, "é"),
        (8, " ".join(long_doc)),
        (9, " ".join(long_doc[500:])),
        *[(10, "a a a a")] * 2,
        (11, " ".join(at_threshold)),
        (12, " ".join(at_threshold[3:])),
        (13, " ".join(below_threshold)),
        (14, " ".join(below_threshold[3:])),
    ]
    assert_rows(
        near_duplicate_groups(
            with_conflicting_columns(documents(spark, data), "kept"), Similarity(3, 85)
        ),
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
            (None, 1, 4, False),
            (6, 1, 6, True),
            (7, 1, 7, True),
            (8, 149_998, 8, True),
            (9, 149_498, 8, False),
            (10, 1, 10, True),
            (10, 1, 10, False),
            (11, 20, 11, True),
            (12, 17, 11, False),
            (13, 19, 13, True),
            (14, 16, 14, True),
        ],
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    data = [
        (2, "same text"),
        (1, "Same text", "fr"),
        (1, "Same text", "en"),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, data))
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert sorted((row["doc_id"], row["lang"]) for row in records(deduped)) == [
        (1, "en"),
        (3, None),
        (4, None),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_minhash_collision_rate_matches_jaccard_similarity():
    minhash = CirculantMinHash(Similarity())
    rng = np.random.default_rng(0)
    unions = rng.integers(2**64, size=(300, 200), dtype=np.uint64)
    for hash_fn, expected in ((minhash.signature, 0.8), (minhash.buckets, 0.8**6)):
        collision_rate = np.mean(
            [hash_fn(union[20:]) == hash_fn(union[:-20]) for union in unions]
        )
        assert collision_rate == pytest.approx(expected, abs=0.015)


def test_sketch_gives_lower_bound_on_set_difference():
    shingles = np.random.default_rng(1).integers(2**64, size=5000, dtype=np.uint64)
    for n_a, n_b in [(1, 2), (100, 90), (1023, 1030), (1000, 5000)]:
        a, b = (Sketch(n, Sketch.bitmap(shingles[:n])) for n in (n_a, n_b))
        assert 0 < a.least_difference(b) == b.least_difference(a) <= abs(n_a - n_b)
