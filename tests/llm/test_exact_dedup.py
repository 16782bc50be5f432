"""Tests for exact deduplication using the digest index."""

import hashlib

import pyarrow.parquet as pq

from bistrolake.llm import jobs
from bistrolake.llm.exact_dedup import DigestIndex, deduplicate, compute_fingerprints
from tests.llm.corpus import documents, run_sql, with_conflicting_columns
from tests.support import assert_rows, final_plan, rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(jobs.defining_sql("exact_duplicates"), sample_dir)
    result = jobs.exact_duplicates(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_rows(result, rows(expected))


def test_keeps_longest_duplicate_then_lowest_id_across_both_commits(spark, tmp_path):
    long_text = "w" * 300_000
    data = [
        (1, "a b"),
        (2, "a\t\v b\r\n"),
        (3, "\fa   b "),
        (4, "a b"),
        (5, "A b"),
        (6, None),
        (7, ""),
        (8, " "),
        (9, long_text),
        (9, long_text),
        (None, "é🙂"),
        (10, "é🙂"),
    ]
    with_conflicting_columns(documents(spark, data), "kept").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        jobs.exact_duplicates(spark, str(tmp_path), long_text=5),
        [
            *((n, 2, 3, n == 2, sha256("ab")) for n in (1, 2, 3)),
            (4, 4, 1, True, sha256("a b")),
            (5, 5, 1, True, sha256("Ab")),
            *((n, 8, 3, n == 8, sha256("")) for n in (6, 7, 8)),
            *((9, 9, 2, is_kept, sha256(long_text)) for is_kept in (True, False)),
            *((n, 10, 2, n == 10, sha256("é🙂")) for n in (None, 10)),
        ],
    )


def test_index_survives_drop_table_and_updates_idempotently(spark, tmp_path):
    initial_index = DigestIndex.open(spark, str(tmp_path), n_buckets=3)
    assert deduplicate(documents(spark, []), initial_index).count() == 0
    deduplicate(documents(spark, [(5, "old")]), initial_index)
    spark.sql(f"DROP TABLE {initial_index.table}")

    index = DigestIndex.open(spark, str(tmp_path), n_buckets=7)
    assert index.n_buckets == 3
    for _ in range(2):
        result = deduplicate(documents(spark, [(1, "o l d"), (2, "new")]), index)
        assert_rows(
            result.select("doc_id", "keep_id", "kept"), [(1, 5, False), (2, 2, True)]
        )
        assert index.entries().count() == 2


def test_index_buckets_are_sorted_and_not_shuffled_by_join(shuffling_spark, tmp_path):
    index = DigestIndex.open(shuffling_spark, str(tmp_path))
    fingerprints = compute_fingerprints(
        documents(shuffling_spark, [(n, f"text {n}") for n in range(200)])
    )
    index.add(fingerprints)
    buckets = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*/part-*")
    ]
    assert len(buckets) == index.n_buckets
    assert all(digests == sorted(digests) for digests in buckets)

    plan = final_plan(index.unseen(fingerprints))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
