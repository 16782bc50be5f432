"""Exact deduplication against a persistent index of digests.

The index is a Parquet table, bucketed and sorted by digest. Each batch is reduced to one row per
digest and sort-merge joined to the index, so neither the index nor any text is ever shuffled.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    unhex,
)

from bistrolake.llm.frames import SaltedGroups, materialize
from bistrolake.primitives.parallel import get_partition_count
from bistrolake.sources import files

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_BEST_COPY = "min(struct(-n_code_points, doc_id IS NULL, doc_id, row_no)) AS best"


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Compute each row's fingerprint for a `DigestIndex`. Only this step reads the texts.

    `digest` is the SHA-256 of the text with ASCII whitespace removed. Null is treated as empty.
    """
    text = coalesce("text", lit(""))
    return materialize(
        docs.select(
            col("doc_id").cast("long"),
            unhex(sha2(regexp_replace(text, _WHITE_SPACE, ""), 256)).alias("digest"),
            length(text).alias("n_code_points"),
            monotonically_increasing_id().alias("row_no"),
        )
    )


@dataclass(frozen=True)
class DigestIndex:
    """Index of `(digest, keep_id)` for every text seen so far. Supports one writer at a time.

    Entries are immutable, so the first batch containing a text determines which row is kept. Within
    a batch, that is the row with the most code points, then the lowest id, with nulls last.
    """

    spark: SparkSession
    table: str
    n_buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> "DigestIndex":
        """Open or create the index at `path` on shared storage. It persists across sessions.

        `n_buckets` applies only to a new index, and defaults to the number of shuffle partitions.
        Allow one bucket for every few million texts the index is expected to hold.
        """
        path = files.qualify_path(spark, path)
        layout_path = f"{path}/layout.json"
        entries_path = f"{path}/entries"
        if files.exists(spark, layout_path):
            layout = spark.read.schema("n_buckets int").json(
                files.escape_glob(layout_path)
            )
            n_buckets = layout.first().n_buckets
        else:
            n_buckets = n_buckets or get_partition_count(spark)
            files.write_text(spark, f"{entries_path}/_SUCCESS")
            files.write_json(spark, layout_path, {"n_buckets": n_buckets})
        table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest binary, keep_id long) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS LOCATION :entries",
            {"entries": entries_path},
        )
        spark.catalog.refreshTable(table)
        return cls(spark, table, n_buckets)

    def entries(self) -> DataFrame:
        """Return all index entries."""
        return self.spark.table(self.table)

    def unseen(self, fingerprints: DataFrame) -> DataFrame:
        """Return the entries that `fingerprints` would add to the index."""
        candidates = fingerprints.groupBy("digest").agg(expr(_BEST_COPY))
        new_entries = candidates.join(
            self.entries().hint("merge"), "digest", "left_anti"
        )
        return new_entries.selectExpr("digest", "best.doc_id AS keep_id")

    def add(self, fingerprints: DataFrame) -> DataFrame:
        """Append the `unseen` entries, as one sorted file per bucket, and return them.

        Idempotent: retrying a batch appends only the entries that an interrupted run missed.
        """
        new_entries = materialize(self.unseen(fingerprints))
        new_entries.repartition(self.n_buckets, "digest").write.insertInto(self.table)
        return new_entries

    def resolve(self, fingerprints: DataFrame) -> DataFrame:
        """Return `(doc_id, keep_id, group_size, kept, text_sha256)` for indexed `fingerprints`.

        `group_size` counts input rows with the same digest. Only one of any identical rows is kept.
        """
        groups = SaltedGroups(fingerprints, ["digest"], "row_no")
        stats = groups.summary(_BEST_COPY, "count(*) AS group_size")
        return groups.attach(
            stats.join(self.entries().hint("merge"), "digest", "left")
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "row_no = best.row_no AND doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch of documents to the index and `resolve` each of its rows."""
    fingerprints = compute_fingerprints(docs)
    index.add(fingerprints)
    return index.resolve(fingerprints)
