"""A Parquet table that supports crash-safe overwrites and upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, pmod, rank, xxhash64

from bistrolake.sources import files
from bistrolake.sources.schemas import Fields, to_ddl
from bistrolake.sources.sinks import commit_folder, list_committed_folders

_VERSION_MARKER = "_VERSION-"
_CHANGE_FIELDS: Fields = {"change_no": "int", "is_removal": "boolean"}

# Compact once the change log reaches this many commits or exceeds this fraction of the table size.
MAX_CHANGES = 200
MAX_CHANGE_SHARE = 0.3


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table made of a base version and a change log.

    Base versions alternate between two folders and get a marker once complete, so readers see the
    previous version while the next is written. An upsert writes only the affected keys: listing
    ids are random, so rewriting their files would rewrite the whole table. Concurrent writers are
    not supported.

    If `n_buckets` is set, the base version is partitioned by a hash of the first key column.
    """

    spark: SparkSession
    path: str
    fields: Fields
    keys: Sequence[str]
    n_buckets: int = 0

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version() > 0

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the buckets that keys in `near` hash to."""
        folder, bucket_ids = self._present_folder(), None
        paths = [folder]
        if near is not None:
            bucket_ids = {
                row[0] for row in near.select(self._bucket()).distinct().collect()
            }
            bucket_paths = files.glob_paths(self.spark, folder, "bucket=*")
            paths = [
                path
                for path in bucket_paths
                if int(path.rpartition("=")[2]) in bucket_ids
            ]
        base = (
            self.spark.read.schema(to_ddl(self.fields)).parquet(*paths).drop("bucket")
        )
        change_folders = list_committed_folders(self.spark, f"{folder}/_changes")
        if not change_folders:
            return base
        reader = self.spark.read.schema(to_ddl({**self.fields, **_CHANGE_FIELDS}))
        changes = reader.parquet(*change_folders)
        if bucket_ids is not None:
            changes = changes.filter(self._bucket().isin(bucket_ids))
        recency_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("change_no"))
        )
        upserts = changes.withColumn("age", recency_rank).filter(
            "age = 1 AND NOT is_removal"
        )
        join_cond = [base[key].eqNullSafe(changes[key]) for key in self.keys]
        return base.join(changes, join_cond, "left_anti").unionByName(
            upserts.select(*self.fields)
        )

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], to_ddl(self.fields))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. `rows` may be derived from the current version."""
        version = self._version() + 1
        folder = self._folder(version)
        writer = rows.selectExpr(*self.fields).write
        if self.n_buckets:
            bucketed = rows.select(*self.fields, self._bucket().alias("bucket"))
            writer = bucketed.hint("rebalance", "bucket").write.partitionBy("bucket")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            folder
        )
        files.write_text(self.spark, f"{folder}/{_VERSION_MARKER}{version}")

    def upsert(self, rows: DataFrame, remove: DataFrame | None = None) -> None:
        """Replace all rows for each key in `rows`, and delete keys that appear only in `remove`.

        The operation is idempotent, so an interrupted call can safely be retried.
        """
        if not self.exists():
            self.overwrite(rows)
            return
        if self._has_many_changes():
            self.compact()
        changes = rows.select(*self.fields, lit(False).alias("is_removal"))
        if remove is not None:
            tombstones = remove.select(*self.keys, lit(True).alias("is_removal"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        log_dir = f"{self._present_folder()}/_changes"
        change_no = len(list_committed_folders(self.spark, log_dir))
        commit_folder(
            changes.withColumn("change_no", lit(change_no)), f"{log_dir}/{change_no}"
        )

    def compact(self) -> None:
        """Merge the change log into a new base version."""
        self.overwrite(self.read())

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.keys[0]), self.n_buckets)

    def _has_many_changes(self) -> bool:
        folder = self._present_folder()
        n_changes = len(list_committed_folders(self.spark, f"{folder}/_changes"))
        if n_changes == 0:
            return False
        change_bytes = files.size_in_bytes(self.spark, f"{folder}/_changes")
        change_share = change_bytes / files.size_in_bytes(self.spark, folder)
        return n_changes >= MAX_CHANGES or change_share > MAX_CHANGE_SHARE

    def _version(self) -> int:
        markers = files.glob_paths(self.spark, self.path, f"*/{_VERSION_MARKER}*")
        return max((int(marker.rsplit("-", 1)[1]) for marker in markers), default=0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"

    def _present_folder(self) -> str:
        version = self._version()
        if version == 0:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._folder(version)
