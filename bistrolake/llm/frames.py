"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from bistrolake.sources.scratch import materialize_as_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ID = 2**63 - 1

# Composite document key added by `pack_with_doc_key`. Rows with equal keys are the same document.
DOC_KEY_COLUMNS = ["doc_order", "text_hash"]


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage and clean up its upstream shuffle files.

    They are no longer needed and would otherwise fill executor disks until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 1 MB, unless a limit is already configured.

    By default a batch of texts takes up to 64 MB, and an executor holds several copies off-heap.
    The setting is not restored, because Spark reads it only at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "1m")


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition.

    Each worker deserializes it once and reuses it, with any cached state, for all tasks in a stage.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unpack_rows(df: DataFrame, *names: str) -> DataFrame:
    """Flatten the `row` struct, adding or replacing fields with the named columns of `df`."""
    row = col("row")
    for name in names:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def pack_with_doc_key(docs: DataFrame) -> DataFrame:
    """Apply `pack_rows` and add the non-null `DOC_KEY_COLUMNS`. Null ids sort last."""
    doc_order = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return pack_rows(docs, doc_order=doc_order, text_hash=xxhash64("text"))


@dataclass(frozen=True)
class SaltedGroups:
    """Skew-tolerant group aggregates, joined back to their rows without a window function.

    Each row gets one of 64 salts from its `spread_by` column. A summary records its group's salts
    in the `salts` bitmask and is replicated only for those. A hot key is thus joined in 64 parts,
    which adaptive query execution can split further, while a single-row group has no overhead.
    """

    rows: DataFrame
    keys: Sequence[str]
    spread_by: str

    def summary(self, *aggregates: str, split_by: Sequence[str] = ()) -> DataFrame:
        """Compute the SQL `aggregates` and `salts`, grouped by the keys and `split_by`."""
        groups = self._salted().groupBy(*self.keys, *split_by)
        return groups.agg(expr("bit_or(salt) AS salts"), *map(expr, aggregates))

    def attach(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to a summary, which may have been filtered or extended."""
        salts_sql = "filter(transform(sequence(0, 63), n -> salts & shiftleft(1L, n)), s -> s != 0)"
        salt = expr(f"explode(IF(bit_count(salts) = 1, array(salts), {salts_sql}))")
        replicated = summary.withColumn("salt", salt).drop("salts")
        return self._salted().join(replicated, [*self.keys, "salt"], how).drop("salt")

    def shared(self) -> DataFrame:
        """Return the rows with duplicate keys, with their group size in `n_rows`."""
        return self.attach(self.summary("count(*) AS n_rows").filter("n_rows > 1"))

    def _salted(self) -> DataFrame:
        salt = f"shiftleft(1L, int(xxhash64({self.spread_by}) & 63))"
        return self.rows.withColumn("salt", expr(salt))
