"""Shared helpers for the Structured Streaming jobs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bistrolake.primitives.in_task import first_of_each_key
from bistrolake.primitives.parallel import SHUFFLE_PARTITIONS, get_partition_count
from bistrolake.sources.keyed_table import KeyedTable
from bistrolake.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

# Number of buckets for per-listing state. Each micro-batch reads only the buckets it touches.
ID_BUCKETS = 64


def run_stream(
    warehouse: Warehouse, name: str, stream_df: DataFrame, handler: BatchHandler
) -> None:
    """Process all available input, calling `handler` on each micro-batch of new or updated rows.

    An interrupted batch is replayed on restart with the same batch ID and rows, so `handler`
    must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Persist the batch, or every action in the handler would repeat the state update.
        batch_df.persist()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"progress/{name}"))
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    query = _start(warehouse.spark, writer)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with an explicit state partition count, which cannot be changed later."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None):
        return writer.start()
    spark.conf.set(SHUFFLE_PARTITIONS, get_partition_count(spark))
    try:
        return writer.start()
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)


def materialize_aggregate(
    warehouse: Warehouse, name: str, agg_df: DataFrame, key: str
) -> DataFrame:
    """Materialize a streaming aggregate as a table, upserting only the groups that changed."""
    table = warehouse.keyed_table(name, dict(agg_df.dtypes), [key])
    run_stream(warehouse, name, agg_df, lambda batch_df, _: table.upsert(batch_df))
    return read_or_empty(table)


def read_or_empty(table: KeyedTable, near: DataFrame | None = None) -> DataFrame:
    """Read the table (see `KeyedTable.read`), or return an empty DataFrame if it does not exist."""
    return table.read(near) if table.exists() else table.no_rows()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on an integer `key`, regardless of how late duplicates arrive.

    Spark's streaming deduplication shuffles every row, so a hot key would overload a single
    task. To limit this skew, duplicates are first dropped map-side.
    """
    pre_deduped_df = stream_df.mapInArrow(
        partial(first_of_each_key, key=key), stream_df.schema
    )
    return pre_deduped_df.dropDuplicates([key])
