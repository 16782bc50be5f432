"""Partitioning and concurrency helpers for workloads whose cost Spark cannot estimate."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_MAX_CONCURRENT_JOBS = 4
_ROWS_PER_PARTITION = 200_000


def get_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


def get_partition_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that bounds rows per task and is at least `get_partition_count`."""
    return max(get_partition_count(spark), -(-n_rows // _ROWS_PER_PARTITION))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data across all shuffle partitions.

    Adaptive query execution sizes partitions by bytes and would coalesce them into a few slow tasks.
    """
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan with `spread` only if it has far fewer input splits than cores."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return spread(scan) if 2 * scan.rdd.getNumPartitions() < cores else scan


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
