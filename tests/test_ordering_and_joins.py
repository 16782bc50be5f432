"""Check that skew-safe primitives match plain windows and joins while splitting hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    row_number,
    spark_partition_id,
)

from bistrolake.primitives import ordered
from bistrolake.primitives.joins import salted_join, skew_join
from tests.support import (
    LARGE_INPUT_CONF,
    assert_results_equal,
    final_plan,
    session_with,
)


def skewed_events(spark, n_rows=3000):
    """Generate skewed events where two thirds of the rows have key 0."""
    return spark.range(n_rows, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id % 101, 0) AS key",
        "xxhash64(id) AS time",
        "IF(id % 700 < 2, id, NULL) AS value",
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_number_rows_matches_window_row_number(shuffling_spark, by):
    events = skewed_events(shuffling_spark)
    expected_index = (
        row_number().over(Window.partitionBy(*by).orderBy(desc("time"))) - 1
    )
    numbered = ordered.number_rows(events, [desc("time")], "n", by)
    assert_results_equal(
        numbered, events.select(expected_index.cast("bigint").alias("n"), "*")
    )


def test_prefix_sums_and_previous_values_carry_across_partitions(shuffling_spark):
    events = skewed_events(shuffling_spark)
    partitioned = ordered.range_partition_sorted(events, ["key", "time"])
    assert partitioned.filter("key = 0").select("_slice").distinct().count() >= 3

    partitioned = ordered.with_exclusive_prefix_sum(
        partitioned, "total", col("value"), ["key"]
    )
    partitioned = ordered.with_previous_value(
        partitioned, "previous", col("value"), ["key"]
    )
    window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = events.withColumns(
        {
            "total": coalesce(F.sum("value").over(window), lit(0)),
            "previous": last("value", ignorenulls=True).over(window),
        }
    )
    assert_results_equal(partitioned.select(*expected.columns), expected)


def test_aqe_splits_skew_join_but_not_plain_join_between_aggregates(spark):
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    events = skewed_events(
        session_with(spark, LARGE_INPUT_CONF | low_threshold_conf), 30_000
    )
    key_counts = events.groupBy("key").count()
    plain_result, skew_result = (
        joined.groupBy("key").agg(F.max("time"), F.sum("count"))
        for joined in (
            events.join(key_counts, "key"),
            skew_join(events, key_counts, ["key"]),
        )
    )
    assert "skew=true" not in final_plan(plain_result)
    assert "skew=true" in final_plan(skew_result)
    assert_results_equal(skew_result, plain_result)


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_salted_join_splits_each_of_many_hot_keys(shuffling_spark):
    events = shuffling_spark.range(1500 * 60).selectExpr("id % 1500 AS key", "id")
    salted = salted_join(
        events, events.select("key").distinct(), ["key"], ["id"], rows_per_salt=1
    )
    partitions_per_key = (
        salted.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partitions_per_key.filter("count > 1").count() == 1500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_keys(shuffling_spark, how):
    events = skewed_events(shuffling_spark).withColumn(
        "key", expr("IF(key > 60, NULL, key)")
    )
    right = shuffling_spark.range(100).selectExpr("id % 50 AS key", "id AS partner")
    salted = salted_join(events, right, ["key"], ["time"], rows_per_salt=50, how=how)
    assert_results_equal(salted, events.join(right, "key", how))
    partition_sizes = (
        salted.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < salted.count() / 2
