"""Helpers for running jobs and comparing their results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from bistrolake.sources.schemas import INPUT_TABLES

# Disable automatic broadcast joins and partition coalescing to mimic production-sized tables.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with isolated temporary views and the given settings."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_metric(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute the DataFrame and return `metric` for each matching operator in its final plan."""
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == operator:
            values.append(node.metrics().apply(metric).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(n) for n in range(node.children().size())]
    return values


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator incremented each time a row is read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def read_report(target: Path | str, name: str) -> dict:
    """Load the JSON metrics report that a job wrote to its warehouse."""
    return json.loads(Path(target, "reports", f"{name}.json").read_text())


def haversine_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance in metres between two (latitude, longitude) points."""
    hav_lat, hav_lon = (
        math.sin(math.radians(end - start) / 2) ** 2 for start, end in zip(a, b)
    )
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(hav_lat + cos_lat_product * hav_lon)))
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match `expected`, ignoring order and floating-point rounding error."""
    actual = rows(result)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            is_match
        ), f"got {actual_row}, expected {expected_row}; {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows for {len(expected)}"


def assert_results_equal(result: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same column names, types and rows."""
    assert result.dtypes == expected.dtypes
    assert_rows(result, rows(expected))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names and rows as the SQL query output."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert table.column_names == expected.column_names
    assert_rows(table, rows(expected))


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
