"""Declarative data quality checks. Row-level checks on a table run in a single aggregation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from bistrolake.primitives.joins import skew_join


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule for a table.

    `prepare` adds any helper columns the rule needs, without adding or dropping rows. `offends`
    flags violating rows. `observed` is the reported metric, which must be zero to pass, or
    positive if `needs_some` is set. When `prepare` is set, `observed` is instead a function of
    the original table, so the preparation cost is only incurred when listing violations.
    """

    name: str
    column: str
    offends: Column
    observed: Column | Callable[[DataFrame], Column]
    severity: str = "error"
    needs_some: bool = False
    prepare: Callable[[DataFrame], DataFrame] | None = None


def check_row_count() -> Check:
    """Check that the table is not empty."""
    return Check("row_count", "*", lit(False), count("*"), needs_some=True)


def check_not_null(column: str, name: str = "not_null") -> Check:
    """Check that `column` has no nulls. Reports the null count."""
    return Check(name, column, isnull(column), count_if(isnull(column)))


def check_missing_count(column: str) -> Check:
    """Return a not-null check named `missing_count`, as used in raw layer reports."""
    return check_not_null(column, "missing_count")


def check_invalid_percent(column: str, min_value: float, max_value: float) -> Check:
    """Check that non-null values are in range. Reports violations as a percentage of all rows."""
    is_invalid = ~col(column).between(min_value, max_value)
    return Check(
        "invalid_percent",
        column,
        is_invalid,
        percent_of(count_if(is_invalid), count("*")),
    )


def check_accepted_values(column: str, values: Sequence[object]) -> Check:
    """Check that non-null values are in `values`. Reports the number of distinct invalid values."""
    is_invalid = ~col(column).isin(*values)
    n_invalid_values = count_distinct(when(is_invalid, col(column)))
    return Check("accepted_values", column, is_invalid, n_invalid_values)


def check_unique(column: str) -> Check:
    """Check that non-null values are unique. Reports the number of duplicated values."""
    flag_column = f"_{column}_repeats"

    def find_duplicates(df: DataFrame) -> DataFrame:
        return _value_counts(df, column).filter("count > 1")

    def count_duplicates(df: DataFrame) -> Column:
        return find_duplicates(df).selectExpr("count(*)").scalar()

    def flag_duplicates(df: DataFrame) -> DataFrame:
        return _flag_members(df, find_duplicates(df), column, flag_column)

    return Check(
        "unique",
        column,
        isnotnull(flag_column),
        count_duplicates,
        prepare=flag_duplicates,
    )


def check_foreign_key(
    column: str,
    parent: DataFrame,
    key: str,
    name: str = "foreign_key",
    severity: str = "error",
) -> Check:
    """Check that non-null values match a `key` in `parent`. Reports the orphan row count."""
    flag_column = f"_{column}_{name}"
    parent_keys = parent.selectExpr(f"{key} AS {column}")

    def count_orphans(df: DataFrame) -> Column:
        orphans = _value_counts(df, column).join(parent_keys, column, "left_anti")
        return orphans.selectExpr("coalesce(sum(count), 0)").scalar()

    def flag_matches(df: DataFrame) -> DataFrame:
        return _flag_members(df, parent_keys.distinct(), column, flag_column)

    is_orphan = isnotnull(column) & isnull(flag_column)
    return Check(name, column, is_orphan, count_orphans, severity, prepare=flag_matches)


def check_known_values(column: str, known_values: DataFrame) -> Check:
    """Warn about values missing from a manually maintained lookup, so it can be extended."""
    return check_foreign_key(
        column, known_values, column, "known_values", severity="warn"
    )


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or 0 if `total` is zero."""
    return coalesce(try_divide(part * 100.0, total), lit(0.0))


@dataclass(frozen=True, eq=False)
class TableChecks:
    """A table, its name in reports, and its data quality checks."""

    name: str
    table: DataFrame
    checks: Sequence[Check]

    def report(self) -> DataFrame:
        """Return one row per check with its `observed` metric and `status` (pass, warn or fail)."""
        metrics, results = [], []
        for i, check in enumerate(self.checks):
            observed = check.observed(self.table) if check.prepare else check.observed
            metrics.append(observed.alias(f"observed_{i}"))
            pass_condition = f"observed_{i} {'>' if check.needs_some else '='} 0"
            status = f"IF({pass_condition}, 'pass', '{'warn' if check.severity == 'warn' else 'fail'}')"
            result_fields = f"double(observed_{i}) AS observed, {status} AS status"
            results.append(f"struct({self._labels(check)}, {result_fields})")
        return self.table.agg(*metrics).selectExpr(
            f"inline(array({', '.join(results)}))"
        )

    def offenders(self, key: str) -> DataFrame:
        """Count violating rows per check and `key` value. The key is returned as `id`."""
        violations = [
            when(c.offends, expr(f"struct({self._labels(c)})")) for c in self.checks
        ]
        return (
            self._prepared()
            .select(col(key).alias("id"), inline(array_compact(array(*violations))))
            .groupBy("table_name", "check_name", "column_name", "id", "severity")
            .agg(count("*").alias("n_rows"))
        )

    def _prepared(self) -> DataFrame:
        steps = [check.prepare for check in self.checks if check.prepare]
        return reduce(lambda df, step: step(df), steps, self.table)

    def _labels(self, check: Check) -> str:
        labels = {
            "table_name": self.name,
            "check_name": check.name,
            "column_name": check.column,
            "severity": check.severity,
        }
        return ", ".join(f"{value!r} AS {name}" for name, value in labels.items())


def has_passed(report: DataFrame) -> bool:
    """Return True if no check in the report failed. Warnings do not count as failures."""
    return report.filter("status = 'fail'").isEmpty()


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.filter(isnotnull(column)).groupBy(column).count()


def _flag_members(
    df: DataFrame, values: DataFrame, column: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`: true if `column` is in `values` (which must be distinct), else null."""
    return skew_join(
        df, values.selectExpr(column, f"true AS {flag_column}"), [column], "left"
    )
