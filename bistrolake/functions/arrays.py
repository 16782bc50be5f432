"""General-purpose helpers built on array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    lit,
    sort_array,
    transform,
)


def distinct_values(values: Column) -> Column:
    """Deduplicate and sort an array, dropping nulls. A null array becomes empty."""
    return sort_array(array_except(coalesce(values, array()), array(lit(None))))


def evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once so `function` can reference it repeatedly."""
    return transform(array(value), lambda item: function(item))[0]
