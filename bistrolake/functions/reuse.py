"""Memoisation of large column expressions."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col


@cache
def of_column(function: Callable[..., Column], name: str, *settings: str) -> Column:
    """Apply `function` to the named column and cache the resulting expression.

    Building an expression takes one JVM call per node. The JSON and city name expressions have
    hundreds of nodes, which a streaming query would otherwise rebuild in every micro-batch.
    """
    return function(col(name), *settings)
