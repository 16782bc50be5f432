"""Job registry and the reference SQL that defines the expected output of most jobs."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

from bistrolake.plans import (
    cities,
    collection,
    estimates,
    geography,
    history,
    maintenance,
    market,
    matching,
    models,
    quality,
    refresh,
    search,
    steps,
)
from bistrolake.streaming import feeds, marts, responses

Job = Callable[..., DataFrame]

JOB_MODULES = (
    refresh,
    collection,
    maintenance,
    quality,
    cities,
    search,
    market,
    history,
    geography,
    matching,
    estimates,
    models,
    marts,
    responses,
    feeds,
    steps,
)


def jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


@cache
def sql_sources() -> dict[str, str]:
    """Return the contents of each `.sql` file packaged with the jobs, keyed by name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("bistrolake.plans", "bistrolake.streaming")
        for file in resources.files(package).joinpath("sql").iterdir()
    }


def defining_sql(name: str) -> str:
    """Return the brute-force DuckDB query that computes a job's output from the input tables."""
    return expand_sql(sql_sources()[name])


def expand_sql(sql: str) -> str:
    """Replace each `{{name}}` placeholder with that SQL file as a parenthesised subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({defining_sql(match[1])})", sql)
