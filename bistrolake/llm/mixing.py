"""Weighted source mixing that allocates a token budget over a domain-language-source tree.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to
its siblings, and spills over to the parent's siblings only when the whole subtree is exhausted.
Each leaf then samples its documents epoch by epoch, in a new seeded order, until its quota is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    try_element_at,
    xxhash64,
)

from bistrolake.llm.frames import pack_rows, materialize, unpack_rows
from bistrolake.primitives.joins import skew_join

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"

# Weights are stored in millionths so that quotas can use exact integer arithmetic.
_WEIGHT_UNITS = 10**6
_PATH_SEPARATOR = "\x1f"

Weights = Mapping[str | tuple[str, ...], float]


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    Weights are relative among sibling nodes. They are keyed by name or by a full path such as
    `("web", "en")`, which takes precedence. The default weight is 1, and 0 excludes the node.
    A null language or source maps to `UNKNOWN`, as does the domain of a source not in `domains`.
    The budget is `budget_tokens` if set, otherwise `budget_share` of the corpus token count.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    domain_weights: Weights = field(default_factory=dict)
    language_weights: Weights = field(default_factory=dict)
    source_weights: Weights = field(default_factory=dict)
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [weight for level in self.weights() for weight in level.values()]
        if (
            min(
                self.budget_tokens or 0,
                self.budget_share,
                self.max_epochs - 1,
                *weights,
            )
            < 0
        ):
            raise ValueError(
                "Weights and budget cannot be negative, nor max_epochs less than 1."
            )

    def weights(self) -> tuple[Weights, ...]:
        """Return the weight mappings in `LEVELS` order."""
        return self.domain_weights, self.language_weights, self.source_weights


def mix(
    docs: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Build the mixture, emitting each row once per zero-based `epoch` in which it is sampled.

    `token_count` gives each row's token count and defaults to the word count of `text`. Also adds
    `domain`, `n_tokens` and `n_taken`. `n_taken` is less than `n_tokens` only for the document
    that crosses its leaf's quota, and sums to the budget unless limited by `max_epochs`.

    Rows with no tokens (e.g. null or empty text) are never sampled. Rows in a leaf that share an
    id, including null, are sampled together and may jointly exceed the quota.
    """
    rows = _assign_leaves(docs, recipe, token_count)
    doc_sizes = materialize(rows.drop("row")).filter("n_tokens > 0")
    leaves = materialize(
        _compute_quotas(doc_sizes, recipe).filter("quota > 0")
    ).selectExpr(
        *LEVELS,
        "n_docs",
        "int(quota DIV available) AS full_epochs",
        "quota % available AS remainder",
    )
    plan = materialize(
        leaves.join(
            _find_sampling_cutoffs(doc_sizes, leaves, recipe.seed), list(LEVELS), "left"
        )
    )
    n_epochs = "IF(n_tokens > 0, full_epochs + IF(draw <= last_draw, 1, 0), 0)"
    is_cutoff = "epoch = full_epochs AND draw = last_draw"
    sampled = (
        skew_join(rows, plan, LEVELS)
        .withColumn("draw", _sampling_key(recipe.seed))
        .withColumn(
            "epoch", expr(f"explode(slice(sequence(0, full_epochs), 1, {n_epochs}))")
        )
        .withColumn(
            "n_taken", expr(f"IF({is_cutoff}, least(n_tokens, last_tokens), n_tokens)")
        )
    )
    return unpack_rows(sampled, "domain", "epoch", "n_tokens", "n_taken")


def plan_quotas(
    docs: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Return the allocation `mix` would use: `n_docs`, `available` tokens and `quota` per leaf."""
    return _compute_quotas(
        _assign_leaves(docs, recipe, token_count).filter("n_tokens > 0"), recipe
    )


def _assign_leaves(
    docs: DataFrame, recipe: Recipe, token_count: Column | None
) -> DataFrame:
    lang, source = (coalesce(col(name), lit(UNKNOWN)) for name in LEVELS[1:])
    domain_by_source = {
        name: domain for domain, names in recipe.domains.items() for name in names
    }
    token_count = (
        regexp_count("text", lit(r"\S+")) if token_count is None else token_count
    )
    return pack_rows(
        docs,
        domain=coalesce(_look_up(domain_by_source, source), lit(UNKNOWN)),
        lang=lang,
        source=source,
        doc_id=col("doc_id").cast("long"),
        n_tokens=token_count.cast("long"),
    )


def _look_up(mapping: Mapping[str, object], key: Column) -> Column:
    if not mapping:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit([*mapping]), lit([*mapping.values()])), key
    )


def _weight(weights: Weights, path: Sequence[str]) -> Column:
    scaled_weights = {
        key if isinstance(key, str) else _PATH_SEPARATOR.join(key): round(
            weight * _WEIGHT_UNITS
        )
        for key, weight in weights.items()
    }
    lookup_keys = concat_ws(_PATH_SEPARATOR, *path), col(path[-1])
    configured_weights = (_look_up(scaled_weights, key) for key in lookup_keys)
    return coalesce(*configured_weights, lit(_WEIGHT_UNITS)).cast("long")


def _compute_quotas(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    paths = [LEVELS[: depth + 1] for depth in range(len(LEVELS))]
    weights = list(map(_weight, recipe.weights(), paths))
    aggs = expr("count(*) AS n_docs"), expr("sum(n_tokens) AS available")
    leaves = materialize(
        doc_sizes.groupBy(*LEVELS).agg(*aggs).withColumn("root", lit(0))
    )
    included_leaves = leaves.filter(least(*weights) > 0)

    budget = F.round(F.sum("available") * recipe.budget_share).cast("long")
    if recipe.budget_tokens is not None:
        budget = lit(recipe.budget_tokens).cast("long")
    quotas = leaves.groupBy("root").agg(budget.alias("quota"))
    for path, weight in zip(paths, weights, strict=True):
        parent_cols = ["root", *path[:-1]]
        capacity = (F.sum("available") * recipe.max_epochs).alias("capacity")
        nodes = (
            included_leaves.groupBy("root", *path)
            .agg(capacity)
            .withColumn("weight", weight)
        )
        budgets = quotas.withColumnRenamed("quota", "budget")
        quotas = _allocate_budget(
            nodes.join(budgets, parent_cols), parent_cols, path[-1]
        )
    return (
        leaves.join(quotas, ["root", *LEVELS], "left").fillna({"quota": 0}).drop("root")
    )


def _allocate_budget(
    nodes: DataFrame, parent_cols: Sequence[str], child_col: str
) -> DataFrame:
    """Split each parent's `budget` by `weight`, capping each child at its `capacity`.

    Uses water-filling in order of `capacity / weight`. A child is exhausted if its share of the
    remaining budget is at least its capacity. The other children split the rest, using cumulative
    rounding so that no tokens are lost.
    """
    by_parent = f"PARTITION BY {', '.join(parent_cols)}"
    cumulative = (
        f"{by_parent} ORDER BY capacity / weight, {child_col} ROWS UNBOUNDED PRECEDING"
    )
    remaining_budget = f"budget - sum(capacity) OVER ({cumulative}) + capacity"
    remaining_weight = (
        f"sum(weight) OVER ({by_parent}) - sum(weight) OVER ({cumulative}) + weight"
    )
    is_exhausted = (
        f"{_prorate_sql(remaining_budget, 'weight', remaining_weight)} >= capacity"
    )
    ranked = nodes.selectExpr("*", f"{is_exhausted} AS exhausted").selectExpr(
        "*",
        f"budget - sum(IF(exhausted, capacity, 0)) OVER ({by_parent}) AS rest",
        f"sum(IF(exhausted, 0, weight)) OVER ({by_parent}) AS open_weight",
        f"sum(IF(exhausted, 0, weight)) OVER ({cumulative}) AS running",
    )
    upper, lower = (
        _prorate_sql("rest", w, "open_weight") for w in ("running", "running - weight")
    )
    quota = f"IF(exhausted, capacity, least(capacity, {upper} - {lower})) AS quota"
    return ranked.selectExpr(*parent_cols, child_col, quota)


def _prorate_sql(amount: str, weight: str, total_weight: str) -> str:
    return f"(CAST({amount} AS decimal(19)) * CAST({weight} AS decimal(18)) DIV ({total_weight}))"


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within their leaf's partial epoch."""
    return xxhash64(lit(seed).cast("long"), "full_epochs", "doc_id")


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's partial-epoch cutoff key `last_draw` and the `last_tokens` to take there.

    To avoid sorting a whole leaf, its n sampling keys are split into sqrt(n) equal-width buckets.
    The bucket totals identify which one contains the cutoff, and only that bucket is searched.
    """
    bucketed = (
        skew_join(doc_sizes, leaves.filter("remainder > 0"), LEVELS)
        .withColumn("draw", _sampling_key(seed))
        .withColumn(
            "stretch", expr("shiftright(shiftright(draw, 32) * ceil(sqrt(n_docs)), 32)")
        )
    )
    cutoff_buckets = materialize(_find_cumulative_cutoff(bucketed, "stretch"))
    cutoffs = _find_cumulative_cutoff(
        bucketed.drop("remainder").join(cutoff_buckets, [*LEVELS, "stretch"]), "draw"
    )
    return cutoffs.toDF(*LEVELS, "last_draw", "last_tokens")


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's cumulative token count reaches `remainder`.

    The returned `remainder` is the number of tokens still needed from the rows with that value.
    """
    totals = df.groupBy(*LEVELS, order_col, "remainder").agg(
        expr("sum(n_tokens) AS n_tokens")
    )
    cumulative = F.sum("n_tokens").over(Window.partitionBy(*LEVELS).orderBy(order_col))
    remaining = totals.withColumn(
        "remainder", col("remainder") - cumulative + col("n_tokens")
    )
    return remaining.filter("remainder BETWEEN 1 AND n_tokens").select(
        *LEVELS, order_col, "remainder"
    )
