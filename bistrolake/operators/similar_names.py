"""Fuzzy matching of restaurant names, regardless of location."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, size

from bistrolake.functions.text import fold_name
from bistrolake.primitives.joins import salted_join, skew_join
from bistrolake.primitives.parallel import spread
from bistrolake.primitives.signatures import (
    explode_prefix_signatures,
    wide_fingerprint,
    with_rarest_grams,
)
from bistrolake.sources.scratch import materialize, materialize_as_table

_GRAM_LENGTH = 3
_ROWS_PER_SALT = 2000
# Fingerprint size in words, keyed by signature width. A fingerprint with fewer bits than the name
# has trigrams saturates and can no longer distinguish names.
_FINGERPRINT_WORDS = {3: 2, 2: 4, 1: 32}


def find_similar_names(listings: DataFrame, min_jaccard: float = 0.8) -> DataFrame:
    """Return all pairs of normalized names with trigram Jaccard similarity >= `min_jaccard`.

    Candidates are generated by joining on combinations of each name's rarest trigrams, with no
    false negatives. Size and fingerprint filters prune nearly all false positives before the exact
    set comparison. Names are represented by numeric surrogate keys until a pair is verified.
    """
    normalized = listings.select(fold_name(col("name")).alias("name")).distinct()
    names = materialize_as_table(
        normalized.withColumn("number", monotonically_increasing_id())
    )
    trigram_sets = with_rarest_grams(names, "number", "name", _GRAM_LENGTH)
    trigram_sets = materialize(spread(trigram_sets, "number"))
    pairs = _generate_candidate_pairs(trigram_sets, min_jaccard)
    for side in "ab":
        trigrams = trigram_sets.selectExpr(
            f"number AS number_{side}", f"grams AS {side}"
        )
        pairs = skew_join(pairs, trigrams, [f"number_{side}"])
    n_shared = "size(array_intersect(a, b))"
    jaccard = f"{n_shared} / (size(a) + size(b) - {n_shared}) AS jaccard"
    pairs = pairs.selectExpr("number_a", "number_b", jaccard).filter(
        f"jaccard >= {min_jaccard}D"
    )
    for side in "ab":
        pairs = skew_join(pairs, names.toDF(side, f"number_{side}"), [f"number_{side}"])
    return pairs.selectExpr(
        "least(a, b) AS name_a", "greatest(a, b) AS name_b", "jaccard"
    )


def _generate_candidate_pairs(trigram_sets: DataFrame, min_jaccard: float) -> DataFrame:
    """Return the surrogate keys of all name pairs whose similarity may reach `min_jaccard`."""
    sized_sets = trigram_sets.withColumn("n", size("grams"))
    # Lower the threshold slightly so that floating-point rounding cannot tighten the bounds.
    threshold = min_jaccard - 1e-9
    max_diff_ratio = (1 - threshold) / (1 + threshold)

    def build_signatures(
        side: str, widths_sql: str, max_missing_ratio: float
    ) -> DataFrame:
        entries = sized_sets.selectExpr("*", f"explode({widths_sql}) AS width")
        entries = entries.withColumn(
            "bits", wide_fingerprint("grams", expr(_switch_on_word_count(str)))
        )
        max_missing = expr(f"floor(n * {max_missing_ratio}D)")
        side_columns = (
            f"{column} AS {column}_{side}" for column in ("number", "n", "bits")
        )
        exploded = explode_prefix_signatures(entries, max_missing, col("width"))
        return exploded.selectExpr("signature", "width", *side_columns)

    # The smaller set in a pair determines the signature width, and shares a higher fraction of its
    # trigrams than the larger set.
    smaller = build_signatures("a", f"array({_width('n')})", max_diff_ratio)
    widths_sql = f"sequence({_width('n')}, {_width(f'ceil(n * {threshold}D)')})"
    larger = build_signatures("b", widths_sql, 1 - threshold)
    return (
        salted_join(
            smaller, larger, ["signature", "width"], ["number_a"], _ROWS_PER_SALT
        )
        .filter(f"""
            (n_a < n_b OR n_a = n_b AND number_a < number_b) AND n_a >= n_b * {threshold}D
            AND {_switch_on_word_count(_hamming_distance_sql)} <= (n_a + n_b) * {max_diff_ratio}D
        """)
        .select("number_a", "number_b")
        .distinct()
    )


def _hamming_distance_sql(n_words: int) -> str:
    return " + ".join(
        f"bit_count(bits_a[{word}] ^ bits_b[{word}])" for word in range(n_words)
    )


def _switch_on_word_count(build_sql: Callable[[int], str]) -> str:
    """Build a SQL CASE on `width`, applying `build_sql` to each width's fingerprint word count."""
    cases = (
        f"WHEN {width} THEN {build_sql(n)}" for width, n in _FINGERPRINT_WORDS.items()
    )
    return f"CASE width {' '.join(cases)} END"


def _width(n_grams: str) -> str:
    """Return SQL for the trigrams per signature. Long names use fewer to limit combinations."""
    return f"CASE WHEN {n_grams} <= 40 THEN 3 WHEN {n_grams} <= 150 THEN 2 ELSE 1 END"
