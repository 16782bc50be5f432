"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

A *variant* of a line has `max_edits` gaps, each of which deletes zero or one character. Two lines
are within that edit distance if and only if they share a variant. All lines sharing a variant
therefore match each other, so each is compared only with the earliest instead of pairwise.

A line has hundreds of variants, almost all unique to it. Variants are therefore generated in
stages, deleting a wide block first and then progressively narrower sub-blocks. A line or block is
pruned as soon as no other line shares the surrounding text, which causes no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, expr, lit, struct

from bistrolake.llm.frames import (
    DOC_KEY_COLUMNS,
    SaltedGroups,
    pack_with_doc_key,
    materialize,
    unpack_rows,
)
from bistrolake.primitives.joins import skew_join

_LINES = r"split(row.text, '\n')"


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 20
) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines` from each `text`.

    Adds `n_lines`, `n_removed` and `n_near`, the number of removed lines that are not exact
    duplicates. No rows are dropped: a text with all lines removed becomes empty, and a null text
    stays null and counts as zero lines.
    """
    removals = (
        find_repeated_lines(docs, max_edits, min_fuzzy_chars)
        .select("place.*", "n_edits")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            expr("collect_list(line_no) AS removed"),
            expr("count_if(n_edits > 0) AS n_near"),
        )
    )
    with_removals = pack_with_doc_key(docs).join(
        materialize(removals), DOC_KEY_COLUMNS, "left"
    )
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    deduplicated = with_removals.withColumn("lines", expr(_LINES)).selectExpr(
        "row",
        rf"IF(removed IS NULL, row.text, array_join({kept_lines_sql}, '\n')) AS text",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed",
        "coalesce(n_near, 0) AS n_near",
    )
    return unpack_rows(deduplicated, "text", "n_lines", "n_removed", "n_near")


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 20
) -> DataFrame:
    """Return each duplicate line's `place`, its `earlier` match and their distance `n_edits`.

    `place` is the position `(doc_order, text_hash, line_no)`, which sorts by `doc_id` (nulls last)
    and then by zero-based line number. The earlier line may itself be a duplicate. Rows with the
    same id and text count as one document and are not duplicates of each other.

    Lines are split on line feeds and trimmed of spaces, tabs and carriage returns for comparison.
    Blank lines are never duplicates. Lines shorter than `min_fuzzy_chars` must match exactly.
    Each allowed edit beyond the first multiplies a line's variant count by its length.
    """
    if max_edits < 0 or min_fuzzy_chars < max_edits * (max_edits + 1):
        raise ValueError(
            "Need max_edits >= 0 and min_fuzzy_chars >= max_edits * (max_edits + 1)."
        )
    lines = _explode_lines(docs)
    is_long = f"length(line) >= {min_fuzzy_chars}"
    fingerprints = lines.selectExpr("*", "length(line) AS n_chars").selectExpr(
        "place",
        "unhex(md5(line)) AS digest",
        f"IF(n_chars >= {min_fuzzy_chars}, {_segment_keys(max_edits)}, NULL) AS segments",
    )
    by_digest = SaltedGroups(materialize(fingerprints), ["digest"], "place")
    distinct_lines = materialize(
        by_digest.summary(
            "min(place) AS earlier", "count(*) AS n_rows", "first(segments) AS keys"
        )
    )
    exact_matches = (
        by_digest.attach(distinct_lines.filter("n_rows > 1"))
        .filter("place > earlier")
        .selectExpr("place", "earlier", "0 AS n_edits")
        .distinct()
    )
    if not max_edits:
        return exact_matches

    segments = distinct_lines.selectExpr("earlier AS place", "explode(keys) AS key")
    positions = materialize(
        SaltedGroups(segments, ["key"], "place").shared().select("place").distinct()
    )
    # A shuffle hash join avoids sorting text and, unlike a broadcast, fits any candidate count.
    candidate_lines = lines.filter(is_long).join(
        positions.hint("shuffle_hash"), "place", "left_semi"
    )
    candidates = materialize(candidate_lines.distinct())
    near_matches = _verify_pairs(
        _find_candidate_pairs(candidates, max_edits), candidates, max_edits
    )
    return exact_matches.unionByName(near_matches)


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = pack_with_doc_key(docs).selectExpr(
        *DOC_KEY_COLUMNS, f"posexplode({_LINES}) AS (line_no, line)"
    )
    position = struct(*DOC_KEY_COLUMNS, "line_no").alias("place")
    return lines.select(position, btrim("line", lit(" \t\r")).alias("line")).filter(
        "line != ''"
    )


def _segment_keys(max_edits: int) -> str:
    """Build SQL for an array of blocking keys. Lines within `max_edits` share at least one.

    An alignment of two such lines has at most `max_edits` more columns than either has characters.
    By the pigeonhole principle, one of its `max_edits + 1` equal segments contains no edits.
    """
    n_segments, keys = max_edits + 1, []
    for n_gaps in range(n_segments):
        width = f"(n_chars + {n_gaps})"
        for index in range(n_segments):
            start, end = (
                f"int({width} * {n}L DIV {n_segments})" for n in (index, index + 1)
            )
            min_gaps_before = n_gaps if index == max_edits else 0
            for gaps_before in range(min_gaps_before, n_gaps + 1 if index else 1):
                segment = (
                    f"substring(line, 1 + {start} - {gaps_before}, {end} - {start})"
                )
                keys.append(f"xxhash64({width}, {index}, {segment})")
    return f"array({', '.join(keys)})"


def _find_candidate_pairs(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Pair each `place` with the first occurrence (`earlier`) of each variant it shares."""
    blocks = candidates.selectExpr("place", "0L AS key", "line AS block")
    for _ in range(max_edits - 1):
        blocks = _insert_gap(blocks)
    # The last gap is one of `width` alignment columns. It deletes nothing if the block is shorter.
    blocks = blocks.selectExpr(
        "*", "explode(array(length(block), length(block) + 1)) AS width"
    )
    for n_parts_sql in ("ceil(cbrt(width))", "ceil(sqrt(width))"):
        parts = _subdivide_blocks(blocks.filter("width > 0"), n_parts_sql)
        blocks = materialize(
            SaltedGroups(parts, ["key"], "place").shared().drop("n_rows")
        )
    by_variant = SaltedGroups(
        _subdivide_blocks(blocks, "width").select("place", "key"), ["key"], "place"
    )
    earliest = by_variant.summary("min(place) AS earlier", "count(*) AS n_rows").filter(
        "n_rows > 1"
    )
    return (
        by_variant.attach(earliest)
        .filter("place > earlier")
        .select("place", "earlier")
        .distinct()
    )


def _insert_gap(blocks: DataFrame) -> DataFrame:
    """For every possible gap, hash the prefix into `key` and keep the suffix as `block`."""
    gaps = blocks.selectExpr("*", "explode(sequence(0, 2 * length(block))) AS gap")
    return gaps.selectExpr(
        "place",
        "xxhash64(key, left(block, int(gap DIV 2))) AS key",
        "substring(block, 1 + int(gap DIV 2) + gap % 2) AS block",
    )


def _subdivide_blocks(blocks: DataFrame, n_parts_sql: str) -> DataFrame:
    """Split each block into sub-blocks, hashing the text on both sides of each into `key`."""
    parts = blocks.selectExpr(
        "*", f"bigint({n_parts_sql}) AS n_parts", "length(block) AS n_chars"
    )
    parts = parts.selectExpr(
        "*", "explode(sequence(0L, n_parts - 1)) AS part"
    ).selectExpr(
        "*",
        "int(width * part DIV n_parts) AS head",
        "int(width - width * (part + 1) DIV n_parts) AS tail",
    )
    return parts.selectExpr(
        "place",
        "xxhash64(key, width, part, left(block, head), right(block, tail)) AS key",
        "substring(block, head + 1, n_chars - head - tail) AS block",
        "width - head - tail AS width",
    )


def _verify_pairs(pairs: DataFrame, candidates: DataFrame, max_edits: int) -> DataFrame:
    """Verify candidate pairs by edit distance and return the first `earlier` match per `place`."""
    line_pairs = skew_join(
        pairs.join(candidates, "place"),
        candidates.toDF("earlier", "other"),
        ["earlier"],
    )

    def common_affix_length_sql(side: str, max_length: str) -> str:
        lengths = f"sequence(0, {max_length}, greatest(256, int(shorter DIV 256)))"
        return f"array_max(filter({lengths}, n -> {side}(line, n) = {side}(other, n)))"

    # Spark's levenshtein takes quadratic time, so strip most of the common prefix and suffix first.
    trimmed = (
        f"substring({c}, head + 1, length({c}) - head - tail)"
        for c in ("line", "other")
    )
    return (
        line_pairs.withColumn("shorter", expr("least(length(line), length(other))"))
        .withColumn("head", expr(common_affix_length_sql("left", "shorter")))
        .withColumn("tail", expr(common_affix_length_sql("right", "shorter - head")))
        .withColumn("n_edits", expr(f"levenshtein({', '.join(trimmed)}, {max_edits})"))
        .groupBy("place")
        .agg(expr("min(struct(earlier, n_edits)) FILTER (WHERE n_edits >= 0) AS found"))
        .filter("found IS NOT NULL")
        .select("place", "found.*")
    )
