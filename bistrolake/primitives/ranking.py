"""Top-k selection per group and deduplication by key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    desc_nulls_last,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from bistrolake.primitives.parallel import get_partition_count_for_rows
from bistrolake.sources.scratch import materialize_as_table

# Up to this row count, sorting directly is faster than prefiltering or repartitioning.
_FEW_ROWS = 200_000
# Sizing for a two-segment Bloom filter of 64-bit words. Each segment is capped at 32 MB, beyond
# which more keys only raise the false positive rate.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_MAX_WORDS = 2**22
# Keys with more rows than this are deduplicated map-side rather than shuffled whole to one task.
_CROWD_ROWS = 400_000
# Rows are counted in this many hash buckets, whose distinct-count errors average out to 1%.
_BUCKETS = 1024
_BUCKET_ERROR = 0.2


class _GroupStats(NamedTuple):
    """Row count, approximate group count and a predicate matching rows in skewed hash buckets."""

    n_rows: int
    n_groups: int
    crowded: Column


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1 in column `name`.

    For `k` up to 1000, Spark applies the limit in every task before the shuffle, so even a heavily
    skewed group shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, row_number).filter(f"{name} <= {k}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls rank lowest."""
    newest_first = [desc_nulls_last(column) for column in order_by]
    return top_k_per_group(df, keys, newest_first, 1, "_age").drop("_age")


def deduplicate_wide_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest_per_key`, while bounding the number of rows each task sorts.

    Sorting wide rows takes many times their stored size, and an append-only table has most of its
    latest rows in a few splits. The latest versions are therefore found from `keys` and `order_by`
    alone, and only rows that may match them are sorted in full. Both passes repartition by row
    count before sorting. `df` must return the same rows each time it is read.
    """
    key_stats, version_stats = _collect_group_stats(df, keys, [*keys, *order_by])
    n_rows, n_keys, crowded = key_stats
    if n_rows <= _FEW_ROWS:
        return latest_per_key(df, keys, order_by)
    latest_versions = _deduplicate_repartitioned(
        df.select(*keys, *order_by), keys, order_by, n_rows, crowded
    )
    candidates, fpp, skewed_fpp = _prefilter_stale_rows(
        df, latest_versions, n_keys, crowded
    )
    # Only the latest rows, their duplicates and Bloom filter false positives can remain.
    n_duplicates = max(n_rows - version_stats.n_groups, 0)
    n_candidates = min(n_keys + n_duplicates + round(fpp * n_rows), n_rows)
    if n_candidates <= _FEW_ROWS:
        return latest_per_key(candidates, keys, order_by)
    still_skewed = crowded if skewed_fpp * n_rows > _FEW_ROWS else version_stats.crowded
    return _deduplicate_repartitioned(
        candidates, keys, order_by, n_candidates, still_skewed
    )


def _collect_group_stats(df: DataFrame, *groupings: Sequence[str]) -> list[_GroupStats]:
    """Collect statistics for each list of grouping columns in a single scan."""
    hashes = [xxhash64(*columns) for columns in groupings]
    counts = (
        df.select(posexplode(array(*hashes)).alias("number", "hash"))
        .groupBy("number", pmod("hash", _BUCKETS).alias("bucket"))
        .agg(
            expr("count(*) AS n_rows"),
            approx_count_distinct("hash", _BUCKET_ERROR).alias("n_groups"),
        )
        .collect()
    )

    def build_stats(index: int) -> _GroupStats:
        sizes = {row.bucket: row.n_rows for row in counts if row.number == index}
        n_groups = sum(row.n_groups for row in counts if row.number == index)
        n_rows = sum(sizes.values())
        # Skew is a bucket's excess over the smallest. One task gets it on top of its normal load.
        min_size = min(sizes.get(bucket, 0) for bucket in range(_BUCKETS))
        rows_per_task = n_rows // get_partition_count_for_rows(df.sparkSession, n_rows)
        skewed_buckets = [
            bucket
            for bucket, size in sizes.items()
            if size - min_size + rows_per_task > _CROWD_ROWS
        ]
        is_skewed = (
            pmod(hashes[index], _BUCKETS).isin(skewed_buckets)
            if skewed_buckets
            else lit(False)
        )
        return _GroupStats(n_rows, n_groups, is_skewed)

    return [build_stats(index) for index in range(len(groupings))]


def _deduplicate_repartitioned(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_rows: int,
    crowded: Column,
) -> DataFrame:
    """Deduplicate in tasks sized by row count, sorting only skewed (`crowded`) rows map-side."""
    reduced = df.filter(~crowded).unionByName(
        latest_per_key(df.filter(crowded), keys, order_by)
    )
    n_partitions = get_partition_count_for_rows(df.sparkSession, n_rows)
    return latest_per_key(reduced.repartition(n_partitions, *keys), keys, order_by)


def _prefilter_stale_rows(
    df: DataFrame, latest_versions: DataFrame, n_keys: int, crowded: Column
) -> tuple[DataFrame, float, float]:
    """Keep every row that matches `latest_versions` on its columns, plus a few false positives.

    A Bloom filter is applied during the scan, without a shuffle. A key's false positives all go to
    the same task, so skewed (`crowded`) rows use a separate, nearly empty segment of the filter.
    Also returns the false positive probability (FPP) for non-skewed rows and for skewed rows.
    """
    n_words = min(1 + n_keys // _KEYS_PER_WORD, _MAX_WORDS)
    digest = f"xxhash64({', '.join(latest_versions.columns)})"
    word_offset = when(crowded, n_words).otherwise(0)
    word_index = word_offset + expr(
        f"pmod(shiftright({digest}, {6 * _BITS_PER_KEY}), {n_words})"
    )
    bits = (
        f"shiftleft(1L, int(shiftright({digest}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(bits))
    bloom_filter = latest_versions.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    bloom_filter = materialize_as_table(bloom_filter)
    word_fpp = f"pow(bit_count(_bits) / 64, {_BITS_PER_KEY}) / {n_words}"
    fpp, skewed_fpp = bloom_filter.selectExpr(
        f"sum(IF(_word < {n_words}, {word_fpp}, 0))",
        f"sum(IF(_word < {n_words}, 0, {word_fpp}))",
    ).first()
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi"), fpp, skewed_fpp
