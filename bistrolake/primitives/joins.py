"""Skew-resistant equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, xxhash64

from bistrolake.sources.scratch import materialize_as_table


def skew_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a table with few rows per key, allowing Spark to split skewed partitions.

    No join hint is used: Spark broadcasts `few` if it is under the size threshold, and otherwise
    shuffles both sides and splits skewed partitions. Splitting only applies when no aggregation
    before or after the join shares its partitioning, so a hash of the keys is added as an extra
    join key to give the join a distinct partitioning.
    """
    left_types = dict(many.dtypes)
    right_types = dict(few.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"Join keys {list(keys)} must have the same types on both sides."
        )
    key_hash = xxhash64(*keys)
    left = many.withColumn("_key_hash", key_hash)
    right = few.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def salted_join(
    many: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_salt: int,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting each hot key of `many` across several tasks.

    The rows of a hot key are hashed on `spread_by` into buckets of about `rows_per_salt` rows,
    and matching rows in `other` are replicated for each salt. Unlike `skew_join`, this also
    balances keys that are small in bytes but have a high join fan-out. `many` is read twice.
    """
    # A table has size statistics, so Spark broadcasts the hot keys only if they are small enough.
    hot_keys = materialize_as_table(
        many.groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {rows_per_salt}) AS _salts"))
        .filter("_salts > 1")
        .select(struct(*keys).alias("_hot_key"), "_salts")
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        # Structs compare null fields as equal, so skewed null keys are salted too.
        keyed = df.withColumn("_hot_key", struct(*keys))
        with_salt_counts = skew_join(keyed, hot_keys, ["_hot_key"], "left")
        return with_salt_counts.selectExpr(*df.columns, f"{salt_sql} AS _salt")

    left = with_salt(
        many, f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_salts, 1))"
    )
    right = with_salt(other, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")
