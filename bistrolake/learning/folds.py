"""Assign cross-validation folds so each listing is scored by a model not trained on it."""

from pyspark.sql import Column
from pyspark.sql.functions import pmod, xxhash64


def assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing `id`, so all rows of a listing are in the same fold."""
    return pmod(xxhash64("id"), n_folds).cast("int")
