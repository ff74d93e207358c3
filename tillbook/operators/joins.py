"""Join helper for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys`` that lets Spark split hot keys on the left side.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and the next
    operator does not reuse the join's partitioning. A plain equi-join fails that condition in the cases that matter:
    when its right side is an aggregation on the same keys, or when it is followed by one. Spark partitions a null-safe
    join by expressions derived from the keys instead, which no adjacent operator shares. A side that is small enough
    is still broadcast.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
