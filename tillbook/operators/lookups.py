"""Join a large, wide DataFrame to a lookup table while shuffling as few of its rows as possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join
from tillbook.operators.ranking import with_position
from tillbook.sources.scratch import stage

# Maximum bytes of a lookup table to broadcast to each executor, regardless of the table's total size.
BROADCAST_BYTES = 64 * 2**20


def _estimate_row_bytes(df: DataFrame) -> Column:
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return sum(string_sizes, F.lit(8 * (1 + len(df.columns))))


def _fits_broadcast(df: DataFrame) -> bool:
    return (
        df.agg(F.zeroifnull(F.sum(_estimate_row_bytes(df)))).first()[0]
        <= BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within ``BROADCAST_BYTES``."""
    return F.broadcast(df) if _fits_broadcast(df) else df


def _select_hot_members(
    lookup: DataFrame, key_source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select as many ``lookup`` rows as fit in a broadcast, starting with the most frequent keys in ``key_source``."""
    counted = skew_aware_join(
        lookup, key_source.groupBy(*keys).agg(F.count("*").alias("_uses")), keys
    )
    ranked = with_position(
        counted.withColumn("_bytes", _estimate_row_bytes(lookup)),
        [F.desc("_uses"), *keys],
        "_bytes",
    )
    return stage(
        ranked.filter(F.col("running_total") <= BROADCAST_BYTES).select(lookup.columns)
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], key_source: DataFrame
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` table that is unique on ``keys``, using null-safe equality.

    If the table is too large to broadcast, its hot keys are still broadcast and only rows with other keys are
    shuffled. ``key_source`` is the table that the keys of ``df`` come from, where their frequencies are cheap to count.
    """
    if _fits_broadcast(lookup):
        return skew_aware_join(df, F.broadcast(lookup), keys)
    hot_lookup = F.broadcast(_select_hot_members(lookup, key_source, keys))
    cold_matches = skew_aware_join(
        skew_aware_join(df, hot_lookup, keys, "left_anti"), lookup, keys
    )
    return skew_aware_join(df, hot_lookup, keys).unionByName(cold_matches)
