"""Bounded samples for model training. Rows are selected by hash, so sampling is deterministic across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 2**40


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold, or false if the id is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return the ``limit`` rows with the smallest key hashes, or all rows if there are at most ``limit``."""
    hash_bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))
    # Pre-filter with a safety margin; otherwise every task would send ``limit`` rows to the final top-k selection.
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(hash_bucket < fraction * _NUM_HASH_BUCKETS)
        .orderBy(hash_bucket, *keys)
        .limit(limit)
    )


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labelled 0 or 1 in ``label_col``, excluding conflicting labels."""
    binary_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")
