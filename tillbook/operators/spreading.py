"""Repartitioning that bounds per-task memory when grouping by high-cardinality keys.

Spark sizes tasks by compressed bytes and runs partial aggregation in the task that reads or generates the rows. If
most keys are unique, that task ends up holding all of its rows in memory. Repartitioning first, in proportion to
the row count, means that more data produces more tasks instead of larger ones.
"""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000


def partition_count(spark: SparkSession, rows: int) -> int:
    """Return the number of partitions needed for a row count of ``rows``, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def repartition_for_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, sized for a downstream step whose total row count is ``rows``."""
    return df.repartition(partition_count(df.sparkSession, rows), *keys)
