"""Exact ranks, quantiles and row positions without sorting a whole table or group in a single task.

Spark's ``rank`` over an unpartitioned window and its ``median`` both move every row to a single partition.
This module uses two alternatives.

* **Log-scale buckets**, for ranks and quantiles. Rows are first counted by value, so a heavily skewed value
  becomes one row. Distinct values are then assigned to narrow buckets. Only bucket totals are accumulated in a
  single partition, and the bucket count is bounded by the value range rather than the row count. The plan
  stays lazy, so it can back a view.
* **Range partitions**, for positions under a global sort order. Spark's sort splits the rows into evenly sized
  partitions, and only their totals are accumulated in a single partition.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.money import round_for_comparison, money_sum
from tillbook.operators.joins import skew_aware_join
from tillbook.sources.scratch import checkpoint

# Bucket width is about 0.1% of the value, so amounts from 0 to one trillion need about 28,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1000

PositionsFn = Callable[[Column], Sequence[Column]]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _contains_position(position: Column) -> Column:
    return (position > F.col("rows_before")) & (
        position <= F.col("rows_before") + F.col("rows")
    )


def cumulative_distribution(
    df: DataFrame,
    value: Column | str,
    by: Sequence[str] = (),
    around: PositionsFn | None = None,
) -> DataFrame:
    """Compute each group's cumulative distribution over the distinct values of a finite, non-null numeric column.

    Output columns: ``by``, ``value``, its count in ``rows``, ``rows_before`` and ``sum_before`` over all smaller
    values, and ``group_rows`` and ``group_sum``. If only some positions are needed, ``around`` maps a group's row
    count to them; values outside the buckets containing those positions are then pruned before sorting.
    """
    value_col = F.col("value")
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    value_counts = (
        df.groupBy(
            *by, (F.col(value) if isinstance(value, str) else value).alias("value")
        )
        .agg(F.count("*").alias("rows"))
        .withColumns({"band": bucket, "amount": value_col * F.col("rows")})
    )

    group_window = Window.partitionBy(*by)
    preceding_buckets = _preceding_rows(group_window.orderBy("band"))
    buckets = value_counts.groupBy(*by, "band").agg(
        F.sum("rows").alias("rows"), money_sum("amount").alias("amount")
    )
    buckets = buckets.withColumns(
        {
            "rows_before": F.coalesce(F.sum("rows").over(preceding_buckets), F.lit(0)),
            "sum_before": F.coalesce(
                F.sum("amount").over(preceding_buckets), F.lit(0.0)
            ),
            "group_rows": F.sum("rows").over(group_window),
            "group_sum": money_sum("amount", over=group_window),
        }
    )
    if around is not None:
        buckets = buckets.filter(
            reduce(or_, map(_contains_position, around(F.col("group_rows"))))
        )

    preceding_values = _preceding_rows(Window.partitionBy(*by, "band").orderBy("value"))
    return skew_aware_join(
        value_counts, buckets.drop("rows", "amount"), [*by, "band"]
    ).select(
        *by,
        "value",
        "rows",
        (
            F.col("rows_before")
            + F.coalesce(F.sum("rows").over(preceding_values), F.lit(0))
        ).alias("rows_before"),
        (
            F.col("sum_before")
            + F.coalesce(F.sum("amount").over(preceding_values), F.lit(0.0))
        ).alias("sum_before"),
        "group_rows",
        "group_sum",
    )


def value_at(position: Column) -> Column:
    """Aggregate a ``cumulative_distribution`` to the value at a 1-based position in ascending order."""
    return F.max(F.when(_contains_position(position), F.col("value")))


def cumulative_sum_at(position: Column) -> Column:
    """Aggregate a ``cumulative_distribution`` to the sum of the values up to and including ``position``."""
    return F.max(
        F.when(
            _contains_position(position),
            F.col("sum_before") + F.col("value") * (position - F.col("rows_before")),
        )
    )


def quantile_positions(row_count: Column, *probabilities: float) -> list[Column]:
    """Return the lower and upper positions that each quantile lies between."""
    return [
        round_fn(1 + p * (row_count - 1))
        for p in probabilities
        for round_fn in (F.floor, F.ceil)
    ]


def quantile(probability: float) -> Column:
    """Aggregate a ``cumulative_distribution`` to an exact quantile, using linear interpolation."""
    lower, upper = map(value_at, quantile_positions(F.col("group_rows"), probability))
    weight = (1 + probability * (F.max("group_rows") - 1)) % 1
    return lower * (1 - weight) + upper * weight


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with its ``row_count`` and an exact quantile of ``value`` per named probability."""
    distribution = cumulative_distribution(
        df, value, by, around=lambda n: quantile_positions(n, *probabilities.values())
    )
    return distribution.groupBy(*by).agg(
        F.coalesce(F.max("group_rows"), F.lit(0)).alias("row_count"),
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def with_revenue_rank(df: DataFrame, amount_col: str = "total_revenue") -> DataFrame:
    """Add ``revenue_rank``: 1 plus the number of rows with a larger amount, so that ties give 1, 1, 3."""
    larger_count = F.col("group_rows") - F.col("rows_before") - F.col("rows")
    ranks = cumulative_distribution(df, round_for_comparison(amount_col)).select(
        "value", (larger_count + 1).alias("revenue_rank")
    )
    return skew_aware_join(
        df.withColumn("value", round_for_comparison(amount_col)), ranks, ["value"]
    ).drop("value")


def with_position(
    df: DataFrame, order_by: Sequence[Column], running_total: str | None = None
) -> DataFrame:
    """Add each row's 1-based ``position`` when sorted by ``order_by``, and the total ``row_count``.

    If ``running_total`` names a column, also add its sum up to and including the row as ``running_total`` and its
    overall sum as ``grand_total``. The sort runs eagerly and is checkpointed, because its partition boundaries
    are sampled and must be the same for every downstream read.
    """
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(id_columns))

    preceding_partitions = _preceding_rows(Window.orderBy("_slice"))
    global_window = Window.partitionBy()
    partition_stats = sorted_df.groupBy("_slice").agg(
        F.count("*").alias("rows"),
        F.min("_serial").alias("first_serial"),
        money_sum(running_total or F.lit(0.0)).alias("amount"),
    )
    partition_stats = partition_stats.select(
        "_slice",
        (
            F.coalesce(F.sum("rows").over(preceding_partitions), F.lit(0))
            + 1
            - F.col("first_serial")
        ).alias("_shift"),
        F.coalesce(money_sum("amount", over=preceding_partitions), F.lit(0.0)).alias(
            "_carried"
        ),
        F.sum("rows").over(global_window).alias("row_count"),
        money_sum("amount", over=global_window).alias("grand_total"),
    )

    new_columns = [(F.col("_serial") + F.col("_shift")).alias("position"), "row_count"]
    if running_total is not None:
        running_window = (
            Window.partitionBy("_slice")
            .orderBy("_serial")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        new_columns += [
            (F.col("_carried") + money_sum(running_total, over=running_window)).alias(
                "running_total"
            ),
            "grand_total",
        ]
    # Safe to broadcast: there is one row per shuffle partition, regardless of the input size.
    return sorted_df.join(F.broadcast(partition_stats), "_slice").select(
        *df.columns, *new_columns
    )


def top_n_per_group(
    df: DataFrame, order_by: Sequence[Column], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group when sorted by ``order_by``, with their ``position``.

    Spark applies the limit in every task before the shuffle, so even a large group shuffles few rows.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def revenue_sort_order(amount_col: str, *tie_breakers: str) -> list[Column]:
    """Return the sort order for all revenue rankings: amount descending, then tie breakers with nulls last."""
    return [
        round_for_comparison(amount_col).desc(),
        *map(F.asc_nulls_last, tie_breakers),
    ]
