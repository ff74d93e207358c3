"""Helpers for monthly time series: DataFrames aggregated to one row per month, optionally per group.

A window over such a series contains at most twelve rows per year, regardless of the size of the source data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.months import month_diff, shift_month


def collect_months(df: DataFrame) -> list[date]:
    """Collect the sorted distinct months in ``df``. At most twelve rows per year reach the driver."""
    return sorted(
        row.invoice_month for row in df.select("invoice_month").distinct().collect()
    )


def month_window(*by: str) -> WindowSpec:
    """Return a window partitioned by the ``by`` columns and ordered by month."""
    return Window.partitionBy(*by).orderBy("invoice_month")


def previous_month_value(value: Column | str, *by: str) -> Column:
    """Return ``value`` from the group's row for the previous calendar month, or null if there is no such row."""
    window = month_window(*by)
    is_consecutive = F.lag("invoice_month").over(window) == shift_month(
        "invoice_month", -1
    )
    return F.when(is_consecutive, F.lag(value).over(window))


def fill_missing_months(
    series: DataFrame, by: Sequence[str] = (), through: Column | None = None
) -> DataFrame:
    """Add rows for each group's missing months, with every metric set to 0.

    Each group is filled up to its own last month, or up to and including ``through`` if given.
    """
    metric_columns = [
        name for name in series.columns if name not in (*by, "invoice_month")
    ]
    next_month = F.lead("invoice_month").over(month_window(*by))
    trailing_gap = F.lit(0) if through is None else month_diff("invoice_month", through)
    month_offset = F.col("_step")
    return (
        series.withColumn(
            "_gap",
            F.coalesce(month_diff("invoice_month", next_month) - 1, trailing_gap),
        )
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_gap")))
        .select(
            *by,
            shift_month("invoice_month", month_offset).alias("invoice_month"),
            *(
                F.when(month_offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in metric_columns
            ),
        )
    )
