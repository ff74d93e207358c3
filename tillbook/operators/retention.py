"""Month-over-month customer retention.

Lines are deduplicated to customer-months before months are compared. Each customer then has at most twelve
rows per year regardless of purchase volume, so the comparison uses a small window instead of a self-join.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.months import shift_month
from tillbook.operators.series import previous_month_value


class RetentionRule(Enum):
    """Rule that determines which months the retention series reports."""

    # Every month that has sales and follows a month with sales, even if no customers were retained.
    DOCUMENTED = "documented"
    # Legacy rule used for previously published metrics. It looks up the same day of the previous month, so
    # 30 April maps to 30 March, which is not a month end. It therefore skips February, April, June, September
    # and November. It also omits months with no retained customers.
    AS_CODED = "as_coded"


def customer_months(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per customer and month with a purchase."""
    return lines.select(*by, "invoice_month", "customer_id").distinct()


def activity_with_previous_month(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return customer-months with the calendar ``previous_month`` and a ``returned`` flag for activity in it."""
    returned = previous_month_value("invoice_month", *by, "customer_id").isNotNull()
    previous_month = shift_month("invoice_month", -1)
    return customer_months(lines, by).withColumns(
        {"previous_month": previous_month, "returned": returned}
    )


def returning_customers(lines: DataFrame) -> DataFrame:
    """Return each month's retained customers: those who were also active in the previous month."""
    activity = activity_with_previous_month(lines)
    return activity.filter("returned").select(
        "invoice_month", "customer_id", "previous_month"
    )


def retention_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count active, retained and previous-month customers for each month with sales.

    ``customers_previous`` is 0 if the previous month had no sales.
    """
    by_month = activity_with_previous_month(lines, by).groupBy(*by, "invoice_month")
    counts = by_month.agg(
        F.count("*").alias("active_customers"),
        F.count_if("returned").alias("customers_retained"),
    )
    return with_previous_month_customers(counts, by)


def with_previous_month_customers(
    counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``customers_previous``, the retention rate's denominator, to a monthly series of ``active_customers``."""
    return counts.withColumn(
        "customers_previous",
        F.coalesce(previous_month_value("active_customers", *by), F.lit(0)),
    )


def retention_rate() -> Column:
    """Return the share of the previous month's customers who were retained; null if that month had no customers."""
    return F.try_divide("customers_retained", "customers_previous").alias(
        "retention_rate"
    )


def retention_series(
    counts: DataFrame,
    by: Sequence[str] = (),
    rule: RetentionRule = RetentionRule.DOCUMENTED,
) -> DataFrame:
    """Filter ``retention_counts`` to the months that ``rule`` reports, add their rates and sort by month."""
    is_reported = F.col("customers_previous") > 0
    if RetentionRule(rule) is RetentionRule.AS_CODED:
        matches_month_end = F.add_months("invoice_month", -1) == shift_month(
            "invoice_month", -1
        )
        is_reported = matches_month_end & (F.col("customers_retained") > 0)
    return (
        counts.filter(is_reported)
        .select(
            *by,
            "invoice_month",
            "customers_previous",
            "customers_retained",
            retention_rate()
        )
        .orderBy(*by, "invoice_month")
    )


def customer_retention_monthly(
    lines: DataFrame,
    by: Sequence[str] = (),
    rule: RetentionRule = RetentionRule.DOCUMENTED,
) -> DataFrame:
    """Compute the share of the previous month's customers who bought again, sorted by month."""
    return retention_series(retention_counts(lines, by), by, rule)
