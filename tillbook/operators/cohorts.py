"""How the customer base changes over time: cohorts, lifecycle, revenue movements and rolling activity.

Lines are first aggregated to one row per customer and month, so each customer's window holds only a few dozen rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import round_for_comparison, money_sum, money_sum_if
from tillbook.functions.months import month_diff
from tillbook.operators.metrics import revenue_by
from tillbook.operators.series import fill_missing_months, month_window


def _customer_timelines(lines: DataFrame) -> DataFrame:
    """Return monthly ``spend`` per customer, with their cohort and the gaps to their previous and next active month."""
    customer_window = month_window("customer_id")
    return revenue_by(lines, ["customer_id", "invoice_month"], "spend").withColumns(
        {
            "cohort_month": F.min("invoice_month").over(customer_window),
            "since_last": month_diff(
                F.lag("invoice_month").over(customer_window), "invoice_month"
            ),
            "until_next": month_diff(
                "invoice_month", F.lead("invoice_month").over(customer_window)
            ),
            "last_spend": F.lag("spend").over(customer_window),
        }
    )


def _cohort_months(lines: DataFrame) -> DataFrame:
    """Return one row per cohort and month, from its first month to the end of the data, including inactive months."""
    cohort_activity = (
        _customer_timelines(lines)
        .groupBy("cohort_month", "invoice_month")
        .agg(
            F.count("*").alias("active_customers"), money_sum("spend").alias("revenue")
        )
    )
    last_month = F.max("invoice_month").over(Window.partitionBy())
    return fill_missing_months(
        cohort_activity, ["cohort_month"], through=last_month
    ).withColumns(
        {
            "months_since": month_diff("cohort_month", "invoice_month"),
            "cohort_size": F.first("active_customers").over(
                month_window("cohort_month")
            ),
        }
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention rate for each first-purchase cohort."""
    retention_rate = (F.col("active_customers") / F.col("cohort_size")).alias(
        "retention_rate"
    )
    return _cohort_months(lines).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention_rate,
    )


def cohort_revenue(lines: DataFrame) -> DataFrame:
    """Compute lifetime value curves: each cohort's revenue by age and its cumulative revenue per customer."""
    cumulative_revenue = money_sum("revenue", over=month_window("cohort_month"))
    revenue_per_customer = (F.col("cumulative_revenue") / F.col("cohort_size")).alias(
        "revenue_per_customer"
    )
    curves = _cohort_months(lines).withColumn("cumulative_revenue", cumulative_revenue)
    return curves.select(
        "cohort_month",
        "months_since",
        "revenue",
        "cumulative_revenue",
        revenue_per_customer,
    )


def customer_lifecycle_monthly(lines: DataFrame) -> DataFrame:
    """Count new, retained and reactivated customers per calendar month, and those who lapsed since the month before."""
    months_since_last = F.col("since_last")
    by_month = _customer_timelines(lines).groupBy("invoice_month")
    counts = by_month.agg(
        F.count("*").alias("active_customers"),
        F.count_if(months_since_last.isNull()).alias("new_customers"),
        F.count_if(months_since_last == 1).alias("retained_customers"),
        F.count_if(months_since_last > 1).alias("reactivated_customers"),
    )
    previous_active = F.lag("active_customers", default=0).over(month_window())
    return fill_missing_months(counts).withColumn(
        "lapsed_customers", previous_active - F.col("retained_customers")
    )


def mrr_movements(lines: DataFrame) -> DataFrame:
    """Build the MRR bridge from each calendar month's opening to closing revenue, by movement type."""
    spend = round_for_comparison("spend")
    months_since_last = F.col("since_last")
    spend_change = F.when(
        months_since_last == 1, spend - round_for_comparison("last_spend")
    )
    by_month = _customer_timelines(lines).groupBy("invoice_month")
    movements = by_month.agg(
        money_sum_if(months_since_last.isNull(), spend).alias("new_mrr"),
        money_sum_if(months_since_last > 1, spend).alias("reactivated_mrr"),
        money_sum_if(spend_change > 0, spend_change).alias("expansion_mrr"),
        money_sum_if(spend_change < 0, -spend_change).alias("contraction_mrr"),
        money_sum_if(~F.col("until_next").eqNullSafe(1), spend).alias(
            "gone_next_month"
        ),
        money_sum(spend).alias("closing_mrr"),
    )
    return fill_missing_months(movements).select(
        "invoice_month",
        F.lag("closing_mrr", default=0.0).over(month_window()).alias("opening_mrr"),
        "new_mrr",
        "reactivated_mrr",
        "expansion_mrr",
        "contraction_mrr",
        F.lag("gone_next_month", default=0.0).over(month_window()).alias("churned_mrr"),
        "closing_mrr",
    )


def rolling_active_customers(
    lines: DataFrame, spans: Sequence[int] = (1, 3, 12)
) -> DataFrame:
    """Compute exact distinct customer counts over trailing windows of ``spans`` months, for every calendar month.

    A customer enters a window on their first purchase or after a gap longer than its span, and exits one span
    after their last purchase before such a gap. Cumulative entries minus cumulative exits give the counts,
    without exploding each customer into every month in which they count as active.
    """
    event_counts = [
        F.count_if(F.isnull(gap_col) | (F.col(gap_col) > span)).alias(f"{event}_{span}")
        for span in spans
        for event, gap_col in (("joins", "since_last"), ("pauses", "until_next"))
    ]
    monthly_events = fill_missing_months(
        _customer_timelines(lines).groupBy("invoice_month").agg(*event_counts)
    )

    def cumulative_sum(col_name, lag_months):
        window = month_window().rowsBetween(Window.unboundedPreceding, -lag_months)
        return F.coalesce(F.sum(col_name).over(window), F.lit(0))

    active_counts = {
        f"active_{span}m": cumulative_sum(f"joins_{span}", 0)
        - cumulative_sum(f"pauses_{span}", span)
        for span in spans
    }
    return monthly_events.withColumns(active_counts).select(
        "invoice_month", *active_counts
    )
