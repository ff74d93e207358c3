"""Approximate metrics for when exact aggregation over every customer or product is too expensive.

Distinct counts use theta sketches. They retain the smallest hashes of the values, so unlike Spark's HyperLogLog
sketches their estimates are independent of row order, and they are exact until they reach capacity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum
from tillbook.operators.metrics import customer_spend, revenue_by
from tillbook.operators.selection import combine_selection_metrics, join_selections

# 2**14 hashes: at most 128 kB per sketch, with a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000
# Floating-point tolerance, so a stock code exactly at the share threshold is not dropped.
_SHARE_MARGIN = 1e-9
_BUCKETS_PER_SHARE = 64


def _theta_sketch(column: Column | str) -> Column:
    return F.theta_sketch_agg(column, _SKETCH_LOG_SIZE)


def approx_monthly_active(lines: DataFrame) -> DataFrame:
    """Count lines and estimate customers per month. Tasks shuffle one sketch per month instead of customer IDs."""
    return lines.groupBy("invoice_month").agg(
        F.count("*").alias("line_count"),
        F.theta_sketch_estimate(_theta_sketch("customer_id")).alias("active_customers"),
    )


def market_sketches(lines: DataFrame) -> DataFrame:
    """Build a bounded-size summary per month and country: a line count, and customer and invoice sketches."""
    return lines.groupBy("invoice_month", "country").agg(
        F.count("*").alias("line_count"),
        _theta_sketch("customer_id").alias("customers"),
        # Hash first, because sketches ignore empty strings.
        _theta_sketch(F.xxhash64("invoice_no")).alias("invoices"),
    )


def counts_from_sketches(sketches: DataFrame, selections: DataFrame) -> DataFrame:
    """Count lines and estimate customers and invoices per saved selection, using only ``market_sketches``."""

    def estimate_distinct(sketch_col):
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, _SKETCH_LOG_SIZE))

    by_selection = join_selections(sketches, selections).groupBy("filter_id")
    counts = by_selection.agg(
        F.sum("line_count").alias("line_count"),
        estimate_distinct("customers").alias("customer_count"),
        estimate_distinct("invoices").alias("invoice_count"),
    )
    return combine_selection_metrics(selections, counts).fillna(0)


def approx_clv_quantiles(
    lines: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of customer spend, one row per percentile, with the exact customer count."""
    fractions = [percentile / 100 for percentile in percentiles]
    grouped_spend = customer_spend(lines, by).groupBy(*by)
    summary = grouped_spend.agg(
        F.count("*").alias("customer_count"),
        F.percentile_approx("total_revenue", fractions, _PERCENTILE_ACCURACY).alias(
            "clv_estimate"
        ),
    )
    estimates = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "clv_estimate")
    )
    return summary.select(*by, "customer_count", estimates).select(
        *by, "percentile", "customer_count", "clv_estimate"
    )


def heavy_hitter_products(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find stock codes with at least ``min_share`` of total revenue, without aggregating the whole catalogue.

    The first pass sums revenue into a fixed number of hash buckets. A code can only reach the threshold if its bucket
    does, so the second pass aggregates only the codes in those buckets (Fang et al., "Computing Iceberg Queries
    Efficiently", 1998).
    """
    bucketed = lines.withColumn(
        "bucket", F.pmod(F.xxhash64("stock_code"), int(_BUCKETS_PER_SHARE / min_share))
    )
    meets_threshold = F.col("revenue_estimate") >= F.col(
        "overall_revenue"
    ) * min_share * (1 - _SHARE_MARGIN)
    heavy_buckets = (
        revenue_by(bucketed, ["bucket"], "revenue_estimate")
        .withColumn(
            "overall_revenue", money_sum("revenue_estimate", over=Window.partitionBy())
        )
        .filter(meets_threshold)
        .drop("revenue_estimate")
    )
    # Safe to broadcast: at most 1 / min_share buckets can meet the threshold.
    candidates = bucketed.join(F.broadcast(heavy_buckets), "bucket")
    totals = revenue_by(
        candidates, ["stock_code", "overall_revenue"], "revenue_estimate"
    )
    return totals.filter(meets_threshold).select(
        "stock_code", "revenue_estimate", "overall_revenue"
    )
