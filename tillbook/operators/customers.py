"""Per-customer analyses: RFM scores, lifetime value deciles, and purchase intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import round_for_comparison, money_sum
from tillbook.operators.metrics import customer_spend
from tillbook.operators.ranking import (
    cumulative_distribution,
    revenue_sort_order,
    value_at,
    with_position,
)
from tillbook.sources.scratch import stage

_MAX_RFM_SCORE = 5
_DECILES = 10


def customer_profiles(lines: DataFrame) -> DataFrame:
    """Return each customer's ``last_purchase`` date, distinct invoice count and total revenue."""
    invoices = lines.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_timestamp").alias("last_line"),
        money_sum("line_revenue").alias("revenue"),
    )
    return invoices.groupBy("customer_id").agg(
        F.max("last_line").cast("date").alias("last_purchase"),
        F.count("*").alias("order_count"),
        money_sum("revenue").alias("total_revenue"),
    )


def _quintile_positions(customers: Column) -> list[Column]:
    return [
        F.ceil(customers * quintile / _MAX_RFM_SCORE)
        for quintile in range(1, _MAX_RFM_SCORE)
    ]


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value.

    A score is 1 plus the number of full quintiles of customers with a strictly worse value, which equals the number
    of quintile boundaries the value exceeds. Four exact cut points per measure therefore replace a global ranking.
    """
    measures = {
        "recency_score": F.unix_date("last_purchase").cast("double"),
        "frequency_score": F.col("order_count").cast("double"),
        "monetary_score": round_for_comparison("total_revenue"),
    }
    profiles = stage(customer_profiles(lines))
    unpivoted = profiles.withColumns(measures).unpivot(
        [], list(measures), "score", "measure"
    )
    cut_points = cumulative_distribution(
        unpivoted, "measure", ["score"], around=_quintile_positions
    ).groupBy("score")
    cut_points = dict(
        cut_points.agg(
            F.array(*map(value_at, _quintile_positions(F.col("group_rows"))))
        ).collect()
    )

    scores = {
        score_col: sum(
            (
                (measure > cut_point).cast("int")
                for cut_point in cut_points.get(score_col, ())
            ),
            F.lit(1),
        )
        for score_col, measure in measures.items()
    }
    recency = F.datediff(
        profiles.agg(F.max("last_purchase")).scalar(), "last_purchase"
    ).alias("recency_days")
    return profiles.withColumns(scores).select(
        "customer_id", recency, "order_count", "total_revenue", *scores
    )


def clv_deciles(lines: DataFrame) -> DataFrame:
    """Group customers into lifetime value deciles, highest first, with each decile's share of revenue."""
    ranked = with_position(
        customer_spend(lines), revenue_sort_order("total_revenue", "customer_id")
    )
    decile = F.floor(_DECILES * (F.col("position") - 1) / F.col("row_count")) + 1
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("customer_count"),
        money_sum("total_revenue").alias("revenue"),
        F.min("total_revenue").alias("min_clv"),
        F.max("total_revenue").alias("max_clv"),
    )
    share = F.try_divide(
        "revenue", money_sum("revenue", over=Window.partitionBy())
    ).alias("revenue_share")
    return deciles.select(
        "decile", "customer_count", "revenue", share, "min_clv", "max_clv"
    ).orderBy("decile")


def purchase_intervals(lines: DataFrame) -> DataFrame:
    """Compute the first, maximum, mean and median gap in days between each customer's purchases.

    Deduplicating to one row per customer and calendar day bounds the input to both the window and the median.
    """
    purchase_days = lines.select(
        "customer_id", F.col("invoice_timestamp").cast("date").alias("day")
    ).distinct()
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = purchase_days.withColumn("gap", F.datediff("day", previous_day))
    return gaps.groupBy("customer_id").agg(
        F.count("*").alias("purchase_days"),
        F.min_by("gap", F.when(F.isnotnull("gap"), F.col("day"))).alias(
            "first_gap_days"
        ),
        F.max("gap").alias("max_gap_days"),
        F.avg("gap").alias("mean_gap_days"),
        F.median("gap").alias("median_gap_days"),
    )
