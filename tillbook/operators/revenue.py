"""Revenue analysis: growth, subtotals, and how large orders skew the average."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum, money_sum_if
from tillbook.functions.months import shift_month
from tillbook.operators.metrics import order_revenue, revenue_by
from tillbook.operators.ranking import (
    cumulative_distribution,
    quantile,
    quantile_positions,
    cumulative_sum_at,
)
from tillbook.operators.series import fill_missing_months, month_window
from tillbook.schema import ORDER_KEY

_ORDER_QUANTILES = {"median_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}


def mrr_growth(lines: DataFrame) -> DataFrame:
    """Return gap-filled monthly revenue with MoM and YoY ratios, a 3-month moving average and a year-to-date total."""
    series = fill_missing_months(revenue_by(lines, ["invoice_month"], "mrr"))

    def lag_mrr(months):
        return F.lag("mrr", months).over(month_window())

    return series.withColumns(
        {
            "mom_ratio": F.try_divide("mrr", lag_mrr(1)),
            "yoy_ratio": F.try_divide("mrr", lag_mrr(12)),
            "moving_avg_3m": (F.col("mrr") + lag_mrr(1) + lag_mrr(2)) / 3,
            "year_to_date": money_sum(
                "mrr",
                over=Window.partitionBy(F.year("invoice_month")).orderBy(
                    "invoice_month"
                ),
            ),
        }
    )


def revenue_subtotals(lines: DataFrame) -> DataFrame:
    """Aggregate revenue, invoices, customers and order value by month and country, with subtotals and a grand total.

    Distinct counts are not additive, so each grouping level is computed separately. The cube replicates its
    input rows, so lines are pre-aggregated to orders.
    """
    orders = revenue_by(lines, [*ORDER_KEY, "country"])
    level = F.get(
        F.lit(["month_country", "month", "country", "total"]),
        F.grouping_id().cast("int"),
    )
    subtotals = orders.cube("invoice_month", "country").agg(
        level.alias("level"),
        money_sum("revenue").alias("revenue"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    aov = F.try_divide("revenue", "invoice_count").alias("aov")
    return subtotals.select(
        "level",
        "invoice_month",
        "country",
        "revenue",
        "invoice_count",
        "customer_count",
        aov,
    )


def _trimmed_order_count(order_count: Column) -> Column:
    return order_count - F.floor(order_count / 100)


def order_value_spread(lines: DataFrame) -> DataFrame:
    """Compute exact monthly order value percentiles, and the mean with and without the largest 1% of orders."""

    def get_required_positions(order_count):
        return [
            *quantile_positions(order_count, *_ORDER_QUANTILES.values()),
            _trimmed_order_count(order_count),
        ]

    trimmed_count = _trimmed_order_count(F.col("group_rows"))
    distribution = cumulative_distribution(
        order_revenue(lines),
        "order_revenue",
        ["invoice_month"],
        around=get_required_positions,
    )
    return distribution.groupBy("invoice_month").agg(
        F.max("group_rows").alias("order_count"),
        (F.max("group_sum") / F.max("group_rows")).alias("aov"),
        *(
            quantile(probability).alias(name)
            for name, probability in _ORDER_QUANTILES.items()
        ),
        (cumulative_sum_at(trimmed_count) / F.max(trimmed_count)).alias("trimmed_aov"),
    )


def price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Break down each month's year-over-year revenue change into price, volume and product range effects.

    For a stock code with units sold in both months, ``volume_effect`` is the change in units at the prior-year
    average price and ``price_effect`` is the remainder. All other codes count towards ``range_effect``. A month
    is reported only if both it and the same month of the prior year have sales.
    """
    sales = lines.groupBy("stock_code", "invoice_month").agg(
        F.sum("quantity").alias("units"), money_sum("line_revenue").alias("revenue")
    )
    is_prior_year = F.col("months_ahead") > 0
    both_years = sales.withColumn("months_ahead", F.explode(F.lit([0, 12])))
    yoy_sales = both_years.groupBy(
        "stock_code",
        shift_month("invoice_month", F.col("months_ahead")).alias("invoice_month"),
    )
    yoy_sales = yoy_sales.agg(
        F.sum(F.when(is_prior_year, F.col("units"))).alias("units_before"),
        F.sum(F.when(~is_prior_year, F.col("units"))).alias("units"),
        money_sum_if(is_prior_year, F.col("revenue")).alias("revenue_before"),
        money_sum_if(~is_prior_year, F.col("revenue")).alias("revenue"),
    )

    prior_revenue = F.col("revenue_before")
    current_revenue = F.col("revenue")
    sold_in_both_years = (F.zeroifnull("units_before") > 0) & (
        F.zeroifnull("units") > 0
    )
    revenue_at_prior_price = prior_revenue * F.try_divide("units", "units_before")
    monthly_effects = yoy_sales.groupBy("invoice_month").agg(
        money_sum(prior_revenue).alias("revenue_year_before"),
        money_sum_if(
            sold_in_both_years, current_revenue - revenue_at_prior_price
        ).alias("price_effect"),
        money_sum_if(sold_in_both_years, revenue_at_prior_price - prior_revenue).alias(
            "volume_effect"
        ),
        money_sum_if(~sold_in_both_years, current_revenue - prior_revenue).alias(
            "range_effect"
        ),
        money_sum(current_revenue).alias("revenue"),
        F.least(F.count("units_before"), F.count("units")).alias(
            "codes_in_smaller_month"
        ),
    )
    return monthly_effects.filter(F.col("codes_in_smaller_month") > 0).drop(
        "codes_in_smaller_month"
    )
