"""Business metrics: revenue, order value, customer value and product ranking.

Each is defined once, over fact lines. The warehouse views pass the whole fact table, the report passes the
selected lines, and ``by`` names additional grouping columns, such as the ID of a saved selection. All metrics
aggregate in stages, from lines to orders to customers, so one very large customer does not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum
from tillbook.operators.ranking import (
    exact_quantiles,
    revenue_sort_order,
    top_n_per_group,
    with_revenue_rank,
)
from tillbook.schema import ORDER_KEY, PRODUCT_KEY

TOP_PRODUCT_COUNT = 10


def revenue_by(
    lines: DataFrame, keys: Sequence[Column | str], output_col: str = "revenue"
) -> DataFrame:
    """Sum line revenue grouped by ``keys``."""
    return lines.groupBy(*keys).agg(money_sum("line_revenue").alias(output_col))


def order_revenue(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum revenue per order. An invoice number that spans months or customers counts as several orders."""
    return revenue_by(lines, [*by, *ORDER_KEY], "order_revenue")


def mrr_monthly(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum revenue per month, oldest first. The business calls it MRR, although it is not subscription revenue."""
    return revenue_by(lines, [*by, "invoice_month"], "mrr").orderBy(
        *by, "invoice_month"
    )


def customer_monthly_active(lines: DataFrame) -> DataFrame:
    """Return the exact number of distinct customers per month."""
    return lines.groupBy("invoice_month").agg(
        F.count_distinct("customer_id").alias("active_customers")
    )


def _avg_order_value() -> Column:
    return F.try_divide(money_sum("order_revenue"), F.count("*"))


def aov_overall(lines: DataFrame) -> DataFrame:
    """Return a single row with the average order value, which is null if there are no orders."""
    return order_revenue(lines).agg(_avg_order_value().alias("aov"))


def aov_monthly(lines: DataFrame) -> DataFrame:
    """Compute the average order value per month, oldest first."""
    return (
        order_revenue(lines)
        .groupBy("invoice_month")
        .agg(_avg_order_value().alias("aov"))
        .orderBy("invoice_month")
    )


def aov_per_invoice(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the average order value used by the report: revenue per invoice number.

    It exceeds ``aov_overall`` when an invoice number spans months or customers, because that invoice is counted once.
    """
    return (
        revenue_by(lines, [*by, "invoice_no"], "order_revenue")
        .groupBy(*by)
        .agg(_avg_order_value().alias("aov"))
    )


def customer_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's first and last month, distinct invoice count, revenue and ``invoice_months`` (orders)."""
    orders_by_invoice = order_revenue(lines, by).groupBy(
        *by, "customer_id", "invoice_no"
    )
    invoices = orders_by_invoice.agg(
        F.min("invoice_month").alias("first_order_month"),
        F.max("invoice_month").alias("last_order_month"),
        F.lit(1).alias("order_count"),
        money_sum("order_revenue").alias("total_revenue"),
        F.count("*").alias("invoice_months"),
    )
    return combine_customer_totals(invoices, by)


def combine_customer_totals(
    partial_totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial ``customer_totals``. The inputs must not count any invoice or order twice."""
    return partial_totals.groupBy(*by, "customer_id").agg(
        F.min("first_order_month").alias("first_order_month"),
        F.max("last_order_month").alias("last_order_month"),
        F.sum("order_count").alias("order_count"),
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("invoice_months").alias("invoice_months"),
    )


def with_avg_order_value(totals: DataFrame) -> DataFrame:
    """Add ``avg_order_value`` to ``customer_totals``. An invoice that spans two months counts as two orders."""
    return totals.withColumn(
        "avg_order_value", F.try_divide("total_revenue", "invoice_months")
    )


def customer_lifetime_value(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's revenue to date, invoice count, average order value, and first and last order month."""
    return with_avg_order_value(customer_totals(lines, by)).drop("invoice_months")


def customer_spend(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute only ``total_revenue`` per customer, which avoids counting invoices."""
    return revenue_by(lines, [*by, "customer_id"], "total_revenue")


def median_clv(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the customer count and the exact median customer spend."""
    medians = exact_quantiles(
        customer_spend(lines, by), "total_revenue", {"median_clv": 0.5}, by
    )
    return medians.withColumnRenamed("row_count", "customer_count")


def product_revenue(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum revenue per stock code and description."""
    return revenue_by(lines, [*by, *PRODUCT_KEY], "total_revenue")


def product_sort_order() -> list[Column]:
    """Return the product sort order: revenue descending, with ties broken by stock code, then description."""
    return revenue_sort_order("total_revenue", *PRODUCT_KEY)


def top_products_by_revenue(lines: DataFrame) -> DataFrame:
    """Return every product with its revenue and rank, highest revenue first."""
    return with_revenue_rank(product_revenue(lines)).orderBy(
        "revenue_rank", *map(F.asc_nulls_last, PRODUCT_KEY)
    )


def top_products(
    lines: DataFrame, by: Sequence[str] = (), n: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return the top ``n`` products by revenue with their ``position``."""
    return top_n_per_group(product_revenue(lines, by), product_sort_order(), n, by)


def revenue_by_country(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum revenue per country, highest first."""
    return revenue_by(lines, [*by, "country"]).orderBy(
        *by, *revenue_sort_order("revenue", "country")
    )


def revenue_by_country_monthly(lines: DataFrame) -> DataFrame:
    """Sum revenue per month and country, sorted by month ascending, then revenue descending."""
    return revenue_by_country(lines, by=["invoice_month"])
