"""Predefined queries. Each takes a SparkSession and a dataset directory (see ``tillbook.sources.dataset``)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import (
    baskets,
    cleaning,
    cohorts,
    customers,
    estimates,
    metrics,
    products,
    quality,
    report,
    retention,
    revenue,
)
from tillbook.operators.selection import (
    SELECTION_KEY,
    Selection,
    combine_selection_metrics,
    join_selections,
    revenue_per_selection,
)
from tillbook.schema import FACT_COLUMNS, ORDER_KEY
from tillbook.sources.dataset import (
    read_deliveries,
    read_export,
    read_feed,
    history,
    selections,
)

EXPORT_MARKETS_2023 = Selection(
    date(2023, 2, 15), date(2023, 11, 10), ("Kaldria", "Ostrevia", "Île d'Ormay")
)


def _load_revenue_per_selection(
    spark: SparkSession, data_dir: str, *keys: str
) -> DataFrame:
    return revenue_per_selection(
        history(spark, data_dir), selections(spark, data_dir), *keys
    )


# Cleaning


def parse_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every export line into typed columns; invalid values become null."""
    return cleaning.parse_lines(read_export(spark, data_dir)).select(
        *cleaning.PARSED_COLUMNS
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid export lines in the fact table schema."""
    return cleaning.clean_transactions(read_export(spark, data_dir))


def clean_typed_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, leaving missing text null and dropping lines without an invoice number or stock code."""
    return cleaning.clean_messages(read_feed(spark, data_dir), null_text=None).select(
        *FACT_COLUMNS
    )


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's rows before and after cleaning, and the rows dropped by each step."""
    return cleaning.row_counts(read_export(spark, data_dir))


# Metrics


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per order."""
    return metrics.order_revenue(history(spark, data_dir))


def mrr_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per month."""
    return metrics.mrr_monthly(history(spark, data_dir))


def customer_monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers per month."""
    return metrics.customer_monthly_active(history(spark, data_dir))


def aov_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order value over all data."""
    return metrics.aov_overall(history(spark, data_dir))


def aov_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order value per month."""
    return metrics.aov_monthly(history(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend, order count and active period to date."""
    return metrics.customer_lifetime_value(history(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue."""
    return metrics.top_products_by_revenue(history(spark, data_dir))


def revenue_by_country_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per month and country."""
    return metrics.revenue_by_country_monthly(history(spark, data_dir))


# Retention


def customer_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's customers who buy again the next month."""
    return retention.customer_retention_monthly(history(spark, data_dir))


def customer_retention_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention under the legacy rule, which skips months, for comparison with published metrics."""
    return retention.customer_retention_monthly(
        history(spark, data_dir), rule=retention.RetentionRule.AS_CODED
    )


def retention_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention within each country."""
    return retention.customer_retention_monthly(
        history(spark, data_dir), by=["country"]
    )


def retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention counts for every month with sales, including months that have no retention rate."""
    return retention.retention_counts(history(spark, data_dir))


def activity_with_previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active months, flagging whether they were also active in the previous month."""
    return retention.activity_with_previous_month(history(spark, data_dir))


def returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's customers who were also active in the previous month."""
    return retention.returning_customers(history(spark, data_dir))


# Report queries for saved selections


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last month with sales, and the report's default date range."""
    return report.month_bounds(history(spark, data_dir))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the report's country filter."""
    return report.numbered_countries(history(spark, data_dir))


def apply_filters(
    spark: SparkSession, data_dir: str, selection: Selection = EXPORT_MARKETS_2023
) -> DataFrame:
    """Return the fact lines that match ``selection``."""
    return selection.apply(history(spark, data_dir))


def filtered_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue for each saved selection."""
    return metrics.mrr_monthly(
        _load_revenue_per_selection(spark, data_dir), SELECTION_KEY
    )


def filtered_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per country over the full date range of each saved selection."""
    return metrics.revenue_by_country(
        _load_revenue_per_selection(spark, data_dir), SELECTION_KEY
    )


def filtered_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average revenue per invoice number for each saved selection."""
    aov = metrics.aov_per_invoice(
        _load_revenue_per_selection(spark, data_dir, "invoice_no"), SELECTION_KEY
    )
    return combine_selection_metrics(selections(spark, data_dir), aov)


def filtered_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer lifetime value within each saved selection."""
    return metrics.customer_lifetime_value(
        _load_revenue_per_selection(spark, data_dir, *ORDER_KEY), SELECTION_KEY
    )


def median_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median customer spend for each saved selection."""
    medians = metrics.median_clv(
        _load_revenue_per_selection(spark, data_dir, "customer_id"), SELECTION_KEY
    )
    return combine_selection_metrics(selections(spark, data_dir), medians).fillna(
        {"customer_count": 0}
    )


def filtered_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each saved selection, with chart labels."""
    selected_lines = join_selections(
        history(spark, data_dir), selections(spark, data_dir)
    )
    return report.labelled_top_products(selected_lines, SELECTION_KEY)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs for each saved selection."""
    return report.kpi_summaries(history(spark, data_dir), selections(spark, data_dir))


def kpi_summary_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five KPIs for each saved selection, formatted for display."""
    return report.format_kpis(kpi_summary(spark, data_dir))


# Customers


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers of each first-purchase cohort who are active in each later month."""
    return cohorts.cohort_retention(history(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue of each first-purchase cohort by cohort age."""
    return cohorts.cohort_revenue(history(spark, data_dir))


def customer_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return cohorts.customer_lifecycle_monthly(history(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers over the trailing month, quarter and year."""
    return cohorts.rolling_active_customers(history(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(history(spark, data_dir))


def clv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into deciles by lifetime value."""
    return customers.clv_deciles(history(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between each customer's purchases."""
    return customers.purchase_intervals(history(spark, data_dir))


# Revenue


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change into new, reactivation, expansion, contraction and churn."""
    return cohorts.mrr_movements(history(spark, data_dir))


def mrr_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue with growth ratios, a moving average and a year-to-date total."""
    return revenue.mrr_growth(history(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, invoices and customers by month and country, with subtotals and a grand total."""
    return revenue.revenue_subtotals(history(spark, data_dir))


def order_value_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order value percentiles and a trimmed mean that excludes the largest orders."""
    return revenue.order_value_spread(history(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's year-over-year revenue change into price, volume and product range effects."""
    return revenue.price_volume_bridge(history(spark, data_dir))


# Products


def canonical_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stock codes by revenue, each with its canonical description."""
    return products.canonical_product_ranking(history(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stock codes as A, B or C by cumulative revenue."""
    return products.product_abc_classes(history(spark, data_dir))


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and month."""
    return products.top_products_by_country_month(history(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each stock code's typical price, with validity dates."""
    return products.product_price_history(history(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes connected by shared descriptions and compute each group's revenue."""
    return products.product_identity_groups(history(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stock codes that co-occur in orders, with confidence and lift."""
    return baskets.products_bought_together(history(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size: stock codes that are often ordered together."""
    return baskets.frequent_product_sets(history(spark, data_dir))


# Data quality


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column for nulls, blanks, padding, unparseable values and cardinality."""
    return quality.raw_column_profile(read_export(spark, data_dir))


def fact_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fact table's data tests and count the lines that fail each one."""
    return quality.fact_data_tests(history(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that contain exact duplicate lines."""
    return quality.repeated_lines(history(spark, data_dir))


def split_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers that span multiple months or customers."""
    return quality.split_invoices(history(spark, data_dir))


def outlying_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose quantity or price is an outlier for their product."""
    return quality.outlying_lines(history(spark, data_dir))


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variant country spellings and the revenue missed by filtering on the canonical spelling."""
    return quality.country_spellings(history(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks whose content duplicates an earlier delivery."""
    return quality.duplicate_deliveries(read_deliveries(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's volume, redeliveries and delays by send date."""
    return quality.feed_health(read_feed(spark, data_dir))


# Estimates


def approx_monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active customers per month."""
    return estimates.approx_monthly_active(history(spark, data_dir))


def approx_clv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of customer spend for each saved selection."""
    return estimates.approx_clv_quantiles(
        _load_revenue_per_selection(spark, data_dir, "customer_id"), SELECTION_KEY
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stock codes that account for at least 0.2% of total revenue."""
    return estimates.heavy_hitter_products(history(spark, data_dir))
