"""Sales report components: filter options, the five KPIs and chart series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.display import currency_text, percent_text, product_label
from tillbook.functions.months import month_before, month_start
from tillbook.operators import metrics
from tillbook.operators.ranking import with_position
from tillbook.operators.retention import RetentionRule, customer_retention_monthly
from tillbook.operators.selection import (
    SELECTION_KEY,
    Selection,
    combine_selection_metrics,
    join_selections,
    revenue_per_selection,
)
from tillbook.operators.series import collect_months
from tillbook.schema import ORDER_KEY

KPI_COLUMNS = (
    "current_mrr",
    "current_retention",
    "aov",
    "median_clv",
    "top_product_revenue",
)


def month_bounds(lines: DataFrame) -> DataFrame:
    """Return the first and last month with sales, and their start dates as the default range; null if empty."""
    bounds = lines.agg(
        F.min("invoice_month").alias("min_month"),
        F.max("invoice_month").alias("max_month"),
    )
    return bounds.withColumns(
        {"range_start": month_start("min_month"), "range_end": month_start("max_month")}
    )


def distinct_countries(lines: DataFrame) -> DataFrame:
    """Return the options for the report's country filter, sorted with null last."""
    return lines.select("country").distinct().orderBy(F.asc_nulls_last("country"))


def numbered_countries(lines: DataFrame) -> DataFrame:
    """Return ``distinct_countries`` with each country's ``position`` in the list."""
    countries = with_position(distinct_countries(lines), [F.asc_nulls_last("country")])
    return countries.select("country", F.col("position").cast("int"))


def latest_mrr(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the revenue of the latest month with sales."""
    return (
        metrics.mrr_monthly(lines, by)
        .groupBy(*by)
        .agg(F.max_by("mrr", "invoice_month").alias("current_mrr"))
    )


def latest_retention(series: DataFrame) -> DataFrame:
    """Return one row with the latest rate in a retention series, or null if the series is empty."""
    return series.agg(
        F.max_by("retention_rate", "invoice_month").alias("current_retention")
    )


def current_retention(
    lines: DataFrame,
    rule: RetentionRule = RetentionRule.DOCUMENTED,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Return one row with the latest retention rate, computed from only the two months it compares.

    Pass the ``months`` with sales if they are already known, e.g. from warehouse partitions. The legacy rule needs
    the full series, because its latest reported month depends on whether any customers were retained.
    """
    if RetentionRule(rule) is RetentionRule.AS_CODED:
        return latest_retention(customer_retention_monthly(lines, rule=rule))
    months = collect_months(lines) if months is None else months
    month_pairs = (
        (month_before(month), month)
        for month in months
        if month_before(month) in months
    )
    previous_month, current_month = max(month_pairs, default=(None, None))
    month = F.col("invoice_month")
    by_customer = lines.filter(month.isin(previous_month, current_month)).groupBy(
        "customer_id"
    )
    activity = by_customer.agg(
        (F.min(month) == previous_month).alias("before"),
        (F.max(month) == current_month).alias("again"),
    )
    return activity.filter("before").agg(
        F.try_divide(F.count_if("again"), F.count("*")).alias("current_retention")
    )


def top_product_revenue(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest total revenue of any product."""
    return products.groupBy(*by).agg(
        F.max("total_revenue").alias("top_product_revenue")
    )


def labelled_top_products(
    lines: DataFrame, by: Sequence[str] = (), n: int = metrics.TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return the top ``n`` products in rank order, each with its chart ``label``."""
    top_products = metrics.top_products(lines, by, n).withColumn(
        "label", product_label()
    )
    return top_products.orderBy(*by, "position").drop("position")


def _order_kpis(orders: DataFrame, by: Sequence[str] = ()) -> list[DataFrame]:
    """Compute the three order-level KPIs. Passing orders instead of lines lets them share one scan and shuffle."""
    median = metrics.median_clv(orders, by).drop("customer_count")
    return [latest_mrr(orders, by), metrics.aov_per_invoice(orders, by), median]


def compute_kpis(
    orders: DataFrame, products: DataFrame, retention: DataFrame
) -> DataFrame:
    """Compute one row of ``KPI_COLUMNS`` from ``line_revenue`` per order, product totals and current retention."""
    kpi_dfs = [*_order_kpis(orders), top_product_revenue(products), retention]
    single_row_df = orders.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        *(kpi_df.scalar().alias(*kpi_df.columns) for kpi_df in kpi_dfs)
    ).select(*KPI_COLUMNS)


def kpi_summary(
    lines: DataFrame,
    selection: Selection = Selection(),
    rule: RetentionRule = RetentionRule.DOCUMENTED,
) -> DataFrame:
    """Return one row with the five KPIs; those computed from the selection are null if it matches no lines.

    Retention always covers all of ``lines``, since the rate is too noisy on a narrow selection.
    """
    selected_lines = selection.apply(lines)
    orders = metrics.revenue_by(selected_lines, ORDER_KEY, "line_revenue")
    return compute_kpis(
        orders, metrics.product_revenue(selected_lines), current_retention(lines, rule)
    )


def compute_kpis_per_selection(
    selections: DataFrame, orders: DataFrame, products: DataFrame, retention: DataFrame
) -> DataFrame:
    """Return the ``compute_kpis`` metrics per saved selection, from orders and products with a ``filter_id``."""
    kpi_dfs = [
        *_order_kpis(orders, SELECTION_KEY),
        top_product_revenue(products, SELECTION_KEY),
    ]
    summaries = combine_selection_metrics(selections, *kpi_dfs).withColumn(
        "current_retention", retention.scalar()
    )
    return summaries.select(*SELECTION_KEY, *KPI_COLUMNS)


def kpi_summaries(
    lines: DataFrame,
    selections: DataFrame,
    rule: RetentionRule = RetentionRule.DOCUMENTED,
) -> DataFrame:
    """Return the ``kpi_summary`` metrics for each saved selection."""
    orders = revenue_per_selection(lines, selections, *ORDER_KEY)
    products = metrics.product_revenue(
        join_selections(lines, selections), SELECTION_KEY
    )
    return compute_kpis_per_selection(
        selections, orders, products, current_retention(lines, rule)
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Format KPIs for display: order value to two decimals, other amounts in whole pounds, retention in percent."""
    formatted = {
        name: currency_text(F.col(name))
        for name in ("current_mrr", "median_clv", "top_product_revenue")
    }
    formatted["aov"] = currency_text(F.col("aov"), decimals=2)
    formatted["current_retention"] = percent_text(F.col("current_retention"))
    return kpis.withColumns(formatted)


def chart_series(
    points: DataFrame,
    label: Column,
    value: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Convert a monthly series or top-N list to ``position``, ``label`` and ``value`` columns for charting."""
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return points.select(
        *by,
        position.alias("position"),
        label.alias("label"),
        F.col(value).alias("value")
    )
