"""SQL views of the fact table and the nine metrics derived from it."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum
from tillbook.operators import metrics, retention
from tillbook.operators.series import previous_month_value

FACT_TABLE = "fct_transactions"

# Maps each view name to its definition and the column summed for its control total.
METRIC_VIEWS = {
    "order_revenue": (metrics.order_revenue, "order_revenue"),
    "mrr_monthly": (metrics.mrr_monthly, "mrr"),
    "customer_monthly_active": (metrics.customer_monthly_active, "active_customers"),
    "customer_retention_monthly": (
        retention.customer_retention_monthly,
        "retention_rate",
    ),
    "aov_overall": (metrics.aov_overall, "aov"),
    "aov_monthly": (metrics.aov_monthly, "aov"),
    "customer_lifetime_value": (metrics.customer_lifetime_value, "total_revenue"),
    "top_products_by_revenue": (metrics.top_products_by_revenue, "total_revenue"),
    "revenue_by_country_monthly": (metrics.revenue_by_country_monthly, "revenue"),
}


def publish_metric_views(fact_df: DataFrame) -> None:
    """Create or replace temp views for ``fact_df`` and every metric. The views are evaluated lazily."""
    fact_df.createOrReplaceTempView(FACT_TABLE)
    for name, (metric, _) in METRIC_VIEWS.items():
        metric(fact_df).createOrReplaceTempView(name)


def control_totals(
    spark: SparkSession, database: str, names: Iterable[str] = tuple(METRIC_VIEWS)
) -> DataFrame:
    """Return row counts and control totals for relations in a shared database. All revenue totals must match.

    The control total is null for tables other than the fact table.
    """
    control_columns = {FACT_TABLE: "line_revenue"} | {
        name: column for name, (_, column) in METRIC_VIEWS.items()
    }

    def compute_totals(name: str) -> DataFrame:
        total = money_sum(control_columns.get(name, F.lit(None).cast("double"))).alias(
            "control_total"
        )
        relation_df = spark.table(f"{database}.{name}")
        return relation_df.select(
            F.lit(name).alias("relation_name"), F.count("*").alias("row_count"), total
        )

    return reduce(DataFrame.unionByName, map(compute_totals, names))


def list_relations(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """List the published ``tables`` and the metric views with their column and row counts."""

    def describe(name):
        relation_df = spark.table(name)
        return relation_df.select(
            F.lit(name).alias("relation_name"),
            F.lit("view" if name in METRIC_VIEWS else "table").alias("kind"),
            F.lit(len(relation_df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return reduce(DataFrame.unionByName, map(describe, [*tables, *METRIC_VIEWS]))


def preview(spark: SparkSession, name: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of a published table or view."""
    return spark.table(name).limit(num_rows)


def monthly_metrics(spark: SparkSession) -> DataFrame:
    """Compute monthly revenue, active customers, average order value and retention in one pass over ``order_revenue``."""
    grouped_orders = spark.table("order_revenue").groupBy(
        "invoice_month", "customer_id"
    )
    spend_df = grouped_orders.agg(
        money_sum("order_revenue").alias("revenue"), F.count("*").alias("orders")
    )
    spend_df = spend_df.withColumn(
        "returned", previous_month_value("invoice_month", "customer_id").isNotNull()
    )
    monthly_df = spend_df.groupBy("invoice_month").agg(
        money_sum("revenue").alias("mrr"),
        F.count("*").alias("active_customers"),
        (money_sum("revenue") / F.sum("orders")).alias("aov"),
        F.count_if("returned").alias("customers_retained"),
    )
    series_df = retention.with_previous_month_customers(monthly_df)
    return series_df.select(
        "invoice_month", "mrr", "active_customers", "aov", retention.retention_rate()
    )
