"""One-off runs of the streaming jobs: each streams a dataset table into a scratch warehouse and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.incremental import fact_with_message_ids
from tillbook.plans.views import FACT_TABLE
from tillbook.plans.warehouse import LOAD_LOG_TABLE, Warehouse, create_scratch_warehouse
from tillbook.sources.dataset import read_delivery_stream, read_feed_stream, history
from tillbook.streaming import live_tables
from tillbook.streaming.ingest import follow_feed, follow_workbooks


def _process_available_feed(
    warehouse: Warehouse, data_dir: str, table: str
) -> Warehouse:
    follow_feed(
        read_feed_stream(warehouse.spark, data_dir), warehouse, [table]
    ).awaitTermination()
    return warehouse


def _build_live_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return (
        _process_available_feed(create_scratch_warehouse(spark), data_dir, table)
        .current()
        .read(table)
    )


def stream_clean_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed and load it into a fact table, processing each message exactly once."""
    return fact_with_message_ids(
        _process_available_feed(create_scratch_warehouse(spark), data_dir, FACT_TABLE)
    )


def stream_mrr_and_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly revenue and average order value from the feed."""
    return _build_live_table(spark, data_dir, live_tables.MONTHLY_REVENUE)


def stream_daily_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update revenue per day and country from the feed, with separate totals for late-arriving lines."""
    return _build_live_table(spark, data_dir, live_tables.DAILY_REVENUE).drop(
        "invoice_month"
    )


def stream_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly active customers and retention from the feed."""
    return _build_live_table(spark, data_dir, live_tables.RETENTION)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each month's top ten products by revenue from the feed."""
    return _build_live_table(spark, data_dir, live_tables.TOP_PRODUCTS)


def stream_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a customer lifetime value table from historical data, then upsert into it from the feed."""
    warehouse = create_scratch_warehouse(spark)
    table = live_tables.CUSTOMER_VALUE
    live_tables.initialize_customer_value(history(spark, data_dir), warehouse)
    return table.read(
        _process_available_feed(warehouse, data_dir, table.name).current()
    ).drop("invoice_months")


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks into the raw and fact tables as they arrive, and return the load log."""
    warehouse = create_scratch_warehouse(spark)
    follow_workbooks(
        read_delivery_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return (
        warehouse.current()
        .read(LOAD_LOG_TABLE)
        .select("file_id", "status", "raw_rows", "clean_rows", "revenue")
    )
