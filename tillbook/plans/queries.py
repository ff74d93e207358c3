"""Trial runs of the batch jobs against a dataset folder.

Jobs that write tables use a new scratch warehouse in the shared checkpoint folder and read their output back.
"""

import logging
import uuid
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import cleaning, estimates, quality
from tillbook.operators.selection import Selection
from tillbook.plans import build, incremental, mart, sales_report, summaries, views
from tillbook.plans.warehouse import (
    QUARANTINE_TABLE,
    RAW_TABLE,
    SKETCH_TABLE,
    SUMMARY_TABLE,
    Warehouse,
    create_scratch_warehouse,
)
from tillbook.sources import workbooks
from tillbook.sources.dataset import (
    read_corrections,
    read_deliveries,
    read_export,
    read_feed,
    history,
    selections,
)
from tillbook.sources.scratch import cached, new_scratch_path
from tillbook.sources.store import TableStore

_logger = logging.getLogger(__name__)

MAIN_MARKETS_2023 = Selection(
    date(2023, 2, 1), date(2023, 11, 1), ("Norvessa", "Kaldria", "Ostrevia")
)

# (inclusive start, exclusive end) date ranges: the feed's first quarter, then the rest with a one-week overlap.
FEED_LOAD_RANGES = ((None, date(2025, 4, 1)), (date(2025, 3, 25), None))


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    build.write_fact_table(history(spark, data_dir), warehouse)
    return warehouse


def _share_warehouse(warehouse: Warehouse) -> str:
    database = f"tillbook_{uuid.uuid4().hex[:12]}"
    warehouse.share(database)
    return database


def write_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows and columns of the complete workbooks to the raw table, and return per-column completeness."""
    warehouse = create_scratch_warehouse(spark)
    build.write_raw_table(
        workbooks.extract_raw_lines(
            workbooks.load_workbooks(read_deliveries(spark, data_dir))
        ),
        warehouse,
    )
    return workbooks.compute_column_completeness(warehouse.current().read(RAW_TABLE))


def write_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to the fact table, reopen the warehouse, and return monthly control totals."""
    reopened = Warehouse(
        spark, _create_warehouse_with_history(spark, data_dir).location
    )
    return quality.monthly_controls(reopened.fact())


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export lines dropped by cleaning, and return them with their rejection reasons."""
    warehouse = create_scratch_warehouse(spark)
    build.write_quarantine_table(read_export(spark, data_dir), warehouse)
    return warehouse.current().read(QUARANTINE_TABLE)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, run a full refresh from the current export, and return the resulting table totals."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    build.full_refresh(read_export(spark, data_dir), warehouse)
    return build.stored_table_totals(warehouse)


def refresh_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and the corrections, rebuild from the export, and load both twice more.

    Returns monthly line counts and revenue after each of the four stages. The third stage restores the data dropped
    by the rebuild, and the fourth is a no-op.
    """
    warehouse = _create_warehouse_with_history(spark, data_dir)

    def load_incremental():
        incremental.append_feed(read_feed(spark, data_dir), warehouse)
        incremental.merge_corrections(read_corrections(spark, data_dir), warehouse)

    def rebuild():
        build.full_refresh(read_export(spark, data_dir), warehouse)

    stage_totals = []
    # Cache the cleaned messages, since all three loads read the same feed. Each load still checks which ones are new.
    with cached(cleaning.clean_messages(read_feed(spark, data_dir))):
        for stage_number, job in enumerate(
            [load_incremental, rebuild, load_incremental, load_incremental], start=1
        ):
            job()
            stage_totals.append(
                build.monthly_fact_totals(warehouse).select(
                    F.lit(stage_number).alias("stage"), "*"
                )
            )
    return reduce(DataFrame.unionByName, stage_totals)


def publish_metric_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, publish the nine views to this session and the catalog, and return their control totals."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    warehouse.publish_views()
    return views.control_totals(spark, _share_warehouse(warehouse)).withColumnRenamed(
        "relation_name", "view_name"
    )


def share_warehouse_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for shared tables and views, read from another session before and after a refresh."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    reader_session = spark.newSession()
    snapshots_path = new_scratch_path(spark, "readings")
    database = _share_warehouse(warehouse)

    def snapshot_totals(snapshot_number: int, *tables: str) -> None:
        totals = views.control_totals(
            reader_session, database, [*tables, *views.METRIC_VIEWS]
        )
        totals.select(F.lit(snapshot_number).alias("reading"), "*").write.mode(
            "append"
        ).parquet(snapshots_path)

    snapshot_totals(1, views.FACT_TABLE)
    build.full_refresh(read_export(spark, data_dir), warehouse)
    snapshot_totals(2, views.FACT_TABLE, RAW_TABLE)
    return spark.read.parquet(snapshots_path)


def setup_and_check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the export, publish its views, log preview rows, and list its tables and views."""
    result = build.set_up_warehouse(
        lambda warehouse: build.full_refresh(read_export(spark, data_dir), warehouse),
        create_scratch_warehouse(spark),
    )
    for name, preview in result.previews.items():
        _logger.info("The first rows of %s are %s", name, preview.collect())
    return result.relations


def daily_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, active customers, order value and retention from the export in one run."""
    return build.daily_metrics_refresh(
        read_export(spark, data_dir), create_scratch_warehouse(spark)
    )


def filtered_report(
    spark: SparkSession, data_dir: str, selection: Selection = MAIN_MARKETS_2023
) -> DataFrame:
    """Return the full sales report on the history for one selection as a single DataFrame."""
    return sales_report.sales_report(history(spark, data_dir), selection).as_rows()


def export_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a report with its filter options for every saved selection, and read the export back."""
    output_path = new_scratch_path(spark, "reports")
    sales_report.export_saved_reports(
        history(spark, data_dir), selections(spark, data_dir), output_path
    )
    return sales_report.saved_reports(TableStore(spark, output_path))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and then the feed into a new mart, and return its sales with their dimensions and keys."""
    store = TableStore(spark, new_scratch_path(spark, "mart"))
    mart.load_history(history(spark, data_dir), store)
    mart.load_feed(read_feed(spark, data_dir), store)
    return mart.sales_with_dimensions(store)


def append_daily_feed(
    spark: SparkSession,
    data_dir: str,
    loads: Sequence[tuple[date | None, date | None]] = FEED_LOAD_RANGES,
) -> DataFrame:
    """Append the feed to the history in batches, and return each month's line count, added line count and revenue."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    for sent_from, sent_before in loads:
        incremental.append_feed(
            read_feed(spark, data_dir), warehouse, sent_from, sent_before
        )
    return incremental.monthly_feed_summary(warehouse)


def merge_invoice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the restated invoices into the history, and return the updated fact table."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    incremental.merge_corrections(read_corrections(spark, data_dir), warehouse)
    return warehouse.fact()


def restated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the restated invoices into the history, and return the revenue change per month."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    baseline_version = warehouse.current().version
    incremental.merge_corrections(read_corrections(spark, data_dir), warehouse)
    return summaries.restated_revenue(warehouse, baseline_version)


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history by month and country, merge the corrections, and recompute the affected months."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    summaries.refresh_revenue_summary(warehouse)
    incremental.merge_corrections(read_corrections(spark, data_dir), warehouse)
    summaries.refresh_revenue_summary(warehouse)
    return warehouse.current().read(SUMMARY_TABLE)


def approx_customers_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per month and country, and estimate each saved selection's counts from the sketches alone."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.update() as tables:
        tables.replace(
            SKETCH_TABLE, estimates.market_sketches(history(spark, data_dir))
        )
    return estimates.counts_from_sketches(
        warehouse.current().read(SKETCH_TABLE), selections(spark, data_dir)
    )
