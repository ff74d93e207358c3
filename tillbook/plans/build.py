"""Full warehouse builds from an export or a folder of workbooks."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum
from tillbook.operators import cleaning
from tillbook.plans import views
from tillbook.plans.views import FACT_TABLE
from tillbook.plans.warehouse import (
    MONTH_PARTITION_COLUMN,
    CORRECTIONS_TABLE,
    FACT_MESSAGES_TABLE,
    LOAD_LOG_TABLE,
    QUARANTINE_TABLE,
    RAW_TABLE,
    Warehouse,
)
from tillbook.schema import FACT_COLUMNS, FACT_SCHEMA
from tillbook.sources import workbooks
from tillbook.sources.folders import input_size_exceeds
from tillbook.sources.scratch import Workspace
from tillbook.sources.store import FILE_BYTES, Tables

_logger = logging.getLogger(__name__)

STATUS_LOADED = "loaded"
# These tables track what was loaded into the fact table. They are reset with it so that everything can be reloaded.
_LOAD_TRACKING_TABLES = (FACT_MESSAGES_TABLE, CORRECTIONS_TABLE, LOAD_LOG_TABLE)
_PREVIEW_RELATIONS = (FACT_TABLE, "mrr_monthly")
# Sources up to this size are shuffled into one file per month. For larger sources, the shuffle would need several times
# the table's own disk space, so each core writes one file per month from the rows it reads.
LARGE_SOURCE_BYTES = FILE_BYTES


class RowCounts(NamedTuple):
    raw_rows: int
    fact_rows: int


def stored_row_counts(warehouse: Warehouse) -> RowCounts:
    """Log and return the raw and fact table row counts. After a ``full_refresh``, neither table is scanned."""
    tables = warehouse.current()
    counts = RowCounts(tables.count(RAW_TABLE), tables.count(FACT_TABLE))
    _logger.info("%s holds %d raw rows and %d clean rows", warehouse.location, *counts)
    return counts


def monthly_fact_totals(warehouse: Warehouse) -> DataFrame:
    """Return the line count and revenue per month for the current fact table."""
    by_month = warehouse.fact().groupBy("invoice_month")
    return by_month.agg(
        F.count("*").alias("line_count"), money_sum("line_revenue").alias("revenue")
    )


def stored_table_totals(warehouse: Warehouse) -> DataFrame:
    """Return the raw table's row count and the fact table's monthly row counts and revenue."""
    fact_totals = monthly_fact_totals(warehouse).withColumnRenamed(
        "line_count", "row_count"
    )
    raw_totals = (
        warehouse.current()
        .read(RAW_TABLE)
        .select(F.lit("raw").alias("table_name"), F.count("*").alias("row_count"))
    )
    return fact_totals.select(F.lit("fact").alias("table_name"), "*").unionByName(
        raw_totals, allowMissingColumns=True
    )


def _replace_fact(tables: Tables, lines: DataFrame, counted: bool = False) -> None:
    lines = lines.select(*FACT_COLUMNS).to(FACT_SCHEMA)
    if is_large := input_size_exceeds(lines, LARGE_SOURCE_BYTES):
        lines = lines.coalesce(tables.spark.sparkContext.defaultParallelism)
    tables.replace(
        FACT_TABLE,
        lines,
        MONTH_PARTITION_COLUMN,
        rebalance=not is_large,
        counted=counted,
    )
    tables.forget(*_LOAD_TRACKING_TABLES)


def write_fact_table(lines: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the fact table with already cleaned lines."""
    warehouse.run(lambda tables: _replace_fact(tables, lines))


def write_raw_table(raw: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the raw table, an unfiltered copy of the source kept for lineage."""
    with warehouse.update() as tables:
        tables.replace(RAW_TABLE, cleaning.normalize_headers(raw))


def write_quarantine_table(raw: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the quarantine table with the lines dropped by cleaning and their rejection reasons."""
    with warehouse.update() as tables:
        tables.replace(QUARANTINE_TABLE, cleaning.rejected_lines(raw))


def full_refresh(raw: DataFrame, warehouse: Warehouse) -> RowCounts:
    """Atomically overwrite the raw and fact tables. Missing columns fail the job before anything is written.

    The source is read once: the fact table is derived from the stored raw table, so the two are always consistent.
    Previously loaded feed messages, corrections and workbooks are dropped along with their load tracking records.
    """
    raw = cleaning.require_columns(raw)

    def refresh(tables: Tables) -> None:
        tables.replace(RAW_TABLE, raw, counted=True)
        _replace_fact(
            tables, cleaning.clean_transactions(tables.read(RAW_TABLE)), counted=True
        )

    warehouse.run(refresh)
    return stored_row_counts(warehouse)


def add_workbooks(tables: Tables, sheet_rows: DataFrame) -> None:
    """Append parsed workbooks to the raw and fact tables, and record every file in the load log.

    Files that are unreadable or lack an expected header add no lines; the log records the reason.
    """
    raw = workbooks.extract_raw_lines(
        sheet_rows, workbooks.get_header_column_mapping(tables.schema(RAW_TABLE))
    )
    raw = tables.append(RAW_TABLE, raw)
    lines = tables.append(
        FACT_TABLE,
        cleaning.clean_transactions(raw, keep=[workbooks.FILE_LINEAGE]),
        MONTH_PARTITION_COLUMN,
    )

    file_id = F.col(workbooks.FILE_LINEAGE).alias("file_id")
    raw_counts = raw.groupBy(file_id).agg(F.count("*").alias("raw_rows"))
    clean_totals = lines.groupBy(file_id).agg(
        F.count("*").alias("clean_rows"), money_sum("line_revenue").alias("revenue")
    )
    file_statuses = workbooks.check_headers(sheet_rows).replace(
        workbooks.OK, STATUS_LOADED, "status"
    )
    load_log = file_statuses.join(raw_counts, "file_id", "left").join(
        clean_totals, "file_id", "left"
    )
    tables.append(
        LOAD_LOG_TABLE, load_log.fillna(0, ["raw_rows", "clean_rows", "revenue"])
    )


def build_warehouse(source_folder: str, warehouse: Warehouse) -> RowCounts:
    """Rebuild the raw table, the fact table and the load log from a folder of workbooks.

    Every ``.xlsx`` file in the folder and its subfolders gets a load log row, even if it fails to load.
    """
    spark = warehouse.spark
    skipped_files = workbooks.find_skipped_files(spark, source_folder)
    parsed_rows = workbooks.parse_sheet_rows(
        workbooks.read_workbook_files(spark, source_folder)
    )
    with Workspace(spark) as workspace:
        sheet_rows = workspace.stage(
            parsed_rows.unionByName(skipped_files, allowMissingColumns=True)
        )
        workbooks.log_invalid_files(sheet_rows)

        def rebuild(tables: Tables) -> None:
            tables.forget(RAW_TABLE, FACT_TABLE, *_LOAD_TRACKING_TABLES)
            add_workbooks(tables, sheet_rows)

        warehouse.run(rebuild)
    return stored_row_counts(warehouse)


def build_if_absent(
    build_fn: Callable[[Warehouse], object], warehouse: Warehouse
) -> bool:
    """Run ``build_fn`` unless both tables exist, and return whether it ran. A table exists only once fully written."""
    if warehouse.is_built():
        _logger.info("%s is already built", warehouse.location)
        return False
    build_fn(warehouse)
    return True


@dataclass(frozen=True)
class SetupResult:
    """Result of a setup run: whether a build ran, the available tables and views, and previews of two of them."""

    built: bool
    relations: DataFrame
    previews: dict[str, DataFrame]


def set_up_warehouse(
    build_fn: Callable[[Warehouse], object], warehouse: Warehouse
) -> SetupResult:
    """Build the warehouse if absent, publish its views, and return its relations and previews for a sanity check."""
    built = build_if_absent(build_fn, warehouse)
    warehouse.publish_views()
    relations = views.list_relations(warehouse.spark, warehouse.current().entries)
    return SetupResult(
        built,
        relations,
        {name: views.preview(warehouse.spark, name) for name in _PREVIEW_RELATIONS},
    )


def daily_metrics_refresh(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the fact table from the export, publish its views, and return the monthly metrics."""
    write_fact_table(cleaning.clean_transactions(raw), warehouse)
    warehouse.publish_views()
    return views.monthly_metrics(warehouse.spark)
