"""Build, update and query a sales warehouse."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import QUERIES
from tillbook.operators.cleaning import MissingColumnsError
from tillbook.operators.report import format_kpis
from tillbook.operators.retention import RetentionRule
from tillbook.operators.selection import Selection
from tillbook.plans import build, incremental, mart, summaries
from tillbook.plans.sales_report import (
    NoSalesError,
    export_saved_reports,
    warehouse_report,
)
from tillbook.plans.warehouse import RAW_TABLE, Warehouse
from tillbook.schema import CORRECTION_SCHEMA, FEED_SCHEMA, SELECTION_SCHEMA
from tillbook.session import session_builder
from tillbook.sources.dataset import file_stream_reader
from tillbook.sources.store import ConcurrentUpdateError, MissingTableError, TableStore
from tillbook.streaming import ingest, live_tables

Options = argparse.Namespace

_EXPECTED_ERRORS = (
    MissingColumnsError,
    MissingTableError,
    NoSalesError,
    ConcurrentUpdateError,
)
_MAX_DISPLAY_ROWS = 100


def _show_table(title: str, df: DataFrame) -> None:
    print(title)
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _show_or_write(title: str, df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        _show_table(title, df)
    else:
        df.write.parquet(output_path)


def _print_months(label: str, months: Sequence[date]) -> None:
    print(f"{label}: {', '.join(f'{month:%Y-%m}' for month in months) or 'none'}")


def _load_source(options: Options, warehouse: Warehouse) -> None:
    if options.format == "xlsx":
        counts = build.build_warehouse(options.source, warehouse)
    elif options.format == "csv":
        reader = warehouse.spark.read.options(
            header=True, enforceSchema=False, escape='"', multiLine=options.multiline
        )
        counts = build.full_refresh(reader.csv(options.source), warehouse)
    else:
        counts = build.full_refresh(
            warehouse.spark.read.parquet(options.source), warehouse
        )
    print(f"Stored {counts.raw_rows:,} raw rows and {counts.fact_rows:,} clean rows.")


def _build(spark: SparkSession, options: Options) -> None:
    """Run a full refresh of the raw and fact tables from the source."""
    _load_source(options, Warehouse(spark, options.warehouse))


def _setup(spark: SparkSession, options: Options) -> None:
    """Build the warehouse if it does not exist, then list and preview its tables and views."""
    setup_result = build.set_up_warehouse(
        lambda warehouse: _load_source(options, warehouse),
        Warehouse(spark, options.warehouse),
    )
    if not setup_result.built:
        print("The warehouse was already built.")
    for title, df in {
        "Tables and views": setup_result.relations,
        **setup_result.previews,
    }.items():
        _show_table(title, df)


def _quarantine(spark: SparkSession, options: Options) -> None:
    """Write rejected raw lines and their rejection reasons to the quarantine table."""
    warehouse = Warehouse(spark, options.warehouse)
    build.write_quarantine_table(warehouse.current().read(RAW_TABLE), warehouse)


def _append_feed(spark: SparkSession, options: Options) -> None:
    """Append feed lines sent within a date range to the fact table."""
    feed_df = spark.read.schema(FEED_SCHEMA).parquet(options.source)
    warehouse = Warehouse(spark, options.warehouse)
    _print_months(
        "Months with new lines",
        incremental.append_feed(feed_df, warehouse, options.since, options.before),
    )


def _merge_corrections(spark: SparkSession, options: Options) -> None:
    """Replace restated invoices in the fact table."""
    corrections_df = spark.read.schema(CORRECTION_SCHEMA).parquet(options.source)
    _print_months(
        "Months rewritten",
        incremental.merge_corrections(
            corrections_df, Warehouse(spark, options.warehouse)
        ),
    )


def _summarise(spark: SparkSession, options: Options) -> None:
    """Refresh the revenue, retention and sketch summary tables."""
    warehouse = Warehouse(spark, options.warehouse)
    _print_months("Months summarised", summaries.refresh_revenue_summary(warehouse))
    _print_months("Months of retention", summaries.RETENTION_SUMMARY.refresh(warehouse))
    _print_months("Months sketched", summaries.SKETCH_SUMMARY.refresh(warehouse))


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact small files and print the directories that are no longer in use."""
    warehouse = Warehouse(spark, options.warehouse)
    incremental.compact_fact_table(warehouse)
    incremental.compact(warehouse)
    print(*warehouse.superseded_folders(), sep="\n")


def _follow_feed(spark: SparkSession, options: Options) -> None:
    """Stream a directory of feed files into the fact table and the live tables."""
    warehouse = Warehouse(spark, options.warehouse)
    if live_tables.CUSTOMER_VALUE.name in options.tables:
        history_df = incremental.fact_with_message_ids(warehouse).filter(
            "message_id IS NULL"
        )
        live_tables.initialize_customer_value(history_df, warehouse)
    feed_stream = file_stream_reader(spark).schema(FEED_SCHEMA).parquet(options.source)
    ingest.follow_feed(
        feed_stream, warehouse, options.tables, options.every
    ).awaitTermination()


def _follow_workbooks(spark: SparkSession, options: Options) -> None:
    """Ingest workbooks as they arrive in a directory."""
    ingest.follow_workbooks(
        options.source, Warehouse(spark, options.warehouse), options.every
    ).awaitTermination()


def _report(spark: SparkSession, options: Options) -> None:
    """Print or save the sales report for a range of months and a list of countries."""
    selection = Selection(options.start, options.end, options.countries)
    report = warehouse_report(
        Warehouse(spark, options.warehouse), selection, RetentionRule(options.retention)
    )
    print(f"Sales run from {report.first_month:%Y-%m} to {report.last_month:%Y-%m}.")
    if options.output is not None:
        report.save(TableStore(spark, options.output))
        return
    _show_table("Available countries", report.available_countries)
    for title, section_df in {
        **report.sections(),
        "kpi": format_kpis(report.kpi),
    }.items():
        _show_table(title, section_df)


def _export_reports(spark: SparkSession, options: Options) -> None:
    """Export a self-contained report for each saved selection."""
    selections_df = spark.read.schema(SELECTION_SCHEMA).parquet(options.selections)
    export_saved_reports(
        Warehouse(spark, options.warehouse).fact(), selections_df, options.output
    )


def _share(spark: SparkSession, options: Options) -> None:
    """Register the tables and metric views as a Spark catalog database, which later jobs keep up to date."""
    Warehouse(spark, options.warehouse).share(options.database)


def _load_mart(spark: SparkSession, options: Options) -> None:
    """Initialize a star schema from the warehouse's pre-feed history, then load new feed lines."""
    history_df = incremental.fact_with_message_ids(
        Warehouse(spark, options.warehouse)
    ).filter("message_id IS NULL")
    store = TableStore(spark, options.mart)
    mart.load_history(history_df, store)
    feed_df = spark.read.schema(FEED_SCHEMA).parquet(options.source)
    _print_months("Months with new lines", mart.load_feed(feed_df, store))


def _sql(spark: SparkSession, options: Options) -> None:
    """Run Spark SQL over the warehouse's tables and metric views."""
    Warehouse(spark, options.warehouse).publish_views()
    _show_or_write(options.statement, spark.sql(options.statement), options.output)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a built-in query on a dataset directory."""
    _show_or_write(
        options.name, QUERIES[options.name](spark, options.dataset), options.output
    )


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01" if len(text) == len("yyyy-mm") else text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Options], None], *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    for load_parser in (
        add_command("build", _build, "source", "warehouse"),
        add_command("setup", _setup, "source", "warehouse"),
    ):
        load_parser.add_argument(
            "--format", choices=("xlsx", "parquet", "csv"), default="xlsx"
        )
        load_parser.add_argument(
            "--multiline", action="store_true", help="CSV values may hold line breaks"
        )
    add_command("quarantine", _quarantine, "warehouse")

    append_parser = add_command("append-feed", _append_feed, "source", "warehouse")
    append_parser.add_argument(
        "--since", type=date.fromisoformat, help="the first day of sending"
    )
    append_parser.add_argument(
        "--before",
        type=date.fromisoformat,
        help="the day after the last day of sending",
    )
    add_command("merge-corrections", _merge_corrections, "source", "warehouse")
    add_command("summarise", _summarise, "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("share", _share, "warehouse", "database")
    add_command("export-reports", _export_reports, "warehouse", "selections", "output")
    add_command("load-mart", _load_mart, "source", "warehouse", "mart")

    feed_parser = add_command("follow-feed", _follow_feed, "source", "warehouse")
    feed_parser.add_argument(
        "--tables",
        nargs="+",
        choices=live_tables.LIVE_TABLES,
        default=list(live_tables.LIVE_TABLES),
    )
    for stream_parser in (
        feed_parser,
        add_command("follow-workbooks", _follow_workbooks, "source", "warehouse"),
    ):
        stream_parser.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )

    report_parser = add_command("report", _report, "warehouse")
    report_parser.add_argument(
        "--start", type=_parse_month, help="the first month, as yyyy-mm"
    )
    report_parser.add_argument(
        "--end", type=_parse_month, help="the last month, as yyyy-mm"
    )
    report_parser.add_argument("--countries", nargs="*", default=())
    report_parser.add_argument(
        "--retention",
        choices=[rule.value for rule in RetentionRule],
        default="documented",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=f"one of: {', '.join(QUERIES)}"
    )
    query_parser.add_argument("dataset")
    for read_parser in (
        report_parser,
        query_parser,
        add_command("sql", _sql, "warehouse", "statement"),
    ):
        read_parser.add_argument(
            "--output",
            help="store the whole result here instead of printing its first rows",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.run(spark or session_builder().getOrCreate(), options)
    except _EXPECTED_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0
