"""Sales reports for one selection of months and countries or for all saved selections. The fact table is only read."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.display import month_label
from tillbook.operators import metrics, report
from tillbook.operators.ranking import revenue_sort_order
from tillbook.operators.retention import (
    RetentionRule,
    retention_counts,
    retention_series,
)
from tillbook.operators.selection import SELECTION_KEY, Selection, join_selections
from tillbook.operators.series import collect_months
from tillbook.plans import summaries
from tillbook.plans.views import FACT_TABLE
from tillbook.plans.warehouse import Warehouse
from tillbook.schema import ORDER_KEY
from tillbook.sources.scratch import Workspace, checkpoint, stage
from tillbook.sources.store import TableStore

SAVED_REPORTS = "saved_reports"


class NoSalesError(RuntimeError):
    """Raised when the fact table has no sales to report on."""


def _month_range(months: Sequence[date]) -> tuple[date, date]:
    if not months:
        raise NoSalesError(
            "The fact table has no lines. Build the warehouse from a source with valid sales first."
        )
    return min(months), max(months)


def _union_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    section_dfs = (
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )


def _build_selection_sections(
    kpi: DataFrame,
    mrr: DataFrame,
    top_products: DataFrame,
    country: DataFrame,
    group_cols: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the sections that depend on the selection, each with ``position``, ``label`` and ``value`` columns."""
    kpi_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("label"),
            F.col(name).alias("value"),
        )
        for position, name in enumerate(report.KPI_COLUMNS, start=1)
    ]
    return {
        "kpi": kpi.select(*group_cols, F.inline(F.array(*kpi_structs))),
        "mrr": report.chart_series(
            mrr, month_label(), "mrr", ["invoice_month"], group_cols
        ),
        "top_products": report.chart_series(
            top_products,
            F.col("label"),
            "total_revenue",
            metrics.product_sort_order(),
            group_cols,
        ),
        "country": report.chart_series(
            country,
            F.col("country"),
            "revenue",
            revenue_sort_order("revenue", "country"),
            group_cols,
        ),
    }


def _build_retention_section(retention: DataFrame) -> DataFrame:
    return report.chart_series(
        retention, month_label(), "retention_rate", ["invoice_month"]
    )


@dataclass(frozen=True)
class SalesReport:
    """The report's filter options and its five sections as DataFrames."""

    first_month: date
    last_month: date
    available_countries: DataFrame
    kpi: DataFrame
    mrr: DataFrame
    retention: DataFrame
    top_products: DataFrame
    country: DataFrame

    def sections(self) -> dict[str, DataFrame]:
        return {
            name: getattr(self, name)
            for name in ("kpi", "mrr", "retention", "top_products", "country")
        }

    def choices(self) -> dict[str, DataFrame]:
        """Return the filter options: the available month range and countries."""
        month_bounds = F.lit(self.first_month).alias("first_month"), F.lit(
            self.last_month
        ).alias("last_month")
        month_range = self.kpi.sparkSession.range(1, numPartitions=1).select(
            *month_bounds
        )
        return {
            "month_choices": month_range,
            "country_choices": self.available_countries,
        }

    def save(self, store: TableStore) -> None:
        """Atomically write the sections and filter options as tables for a dashboard to read."""
        with store.update() as tables:
            for name, df in (self.sections() | self.choices()).items():
                tables.replace(name, df)

    def as_rows(self) -> DataFrame:
        """Union all sections into one DataFrame with ``section``, ``position``, ``label`` and ``value`` columns."""
        selection_sections = _build_selection_sections(
            self.kpi, self.mrr, self.top_products, self.country
        )
        return _union_sections(
            selection_sections | {"retention": _build_retention_section(self.retention)}
        )


def _assemble_report(
    selected_lines: DataFrame,
    months: Sequence[date],
    countries: DataFrame,
    retention: DataFrame,
) -> SalesReport:
    """Build the report, eagerly materializing order totals and top products so sections do not rescan the lines."""
    first_month, last_month = _month_range(months)
    orders = stage(
        metrics.revenue_by(selected_lines, [*ORDER_KEY, "country"], "line_revenue")
    )
    top_products = checkpoint(report.labelled_top_products(selected_lines))
    return SalesReport(
        first_month=first_month,
        last_month=last_month,
        available_countries=report.distinct_countries(countries),
        kpi=report.compute_kpis(
            orders, top_products, report.latest_retention(retention)
        ),
        mrr=metrics.mrr_monthly(orders),
        retention=retention,
        top_products=top_products,
        country=metrics.revenue_by_country(orders),
    )


def sales_report(
    fact: DataFrame,
    selection: Selection = Selection(),
    rule: RetentionRule = RetentionRule.DOCUMENTED,
) -> SalesReport:
    """Build the report for the selected lines of ``fact``. Retention and filter options ignore the selection."""
    counts = checkpoint(retention_counts(fact))
    return _assemble_report(
        selection.apply(fact),
        collect_months(counts),
        fact,
        retention_series(counts, rule=rule),
    )


def warehouse_report(
    warehouse: Warehouse,
    selection: Selection = Selection(),
    rule: RetentionRule = RetentionRule.DOCUMENTED,
) -> SalesReport:
    """Build the ``sales_report`` from a warehouse, scanning only selected months and months not yet aggregated.

    The month range comes from the partition list; retention and countries come from the summary tables.
    """
    tables = warehouse.current()
    selected_lines = selection.apply(tables.read(FACT_TABLE))
    months = [*map(date.fromisoformat, tables.folders(FACT_TABLE))]
    counts = checkpoint(summaries.RETENTION_SUMMARY.up_to_date(warehouse, tables))
    countries = summaries.REVENUE_SUMMARY.up_to_date(warehouse, tables)
    return _assemble_report(
        selected_lines, months, countries, retention_series(counts, rule=rule)
    )


def export_saved_reports(
    fact: DataFrame, selections: DataFrame, output_path: str
) -> None:
    """Write a self-contained report for every saved selection to ``output_path``, overwriting the previous export.

    Each report has the five sections and the month and country filter options. The number of fact table scans is
    small and independent of the number of selections.
    """
    spark = fact.sparkSession
    with Workspace(spark) as workspace:
        orders = workspace.stage(
            metrics.revenue_by(fact, [*ORDER_KEY, "country"], "line_revenue")
        )
        counts = workspace.stage(retention_counts(orders))
        month_bounds = F.lit(
            [f"{month:%Y-%m}" for month in _month_range(collect_months(counts))]
        )
        retention = retention_series(counts)
        top_products = workspace.stage(
            report.labelled_top_products(
                join_selections(fact, selections), SELECTION_KEY
            )
        )

        selected_orders = join_selections(orders, selections)
        current_retention = report.latest_retention(retention)
        selection_sections = _build_selection_sections(
            report.compute_kpis_per_selection(
                selections, selected_orders, top_products, current_retention
            ),
            metrics.mrr_monthly(selected_orders, SELECTION_KEY),
            top_products,
            metrics.revenue_by_country(selected_orders, SELECTION_KEY),
            SELECTION_KEY,
        )
        position = F.col("id").cast("int").alias("position")
        shared_sections = {
            "retention": _build_retention_section(retention),
            "month_choices": spark.range(1, 3).select(
                position, F.element_at(month_bounds, position).alias("label")
            ),
            "country_choices": report.numbered_countries(orders).withColumnRenamed(
                "country", "label"
            ),
        }
        exploded_filter_ids = F.explode(
            selections.agg(F.collect_list("filter_id")).scalar()
        )
        rows = _union_sections(selection_sections).unionByName(
            _union_sections(shared_sections).withColumn(
                "filter_id", exploded_filter_ids
            )
        )
        rows = rows.select("filter_id", "section", "position", "label", "value").hint(
            "rebalance", "filter_id"
        )
        TableStore(spark, output_path).run(
            lambda tables: tables.replace(SAVED_REPORTS, rows)
        )


def saved_reports(store: TableStore) -> DataFrame:
    """Read the latest export: one row of ``label`` and ``value`` per ``filter_id``, ``section`` and ``position``."""
    return store.current().read(SAVED_REPORTS)
