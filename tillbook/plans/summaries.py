"""Fact table summaries, partitioned by month and refreshed incrementally for changed months only."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import round_for_comparison
from tillbook.functions.months import month_after, month_before
from tillbook.operators.estimates import market_sketches
from tillbook.operators.metrics import revenue_by
from tillbook.operators.retention import retention_counts
from tillbook.plans.views import FACT_TABLE
from tillbook.plans.warehouse import (
    MONTH_PARTITION_COLUMN,
    RETENTION_TABLE,
    SKETCH_TABLE,
    SUMMARY_TABLE,
    Warehouse,
)
from tillbook.schema import FACT_SCHEMA
from tillbook.sources.store import Tables


def _changed_months(old_tables: Tables, new_tables: Tables) -> list[date]:
    """Return the months in which any job added or removed fact rows between two versions, ignoring compaction."""
    before, after = (
        tables.entries[FACT_TABLE].changed_in if FACT_TABLE in tables else {}
        for tables in (old_tables, new_tables)
    )
    return sorted(
        date.fromisoformat(month)
        for month in before | after
        if before.get(month) != after.get(month)
    )


def restated_revenue(warehouse: Warehouse, since_version: int) -> DataFrame:
    """Return the months whose revenue has changed since ``since_version``. Unchanged partitions are not read."""
    old_tables = warehouse.as_of(since_version)
    new_tables = warehouse.current()
    months = _changed_months(old_tables, new_tables)
    before_df, after_df = (
        revenue_by(
            tables.read(FACT_TABLE, months, if_absent=FACT_SCHEMA),
            ["invoice_month"],
            name,
        )
        for tables, name in (
            (old_tables, "revenue_before"),
            (new_tables, "revenue_after"),
        )
    )
    joined_df = before_df.join(after_df, "invoice_month", "full").fillna(0.0)
    return joined_df.withColumn(
        "change", round_for_comparison(F.col("revenue_after") - F.col("revenue_before"))
    ).filter("change <> 0")


@dataclass(frozen=True)
class MonthlySummary:
    """A table built by ``summarise`` from each month's fact rows, plus the previous month's if ``looks_back`` is set."""

    name: str
    summarise: Callable[[DataFrame], DataFrame]
    looks_back: bool = False

    def _stale_months(self, warehouse: Warehouse, tables: Tables) -> list[date]:
        tables_at_last_refresh = warehouse.as_of(
            tables.entries[self.name].written_in - 1 if self.name in tables else 0
        )
        months = _changed_months(tables_at_last_refresh, tables)
        return (
            sorted({*months, *map(month_after, months)}) if self.looks_back else months
        )

    def _computed(self, tables: Tables, months: list[date]) -> DataFrame:
        if not self.looks_back:
            return self.summarise(tables.read(FACT_TABLE, months))
        fact_df = tables.read(FACT_TABLE, [*months, *map(month_before, months)])
        return self.summarise(fact_df).filter(F.col("invoice_month").isin(months))

    def refresh(self, warehouse: Warehouse) -> list[date]:
        """Overwrite the table's stale partitions and return the recomputed months."""

        def recompute(tables: Tables) -> list[date]:
            months = self._stale_months(warehouse, tables)
            if months or self.name not in tables:
                tables.replace_partitions(
                    self.name,
                    self._computed(tables, months),
                    MONTH_PARTITION_COLUMN,
                    months,
                )
            return months

        return warehouse.run(recompute)

    def up_to_date(self, warehouse: Warehouse, tables: Tables) -> DataFrame:
        """Return a version's summary without writing, by reading fresh partitions and recomputing stale ones."""
        stale_months = self._stale_months(warehouse, tables)
        recomputed_df = self._computed(tables, stale_months)
        fresh_months = tables.folders(self.name).keys() - set(map(str, stale_months))
        return recomputed_df.unionByName(
            tables.read(self.name, fresh_months, if_absent=recomputed_df.schema).select(
                recomputed_df.columns
            )
        )


REVENUE_SUMMARY = MonthlySummary(
    SUMMARY_TABLE, lambda df: revenue_by(df, ["invoice_month", "country"])
)
SKETCH_SUMMARY = MonthlySummary(SKETCH_TABLE, market_sketches)
RETENTION_SUMMARY = MonthlySummary(RETENTION_TABLE, retention_counts, looks_back=True)


def refresh_revenue_summary(warehouse: Warehouse) -> list[date]:
    """Refresh the stored revenue by month and country, and return the recomputed months.

    ``refreshed`` flags the rows that have been recomputed since the summary was first written.
    """
    refreshed = F.lit(SUMMARY_TABLE in warehouse.current())
    flagged_summary = replace(
        REVENUE_SUMMARY,
        summarise=lambda df: REVENUE_SUMMARY.summarise(df).withColumn(
            "refreshed", refreshed
        ),
    )
    return flagged_summary.refresh(warehouse)
