"""The warehouse: the raw, fact and supporting tables stored at one location."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import sharing
from tillbook.plans.views import FACT_TABLE, publish_metric_views
from tillbook.schema import FACT_COLUMNS
from tillbook.sources.keyed import filter_current_rows
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.store import Tables, TableStore

RAW_TABLE = "raw_transactions"
QUARANTINE_TABLE = "rejected_lines"
LOAD_LOG_TABLE = "workbook_loads"
CORRECTIONS_TABLE = "applied_corrections"
FACT_MESSAGES_TABLE = f"{FACT_TABLE}_messages"
RETENTION_TABLE = "retention_summary"
SUMMARY_TABLE = "revenue_summary"
SKETCH_TABLE = "market_sketches"

# Partition by month, since reports filter on a month range and each update touches only a few months.
MONTH_PARTITION_COLUMN = "invoice_month"

_PUBLISHED_LOCATION_KEY = "spark.tillbook.publishedLocation"
_PUBLISHED_TABLES_KEY = "spark.tillbook.publishedTables"


class Warehouse(TableStore):
    """Open the warehouse at a location, whether or not it has been built."""

    def fact(self) -> DataFrame:
        """Read the ten fact columns, omitting the lineage columns that identify each row's source message or file."""
        return self.current().read(FACT_TABLE).select(*FACT_COLUMNS)

    def is_built(self) -> bool:
        tables = self.current()
        return RAW_TABLE in tables and FACT_TABLE in tables

    def publish_views(self) -> None:
        """Register every table and metric as a temp view, all from the same warehouse version.

        The views refresh only when this session updates this location, which gives a job a consistent
        snapshot. Readers that need to see other jobs' updates should use a database created by ``share``.
        """
        tables = self.current()
        publish_metric_views(tables.read(FACT_TABLE).select(*FACT_COLUMNS))
        for name in tables.entries.keys() - {FACT_TABLE}:
            filter_current_rows(tables.read(name)).createOrReplaceTempView(name)
        for name in (
            set(self.spark.conf.get(_PUBLISHED_TABLES_KEY, "").split())
            - tables.entries.keys()
        ):
            self.spark.catalog.dropTempView(name)
        self.spark.conf.set(_PUBLISHED_LOCATION_KEY, self.location)
        self.spark.conf.set(_PUBLISHED_TABLES_KEY, " ".join(tables.entries))

    def share(self, database: str) -> None:
        """Expose the tables and metric views as ``database.name`` to every session that uses this catalog.

        The database stays in sync with later updates to this location from any of those sessions.
        """
        sharing.create_database(self, database)

    @contextmanager
    def update(self) -> Iterator[Tables]:
        with super().update() as tables:
            yield tables
        sharing.sync_databases(self)
        if self.spark.conf.get(_PUBLISHED_LOCATION_KEY, None) == self.location:
            self.publish_views()


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory for a trial run."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
