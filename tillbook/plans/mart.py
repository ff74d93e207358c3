"""Star schema data mart for reporting tools: a sales fact table and dimensions with stable surrogate keys.

Each load is a single atomic update, so an interrupted load commits neither dimension members nor sales.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.months import month_end
from tillbook.operators.cleaning import clean_messages
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.lookups import lookup_join
from tillbook.operators.ranking import with_position
from tillbook.plans.incremental import apply_messages_idempotently
from tillbook.plans.warehouse import MONTH_PARTITION_COLUMN
from tillbook.schema import FACT_COLUMNS, PRODUCT_KEY
from tillbook.sources.scratch import cached
from tillbook.sources.store import Tables, TableStore

SALES_TABLE = "fct_sales"
DATE_TABLE = "dim_date"
_MESSAGES_TABLE = f"{SALES_TABLE}_messages"


@dataclass(frozen=True)
class Dimension:
    """A dimension table mapping natural key ``columns`` to a sequential surrogate ``key``. Matching is null-safe."""

    table: str
    key: str
    columns: tuple[str, ...]

    def add_members(self, tables: Tables, members: DataFrame) -> None:
        """Assign surrogate keys to new members and insert them. ``members`` must already be deduplicated."""
        key_offset = 0
        if self.table in tables:
            existing = tables.read(self.table)
            members = skew_aware_join(members, existing, self.columns, "left_anti")
            key_offset = existing.count()
        numbered = with_position(members, [F.asc(column) for column in self.columns])
        tables.append(
            self.table,
            numbered.select(
                (F.col("position") + key_offset).alias(self.key), *self.columns
            ),
        )


_PRODUCTS = Dimension("dim_product", "product_key", PRODUCT_KEY)
_CUSTOMERS = Dimension("dim_customer", "customer_key", ("customer_id",))
_COUNTRIES = Dimension("dim_country", "country_key", ("country",))
DIMENSIONS = (_PRODUCTS, _CUSTOMERS, _COUNTRIES)
KEYS = (*(dimension.key for dimension in DIMENSIONS), "date_key")


def _date_key(date_col: str) -> Column:
    return (
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + F.day(date_col)
    ).alias("date_key")


@contextmanager
def _distinct_members(lines: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Yield the distinct members for each dimension table, computed in a single pass over ``lines``."""
    columns_by_table = {
        dimension.table: dimension.columns for dimension in DIMENSIONS
    } | {DATE_TABLE: ("date",)}
    lines_with_date = lines.withColumn("date", F.col("invoice_timestamp").cast("date"))
    grouped = lines_with_date.groupingSets(
        list(columns_by_table.values()), *chain(*columns_by_table.values())
    )
    # Null is a valid member value, so only ``grouping`` can identify which dimension a row belongs to.
    dim_table = F.coalesce(
        *(
            F.when(F.grouping(cols[0]) == 0, table)
            for table, cols in columns_by_table.items()
        )
    )
    with cached(grouped.agg(dim_table.alias("owner"))) as members:
        yield {
            table: members.filter(F.col("owner") == table).select(*cols)
            for table, cols in columns_by_table.items()
        }


def _insert_new_dates(tables: Tables, dates: DataFrame) -> None:
    """Insert the distinct ``dates`` missing from the date dimension. At 365 rows per year, one file is enough."""
    dates = dates.select(
        _date_key("date"),
        "date",
        F.dayname("date").alias("weekday"),
        month_end("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
    )
    new_dates = dates.join(
        tables.read(DATE_TABLE, if_absent=dates.schema), "date_key", "left_anti"
    )
    tables.append(DATE_TABLE, new_dates.repartition(1))


def _append_sales(
    tables: Tables, lines: DataFrame, months: Sequence[date] = ()
) -> None:
    """Insert new dimension members, then append ``lines`` to the sales table with their surrogate keys.

    Key lookups avoid a shuffle, except for lines that reference infrequent members of a very large dimension.
    """
    with _distinct_members(lines) as members:
        _insert_new_dates(tables, members[DATE_TABLE])
        for dimension in DIMENSIONS:
            dimension.add_members(tables, members[dimension.table])
    sales = lines.select(*FACT_COLUMNS, _date_key("invoice_timestamp"))
    for dimension in DIMENSIONS:
        sales = lookup_join(
            sales, tables.read(dimension.table), dimension.columns, lines
        ).drop(*dimension.columns)
    tables.append(SALES_TABLE, sales, MONTH_PARTITION_COLUMN)


def load_history(lines: DataFrame, mart: TableStore) -> None:
    """Run the mart's initial load from cleaned fact lines, unless the sales table already exists."""
    with mart.update() as tables:
        if SALES_TABLE not in tables:
            _append_sales(tables, lines)


def load_feed(feed: DataFrame, mart: TableStore) -> list[date]:
    """Idempotently load the feed's valid lines and new dimension members, and return the affected months."""
    update_fns = {SALES_TABLE: _append_sales}
    with cached(clean_messages(feed)) as messages:
        return mart.run(
            lambda tables: apply_messages_idempotently(
                tables, _MESSAGES_TABLE, update_fns, messages
            )
        )


def sales_with_dimensions(mart: TableStore) -> DataFrame:
    """Denormalize the sales table back into fact lines, keeping the four dimension keys."""
    tables = mart.current()
    sales = stored_sales = tables.read(SALES_TABLE)
    # Join the dimensions with text columns last to keep rows narrow in any shuffle.
    for dimension in (_CUSTOMERS, _PRODUCTS, _COUNTRIES):
        sales = lookup_join(
            sales, tables.read(dimension.table), [dimension.key], stored_sales
        )
    return sales.select(*FACT_COLUMNS, *KEYS)
