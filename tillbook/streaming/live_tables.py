"""Tables that are updated incrementally from the live feed.

Each update receives only lines that its table has not yet processed. It merges them into the stored state without
reprocessing earlier lines, so the final tables do not depend on arrival order or batch boundaries.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillbook.functions.money import money_sum, money_sum_if
from tillbook.functions.months import month_after, month_before, shift_month
from tillbook.operators import metrics, retention
from tillbook.operators.ranking import top_n_per_group
from tillbook.plans.incremental import AddLinesFn, add_to_fact, drop_existing_keys
from tillbook.plans.views import FACT_TABLE
from tillbook.plans.warehouse import MONTH_PARTITION_COLUMN, Warehouse
from tillbook.schema import ORDER_KEY, PRODUCT_KEY
from tillbook.sources.keyed import KeyedTable, near
from tillbook.sources.scratch import cached
from tillbook.sources.store import Tables

DAILY_REVENUE = "live_daily_revenue"
MONTHLY_REVENUE = "live_monthly_revenue"
RETENTION = "live_retention"
TOP_PRODUCTS = "live_top_products"
CUSTOMER_VALUE = KeyedTable("live_customer_value", ("customer_id",))
LIVE_MESSAGES = "live_messages"

_MONTHLY_ORDERS = f"{MONTHLY_REVENUE}_orders"
_CUSTOMER_MONTHS = f"{RETENTION}_customers"
_CUSTOMER_ORDERS = f"{CUSTOMER_VALUE.name}_orders"
_PRODUCT_TOTALS = KeyedTable(
    f"{TOP_PRODUCTS}_totals", ("invoice_month", *PRODUCT_KEY), MONTH_PARTITION_COLUMN
)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _merge_increments(
    tables: Tables,
    name: str,
    increments: DataFrame,
    keys: Sequence[str],
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Return a small table's stored totals (for ``months``, if given) plus ``increments``, treating nulls as zero."""
    stored = tables.read(name, months, if_absent=increments.schema).select(
        *increments.columns
    )
    sum_exprs = [
        F.zeroifnull(
            (money_sum if field.dataType == DoubleType() else F.sum)(field.name)
        ).alias(field.name)
        for field in increments.schema
        if field.name not in keys
    ]
    return stored.unionByName(increments).groupBy(*keys).agg(*sum_exprs)


def _register_new_keys(
    tables: Tables, name: str, keys: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Append the distinct ``keys`` that are not already in the table, and return them."""
    existing_keys = tables.read(name, months, if_absent=keys.schema)
    return tables.append(
        name,
        drop_existing_keys(keys.distinct(), existing_keys, keys.columns),
        MONTH_PARTITION_COLUMN,
    )


def _count_by_month(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("invoice_month").agg(F.count("*").alias(name))


def update_daily_revenue(
    tables: Tables, lines: DataFrame, months: Sequence[date]
) -> None:
    """Update line counts and revenue per day and country. A line is late if it was sent after its invoice date."""
    invoice_date = F.col("invoice_timestamp").cast("date")
    is_late = F.col("sent_at").cast("date") > invoice_date
    increments = lines.groupBy(
        "invoice_month", invoice_date.alias("invoice_date"), "country"
    ).agg(
        F.count("*").alias("line_count"),
        money_sum("line_revenue").alias("revenue"),
        F.count_if(is_late).alias("late_lines"),
        money_sum_if(is_late, F.col("line_revenue")).alias("late_revenue"),
    )
    totals = _merge_increments(
        tables,
        DAILY_REVENUE,
        increments,
        ["invoice_month", "invoice_date", "country"],
        months,
    )
    tables.replace_partitions(DAILY_REVENUE, totals, MONTH_PARTITION_COLUMN, months)


def update_monthly_revenue(
    tables: Tables, lines: DataFrame, months: Sequence[date]
) -> None:
    """Update monthly revenue, order count and average order value. An order that spans batches is counted once."""
    new_orders = _register_new_keys(
        tables, _MONTHLY_ORDERS, lines.select(*ORDER_KEY), months
    )
    increments = _union_by_name(
        metrics.revenue_by(lines, ["invoice_month"], "mrr"),
        _count_by_month(new_orders, "order_count"),
    )
    totals = _merge_increments(tables, MONTHLY_REVENUE, increments, ["invoice_month"])
    tables.replace(
        MONTHLY_REVENUE, totals.withColumn("aov", F.try_divide("mrr", "order_count"))
    )


def update_retention(tables: Tables, lines: DataFrame, months: Sequence[date]) -> None:
    """Update active and retained customer counts per month.

    A customer's first line in a month may pair with activity in the previous or the next month, so a late-arriving
    line can increase the retained count for the next month as well as for its own.
    """
    newly_active = _register_new_keys(
        tables, _CUSTOMER_MONTHS, lines.select("invoice_month", "customer_id"), months
    )
    adjacent_month = F.explode(
        F.array(shift_month("invoice_month", -1), shift_month("invoice_month", 1))
    )
    lookup = newly_active.withColumn("new_month", F.col("invoice_month")).withColumn(
        "invoice_month", adjacent_month
    )
    active = tables.read(
        _CUSTOMER_MONTHS, [*map(month_before, months), *map(month_after, months)]
    )
    pairs = active.join(lookup, ["customer_id", "invoice_month"])
    retained = pairs.select(
        "customer_id", F.greatest("invoice_month", "new_month").alias("invoice_month")
    ).distinct()

    increments = _union_by_name(
        _count_by_month(newly_active, "active_customers"),
        _count_by_month(retained, "customers_retained"),
    )
    totals = retention.with_previous_month_customers(
        _merge_increments(tables, RETENTION, increments, ["invoice_month"])
    )
    count_columns = ("active_customers", "customers_previous", "customers_retained")
    tables.replace(
        RETENTION,
        totals.select("invoice_month", *count_columns, retention.retention_rate()),
    )


def update_top_products(
    tables: Tables, lines: DataFrame, months: Sequence[date]
) -> None:
    """Update each month's top products by revenue.

    Totals never decrease, so only the previous top products and the products in this batch need to be ranked.
    """
    keys = _PRODUCT_TOTALS.keys
    sales = _PRODUCT_TOTALS.with_stored(
        tables, metrics.product_revenue(lines, ["invoice_month"]), months
    )
    updated = _PRODUCT_TOTALS.upsert(
        tables,
        sales.groupBy(*keys).agg(money_sum("total_revenue").alias("total_revenue")),
    )

    previous_top = tables.read(TOP_PRODUCTS, months, if_absent=updated.schema)
    candidates = (
        _union_by_name(updated, previous_top)
        .groupBy(*keys)
        .agg(F.max("total_revenue").alias("total_revenue"))
    )
    ranked = top_n_per_group(
        candidates,
        metrics.product_sort_order(),
        metrics.TOP_PRODUCT_COUNT,
        ["invoice_month"],
    )
    top_products = ranked.select(
        "invoice_month", "position", *PRODUCT_KEY, "total_revenue"
    )
    tables.replace_partitions(
        TOP_PRODUCTS, top_products, MONTH_PARTITION_COLUMN, months
    )


def update_customer_value(
    tables: Tables, lines: DataFrame, months: Sequence[date] = ()
) -> None:
    """Upsert lifetime value per customer. Only the customers in ``lines`` are written.

    Each invoice number is counted once per customer, so it is looked up across all months. Orders are sorted by
    invoice number and customers by ID, and only the pages near the keys in ``lines`` are read.
    """
    invoice_key = ["customer_id", "invoice_no"]
    is_known = F.col("known")
    incoming = lines.select(*ORDER_KEY, "line_revenue", F.lit(False).alias("known"))
    stored = tables.read(_CUSTOMER_ORDERS, if_absent=lines.select(*ORDER_KEY).schema)
    if _CUSTOMER_ORDERS in tables:
        stored = near(stored, lines, "invoice_no")
    matched = stored.join(
        lines.select(invoice_key).distinct(), invoice_key, "left_semi"
    ).withColumn("known", F.lit(True))
    grouped = _union_by_name(incoming, matched).groupBy(*ORDER_KEY)

    with cached(
        grouped.agg(
            money_sum("line_revenue").alias("revenue"), F.max(is_known).alias("known")
        )
    ) as orders:
        tables.append(
            _CUSTOMER_ORDERS,
            orders.filter(~is_known).select(*ORDER_KEY),
            sorted_by="invoice_no",
        )
        invoices = orders.groupBy(invoice_key).agg(
            F.min("invoice_month").alias("first_order_month"),
            F.max("invoice_month").alias("last_order_month"),
            (~F.max(is_known)).cast("bigint").alias("order_count"),
            money_sum("revenue").alias("total_revenue"),
            F.count_if(~is_known).alias("invoice_months"),
        )
        increments = metrics.combine_customer_totals(invoices)
        totals = metrics.combine_customer_totals(
            CUSTOMER_VALUE.with_stored(tables, increments)
        )
        CUSTOMER_VALUE.upsert(tables, metrics.with_avg_order_value(totals))


def initialize_customer_value(history: DataFrame, warehouse: Warehouse) -> None:
    """Write the live customer table from the lines that precede the feed, unless it exists already."""
    with warehouse.update() as tables:
        if CUSTOMER_VALUE.name not in tables:
            update_customer_value(tables, history)


LIVE_TABLES: dict[str, AddLinesFn] = {
    FACT_TABLE: add_to_fact,
    DAILY_REVENUE: update_daily_revenue,
    MONTHLY_REVENUE: update_monthly_revenue,
    RETENTION: update_retention,
    TOP_PRODUCTS: update_top_products,
    CUSTOMER_VALUE.name: update_customer_value,
}
