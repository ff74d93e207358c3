"""Incremental warehouse updates: appends, corrections and compaction.

Each job commits the record of its processed input in the same version as its data changes. Jobs are therefore
atomic and idempotent: an interrupted run changes nothing, and repeating a completed run is a no-op.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum
from tillbook.functions.parsing import is_present, strip
from tillbook.operators import cleaning
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.lookups import broadcast_if_small
from tillbook.operators.series import collect_months
from tillbook.plans.views import FACT_TABLE
from tillbook.plans.warehouse import (
    MONTH_PARTITION_COLUMN,
    CORRECTIONS_TABLE,
    FACT_MESSAGES_TABLE,
    Warehouse,
)
from tillbook.schema import FACT_COLUMNS, FACT_SCHEMA
from tillbook.sources.folders import StorageUsage
from tillbook.sources.keyed import UPSERT_VERSION_COLUMN
from tillbook.sources.scratch import cached, is_cached
from tillbook.sources.store import FILE_BYTES, Tables

# Callback that updates a table, given new feed lines and the months they affect.
AddLinesFn = Callable[[Tables, DataFrame, Sequence[date]], None]

MAX_FOLDERS = 8


def drop_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``existing``.

    ``existing`` is usually much larger, so it is first reduced with a semi join. As long as ``df`` is small
    enough to broadcast, ``existing`` is scanned but not shuffled.
    """
    keys = list(keys)
    return df.join(existing.join(df.select(keys), keys, "left_semi"), keys, "left_anti")


def _find_pending_messages(
    tables: Tables, ledger_table: str, table_names: list[str], messages: DataFrame
) -> DataFrame:
    """Return the messages not yet applied to every target table, with their ``sent_on`` date and pending ``tables``."""
    messages = messages.withColumn("sent_on", F.col("sent_at").cast("date"))
    if ledger_table not in tables:
        return messages.withColumn("tables", F.lit(table_names))
    sent_dates = [
        row.sent_on for row in messages.select("sent_on").distinct().collect()
    ]
    ledger_entries = tables.read(ledger_table, sent_dates).join(
        messages.select("message_id"), "message_id", "left_semi"
    )
    applied = ledger_entries.groupBy("message_id").agg(
        F.flatten(F.collect_list("tables")).alias("tables")
    )
    pending_tables = F.array_except(F.lit(table_names), F.coalesce("tables", F.array()))
    return (
        messages.join(applied, "message_id", "left")
        .withColumn("tables", pending_tables)
        .filter(F.size("tables") > 0)
    )


def apply_messages_idempotently(
    tables: Tables,
    ledger_table: str,
    update_fns: Mapping[str, AddLinesFn],
    messages: DataFrame,
) -> list[date]:
    """Apply cleaned ``messages`` to each table that has not processed them yet, and return the affected months.

    ``ledger_table`` tracks processed messages for all target tables and is partitioned by send date. A redelivery is
    an exact duplicate, so it has the original send date however late it arrives; other partitions are not read.
    """
    pending = _find_pending_messages(tables, ledger_table, list(update_fns), messages)
    # Without a ledger every message is pending, so skip caching if the input is already cached.
    with (
        nullcontext()
        if ledger_table not in tables and is_cached(messages)
        else cached(pending)
    ):
        affected_partitions = (
            pending.select("tables", "invoice_month").distinct().collect()
        )
        for name, update_fn in update_fns.items():
            months = sorted(
                {row.invoice_month for row in affected_partitions if name in row.tables}
            )
            if months or name not in tables:
                update_fn(
                    tables, pending.filter(F.array_contains("tables", name)), months
                )
        if affected_partitions:
            tables.append(
                ledger_table,
                pending.select("sent_on", "message_id", "tables"),
                "sent_on",
            )
    return sorted({row.invoice_month for row in affected_partitions})


def add_to_fact(tables: Tables, lines: DataFrame, months: Sequence[date]) -> None:
    """Append feed lines to the fact table, including their ``message_id``."""
    tables.append(
        FACT_TABLE, lines.select(*FACT_COLUMNS, "message_id"), MONTH_PARTITION_COLUMN
    )


def add_messages_to_fact(tables: Tables, messages: DataFrame) -> list[date]:
    """Append unprocessed messages to the fact table. It has its own ledger because a rebuild resets both together."""
    return apply_messages_idempotently(
        tables, FACT_MESSAGES_TABLE, {FACT_TABLE: add_to_fact}, messages
    )


def append_feed(
    feed: DataFrame,
    warehouse: Warehouse,
    sent_from: date | None = None,
    sent_before: date | None = None,
) -> list[date]:
    """Append the valid lines sent within a date range to the fact table, and return the affected months.

    Ranges may overlap because messages are deduplicated across runs. Existing files are not rewritten.
    """
    if sent_from is not None:
        feed = feed.filter(F.col("sent_at") >= F.lit(sent_from))
    if sent_before is not None:
        feed = feed.filter(F.col("sent_at") < F.lit(sent_before))
    with cached(cleaning.clean_messages(feed)) as messages:
        return warehouse.run(lambda tables: add_messages_to_fact(tables, messages))


def fact_with_message_ids(warehouse: Warehouse) -> DataFrame:
    """Return the fact lines with their ``message_id``, which is null for lines that did not come from the feed."""
    fact = warehouse.current().read(FACT_TABLE, if_absent=FACT_SCHEMA)
    message_id = (
        F.col("message_id")
        if "message_id" in fact.columns
        else F.lit(None).cast("bigint")
    )
    return fact.select(message_id.alias("message_id"), *FACT_COLUMNS)


def monthly_feed_summary(warehouse: Warehouse) -> DataFrame:
    """Return the fact table's total line count, feed line count and revenue per month."""
    by_month = fact_with_message_ids(warehouse).groupBy("invoice_month")
    return by_month.agg(
        F.count("*").alias("line_count"),
        F.count("message_id").alias("added_lines"),
        money_sum("line_revenue").alias("revenue"),
    )


def merge_corrections(corrections: DataFrame, warehouse: Warehouse) -> list[date]:
    """Replace each restated invoice with the valid lines of its latest version, and return the affected months.

    The invoice's existing lines are deleted regardless of month or customer. Versions no newer than one already merged
    are ignored, so they may arrive out of order and across runs. Only partitions with deleted lines are rewritten.
    """
    version_key = ["invoice_no", "issued_at"]
    restated = corrections.withColumn("invoice_no", strip(F.col("invoiceno"))).filter(
        is_present(F.col("invoice_no"))
    )
    latest_versions = restated.groupBy("invoice_no").agg(
        F.max("issued_at").alias("issued_at")
    )

    def apply_corrections(tables: Tables) -> list[date]:
        applied = tables.read(CORRECTIONS_TABLE, if_absent=latest_versions.schema).toDF(
            "applied_to", "applied_issue"
        )
        is_stale = (F.col("invoice_no") == F.col("applied_to")) & (
            F.col("issued_at") <= F.col("applied_issue")
        )
        pending = latest_versions.join(applied, is_stale, "left_anti")
        if pending.isEmpty():
            return []
        pending = broadcast_if_small(tables.append(CORRECTIONS_TABLE, pending))

        inserted = cleaning.clean_transactions(
            skew_aware_join(restated, pending, version_key, "left_semi")
        )
        deleted = skew_aware_join(
            tables.read(FACT_TABLE), pending, ["invoice_no"], "left_semi"
        )
        months = collect_months(deleted)
        unchanged = skew_aware_join(
            tables.read(FACT_TABLE, months), pending, ["invoice_no"], "left_anti"
        )
        # Unchanged lines are already partitioned by month when read, so only the inserted lines need a shuffle.
        merged = unchanged.unionByName(
            inserted.hint("rebalance", MONTH_PARTITION_COLUMN), allowMissingColumns=True
        )
        tables.replace_partitions(
            FACT_TABLE, merged, MONTH_PARTITION_COLUMN, months, rebalance=False
        )
        return sorted(
            {*months, *map(date.fromisoformat, tables.written_partitions(FACT_TABLE))}
        )

    return warehouse.run(apply_corrections)


def merge_small_folders(
    tables: Tables, max_folders: int = MAX_FOLDERS, small_bytes: int = FILE_BYTES
) -> dict[str, int]:
    """Like ``compact``, but within an open update. Upsert tables are skipped because they compact themselves."""
    table_names = [
        name
        for name in tables.entries
        if UPSERT_VERSION_COLUMN not in tables.schema(name).names
    ]
    return {
        name: tables.merge_small_folders(name, max_folders, small_bytes)
        for name in table_names
    }


def compact(
    warehouse: Warehouse, max_folders: int = MAX_FOLDERS, small_bytes: int = FILE_BYTES
) -> dict[str, int]:
    """Compact small folders in partitions that exceed ``max_folders``, and return the number removed per table.

    The data is unchanged. Large folders of large files are never rewritten, so the cost scales with recent appends
    rather than table size.
    """
    return warehouse.run(
        lambda tables: merge_small_folders(tables, max_folders, small_bytes)
    )


def compact_fact_table(warehouse: Warehouse) -> DataFrame:
    """Compact every fact table partition that has multiple small files, and return a report covering all months.

    The report has each month's line count, quantity and revenue after compaction, and its file counts before and after.
    """

    def get_usage_by_month(tables: Tables) -> dict[str, StorageUsage]:
        return {
            month: tables.usage(*folders)
            for month, folders in tables.folders(FACT_TABLE).items()
        }

    def compact_partitions(tables: Tables) -> tuple[DataFrame, list[tuple]]:
        before = get_usage_by_month(tables)
        tables.merge_small_folders(FACT_TABLE, max_folders=1, partitions=before)
        after = get_usage_by_month(tables)
        file_stats = [
            (date.fromisoformat(month), old.files, after[month].files, old.size)
            for month, old in before.items()
        ]
        return tables.read(FACT_TABLE), file_stats

    lines, file_stats = warehouse.run(compact_partitions)
    totals = lines.groupBy("invoice_month").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("line_revenue").alias("revenue"),
    )
    stats_schema = "invoice_month date, files_before bigint, files_after bigint, bytes_before bigint"
    return totals.join(
        warehouse.spark.createDataFrame(file_stats, stats_schema), "invoice_month"
    )
