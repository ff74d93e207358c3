"""Streaming ingestion of the live invoice line feed and incoming workbooks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.cleaning import clean_messages
from tillbook.plans.build import add_workbooks
from tillbook.plans.incremental import (
    apply_messages_idempotently,
    add_messages_to_fact,
    merge_small_folders,
    drop_existing_keys,
)
from tillbook.plans.views import FACT_TABLE
from tillbook.plans.warehouse import LOAD_LOG_TABLE, Warehouse
from tillbook.sources import workbooks
from tillbook.sources.dataset import ensure_min_partitions
from tillbook.sources.scratch import cached
from tillbook.sources.store import Tables
from tillbook.streaming.live_tables import LIVE_MESSAGES, LIVE_TABLES


def _start_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    load_batch: Callable[[Tables, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that loads each micro-batch and compacts small files in one update, retried on commit conflicts."""

    def commit_batch(batch_df, _batch_id):
        def load_and_compact(tables):
            load_batch(tables, batch_df)
            merge_small_folders(tables)

        warehouse.run(load_and_compact)

    # A rebuild resets the load history, so a stream started afterwards needs a new checkpoint to reread its source.
    fact_entry = warehouse.current().entries.get(FACT_TABLE)
    checkpoint_path = f"{warehouse.location}/_streams/{name}/since-{fact_entry.replaced_in if fact_entry else 0}"
    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def follow_feed(
    feed_df: DataFrame,
    warehouse: Warehouse,
    table_names: Sequence[str] = tuple(LIVE_TABLES),
    every: str | None = None,
) -> StreamingQuery:
    """Update the named ``LIVE_TABLES`` from a stream of feed messages, applying each message exactly once.

    ``every`` is a trigger interval such as ``"5 minutes"``. If set, the query runs until stopped; otherwise it
    processes the available data and exits. Starting with a different set of tables replays the feed, backfilling
    the new tables and leaving the others unchanged. Other jobs may write to the warehouse concurrently.
    """
    table_updates = {
        name: LIVE_TABLES[name] for name in sorted(table_names) if name != FACT_TABLE
    }

    def load_batch(tables, batch_df):
        with cached(clean_messages(batch_df)) as messages_df:
            if FACT_TABLE in table_names:
                add_messages_to_fact(tables, messages_df)
            if table_updates:
                apply_messages_idempotently(
                    tables, LIVE_MESSAGES, table_updates, messages_df
                )

    return _start_query(
        feed_df, warehouse, "-".join(sorted(set(table_names))), load_batch, every
    )


def _prepare_load_log(tables: Tables, sheet_df: DataFrame) -> DataFrame:
    """Remove files that are now readable from the load log, and return the sheet rows of files not in the log."""
    load_log_df = tables.read(LOAD_LOG_TABLE)
    readable_df = sheet_df.filter("error IS NULL")
    readable_files_df = workbooks.check_headers(readable_df).select("file_id")
    if not load_log_df.join(readable_files_df, "file_id", "left_semi").isEmpty():
        tables.replace(
            LOAD_LOG_TABLE, load_log_df.join(readable_files_df, "file_id", "left_anti")
        )
    return readable_df.unionByName(
        drop_existing_keys(
            sheet_df.filter("error IS NOT NULL"), load_log_df, ["file_id"]
        )
    )


def follow_workbooks(
    source: DataFrame | str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load workbooks into the raw and fact tables as they arrive, skipping any that were already read successfully.

    ``source`` is a folder or a stream of files; see ``follow_feed`` for ``every``. A folder is also checked with
    ``find_skipped_files`` at startup and on each batch, so that skipped files appear in the load log too. A file
    logged as unreadable may have been only partially uploaded, so it is retried when the stream picks it up.
    """
    spark = warehouse.spark
    folder = None if isinstance(source, DataFrame) else source
    files_df = (
        source
        if folder is None
        else workbooks.read_workbook_files_stream(spark, folder)
    )

    def load_batch(tables, batch_df):
        batch_df = ensure_min_partitions(batch_df)
        if LOAD_LOG_TABLE in tables:
            load_log_df = tables.read(LOAD_LOG_TABLE)
            batch_df = drop_existing_keys(
                batch_df,
                load_log_df.filter(load_log_df.status != workbooks.UNREADABLE),
                ["file_id"],
            )
        sheet_df = workbooks.parse_sheet_rows(batch_df)
        if folder is not None:
            sheet_df = sheet_df.unionByName(
                workbooks.find_skipped_files(spark, folder), allowMissingColumns=True
            )
        with cached(sheet_df):
            new_rows_df = (
                _prepare_load_log(tables, sheet_df)
                if LOAD_LOG_TABLE in tables
                else sheet_df
            )
            if LOAD_LOG_TABLE not in tables or not new_rows_df.isEmpty():
                workbooks.log_invalid_files(new_rows_df)
                add_workbooks(tables, new_rows_df)

    if folder is not None:
        warehouse.run(
            lambda tables: load_batch(
                tables, spark.createDataFrame([], files_df.schema).limit(0)
            )
        )
    return _start_query(files_df, warehouse, LOAD_LOG_TABLE, load_batch, every)
