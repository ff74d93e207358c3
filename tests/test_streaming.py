"""Test that streams produce the same tables as a batch run, despite out-of-order micro-batches and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_correction,
    fact,
    create_df,
    make_message,
    month,
    collect_rows,
    make_sale,
    build_workbook,
)
from tillbook import sql
from tillbook.operators.cleaning import clean_transactions
from tillbook.plans import build, incremental, summaries
from tillbook.plans.incremental import fact_with_message_ids
from tillbook.plans.views import FACT_TABLE
from tillbook.plans.warehouse import LOAD_LOG_TABLE, RAW_TABLE, SUMMARY_TABLE, Warehouse
from tillbook.schema import (
    CORRECTION_SCHEMA,
    EXPORT_SCHEMA,
    FEED_SCHEMA,
    SOURCE_COLUMNS,
)
from tillbook.sources import keyed
from tillbook.sources.dataset import history
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.workbooks import read_workbook_files_stream
from tillbook.streaming import ingest, live_tables, queries
from tillbook.streaming.ingest import follow_feed, follow_workbooks


def test_stream_appends_new_workbooks_to_existing_warehouse(
    spark, warehouse, tmp_path, stop_before_publishing
):
    input_dir = tmp_path / "inbox"
    export_rows = samples.SMALL_EXPORT
    input_dir.mkdir()
    (input_dir / "first delivery.xlsx").write_bytes(
        build_workbook([SOURCE_COLUMNS, *export_rows[:4]])
    )
    build.build_warehouse(input_dir, warehouse)

    file_stream = read_workbook_files_stream(spark, input_dir)
    web_rows = [(*row, "web") for row in export_rows[4:]]
    (input_dir / "second.xlsx").write_bytes(
        build_workbook([(*SOURCE_COLUMNS, "Channel"), *web_rows])
    )
    with stop_before_publishing():
        follow_workbooks(file_stream, warehouse).awaitTermination()
    (input_dir / "third.xlsx").write_bytes(b"made up for the test: not a workbook")
    for _ in range(2):
        follow_workbooks(file_stream, warehouse).awaitTermination()

    snapshot = warehouse.current()
    expected_log = [
        ("loaded", 4, 4, 70.0),
        ("loaded", 18, 6, 88.0),
        ("unreadable", 0, 0, 0.0),
    ]
    assert_same_rows(
        snapshot.read(LOAD_LOG_TABLE).select(
            "status", "raw_rows", "clean_rows", "revenue"
        ),
        expected_log,
    )
    assert_same_rows(
        snapshot.read(RAW_TABLE).groupBy("Channel").count(), [(None, 4), ("web", 18)]
    )
    assert_same_rows(
        warehouse.fact(),
        clean_transactions(create_df(spark, export_rows, EXPORT_SCHEMA)),
    )


def test_partially_uploaded_file_is_loaded_once_complete(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    content = build_workbook([SOURCE_COLUMNS, *samples.SMALL_EXPORT[:4]])
    input_dir.mkdir()
    # Deliberately truncate files to simulate in-progress uploads.
    for name, length in {
        "empty": 0,
        "half": 300,
        "stalled": 300,
        "whole": len(content),
    }.items():
        (input_dir / f"{name}.xlsx").write_bytes(content[:length])
    build.build_warehouse(input_dir, warehouse)

    for name in ("empty", "half"):
        (input_dir / f"{name}.xlsx").write_bytes(content)
    for _ in range(2):
        follow_workbooks(str(input_dir), warehouse).awaitTermination()

    log_df = (
        warehouse.current()
        .read(LOAD_LOG_TABLE)
        .orderBy("file_id")
        .select("status", "raw_rows")
    )
    assert collect_rows(log_df) == [
        ("loaded", 4),
        ("loaded", 4),
        ("unreadable", 0),
        ("loaded", 4),
    ]
    assert warehouse.fact().count() == 12


def test_stream_loads_files_with_duplicate_content_and_logs_unreadable_files(
    spark, tmp_path
):
    log_df = queries.stream_workbook_ingest(
        spark, samples.write_edge_case_dataset(tmp_path)
    )
    assert_same_rows(
        log_df,
        [
            *((file_id, "loaded", 22, 10, 158.0) for file_id in range(3)),
            (3, "unreadable", 0, 0, 0.0),
        ],
    )


def test_upsert_keeps_latest_row_per_key_and_compacts_stale_rows(spark, warehouse):
    table = KeyedTable("totals", ("key",), max_upserts=2)
    for changes in ([(1, "a"), (2, "a")], [(2, "b"), (3, "b")], [(3, "c")], [(1, "d")]):
        with warehouse.update() as txn:
            table.upsert(txn, create_df(spark, changes, "key int, value string"))
    assert_same_rows(table.read(warehouse.current()), [(1, "d"), (2, "b"), (3, "c")])
    assert warehouse.current().read("totals").count() == 4


def test_directory_stream_logs_every_file_and_reloads_after_full_refresh(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    content = build_workbook([SOURCE_COLUMNS, *samples.SMALL_EXPORT])
    input_dir.mkdir()
    (input_dir / "a.xlsx").write_bytes(content)
    (input_dir / "empty.xlsx").touch()
    follow_workbooks(input_dir, warehouse).awaitTermination()
    (input_dir / "_march.xlsx").write_bytes(content)
    expected = [
        ("_march.xlsx", "unreadable"),
        ("a.xlsx", "loaded"),
        ("empty.xlsx", "unreadable"),
    ]

    for expected_count in (10, 20):
        follow_workbooks(input_dir, warehouse).awaitTermination()
        log_df = (
            warehouse.current()
            .read(LOAD_LOG_TABLE)
            .selectExpr("substring_index(file_id, '/', -1)", "status")
        )
        assert_same_rows(log_df, expected)
        assert warehouse.fact().count() == expected_count
        build.full_refresh(
            create_df(spark, samples.SMALL_EXPORT, EXPORT_SCHEMA), warehouse
        )
        assert LOAD_LOG_TABLE not in warehouse.current()


def test_multi_batch_stream_tolerates_concurrent_writers_and_avoids_fragmentation(
    spark, warehouse, tmp_path, monkeypatch
):
    num_batches = 12
    input_dir = tmp_path / "inbox"
    other_writer = Warehouse(spark, warehouse.location)
    build.write_fact_table(
        fact(spark, [make_sale("2025-01-02", invoice="old")]), warehouse
    )
    input_dir.mkdir()
    for i in range(num_batches):
        pq.write_table(
            create_arrow_table([make_message(i), make_message(0)], FEED_SCHEMA),
            input_dir / f"{i}.parquet",
        )
    corrections_df = create_df(
        spark,
        [make_correction("2025-02-01", invoice="old", price=1000.0)],
        CORRECTION_SCHEMA,
    )
    concurrent_writes = [
        lambda: summaries.refresh_revenue_summary(other_writer),
        lambda: incremental.merge_corrections(corrections_df, other_writer),
        lambda: None,
        lambda: incremental.compact_fact_table(other_writer),
    ]

    def add_messages_with_concurrent_write(txn, messages_df):
        incremental.add_messages_to_fact(txn, messages_df)
        if concurrent_writes:
            concurrent_writes.pop(0)()

    monkeypatch.setattr(
        ingest, "add_messages_to_fact", add_messages_with_concurrent_write
    )
    feed_stream = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    follow_feed(feed_stream, warehouse, [FACT_TABLE]).awaitTermination()

    summaries.refresh_revenue_summary(other_writer)
    snapshot = warehouse.current()
    assert collect_rows(snapshot.read(SUMMARY_TABLE)) == [
        (month("2025-01"), "Aland", 1000.0 + 10 * num_batches, True)
    ]
    assert not any(
        snapshot.fragmented(name, incremental.MAX_FOLDERS) for name in snapshot.entries
    )


@pytest.mark.parametrize("orders", [50_000, 500_000])
def test_small_batch_scans_one_parquet_page_per_table_regardless_of_history_size(
    spark, warehouse, monkeypatch, orders
):
    column_exprs = (
        "string(5000000 + id) invoice_no",
        "DATE '2024-01-31' invoice_month",
        "id DIV 5 customer_id",
    )
    live_tables.initialize_customer_value(
        spark.range(orders).selectExpr(*column_exprs, "1D line_revenue"), warehouse
    )
    original_near, scanned_row_counts = keyed.near, []

    def instrumented_near(*args):
        lookup_df = original_near(*args)
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return lookup_df

    for module in (keyed, live_tables):
        monkeypatch.setattr(module, "near", instrumented_near)
    with warehouse.update() as txn:
        live_tables.update_customer_value(
            txn, fact(spark, [make_sale(invoice="5000007"), make_sale(invoice="9")])
        )
    assert scanned_row_counts == [500, 500]
    updated_row = live_tables.CUSTOMER_VALUE.read(txn).filter("customer_id = 1").first()
    assert (updated_row.order_count, updated_row.total_revenue) == (6, 25.0)
