from datetime import date

import pytest

from tests.samples import SMALL_EXPORT
from tests.support import (
    assert_same_rows,
    make_correction,
    effort,
    fact,
    create_df,
    make_message,
    month,
    collect_rows,
    make_sale,
)
from tillbook.operators.cleaning import clean_messages
from tillbook.operators.estimates import market_sketches
from tillbook.operators.retention import retention_counts
from tillbook.plans import build, incremental, queries, summaries
from tillbook.plans.views import FACT_TABLE
from tillbook.plans.warehouse import SKETCH_TABLE, SUMMARY_TABLE
from tillbook.schema import CORRECTION_SCHEMA, EXPORT_SCHEMA, FACT_SCHEMA, FEED_SCHEMA
from tillbook.sources import dataset, store

JAN, FEB, MAR, APR = (month(f"2025-0{month_number}") for month_number in range(1, 5))

HISTORY = [
    make_sale("2025-01-10", 10, invoice="1"),
    make_sale("2025-01-10", 10, invoice="1"),
    make_sale("2025-02-10", 20, invoice="2", customer=2),
    make_sale("2025-03-10", 30, invoice="2", customer=3, country=None),
    make_sale("2025-03-11", 40, invoice="nan"),
]


@pytest.fixture(autouse=True)
def stored_history(spark, warehouse):
    build.write_fact_table(fact(spark, HISTORY), warehouse)


def get_input_files(warehouse, table_name, *months):
    return set(warehouse.current().read(table_name, months).inputFiles())


def apply_corrections(warehouse, *corrections):
    return incremental.merge_corrections(
        create_df(warehouse.spark, corrections, CORRECTION_SCHEMA), warehouse
    )


def test_overlapping_interrupted_and_repeated_loads_append_exactly_once(
    spark, warehouse, stop_before_publishing
):
    late_message = make_message(3, "2025-04-03", time="2025-02-01", price=5.0)
    same_payload_messages = [
        make_message(message_id, "2025-04-01 23:59:59", time="2025-04-01")
        for message_id in (1, 2)
    ]
    feed_df = create_df(
        spark,
        [
            *same_payload_messages,
            late_message,
            late_message,
            make_message(4, "2025-04-02", invoice="C9"),
        ],
        FEED_SCHEMA,
    )
    files_before = get_input_files(warehouse, FACT_TABLE, JAN, MAR)

    assert incremental.append_feed(
        feed_df, warehouse, sent_before=date(2025, 4, 3)
    ) == [APR]
    with stop_before_publishing():
        incremental.append_feed(feed_df, warehouse)
    assert incremental.append_feed(feed_df, warehouse, sent_from=date(2025, 4, 1)) == [
        FEB
    ]
    assert incremental.append_feed(feed_df, warehouse) == []

    expected = [
        (JAN, 2, 0, 20.0),
        (FEB, 2, 1, 25.0),
        (MAR, 2, 0, 70.0),
        (APR, 2, 2, 20.0),
    ]
    assert_same_rows(incremental.monthly_feed_summary(warehouse), expected)
    assert get_input_files(warehouse, FACT_TABLE, JAN, MAR) == files_before


def test_correction_replaces_invoice_and_rewrites_only_affected_partitions(
    warehouse, stop_before_publishing
):
    date_correction = make_correction(
        "2025-05-01", invoice=" 2 ", time="2025-04-01", price=7.0
    )
    files_before = get_input_files(warehouse, FACT_TABLE, JAN)

    with stop_before_publishing():
        apply_corrections(warehouse, date_correction)
    assert_same_rows(warehouse.fact(), HISTORY)
    assert apply_corrections(
        warehouse, date_correction, make_correction("2025-05-01", invoice=None)
    ) == [FEB, MAR, APR]
    assert apply_corrections(warehouse, date_correction) == []

    assert_same_rows(
        warehouse.fact(),
        [*HISTORY[:2], HISTORY[4], make_sale("2025-04-01", 7, invoice="2")],
    )
    assert str(FEB) not in warehouse.current().folders(FACT_TABLE)
    assert get_input_files(warehouse, FACT_TABLE, JAN) == files_before


def test_out_of_order_correction_does_not_restore_voided_invoice(warehouse):
    apply_corrections(
        warehouse, make_correction("2025-06-01", invoice="1", quantity=0.0)
    )
    assert (
        apply_corrections(warehouse, make_correction("2025-05-01", invoice="1")) == []
    )
    assert_same_rows(warehouse.fact(), HISTORY[2:])


def test_corrections_can_be_reapplied_after_rebuild(spark, warehouse):
    void_correction = make_correction("2025-06-01", invoice="1", quantity=0.0)
    apply_corrections(warehouse, void_correction)
    build.write_fact_table(fact(spark, HISTORY), warehouse)
    assert apply_corrections(warehouse, void_correction) == [JAN]


def test_summaries_are_recomputed_for_changed_months_only(warehouse):
    assert summaries.refresh_revenue_summary(warehouse) == [JAN, FEB, MAR]
    assert summaries.SKETCH_SUMMARY.refresh(warehouse) == [JAN, FEB, MAR]
    files_before = get_input_files(warehouse, SUMMARY_TABLE, JAN)

    apply_corrections(
        warehouse, make_correction("2025-06-01", invoice="2", quantity=0.0)
    )
    assert summaries.refresh_revenue_summary(warehouse) == [FEB, MAR]
    assert summaries.SKETCH_SUMMARY.refresh(warehouse) == [FEB, MAR]
    assert summaries.refresh_revenue_summary(warehouse) == []

    snapshot = warehouse.current()
    assert_same_rows(
        snapshot.read(SUMMARY_TABLE),
        [(JAN, "Aland", 20.0, False), (MAR, "Aland", 40.0, True)],
    )
    assert_same_rows(snapshot.read(SKETCH_TABLE), market_sketches(warehouse.fact()))
    assert get_input_files(warehouse, SUMMARY_TABLE, JAN) == files_before


def test_compaction_merges_files_and_preserves_rows(spark, warehouse):
    feed_dfs = [
        create_df(spark, [make_message(message_id)], FEED_SCHEMA)
        for message_id in range(2)
    ]
    for feed_df in feed_dfs:
        incremental.append_feed(feed_df, warehouse)
    rows_before = collect_rows(incremental.fact_with_message_ids(warehouse))

    assert not any(
        incremental.compact(warehouse, max_folders=1, small_bytes=100).values()
    )
    assert incremental.compact(warehouse, max_folders=1)[FACT_TABLE] == 3
    assert len(get_input_files(warehouse, FACT_TABLE, JAN)) == 1
    assert incremental.append_feed(feed_dfs[0], warehouse) == []
    assert_same_rows(incremental.fact_with_message_ids(warehouse), rows_before)


def test_feed_is_reloaded_exactly_once_after_full_refresh(spark, warehouse):
    feed_df = create_df(
        spark, [make_message(1), make_message(2), make_message(2)], FEED_SCHEMA
    )
    incremental.append_feed(feed_df, warehouse)
    build.full_refresh(create_df(spark, SMALL_EXPORT, EXPORT_SCHEMA), warehouse)
    assert warehouse.fact().count() == 10
    assert [incremental.append_feed(feed_df, warehouse) for _ in range(2)] == [
        [JAN],
        [],
    ]
    assert warehouse.fact().count() == 12


def test_fact_table_compaction_rewrites_only_partitions_with_multiple_files(
    spark, warehouse, stop_before_publishing
):
    for message_id in range(2):
        incremental.append_feed(
            create_df(spark, [make_message(message_id)], FEED_SCHEMA), warehouse
        )
    summaries.refresh_revenue_summary(warehouse)
    files_before = get_input_files(warehouse, FACT_TABLE, FEB, MAR)

    with stop_before_publishing():
        incremental.compact_fact_table(warehouse)
    report_df = incremental.compact_fact_table(warehouse).drop("bytes_before")
    assert_same_rows(
        report_df,
        [(JAN, 4, 4, 40.0, 3, 1), (FEB, 1, 1, 20.0, 1, 1), (MAR, 2, 2, 70.0, 1, 1)],
    )
    assert get_input_files(warehouse, FACT_TABLE, FEB, MAR) == files_before

    version_before = warehouse.current().version
    incremental.compact_fact_table(warehouse)
    assert summaries.refresh_revenue_summary(warehouse) == []
    assert warehouse.current().version == version_before


def test_compaction_does_not_shuffle_or_sort(spark, warehouse):
    messages = [
        make_message(1),
        make_message(2),
        make_message(3, time="2025-03-01", country=None),
    ]
    incremental.append_feed(create_df(spark, messages, FEED_SCHEMA), warehouse)
    rows_before = collect_rows(incremental.fact_with_message_ids(warehouse))
    with effort(spark) as job_metrics:
        assert incremental.compact(warehouse, max_folders=1)[FACT_TABLE] == 4
    assert job_metrics.shuffled_rows == job_metrics.task_bytes == 0
    assert [
        len(get_input_files(warehouse, FACT_TABLE, partition))
        for partition in (JAN, FEB, MAR)
    ] == [1, 1, 1]
    assert_same_rows(incremental.fact_with_message_ids(warehouse), rows_before)


@pytest.mark.parametrize("partition_by", ["shelf", None])
def test_compaction_preserves_nulls_special_characters_and_duplicates(
    spark, warehouse, partition_by
):
    items = [(None, 1), ("a/b=c: 5%", None), ("plain", 2), ("plain", 2)]
    with warehouse.update() as txn:
        for batch in (items, [], items):
            txn.append(
                "items",
                spark.createDataFrame(batch, "shelf string, item int"),
                partition_by,
            )
    assert incremental.compact(warehouse, max_folders=1)["items"]
    compacted_df = warehouse.current().read("items")
    assert len(compacted_df.inputFiles()) == (3 if partition_by else 1)
    assert_same_rows(compacted_df, items * 2)


def test_large_partition_is_rewritten_as_multiple_files(spark, warehouse, monkeypatch):
    for message_id in range(3):
        incremental.append_feed(
            create_df(spark, [make_message(message_id)], FEED_SCHEMA), warehouse
        )
    rows_before = collect_rows(warehouse.fact())
    with warehouse.update() as txn:
        january_dirs = txn.folders(FACT_TABLE)[str(JAN)]
        monkeypatch.setattr(store, "FILE_BYTES", txn.usage(*january_dirs).size // 2)
        txn.rewrite(FACT_TABLE, {str(JAN): january_dirs})
    assert len(get_input_files(warehouse, FACT_TABLE, JAN)) == 2
    assert_same_rows(warehouse.fact(), rows_before)


def test_retention_summary_refreshes_changed_month_and_following_month(
    spark, warehouse
):
    summaries.RETENTION_SUMMARY.refresh(warehouse)
    incremental.append_feed(
        create_df(spark, [make_message(1, customer=2)], FEED_SCHEMA), warehouse
    )
    expected = [(JAN, 2, 0, 0), (FEB, 1, 1, 2), (MAR, 2, 0, 1)]
    assert_same_rows(retention_counts(warehouse.fact()), expected)
    assert_same_rows(
        summaries.RETENTION_SUMMARY.up_to_date(warehouse, warehouse.current()), expected
    )
    assert summaries.RETENTION_SUMMARY.refresh(warehouse) == [JAN, FEB]
    assert_same_rows(
        warehouse.current().read(summaries.RETENTION_SUMMARY.name), expected
    )


def test_correction_does_not_shuffle_unchanged_rows(spark, warehouse, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    sales = [
        make_sale(f"2025-0{1 + i % 3}-15", invoice=str(i // 3)) for i in range(6000)
    ]
    build.write_fact_table(fact(spark, sales), warehouse)
    with effort(spark) as job_metrics:
        assert apply_corrections(
            warehouse, make_correction("2025-05-01", invoice="0", price=7.0)
        ) == [JAN, FEB, MAR]
    assert_same_rows(
        warehouse.fact(), [*sales[3:], make_sale("2025-01-15", 7, invoice="0")]
    )
    assert 0 < job_metrics.shuffled_rows < 100


def test_large_source_is_partitioned_by_month_without_shuffle(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(build, "LARGE_SOURCE_BYTES", 1000)
    sales = [make_sale(f"2025-0{1 + i % 3}-15", invoice=str(i)) for i in range(900)]
    source_path = str(tmp_path / "clean lines")
    parallelism = spark.sparkContext.defaultParallelism
    fact(spark, sales).repartition(2 * parallelism).write.parquet(source_path)
    with effort(spark) as job_metrics:
        build.write_fact_table(spark.read.parquet(source_path), warehouse)
    assert (
        job_metrics.shuffled_rows == 0
        and len(get_input_files(warehouse, FACT_TABLE, FEB)) <= parallelism
    )
    assert_same_rows(warehouse.fact(), sales)
    assert_same_rows(warehouse.current().read(FACT_TABLE, [FEB]), sales[1::3])


def test_partition_with_only_inserted_corrections_keeps_existing_files(warehouse):
    summaries.refresh_revenue_summary(warehouse)
    files_before = get_input_files(warehouse, FACT_TABLE, MAR)
    date_correction = make_correction(
        "2025-05-01", invoice="1", time="2025-03-01", price=7.0, country=None
    )
    assert apply_corrections(
        warehouse,
        date_correction,
        date_correction,
        make_correction("2025-05-01", invoice=None, time="2025-02-01"),
    ) == [JAN, MAR]
    assert files_before < get_input_files(warehouse, FACT_TABLE, MAR)
    assert_same_rows(
        warehouse.fact(),
        [*HISTORY[2:], *[make_sale("2025-03-01", 7, country="nan")] * 2],
    )
    assert summaries.refresh_revenue_summary(warehouse) == [JAN, MAR]

    assert apply_corrections(
        warehouse, make_correction("2025-05-01", invoice="unknown", time="2025-02-01")
    ) == [FEB]
    assert (
        apply_corrections(
            warehouse, make_correction("2025-05-01", invoice="void", quantity=0.0)
        )
        == []
    )
    assert summaries.refresh_revenue_summary(warehouse) == [FEB]


@pytest.mark.parametrize("large_source_bytes", [build.LARGE_SOURCE_BYTES, 1])
@pytest.mark.parametrize(
    "lines, valid", [(SMALL_EXPORT * 2, 20), ([(None,) * 8], 0), ([], 0)]
)
def test_full_refresh_counts_rows_without_extra_scan(
    spark, warehouse, tmp_path, monkeypatch, large_source_bytes, lines, valid
):
    monkeypatch.setattr(build, "LARGE_SOURCE_BYTES", large_source_bytes)
    source_path = str(tmp_path / "export")
    create_df(spark, lines, EXPORT_SCHEMA).write.parquet(source_path)
    with effort(spark) as job_metrics:
        assert build.full_refresh(spark.read.parquet(source_path), warehouse) == (
            len(lines),
            valid,
        )
    assert job_metrics.rows_read == 2 * len(lines)

    incremental.append_feed(create_df(spark, [make_message(1)], FEED_SCHEMA), warehouse)
    assert build.stored_row_counts(warehouse) == (len(lines), valid + 1)


def test_loads_before_and_after_full_refresh_scan_feed_once(spark, tmp_path):
    message_count = 1000
    inputs = {
        "transaction_history": ([], FACT_SCHEMA),
        "invoice_feed": (
            [
                make_message(message_id, country=None)
                for message_id in range(message_count)
            ]
            * 2,
            FEED_SCHEMA,
        ),
        "invoice_corrections": ([], CORRECTION_SCHEMA),
        "raw_invoice_lines": ([], EXPORT_SCHEMA),
    }
    for table_name, (rows, schema) in inputs.items():
        create_df(spark, rows, schema).write.parquet(
            dataset.table_path(tmp_path, table_name)
        )
    with effort(spark) as job_metrics:
        stages_df = queries.refresh_after_feed(spark, str(tmp_path))
    assert_same_rows(
        stages_df,
        [(stage, JAN, message_count, 10.0 * message_count) for stage in (1, 3, 4)],
    )
    feed_row_count = 2 * message_count
    ledger_row_count = message_count
    assert job_metrics.rows_read < 1.5 * feed_row_count + ledger_row_count
    assert not clean_messages(
        dataset.read_feed(spark, str(tmp_path))
    ).storageLevel.useMemory
