from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.samples import SMALL_EXPORT, VALID_LINES
from tests.support import (
    assert_same_rows,
    fact,
    get_file_mtimes,
    create_df,
    month,
    collect_rows,
    make_sale,
    build_workbook,
)
from tillbook.operators.cleaning import MissingColumnsError, clean_transactions
from tillbook.plans import build
from tillbook.plans.views import FACT_TABLE, METRIC_VIEWS
from tillbook.plans.warehouse import (
    LOAD_LOG_TABLE,
    QUARANTINE_TABLE,
    RAW_TABLE,
    Warehouse,
)
from tillbook.schema import EXPORT_SCHEMA, FACT_SCHEMA, SOURCE_COLUMNS


@pytest.fixture
def export(spark):
    return create_df(spark, SMALL_EXPORT, EXPORT_SCHEMA)


def test_workbooks_build_same_fact_table_as_export(
    export, warehouse, tmp_path, stop_before_publishing, caplog
):
    typed_first_line = (
        1001,
        "A1",
        "RED MUG",
        2,
        datetime(2011, 1, 5, 10),
        5.0,
        1.0,
        "UK",
    )
    web_lines = [("web", *line) for line in SMALL_EXPORT[2:]]
    files = {
        "typed.xlsx": build_workbook([SOURCE_COLUMNS, typed_first_line]),
        "later/typed again.XLSX": build_workbook([SOURCE_COLUMNS, typed_first_line]),
        "rest.xlsx": build_workbook(
            [("Channel", *SOURCE_COLUMNS), *web_lines], inline=True
        ),
        "incomplete.xlsx": build_workbook([SOURCE_COLUMNS[:7], VALID_LINES[0]]),
        "broken.xlsx": b"made up for the test: not a workbook",
        "empty.xlsx": b"",
        "_march.xlsx": build_workbook([SOURCE_COLUMNS, typed_first_line]),
        "notes.txt": b"not a delivery",
    }
    source_dir = tmp_path / "source"
    (source_dir / "later").mkdir(parents=True)
    for name, content in files.items():
        (source_dir / name).write_bytes(content)

    with stop_before_publishing():
        build.build_warehouse(source_dir, warehouse)
    assert not warehouse.is_built()
    for _ in range(2):
        assert build.build_warehouse(source_dir, warehouse) == (22, 10)
    assert "empty.xlsx is unreadable (it has zero bytes)" in caplog.text
    assert (
        "_march.xlsx is unreadable (a name in its path starts with a dot or an underscore)"
        in caplog.text
    )

    snapshot = warehouse.current()
    assert_same_rows(warehouse.fact(), clean_transactions(export))
    assert snapshot.read(RAW_TABLE).filter(F.col("Channel") == "web").count() == 20
    rejected_entries = [
        ("missing_columns", 0, 0, 0.0),
        *[("unreadable", 0, 0, 0.0)] * 3,
    ]
    expected_log = [
        ("loaded", 1, 1, 10.0),
        ("loaded", 1, 1, 10.0),
        ("loaded", 20, 8, 138.0),
        *rejected_entries,
    ]
    assert_same_rows(
        snapshot.read(LOAD_LOG_TABLE).select(
            "status", "raw_rows", "clean_rows", "revenue"
        ),
        expected_log,
    )
    logged_files = {
        row.file_id.removeprefix(f"file:{source_dir}/")
        for row in snapshot.read(LOAD_LOG_TABLE).collect()
    }
    assert logged_files == files.keys() - {"notes.txt"}


def test_full_refresh_is_atomic(spark, export, warehouse, stop_before_publishing):
    build.write_fact_table(fact(spark, [make_sale()]), warehouse)
    with stop_before_publishing():
        build.full_refresh(export, warehouse)
    assert collect_rows(warehouse.fact()) == [make_sale()]

    assert build.full_refresh(
        export.withColumnRenamed("country", " Country "), warehouse
    ) == (22, 10)
    assert_same_rows(warehouse.fact(), clean_transactions(export))
    assert_same_rows(warehouse.current().read(RAW_TABLE), SMALL_EXPORT)
    assert warehouse.current().read(RAW_TABLE).columns[-1] == "Country"


def test_full_refresh_fails_on_missing_columns_before_writing(
    export, warehouse, tmp_path
):
    with pytest.raises(MissingColumnsError, match="StockCode, UnitPrice"):
        build.full_refresh(export.drop("unitprice", "stockcode"), warehouse)
    assert get_file_mtimes(tmp_path) == {}


def test_setup_completes_partial_build_and_is_idempotent(
    spark, export, warehouse, tmp_path
):
    spark.range(1).createOrReplaceTempView("unrelated")
    build.write_raw_table(export.limit(1), warehouse)
    result = build.set_up_warehouse(
        lambda target: build.full_refresh(export, target), warehouse
    )
    assert result.built
    assert {row.relation_name for row in result.relations.collect()} == {
        RAW_TABLE,
        FACT_TABLE,
        *METRIC_VIEWS,
    }
    assert {name: preview.count() for name, preview in result.previews.items()} == {
        FACT_TABLE: 5,
        "mrr_monthly": 5,
    }

    mtimes_before = get_file_mtimes(tmp_path)
    assert not build.set_up_warehouse(
        lambda _: pytest.fail("the source must not be loaded"), warehouse
    ).built
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_published_views_reflect_only_their_own_warehouse(
    spark, export, warehouse, tmp_path
):
    build.full_refresh(export, warehouse)
    warehouse.publish_views()
    assert collect_rows(spark.sql("SELECT sum(mrr) FROM mrr_monthly")) == [(158.0,)]

    other_warehouse = Warehouse(spark, tmp_path / "other")
    build.write_fact_table(
        fact(spark, [make_sale("2024-05-01", 7)]), Warehouse(spark, warehouse.location)
    )
    build.write_fact_table(fact(spark, [make_sale("2020-01-01", 1)]), other_warehouse)
    assert collect_rows(spark.sql("SELECT * FROM mrr_monthly")) == [
        (month("2024-05"), 7.0)
    ]

    other_warehouse.publish_views()
    assert not spark.catalog.tableExists(RAW_TABLE)


def test_fact_table_round_trips_across_session_time_zones(spark, settings, warehouse):
    sales = [
        make_sale("2025-03-09 02:30:00.000001", description=None),
        make_sale("2024-12-31 23:59:59", country=None),
    ] * 2
    settings("spark.sql.session.timeZone", "America/New_York")
    build.write_fact_table(fact(spark, sales), warehouse)
    settings("spark.sql.session.timeZone", "Pacific/Auckland")

    reloaded_df = Warehouse(spark, warehouse.location).fact()
    assert reloaded_df.schema == FACT_SCHEMA
    assert_same_rows(reloaded_df, sales)


def test_quarantine_table_is_overwritten_on_each_run(spark, export, warehouse):
    build.write_quarantine_table(export, warehouse)
    build.write_quarantine_table(
        create_df(spark, VALID_LINES, EXPORT_SCHEMA), warehouse
    )
    assert warehouse.current().read(QUARANTINE_TABLE).isEmpty()
