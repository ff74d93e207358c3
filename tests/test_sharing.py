import uuid

import pytest

from tests.samples import SMALL_EXPORT, make_edge_case_history
from tests.support import (
    assert_same_rows,
    fact,
    get_file_mtimes,
    create_df,
    make_message,
    collect_rows,
    make_sale,
)
from tillbook.plans import build, incremental
from tillbook.plans.views import FACT_TABLE, METRIC_VIEWS
from tillbook.plans.warehouse import RAW_TABLE, Warehouse
from tillbook.schema import EXPORT_SCHEMA, FACT_SCHEMA, FEED_SCHEMA
from tillbook.sources.keyed import KeyedTable


@pytest.fixture
def database() -> str:
    return f"shop_{uuid.uuid4().hex}"


def test_catalog_views_match_metric_functions(spark, warehouse, database):
    build.write_fact_table(fact(spark, make_edge_case_history()), warehouse)
    warehouse.share(database)
    reader_session = spark.newSession()
    for name, (metric_fn, _) in METRIC_VIEWS.items():
        view_df = reader_session.table(f"{database}.{name}")
        expected_df = metric_fn(warehouse.fact())
        assert view_df.dtypes == expected_df.dtypes
        assert_same_rows(view_df, expected_df)


def test_reader_sees_only_committed_changes_from_any_session(
    spark, warehouse, database, tmp_path, stop_before_publishing
):
    warehouse.share(database)
    reader_session = spark.newSession()
    other_writer = Warehouse(spark.newSession(), warehouse.location)
    reader_session.catalog.setCurrentDatabase(database)
    export_df = create_df(other_writer.spark, SMALL_EXPORT, EXPORT_SCHEMA)

    def read_totals():
        return collect_rows(
            reader_session.sql(
                f"SELECT (SELECT count(*) FROM {FACT_TABLE}), sum(mrr) FROM mrr_monthly"
            )
        )[0]

    build.write_fact_table(fact(spark, [make_sale()]), warehouse)
    assert read_totals() == (1, 10.0)
    with stop_before_publishing():
        build.full_refresh(export_df, other_writer)
    assert read_totals() == (1, 10.0) and not reader_session.catalog.tableExists(
        RAW_TABLE
    )
    build.full_refresh(export_df, other_writer)
    assert read_totals() == (10, 158.0)
    incremental.append_feed(create_df(spark, [make_message(1)], FEED_SCHEMA), warehouse)

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        read_totals() == (11, 168.0)
        and reader_session.table(FACT_TABLE).schema == FACT_SCHEMA
    )
    assert_same_rows(reader_session.table(RAW_TABLE), SMALL_EXPORT)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert (
        sum(
            table.name.startswith(f"stored_{FACT_TABLE}")
            for table in reader_session.catalog.listTables()
        )
        == 2
    )
    assert warehouse.as_of(1).read(FACT_TABLE).count() == 1


def test_catalog_shows_latest_upserted_rows_and_removes_dropped_tables(
    spark, warehouse, database
):
    warehouse.share(database)
    table = KeyedTable("balances", ("key",))
    for changes in ([(1, "a"), (2, "a")], [(2, "b")]):
        with warehouse.update() as txn:
            table.upsert(txn, create_df(spark, changes, "key int, value string"))
    assert_same_rows(spark.table(f"{database}.balances"), [(1, "a"), (2, "b")])
    warehouse.run(lambda txn: txn.forget("balances"))
    assert not spark.catalog.tableExists(f"{database}.balances")


def test_share_rejects_database_not_owned_by_warehouse(warehouse):
    with pytest.raises(ValueError, match="does not belong"):
        warehouse.share("default")
