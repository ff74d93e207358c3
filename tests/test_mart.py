import pytest

from tests import samples
from tests.support import (
    assert_same_rows,
    effort,
    fact,
    create_df,
    collect_rows,
    make_sale,
)
from tillbook.operators import lookups
from tillbook.operators.cleaning import clean_messages
from tillbook.plans import mart
from tillbook.schema import FACT_COLUMNS, FEED_SCHEMA
from tillbook.sources.store import TableStore


def test_surrogate_keys_are_unique_and_stable_across_interrupted_and_repeated_loads(
    spark, tmp_path, stop_before_publishing
):
    store = TableStore(spark, tmp_path)
    history_df = fact(spark, samples.make_edge_case_history())
    feed_df = create_df(spark, samples.make_edge_case_feed(), FEED_SCHEMA)
    mart.load_history(history_df, store)
    initial_rows = set(collect_rows(mart.sales_with_dimensions(store)))

    with stop_before_publishing():
        mart.load_feed(feed_df, store)
    assert mart.load_feed(feed_df, store)
    version_before = store.current().version
    mart.load_history(history_df, store)
    assert (
        mart.load_feed(feed_df, store) == []
        and store.current().version == version_before
    )

    sales = mart.sales_with_dimensions(store).collect()
    assert initial_rows <= set(map(tuple, sales))
    assert_same_rows(
        [row[:10] for row in sales],
        history_df.union(clean_messages(feed_df).select(*FACT_COLUMNS)),
    )
    key_pairs_by_dimension = {
        "dim_product": {
            (row.product_key, (row.stock_code, row.description)) for row in sales
        },
        "dim_customer": {(row.customer_key, row.customer_id) for row in sales},
        "dim_country": {(row.country_key, row.country) for row in sales},
        "dim_date": {(row.date_key, row.invoice_timestamp.date()) for row in sales},
    }
    for table_name, key_pairs in key_pairs_by_dimension.items():
        surrogate_keys, natural_keys = map(set, zip(*key_pairs))
        assert (
            None not in surrogate_keys
            and len(surrogate_keys)
            == len(natural_keys)
            == len(key_pairs)
            == store.current().read(table_name).count()
        )
    assert not {"stock_code", "customer_id", "country"} & set(
        store.current().schema(mart.SALES_TABLE).names
    )


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 200])
def test_dimension_lookup_does_not_shuffle_rows_with_hot_keys(
    spark, tmp_path, settings, monkeypatch, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    rare_key_sales = [
        make_sale(customer=i, code=str(i), description=None, country=None)
        for i in range(2, 50)
    ]
    sales = [*[make_sale(description=None), make_sale()] * 5000, *rare_key_sales]
    store = TableStore(spark, tmp_path)
    with effort(spark) as job_metrics:
        mart.load_history(fact(spark, sales), store)
        stored_rows = collect_rows(
            mart.sales_with_dimensions(store).select(*FACT_COLUMNS)
        )
    assert_same_rows(stored_rows, sales)
    assert 0 < job_metrics.shuffled_rows < 1.5 * len(sales)


def test_load_scans_source_once_for_dimensions_and_once_for_facts(spark, tmp_path):
    sales = [make_sale(customer=i % 3) for i in range(5000)]
    source_path = str(tmp_path / "lines")
    fact(spark, sales).write.parquet(source_path)
    with effort(spark) as job_metrics:
        mart.load_history(
            spark.read.parquet(source_path), TableStore(spark, tmp_path / "mart")
        )
    assert 2 * len(sales) <= job_metrics.rows_read < 2.5 * len(sales)


def test_null_and_duplicate_natural_keys_are_deduplicated_per_dimension(
    spark, tmp_path
):
    sale_with_nulls = make_sale(customer=2, code=None, description=None, country=None)
    sales = [
        sale_with_nulls,
        sale_with_nulls,
        make_sale(description=None, country="nan"),
        make_sale(country=""),
    ]
    store = TableStore(spark, tmp_path)
    mart.load_history(fact(spark, sales), store)
    snapshot = store.current()
    assert_same_rows(
        snapshot.read("dim_product"), [(1, None, None), (2, "A", None), (3, "A", "MUG")]
    )
    assert_same_rows(snapshot.read("dim_customer"), [(1, 1), (2, 2)])
    assert_same_rows(snapshot.read("dim_country"), [(1, None), (2, ""), (3, "nan")])
    assert_same_rows(snapshot.read(mart.DATE_TABLE).select("date_key"), [(20240115,)])
    assert_same_rows(mart.sales_with_dimensions(store).select(*FACT_COLUMNS), sales)


def test_empty_input_creates_empty_tables(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    mart.load_history(fact(spark, []), store)
    snapshot = store.current()
    assert [snapshot.read(table_name).count() for table_name in snapshot.entries] == [
        0
    ] * 5
