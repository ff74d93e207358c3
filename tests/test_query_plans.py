"""Test that physical query plans scale to large datasets."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_same_rows, fact, month, collect_rows, make_sale
from tillbook.catalog import QUERIES
from tillbook.operators import metrics, report
from tillbook.operators.cleaning import clean_transactions
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.selection import Selection
from tillbook.plans import summaries
from tillbook.plans.build import write_fact_table
from tillbook.plans.sales_report import sales_report, warehouse_report
from tillbook.plans.views import FACT_TABLE
from tillbook.sources.store import TableStore


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def query(spark, datasets):
    return lambda name: QUERIES[name](spark, str(datasets / "sf0.001"))


def test_cleaning_avoids_shuffles_python_udfs_and_reparsing_in_filters(
    spark, datasets, plan_of
):
    plan = plan_of(
        clean_transactions(
            spark.read.parquet(str(datasets / "sf0.001" / "raw_invoice_lines.parquet"))
        )
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert not re.search("Condition : .*RLIKE", plan)


def test_selection_prunes_partitions_and_columns_and_pushes_down_country_filter(
    spark, warehouse, plan_of
):
    write_fact_table(fact(spark, [make_sale()]), warehouse)
    selection = Selection(date(2024, 1, 9), date(2024, 2, 9), ["Aland"])
    plan = plan_of(metrics.mrr_monthly(selection.apply(warehouse.fact())))
    assert re.search("PartitionFilters: .*>= 2024-01-01.*<= 2024-02-29", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(country,Aland\)", plan)
    assert "ReadSchema: struct<line_revenue:double,country:string>" in plan


@pytest.mark.parametrize(
    "name", ["kpi_summary", "cohort_retention", "rolling_active_customers"]
)
def test_joins_require_no_broadcast_or_cartesian_product(
    settings, query, plan_of, name
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search("CartesianProduct|Broadcast", plan_of(query(name)))


@pytest.mark.parametrize(
    "name", ["filtered_top_products", "top_products_by_country_month"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(query, plan_of, name):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(query(name)))


def test_product_ranking_uses_unpartitioned_window_only_for_buckets(query, plan_of):
    windows = re.findall(
        r"windowspecdefinition\((\w+)", plan_of(query("top_products_by_revenue"))
    )
    assert set(windows) == {"band", "specifiedwindowframe"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("hot_key", [0, None])
def test_skewed_join_key_is_split_between_aggregations_on_same_key(
    spark, settings, plan_of, how, hot_key
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    join_key = F.when(F.col("id") < 40_000, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = spark.range(50_000, numPartitions=8).withColumn("key", join_key)

    joined_df = skew_aware_join(
        skewed_df,
        skewed_df.groupBy("key").agg(F.min("id").alias("first")),
        ["key"],
        how,
    )
    totals_df = joined_df.groupBy("key").agg(
        F.count("*"), *map(F.max, joined_df.columns)
    )
    assert {row[0]: row[1] for row in totals_df.collect()} == {
        hot_key: 40_000
    } | dict.fromkeys(range(40_000, 50_000), 1)
    assert "skew=true" in plan_of(totals_df)


def test_current_retention_scans_only_last_two_consecutive_months(
    spark, warehouse, plan_of
):
    sales = [make_sale(f"2024-0{month_number}-01") for month_number in (1, 2, 3, 5)] + [
        make_sale("2024-02-01", customer=2)
    ]
    write_fact_table(fact(spark, sales), warehouse)
    retention_df = report.current_retention(warehouse.fact())
    assert collect_rows(retention_df) == [(0.5,)]
    assert set(
        re.findall(r"PartitionFilters: .* IN (\(.*\))", plan_of(retention_df))
    ) == {"(2024-02-29,2024-03-31)"}


def test_monthly_metrics_scan_fact_table_once(query, plan_of):
    assert (
        len(
            re.findall(r"\(\d+\) Scan parquet", plan_of(query("daily_metrics_refresh")))
        )
        == 1
    )


def test_report_with_summary_tables_reads_only_selected_partitions(
    spark, warehouse, tmp_path
):
    fact_df = fact(
        spark,
        [
            make_sale("2024-01-05", country="Elsewhere"),
            make_sale("2024-02-05"),
            make_sale("2024-03-05", customer=2),
        ],
    )
    write_fact_table(fact_df, warehouse)
    summaries.refresh_revenue_summary(warehouse)
    summaries.RETENTION_SUMMARY.refresh(warehouse)
    for file in (tmp_path / "warehouse" / FACT_TABLE).glob(
        "*/invoice_month=2024-0[13]-*/*.parquet"
    ):
        file.write_bytes(b"damaged for the test, so that any read of it fails")

    february = Selection(date(2024, 2, 1), date(2024, 2, 1))
    report_store = TableStore(spark, tmp_path / "report")
    actual_report = warehouse_report(warehouse, february)
    assert_same_rows(actual_report.as_rows(), sales_report(fact_df, february).as_rows())
    actual_report.save(report_store)
    assert collect_rows(report_store.current().read("month_choices")) == [
        (month("2024-01"), month("2024-03"))
    ]
    assert_same_rows(
        report_store.current().read("country_choices"), [("Aland",), ("Elsewhere",)]
    )
