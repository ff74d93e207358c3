"""Test the metrics and report on the small sample export against hand-calculated values."""

from datetime import date

import pytest

from tests.samples import SMALL_EXPORT
from tests.support import (
    assert_same_rows,
    fact,
    create_df,
    month,
    collect_rows,
    make_sale,
)
from tillbook.operators import metrics, report, retention
from tillbook.operators.cleaning import clean_transactions
from tillbook.operators.retention import RetentionRule
from tillbook.operators.selection import Selection
from tillbook.plans.sales_report import sales_report
from tillbook.schema import EXPORT_SCHEMA, SELECTION_SCHEMA
from tillbook.sources.store import TableStore

JAN, FEB, MAR, APR, MAY, JUL = MONTHS = [
    month(f"2011-0{month_number}") for month_number in (1, 2, 3, 4, 5, 7)
]

EXPECTED_KPIS = {
    Selection(): (11.0, 0.0, 19.75, 45.0, 60.0),
    Selection(date(2011, 2, 28), date(2011, 3, 1), ("Germany", "France")): (
        35.0,
        0.0,
        32.5,
        32.5,
        30.0,
    ),
    Selection(date(2011, 4, 1), date(2011, 6, 1)): (4.0, 0.0, 6.0, 6.0, 12.0),
    Selection(date(2011, 6, 1), date(2011, 6, 30)): (None, 0.0, None, None, None),
    Selection(countries=("uk", "UK' OR '1'='1", None)): (None, 0.0, None, None, None),
}


@pytest.fixture(scope="module")
def lines(spark):
    return fact(
        spark,
        collect_rows(clean_transactions(create_df(spark, SMALL_EXPORT, EXPORT_SCHEMA))),
    )


def test_monthly_metrics_are_sorted_by_month_ascending(lines):
    assert collect_rows(metrics.mrr_monthly(lines)) == list(
        zip(MONTHS, [50, 50, 35, 8, 4, 11])
    )
    assert collect_rows(metrics.aov_monthly(lines)) == list(
        zip(MONTHS, [25, 25, 17.5, 8, 4, 11])
    )
    assert_same_rows(
        metrics.customer_monthly_active(lines), zip(MONTHS, [2, 2, 2, 1, 1, 1])
    )


def test_overall_and_per_invoice_aov_differ_when_invoice_spans_two_months(lines):
    assert collect_rows(metrics.aov_overall(lines)) == [(158 / 9,)]
    assert collect_rows(metrics.aov_per_invoice(lines)) == [(158 / 8,)]


def test_lifetime_value_counts_distinct_invoices_but_averages_per_order(lines):
    expected = [
        (1, JAN, FEB, 2, 40.0, 20.0),
        (2, JAN, APR, 3, 53.0, 53 / 3),
        (3, FEB, MAR, 1, 50.0, 25.0),
        (4, MAY, JUL, 2, 15.0, 7.5),
    ]
    assert_same_rows(metrics.customer_lifetime_value(lines), expected)


def test_tied_products_share_rank_and_skip_next_rank(lines):
    assert collect_rows(metrics.top_products_by_revenue(lines)) == [
        ("A1", "RED MUG", 60, 1),
        ("B2", "LARGE BLUE PICNIC BASKET", 60, 1),
        ("A1", "MUG, RED", 15, 3),
        ("C3", "nan", 12, 4),
        ("D4", "RIBBON", 11, 5),
    ]


def test_revenue_rank_compares_totals_at_four_decimal_places(spark):
    sales = [
        make_sale(code="A", revenue=0.1),
        make_sale(code="A", revenue=0.2),
        make_sale(code="B", revenue=0.30004),
    ]
    ranked_df = metrics.top_products_by_revenue(
        fact(spark, [*sales, make_sale(code="C", revenue=0.2999)])
    )
    assert collect_rows(ranked_df.select("stock_code", "revenue_rank")) == [
        ("A", 1),
        ("B", 1),
        ("C", 3),
    ]


def test_countries_are_sorted_by_revenue_descending_overall_and_per_month(lines):
    assert collect_rows(metrics.revenue_by_country(lines)) == [
        ("France", 53),
        ("UK", 51),
        ("Germany", 50),
        ("nan", 4),
    ]
    expected_first_rows = [
        (JAN, "France", 30),
        (JAN, "UK", 20),
        (FEB, "Germany", 30),
        (FEB, "UK", 20),
    ]
    assert (
        collect_rows(metrics.revenue_by_country_monthly(lines))[:4]
        == expected_first_rows
    )


def test_legacy_retention_rule_skips_short_months_and_months_without_returning_customers(
    lines,
):
    expected_default = [
        (FEB, 2, 1, 0.5),
        (MAR, 2, 1, 0.5),
        (APR, 2, 1, 0.5),
        (MAY, 1, 0, 0.0),
    ]
    assert collect_rows(retention.customer_retention_monthly(lines)) == expected_default
    assert collect_rows(
        retention.customer_retention_monthly(lines, rule=RetentionRule.AS_CODED)
    ) == [(MAR, 2, 1, 0.5)]
    assert (
        report.kpi_summary(lines, rule=RetentionRule.AS_CODED).first().current_retention
        == 0.5
    )


@pytest.mark.parametrize(("selection", "figures"), EXPECTED_KPIS.items())
def test_kpi_summary_for_single_selection(lines, selection, figures):
    assert collect_rows(report.kpi_summary(lines, selection)) == [figures]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_kpi_summaries_match_with_and_without_broadcast_join(
    spark, settings, lines, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    selection_rows = [
        (i, selection.start, selection.end, selection.countries)
        for i, selection in enumerate(EXPECTED_KPIS)
    ]
    expected = [(i, *kpis) for i, kpis in enumerate(EXPECTED_KPIS.values())]
    assert_same_rows(
        report.kpi_summaries(lines, create_df(spark, selection_rows, SELECTION_SCHEMA)),
        expected,
    )


def test_selection_rejects_bare_string_for_countries(lines):
    with pytest.raises(TypeError, match="list of names"):
        Selection(countries="UK").apply(lines)


def test_report_lists_all_filter_options_and_saves_each_section_as_table(
    spark, lines, tmp_path
):
    france_report = sales_report(lines, Selection(countries=["France"]))
    assert (france_report.first_month, france_report.last_month) == (JAN, JUL)
    assert collect_rows(france_report.available_countries) == [
        ("France",),
        ("Germany",),
        ("UK",),
        ("nan",),
    ]
    labels = [row.label for row in france_report.top_products.collect()]
    assert labels == ["B2 - LARGE BLUE PICNIC BA", "A1 - MUG, RED", "C3 - nan"]

    france_report.save(TableStore(spark, tmp_path))
    snapshot = TableStore(spark, tmp_path).current()
    sections = {"kpi", "mrr", "retention", "top_products", "country"}
    assert set(snapshot.entries) == sections | {"month_choices", "country_choices"}
    assert collect_rows(report.format_kpis(snapshot.read("kpi"))) == [
        ("£8", "0.0%", "£17.67", "£53", "£30")
    ]
