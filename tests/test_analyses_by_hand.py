"""Tests for the additional analyses, using small inputs and hand-computed expected values."""

from datetime import date, datetime

import pytest

from tests import samples
from tests.support import assert_same_rows, make_correction, fact, month, make_sale
from tillbook.operators import (
    cohorts,
    customers,
    estimates,
    products,
    quality,
    retention,
    revenue,
)
from tillbook.plans import queries
from tillbook.schema import EXPORT_SCHEMA, FEED_SCHEMA

NOV, DEC, JAN, FEB = map(month, ("2023-11", "2023-12", "2024-01", "2024-02"))


@pytest.fixture(scope="module")
def winter(spark):
    """Return a fact table of four customers over four months, with no sales in January.

    customer   Nov   Dec   Feb
    1           10    25     5
    2           20     8
    3           30          40
    4                 7
    """
    return fact(
        spark,
        [
            *[make_sale("2023-11-01", 5, customer=1, invoice="a")] * 2,
            make_sale("2023-11-10", 20, customer=2, invoice="b", country=None),
            make_sale("2023-11-20", 30, customer=3, invoice="c", country="nan"),
            make_sale("2023-12-01", 25, customer=1, invoice="d", country="nan"),
            make_sale("2023-12-05", 8, customer=2, invoice="b", country=None),
            make_sale("2023-12-05 23:00", 7, customer=4, invoice="e"),
            make_sale("2024-02-01", 5, customer=1, invoice="f"),
            make_sale("2024-02-03", 40, customer=3, invoice="g"),
        ],
    )


def make_export_row(invoice, time, quantity, price="1", customer="1", code="A"):
    return (invoice, code, "MUG", quantity, time, price, customer, "Aland")


def test_cohorts_include_months_without_sales(winter):
    nov_cohort = [
        (NOV, 0, 3, 3, 1.0),
        (NOV, 1, 3, 2, 2 / 3),
        (NOV, 2, 3, 0, 0.0),
        (NOV, 3, 3, 2, 2 / 3),
    ]
    dec_cohort = [(DEC, 0, 1, 1, 1.0), (DEC, 1, 1, 0, 0.0), (DEC, 2, 1, 0, 0.0)]
    assert_same_rows(cohorts.cohort_retention(winter), nov_cohort + dec_cohort)

    nov_cohort = [
        (0, 60.0, 60.0, 20.0),
        (1, 33.0, 93.0, 31.0),
        (2, 0.0, 93.0, 31.0),
        (3, 45.0, 138.0, 46.0),
    ]
    dec_cohort = [(0, 7.0, 7.0, 7.0), (1, 0.0, 7.0, 7.0), (2, 0.0, 7.0, 7.0)]
    expected = [
        *((NOV, *row) for row in nov_cohort),
        *((DEC, *row) for row in dec_cohort),
    ]
    assert_same_rows(cohorts.cohort_revenue(winter), expected)


def test_customers_churn_in_empty_month_and_reactivate_on_return(winter):
    expected_lifecycle = [
        (NOV, 3, 3, 0, 0, 0),
        (DEC, 3, 1, 2, 0, 1),
        (JAN, 0, 0, 0, 0, 3),
        (FEB, 2, 0, 0, 2, 0),
    ]
    assert_same_rows(cohorts.customer_lifecycle_monthly(winter), expected_lifecycle)
    expected_rolling = [(NOV, 3, 3, 3), (DEC, 3, 4, 4), (JAN, 0, 4, 4), (FEB, 2, 4, 4)]
    assert_same_rows(cohorts.rolling_active_customers(winter), expected_rolling)
    expected_movements = [
        (NOV, 0.0, 60.0, 0.0, 0.0, 0.0, 0.0, 60.0),
        (DEC, 60.0, 7.0, 0.0, 15.0, 12.0, 30.0, 40.0),
        (JAN, 40.0, 0.0, 0.0, 0.0, 0.0, 40.0, 0.0),
        (FEB, 0.0, 0.0, 45.0, 0.0, 0.0, 0.0, 45.0),
    ]
    assert_same_rows(cohorts.mrr_movements(winter), expected_movements)


def test_growth_ratio_is_null_after_empty_month_and_ytd_resets(winter):
    expected = [
        (NOV, 60.0, None, None, None, 60.0),
        (DEC, 40.0, 2 / 3, None, None, 100.0),
        (JAN, 0.0, 0.0, None, 100 / 3, 0.0),
        (FEB, 45.0, None, None, 85 / 3, 45.0),
    ]
    assert_same_rows(revenue.mrr_growth(winter), expected)


def test_null_and_nan_countries_are_grouped_separately(winter):
    expected_retention = [
        ("Aland", DEC, 1, 0, 0.0),
        (None, DEC, 1, 1, 1.0),
        ("nan", DEC, 1, 0, 0.0),
    ]
    assert_same_rows(
        retention.customer_retention_monthly(winter, by=["country"]), expected_retention
    )
    expected_subtotals = [
        ("country", None, "Aland", 62.0, 4, 3, 15.5),
        ("country", None, None, 28.0, 1, 1, 28.0),
        ("country", None, "nan", 55.0, 2, 2, 27.5),
        ("month", NOV, None, 60.0, 3, 3, 20.0),
        ("month", DEC, None, 40.0, 3, 3, 40 / 3),
        ("month", FEB, None, 45.0, 2, 2, 22.5),
        ("total", None, None, 145.0, 7, 4, 145 / 7),
    ]
    assert_same_rows(
        revenue.revenue_subtotals(winter).filter("level <> 'month_country'"),
        expected_subtotals,
    )


def test_purchase_intervals_split_invoices_and_duplicate_lines(winter):
    expected_intervals = [
        (1, 3, 30, 62, 46.0, 46.0),
        (2, 2, 25, 25, 25.0, 25.0),
        (3, 2, 75, 75, 75.0, 75.0),
        (4, 1, *[None] * 4),
    ]
    assert_same_rows(customers.purchase_intervals(winter), expected_intervals)
    expected_split_invoices = [
        ("b", 2, 2, 1, datetime(2023, 11, 10), datetime(2023, 12, 5), 28.0)
    ]
    assert_same_rows(quality.split_invoices(winter), expected_split_invoices)
    assert_same_rows(quality.repeated_lines(winter), [("a", NOV, 1, 2, 1, 10.0, 5.0)])


def test_rfm_scores_and_clv_deciles_tie_at_four_decimals(spark):
    spend_by_customer = {1: 10.00001, 2: 10.00004, 3: 10.0002, 4: 1.0}
    sales = [
        make_sale(f"2024-01-0{min(customer, 3)}", amount, customer)
        for customer, amount in spend_by_customer.items()
    ]
    sales = fact(
        spark, [*sales, make_sale("2024-01-01", 1.0, customer=4, invoice="nan")]
    )
    expected_scores = [
        (1, 2, 1, 10.00001, 1, 1, 2),
        (2, 1, 1, 10.00004, 2, 1, 2),
        (3, 0, 1, 10.0002, 3, 1, 4),
        (4, 0, 2, 2.0, 3, 4, 1),
    ]
    assert_same_rows(customers.rfm_scores(sales), expected_scores)
    deciles_df = customers.clv_deciles(sales).select(
        "decile", "customer_count", "revenue"
    )
    assert_same_rows(
        deciles_df, [(1, 1, 10.0002), (3, 1, 10.00001), (6, 1, 10.00004), (8, 1, 2.0)]
    )


def test_percentiles_interpolate_and_trimming_starts_at_100_orders(spark):
    jan_sales = [
        make_sale("2024-01-05", amount, invoice=str(amount))
        for amount in [*range(1, 100), 5050]
    ]
    feb_sales = [
        make_sale("2024-02-05", amount, customer)
        for customer, amount in enumerate([10, 10, 20, 60])
    ]
    expected = [
        (JAN, 100, 100.0, 50.5, 90.1, 148.51, 50.0),
        (FEB, 4, 25.0, 15.0, 48.0, 58.8, 25.0),
    ]
    assert_same_rows(
        revenue.order_value_spread(fact(spark, jan_sales + feb_sales)), expected
    )


def test_product_rankings_handle_description_variants_and_revenue_ties(spark):
    variants = [
        ("A", "mug", 1),
        ("A", "MUG", 2),
        ("A", "nan", 3),
        ("A", "nan", 4),
        ("B", None, 10.00004),
        ("C", "", 4),
    ]
    fact_df = fact(
        spark,
        [
            make_sale(revenue=amount, code=code, description=description)
            for code, description, amount in variants
        ],
    )
    expected_ranking = [
        ("A", "MUG", 2, 10.0, 1),
        ("B", None, 0, 10.00004, 1),
        ("C", None, 0, 4.0, 3),
    ]
    assert_same_rows(products.canonical_product_ranking(fact_df), expected_ranking)

    tied_sales = [
        make_sale(code="B"),
        make_sale(description=None),
        make_sale(),
        make_sale(revenue=20, code="Z"),
        make_sale(country=None),
    ]
    top_products = [(1, "Z", "MUG", 20.0, 0.4), (2, "A", "MUG", 10.0, 0.2)]
    top_products += [(3, "A", None, 10.0, 0.2), (4, "B", "MUG", 10.0, 0.2)]
    expected = [
        *((JAN, "Aland", *row) for row in top_products),
        (JAN, None, 1, "A", "MUG", 10.0, 1.0),
    ]
    assert_same_rows(
        products.top_products_by_country_month(fact(spark, tied_sales)), expected
    )


def test_heavy_hitters_include_product_at_revenue_share_threshold(spark):
    amounts = [("A", 9966), ("B", 10), ("B", 10), ("C", 14)]
    heavy_hitters_df = estimates.heavy_hitter_products(
        fact(spark, [make_sale(revenue=amount, code=code) for code, amount in amounts])
    )
    assert_same_rows(heavy_hitters_df, [("A", 9966.0, 10_000.0), ("B", 20.0, 10_000.0)])


def test_redated_invoice_restates_old_and_new_months(spark, tmp_path):
    history = [make_sale("2023-11-05"), make_sale("2023-12-05", invoice="2")]
    new_month_fields = {"time": "2024-01-05", "price": 4.0}
    same_month_fields = {"time": "2023-12-06", "invoice": "2"}
    corrections = [
        make_correction("2024-03-01", **new_month_fields),
        make_correction("2024-03-01", **same_month_fields),
    ]
    data_dir = samples.write_dataset(
        tmp_path, transaction_history=history, invoice_corrections=corrections
    )
    assert_same_rows(
        queries.restated_revenue(spark, data_dir),
        [(NOV, 10.0, 0.0, -10.0), (JAN, 0.0, 4.0, 4.0)],
    )


def test_row_can_fail_multiple_data_quality_checks(spark):
    # This row deliberately violates almost every check.
    invalid_row = ("c1", "nan", "", 0, datetime(2024, 1, 5), FEB, 0.0, 0.0002, 1, None)
    failures_df = quality.fact_data_tests(
        fact(spark, [make_sale(), invalid_row, invalid_row])
    ).select("test_name", "failed_rows")
    failed_checks = [
        "stock_code_present",
        "description_present",
        "country_present",
        "quantity_positive",
    ]
    failed_checks += [
        "unit_price_positive",
        "not_cancelled",
        "month_matches",
        "revenue_matches",
    ]
    assert_same_rows(
        failures_df,
        [
            *((name, 2) for name in failed_checks),
            ("invoice_no_present", 0),
            ("no_repeats", 1),
        ],
    )


def test_outlier_thresholds_are_exclusive(spark):
    def make_row(code, quantity, price):
        return (
            "1",
            code,
            "MUG",
            quantity,
            datetime(2024, 1, 5),
            JAN,
            price,
            1.0,
            1,
            "Aland",
        )

    valid_code_rows = [
        make_row("A", 0, 0.1),
        make_row("A", 0, 0.1),
        make_row("A", 0, 0.3),
        make_row("A", 0, 0.019),
    ]
    valid_code_rows += [
        make_row("A", 100, 2.0),
        make_row("A", 101, 0.3),
        make_row("B", 9999, 9999.0),
    ]
    missing_code_rows = [
        make_row("nan", 1, 1.0),
        make_row("nan", 1, 1.0),
        make_row("nan", 9999, 9999.0),
    ]
    outliers_df = quality.outlying_lines(
        fact(spark, valid_code_rows + missing_code_rows)
    )
    actual_df = outliers_df.select(
        "quantity",
        "median_quantity",
        "median_price",
        "quantity_outlier",
        "price_outlier",
    )
    assert_same_rows(
        actual_df, [(0, 0.0, 0.2, False, True), (101, 0.0, 0.2, True, False)]
    )
