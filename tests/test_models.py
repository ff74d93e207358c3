"""Test that models beat naive baselines on holdout months, avoid data leakage, and handle edge cases."""

import random
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.samples import make_edge_case_history
from tests.support import assert_same_rows, fact, collect_rows, make_sale
from tillbook.models import categories, customer_outlook, forecast, recommend, segments
from tillbook.sources.dataset import history

# (backtest function, start of its holdout period in the sample history, label column)
BACKTESTS = [
    (customer_outlook.backtest_customer_value, date(2024, 7, 1), "actual_revenue"),
    (customer_outlook.backtest_retention, date(2024, 12, 1), "retained"),
    (forecast.backtest_country_revenue, date(2024, 10, 1), "actual_revenue"),
    (recommend.backtest_recommendations, date(2024, 10, 1), "bought"),
]


@pytest.fixture(scope="module")
def shop(spark, datasets):
    return history(spark, datasets / "sf0.1")


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_customer_value_model_beats_past_revenue_baseline(shop):
    result = customer_outlook.backtest_customer_value(shop).toPandas()
    rank_corr = result.rank().corr().actual_revenue
    assert rank_corr.predicted_revenue > rank_corr.past_revenue + 0.1
    assert result.predicted_revenue.sum() == pytest.approx(
        result.actual_revenue.sum(), rel=0.3
    )


def test_retention_model_beats_recent_orders_baseline(shop):
    result = customer_outlook.backtest_retention(shop).toPandas()
    baseline_auc = roc_auc(result.recent_orders, result.retained)
    assert roc_auc(result.probability, result.retained) > baseline_auc
    assert result.probability.mean() == pytest.approx(result.retained.mean(), abs=0.15)


def test_forecast_beats_twelve_month_mean_baseline(shop):
    result = forecast.backtest_country_revenue(shop).toPandas()
    errors = (
        result[["forecast_revenue", "baseline_revenue"]]
        .sub(result.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_revenue < 0.9 * errors.baseline_revenue


def test_order_volume_forecast_scales_seasonality_to_current_level():
    order_volume = {
        month: (300 if month % 12 == 10 else 100) * (1 + month // 12)
        for month in range(22)
    }
    assert forecast.forecast_order_volume(
        order_volume, as_of=21, month=22
    ) == pytest.approx(600)
    assert forecast.forecast_order_volume({20: 10, 21: 30}, as_of=21, month=22) == 20
    assert forecast.forecast_order_volume({1: 10}, as_of=21, month=22) == 0


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(shop):
    result = recommend.backtest_recommendations(shop).collect()
    purchases_df = shop.where("stock_code <> 'nan'").select("customer_id", "stock_code")
    train_pairs = set(
        collect_rows(purchases_df.where("invoice_month < '2024-10-01'").distinct())
    )
    holdout_pairs = set(
        collect_rows(purchases_df.where("invoice_month > '2024-10-01'").distinct())
    )

    buyer_counts = pd.Series([code for _, code in train_pairs]).value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda code: (-buyer_counts[code], code)
    )
    customers = {customer for customer, _ in train_pairs}
    baseline_pairs = [
        pair
        for customer in customers
        for pair in islice(
            (
                (customer, code)
                for code in best_sellers
                if (customer, code) not in train_pairs
            ),
            10,
        )
    ]
    recommended_pairs = {(row.customer_id, row.stock_code) for row in result}
    assert len(result) == len(recommended_pairs - train_pairs) == len(baseline_pairs)
    assert (
        sum(row.bought for row in result)
        == len(recommended_pairs & holdout_pairs)
        >= 1.2 * len(holdout_pairs.intersection(baseline_pairs))
    )


def test_recommendations_rank_by_cooccurrence_then_popularity_until_candidates_are_exhausted(
    spark,
):
    cooccurring_sales = [
        make_sale(customer=customer_id, code=code)
        for customer_id in range(10)
        for code in "AB"
    ]
    popular_sales = [
        make_sale(customer=customer_id, code="Z") for customer_id in range(100, 200)
    ]
    all_product_sales = [
        make_sale(customer=98, invoice=code, code=code) for code in "ABZ"
    ]
    fact_df = fact(
        spark,
        [
            *cooccurring_sales,
            *popular_sales,
            *all_product_sales,
            make_sale(customer=99, code="A"),
            make_sale(customer=99, code="nan"),
        ],
    )
    assert_same_rows(
        recommend.recommend_products(fact_df).where("customer_id IN (98, 99)"),
        [(99, 1, "B"), (99, 2, "Z")],
    )


@pytest.mark.parametrize(("backtest", "first_held_out", "outcome"), BACKTESTS)
def test_predictions_are_independent_of_holdout_data_and_partitioning(
    spark, datasets, backtest, first_held_out, outcome
):
    fact_df = history(spark, datasets / "sf0.01")
    altered_holdout_df = fact_df.where(F.col("invoice_month") < first_held_out).union(
        fact(spark, [make_sale("2024-12-05", 1e6)])
    )
    assert_same_rows(
        backtest(altered_holdout_df.repartition(3)).drop(outcome),
        backtest(fact_df).drop(outcome),
    )


@pytest.mark.parametrize(
    "sales",
    [
        make_edge_case_history(),
        [make_sale("2023-01-05"), make_sale("2023-11-05"), make_sale("2023-12-05")],
    ],
)
def test_predictions_are_bounded_on_edge_case_or_sparse_data(spark, sales):
    fact_df = fact(spark, sales)
    for result_df, column, upper_bound in [
        (customer_outlook.backtest_customer_value(fact_df), "predicted_revenue", 1e12),
        (customer_outlook.backtest_retention(fact_df), "probability", 1.0),
        (forecast.backtest_country_revenue(fact_df), "forecast_revenue", 1e12),
        (segments.customer_segments(fact_df), "segment", 5),
    ]:
        values = [row[column] for row in result_df.collect()]
        assert values and all(0 <= value <= upper_bound for value in values)


def test_recommendations_and_categories_are_complete_on_edge_case_data(spark):
    fact_df = fact(spark, make_edge_case_history())
    purchased_pairs = set(
        collect_rows(
            fact_df.where("stock_code <> 'nan'").select("customer_id", "stock_code")
        )
    )
    recommendations = collect_rows(recommend.recommend_products(fact_df))
    expected_positions = [
        (customer, position)
        for customer in {customer for customer, _ in purchased_pairs}
        for position in range(1, 11)
    ]
    assert_same_rows([row[:2] for row in recommendations], expected_positions)
    assert len(
        {(customer, code) for customer, _, code in recommendations if code != "nan"}
        - purchased_pairs
    ) == len(recommendations)

    categorised_df = categories.with_category_totals(
        categories.categorise_products(fact_df)
    )
    assert_same_rows(
        categorised_df.select("stock_code", "total_revenue"),
        fact_df.groupBy("stock_code").sum("line_revenue"),
    )


def test_segments_have_lower_inertia_than_revenue_quintiles(shop):
    result = (
        segments.customer_segments(shop)
        .toPandas()
        .sort_values(["total_revenue", "customer_id"])
    )
    assert result.groupby(
        "segment"
    ).total_revenue.mean().sort_values().index.tolist() == [1, 2, 3, 4, 5]

    features = np.log1p(result[["recency_months", "order_count", "total_revenue"]])
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(result.segment).mean().to_numpy()
    nearest_segment = 1 + ((features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    ).argmin(axis=1)
    assert (nearest_segment == result.segment).mean() >= 0.95

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(result.segment) < compute_inertia(
        5 * np.arange(len(result)) // len(result)
    )


def test_categorisation_recovers_synthetic_categories(spark):
    rng = random.Random(4)
    nouns = {
        "K": ["JUG", "BOWL", "LADLE", "TEAPOT"],
        "T": ["KITE", "DRUM", "PUZZLE", "DOLL"],
        "G": ["RAKE", "HOSE", "SPADE", "SEEDS"],
    }
    colours = ["RED", "BLUE"]
    product_ranges = [
        [
            (
                f"{prefix}{letter}{noun}",
                f"{prefix}{letter}IA {rng.choice(colours)} {noun}",
            )
            for noun in nouns[prefix]
        ]
        for prefix in nouns
        for letter in "ABCDEFGHIJ"
    ]
    product_ranges[0].append(("K without words", None))
    sales = [
        make_sale(invoice=str(order_id), code=code, description=description)
        for order_id in range(600)
        for code, description in rng.sample(rng.choice(product_ranges), 3)
    ]
    categorised_df = categories.categorise_products(
        fact(spark, [*sales, make_sale(code="nan"), make_sale(code="X", invoice="x")])
    )

    assignments = {
        (row.stock_code[0], row.category) for row in categorised_df.collect()
    }
    assert {
        ("n", categories.UNCATEGORISED),
        ("X", categories.UNCATEGORISED),
    } < assignments
    assert len(assignments) == 5 and len({category for _, category in assignments}) == 4
    totals_df = categories.revenue_by_category(categorised_df).agg(
        F.sum("category_revenue"), F.sum("category_share")
    )
    assert collect_rows(totals_df) == [pytest.approx((10.0 * (len(sales) + 2), 1.0))]


def test_category_is_detected_from_rare_terms_in_large_vocabulary(spark):
    def make_word(index):
        return "".join(chr(ord("A") + int(digit)) for digit in f"{index:05d}")

    def make_product_range_sales(prefix, descriptions):
        products = [
            (f"{prefix}{i}", f"{prefix}IA {description}")
            for i, description in enumerate(descriptions)
        ]
        invoices = [f"{prefix}{i}" for i in range(5)]
        return [
            make_sale(invoice=invoice, code=code, description=text)
            for invoice in invoices
            for code, text in products
        ]

    long_descriptions = [
        " ".join(map(make_word, range(offset, 10_500, 3))) for offset in range(3)
    ]
    sales = [
        sale
        for letter in "ABCD"
        for sale in make_product_range_sales(f"W{letter}", long_descriptions)
    ]
    sales += [
        sale
        for letter in "AB"
        for sale in make_product_range_sales(
            f"R{letter}", ["ZITHER", "ZURNA", "ZHALEIKA"]
        )
    ]
    assignments = {
        (row.stock_code[0], row.category)
        for row in categories.categorise_products(fact(spark, sales)).collect()
    }
    assert len(assignments) == 2 and ("R", "zhaleika / zither / zurna") in assignments


def test_large_order_counts_once_when_categorising_product_without_description(spark):
    def make_order(invoice, prefix, nouns, copies=1):
        products = [
            (f"{prefix}{noun}{i}", f"{prefix}IA {noun}")
            for noun in nouns
            for i in range(copies)
        ]
        return [
            make_sale(invoice=invoice, code=code, description=text)
            for code, text in [*products, ("?", None)]
        ]

    sales = [
        *make_order("1", "KA", ["JUG", "BOWL"]),
        *make_order("2", "KB", ["JUG", "BOWL"]),
        *make_order("3", "KC", ["JUG", "BOWL"]),
    ]
    sales += [
        *make_order("4", "TA", ["KITE", "DRUM"]),
        *make_order("5", "TB", ["KITE", "DRUM"], copies=5000),
    ]
    category_by_code = dict(
        collect_rows(
            categories.categorise_products(fact(spark, sales)).drop("total_revenue")
        )
    )
    assert (
        category_by_code["?"]
        == category_by_code["KAJUG0"]
        != category_by_code["TBKITE0"]
    )


def test_retention_model_fits_small_training_set(spark):
    repeat_sales = [make_sale(f"2024-0{month}-05", customer=1) for month in range(1, 7)]
    one_time_sales = [
        make_sale(f"2024-0{month}-05", customer=10 + month) for month in range(1, 7)
    ]
    predictions_df = customer_outlook.predict_retention(
        fact(spark, repeat_sales + one_time_sales)
    )
    probabilities = dict(
        collect_rows(predictions_df.select("customer_id", "probability"))
    )
    assert 1 > probabilities[1] > 0.5 > probabilities[16] > 0
