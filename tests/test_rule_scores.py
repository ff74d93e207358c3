"""Test that recommendations match brute-force rule scoring at a fraction of the cost."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, effort, create_df, collect_rows
from tillbook.models.rule_scores import ScoringLimits, top_suggestions
from tillbook.sources.scratch import Workspace

RANKING_COLUMNS = ("customer_id", "position", "rank")


@pytest.mark.parametrize(
    "limits",
    [
        ScoringLimits(),
        ScoringLimits(first_rules=1),
        ScoringLimits(12, owned_products=8),
    ],
)
def test_recommendations_are_exact_regardless_of_scoring_limits(spark, limits):
    rng, products = random.Random(3), range(1, 61)
    rules = [
        (antecedent, consequent, rng.choice([1, 1, 2, 3, 5, 8, 40, 41, 300]))
        for antecedent in products[:55]
        for consequent in rng.sample(products, rng.choice([2, 10, 50]))
        if consequent != antecedent
    ]
    purchases_by_customer = {
        customer: {product: rng.randint(1, 3) for product in rng.sample(products, size)}
        for customer, size in enumerate([1, 2, 5, 8, 20, 58, 60] * 30)
    }
    expected = []
    for customer, purchases in purchases_by_customer.items():
        scores = Counter()
        for antecedent, consequent, strength in rules:
            if antecedent in purchases and consequent not in purchases:
                scores[consequent] += purchases[antecedent] * strength
        top_k = sorted((-score, consequent) for consequent, score in scores.items())[:5]
        expected += [
            (customer, position, consequent)
            for position, (_, consequent) in enumerate(top_k, start=1)
        ]

    customer_products = [
        (customer, *purchase)
        for customer, purchases in purchases_by_customer.items()
        for purchase in purchases.items()
    ]
    customer_products = create_df(
        spark, customer_products, "customer_id bigint, rank int, purchases bigint"
    )
    with Workspace(spark) as workspace:
        result_df = top_suggestions(
            customer_products,
            create_df(spark, rules, "rank int, suggestion int, strength int"),
            5,
            workspace,
            limits,
        )
        assert_same_rows(result_df.select(*RANKING_COLUMNS), expected)


def test_weak_rules_of_best_seller_are_pruned_to_limit_shuffle(spark):
    ids_df = spark.range(2, 2002)
    best_seller = F.lit(1).alias("rank")
    purchases_df = ids_df.select(
        F.col("id").alias("customer_id"), best_seller, F.lit(1).alias("purchases")
    )
    rules_df = ids_df.select(
        best_seller, F.col("id").alias("suggestion"), F.col("id").alias("strength")
    )
    with effort(spark) as job_metrics, Workspace(spark) as workspace:
        actual = collect_rows(
            top_suggestions(purchases_df, rules_df, 1, workspace).select(
                *RANKING_COLUMNS
            )
        )
    assert_same_rows(actual, [(customer, 1, 2001) for customer in range(2, 2002)])
    assert 0 < job_metrics.shuffled_rows < 2000 * 2000 / 100
