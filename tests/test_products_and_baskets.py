import random
from collections import Counter
from datetime import date
from itertools import combinations, pairwise

import pytest

from tests.support import (
    assert_same_rows,
    effort,
    fact,
    create_df,
    collect_rows,
    make_sale,
)
from tillbook.operators import baskets, products, spreading
from tillbook.operators.components import connected_components


@pytest.fixture(scope="module")
def orders():
    """Return small orders skewed towards a best seller, a few bulk orders, and one order with every product."""
    rng = random.Random(5)
    catalogue = [f"P{i:02}" for i in range(40)]
    weights = [1 / rank for rank in range(1, 41)]
    small_orders = [
        rng.choices(catalogue, weights, k=rng.randint(1, 5)) for _ in range(150)
    ]
    bulk_orders = [rng.sample(catalogue, rng.choice([15, 15, 25])) for _ in range(7)]
    return [*small_orders, *bulk_orders, catalogue, ["nan"], ["nan", "P00"]]


def create_order_lines(spark, orders):
    return fact(
        spark,
        [
            make_sale(invoice=str(order_id), code=code)
            for order_id, codes in enumerate(orders)
            for code in codes
        ],
    )


def count_itemsets(orders, size):
    return Counter(
        itemset
        for codes in orders
        for itemset in combinations(sorted(set(codes) - {"nan"}), size)
    )


@pytest.mark.parametrize(
    ("min_orders", "limits"),
    [
        (4, baskets.PairCountingLimits()),
        (4, baskets.PairCountingLimits(shard_lines=5)),
        (4, baskets.PairCountingLimits(basket_lines=30)),
        (4, baskets.PairCountingLimits(basket_lines=6, shard_lines=20)),
        (1, baskets.PairCountingLimits(basket_lines=2)),
    ],
)
def test_pair_metrics_are_exact_regardless_of_counting_limits(
    spark, orders, min_orders, limits
):
    item_counts = {code: count for (code,), count in count_itemsets(orders, 1).items()}
    expected = [
        (
            a,
            b,
            count,
            count / item_counts[a],
            count / item_counts[b],
            count / item_counts[a] / (item_counts[b] / len(orders)),
        )
        for (a, b), count in count_itemsets(orders, 2).items()
        if count >= min_orders
    ]
    assert_same_rows(
        baskets.products_bought_together(
            create_order_lines(spark, orders), min_orders, limits
        ),
        expected,
    )


def test_pair_counting_bounds_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10_000)
    rng = random.Random(2)
    catalogue = [f"P{i:03}" for i in range(400)]
    orders = [rng.sample(catalogue, 40) for _ in range(500)]
    with effort(spark) as job_metrics:
        pairs = collect_rows(
            baskets.products_bought_together(
                create_order_lines(spark, orders).coalesce(1), 14
            )
        )
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(orders, 2).items()
        if count >= 14
    ]
    assert_same_rows([pair[:3] for pair in pairs], expected)
    assert expected and 0 < job_metrics.task_rows < 2000


def test_frequent_itemsets_of_all_sizes_meet_count_and_support_thresholds(
    spark, orders
):
    orders = [*orders[:150], *[list("UVWXYZ")] * 7, *[["nan", "U", "P00"]] * 43]
    expected = [
        (list(codes), size, count, count / 200)
        for size in range(2, 7)
        for codes, count in count_itemsets(orders, size).items()
        if count >= 7
    ]
    assert_same_rows(
        baskets.frequent_product_sets(create_order_lines(spark, orders), 3, 0.035),
        expected,
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain_nodes = random.Random(9).sample(range(300), 300)
    hub_edges = [(2000, spoke) for spoke in range(1000, 1200)]
    edges = [
        *pairwise(chain_nodes),
        *hub_edges,
        (5001, 5002),
        (5002, 5000),
        (5000, 5001),
        (5000, 5001),
        (9000, 9000),
    ]
    components = {
        0: range(1, 300),
        1000: [*range(1001, 1200), 2000],
        5000: [5001, 5002],
    }
    expected = [
        (node, component_id)
        for component_id, nodes in components.items()
        for node in nodes
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "one int, other int")), expected
    )


def test_product_starting_on_abc_boundary_gets_next_class(spark):
    fact_df = fact(
        spark,
        [
            make_sale(code=code, revenue=revenue)
            for code, revenue in zip("PQRS", [0.35, 0.21, 0.105, 0.035])
        ],
    )
    assert_same_rows(
        products.product_abc_classes(fact_df).select("stock_code", "abc_class"),
        zip("PQRS", "AABC"),
    )


def test_price_history_spans_months_without_sales_and_starts_new_period_when_price_reverts(
    spark,
):
    prices = [
        ("2024-01", 2),
        ("2024-04", 2),
        ("2024-06", 2),
        ("2024-06", 3),
        ("2024-09", 2),
    ]
    expected = [
        ("A", date(2024, 1, 1), date(2024, 5, 31), 2.0, 2),
        ("A", date(2024, 6, 1), date(2024, 8, 31), 3.0, 1),
        ("A", date(2024, 9, 1), None, 2.0, 1),
    ]
    fact_df = fact(spark, [make_sale(f"{month}-10", price) for month, price in prices])
    assert_same_rows(products.product_price_history(fact_df), expected)
