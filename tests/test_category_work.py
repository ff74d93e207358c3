"""Category training shuffles each order line a fixed number of times, regardless of product description length."""

from tests.support import (
    assert_same_rows,
    effort,
    fact,
    create_df,
    collect_rows,
    make_sale,
)
from tillbook.models import categories
from tillbook.operators import spreading
from tillbook.sources.scratch import Workspace


def test_word_lifts_do_not_shuffle_one_row_per_word_occurrence(spark):
    product_words = [
        (code, f"{code[0]}{i}") for code in ("A1", "A2", "B1", "B2") for i in range(50)
    ]
    order_items = [
        (order_id, 1, 1, f"{'AB'[order_id % 2]}{i}", 2)
        for order_id in range(2000)
        for i in (1, 2)
    ]
    order_items = create_df(
        spark,
        order_items,
        "invoice_no int, invoice_month int, customer_id int, stock_code string, size long",
    )
    with effort(spark) as job_metrics:
        lifts = collect_rows(
            categories._compute_word_lifts(
                create_df(spark, product_words, "stock_code string, word string"),
                order_items,
            )
        )
    assert_same_rows(
        lifts, {(word, round(2001 / 1001, 6)) for _, word in product_words}
    )
    assert 0 < job_metrics.shuffled_rows < 4 * 4000


def test_order_sizes_are_computed_with_bounded_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    fact_df = fact(
        spark,
        [
            make_sale(invoice=str(order_id), code=str(code))
            for order_id in range(1000)
            for code in range(20)
        ],
    )
    with effort(spark) as job_metrics, Workspace(spark) as workspace:
        assert collect_rows(
            categories._get_order_items(fact_df, workspace).groupBy("size").count()
        ) == [(20, 20_000)]
    assert 0 < job_metrics.task_rows < 2000 and job_metrics.shuffled_rows < 25_000


def test_order_size_counts_distinct_products_for_bulk_and_regular_orders(
    spark, monkeypatch
):
    monkeypatch.setattr(categories, "_ORDINARY_ORDER", 3)
    orders = ["AAAA", "AABCD", "AAB", "C"]
    fact_df = fact(
        spark,
        [
            make_sale(invoice=order, code=code)
            for order in orders
            for code in [*order, "nan"]
        ],
    )
    with Workspace(spark) as workspace:
        order_items = categories._get_order_items(fact_df, workspace).select(
            "invoice_no", "stock_code", "size"
        )
        assert_same_rows(
            order_items,
            [
                *(("AABCD", code, 4) for code in "ABCD"),
                *(("AAB", code, 2) for code in "AB"),
            ],
        )
