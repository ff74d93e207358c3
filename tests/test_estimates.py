"""Compare approximate aggregates with exact results, at a cardinality high enough to exceed sketch capacity."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.samples import make_edge_case_history
from tests.support import assert_same_rows, fact, create_df, collect_rows
from tillbook.operators import estimates
from tillbook.operators.metrics import customer_monthly_active, customer_spend
from tillbook.operators.selection import Selection
from tillbook.schema import SELECTION_SCHEMA

SELECTIONS = [
    Selection(),
    Selection(date(2024, 2, 1), None, ["Aland", "Aland", None]),
    Selection(None, date(2023, 12, 1), ["nan", ""]),
    Selection(date(2030, 1, 1)),
]


@pytest.fixture(scope="module")
def lines(spark):
    row_id = F.col("id")
    synthetic_df = spark.range(300_000).select(
        F.floor(row_id / 3).cast("string").alias("invoice_no"),
        F.when(row_id % 3 == 0, date(2024, 1, 31))
        .otherwise(date(2024, 2, 29))
        .alias("invoice_month"),
        F.when(row_id % 4 > 0, "Aland").alias("country"),
        F.when(row_id % 5 < 2, 1)
        .otherwise(F.pmod(F.xxhash64(row_id), 120_000))
        .alias("customer_id"),
        (1 + F.pmod(F.hash(row_id), 5000) / 100).alias("line_revenue"),
    )
    return synthetic_df.unionByName(
        fact(spark, make_edge_case_history()), allowMissingColumns=True
    )


def test_approx_monthly_active_is_within_tolerance_and_ignores_order_and_duplicates(
    lines,
):
    estimated = collect_rows(estimates.approx_monthly_active(lines).drop("line_count"))
    assert dict(estimated) == pytest.approx(
        dict(collect_rows(customer_monthly_active(lines))), rel=0.03
    )
    assert_same_rows(
        estimates.approx_monthly_active(lines.union(lines).repartition(5)).drop(
            "line_count"
        ),
        estimated,
    )


def test_sketches_have_bounded_size_and_approximate_counts_per_selection(spark, lines):
    sketches_df = estimates.market_sketches(lines)
    assert sketches_df.agg(F.max(F.length("customers"))).first()[0] < 132_000

    selection_rows = [
        (i, selection.start, selection.end, selection.countries)
        for i, selection in enumerate(SELECTIONS)
    ]
    results = sorted(
        collect_rows(
            estimates.counts_from_sketches(
                sketches_df, create_df(spark, selection_rows, SELECTION_SCHEMA)
            )
        )
    )
    for (_, line_count, *distinct_counts), selection in zip(
        results, SELECTIONS, strict=True
    ):
        exact_counts = (
            selection.apply(lines)
            .agg(F.count("*"), *map(F.count_distinct, ("customer_id", "invoice_no")))
            .first()
        )
        assert line_count == exact_counts[0]
        assert distinct_counts == pytest.approx(exact_counts[1:], rel=0.03)


def test_approx_percentiles_are_within_rank_error_tolerance(lines):
    sorted_spend = sorted(row.total_revenue for row in customer_spend(lines).collect())
    estimated = collect_rows(estimates.approx_clv_quantiles(lines))
    assert [percentile for percentile, _, _ in estimated] == [25, 50, 75, 90, 99]
    for percentile, customer_count, estimate in estimated:
        min_rank, max_rank = (
            math.floor((percentile / 100 + rank_error) * len(sorted_spend))
            for rank_error in (-0.002, 0.002)
        )
        assert customer_count == len(sorted_spend)
        assert sorted_spend[min_rank] <= estimate <= sorted_spend[max_rank]
