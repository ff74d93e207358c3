"""Test distributed ranks, quantiles and row numbers against in-memory reference results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_rows
from tillbook.operators import ranking


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def amounts():
    """Return skewed amounts: a third identical, a third in a few buckets, and the rest of mixed sign and magnitude."""
    rng = random.Random(3)
    clustered = [round(rng.uniform(5000, 5010), 2) for _ in range(400)]
    dispersed = [
        round(rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 5), 4) for _ in range(399)
    ]
    return rng.sample([7.5] * 400 + clustered + dispersed + [0.0], 1200)


def test_revenue_rank_matches_reference(spark, amounts):
    ranked_df = ranking.with_revenue_rank(
        create_df(spark, enumerate(amounts), "id int, total_revenue double")
    )
    expected = [
        (row_id, amount, 1 + sum(other > amount for other in amounts))
        for row_id, amount in enumerate(amounts)
    ]
    assert_same_rows(ranked_df, expected)


def test_exact_quantiles_handles_any_group_size_and_null_key(spark, amounts):
    groups = {
        "all": amounts,
        None: amounts[:101],
        "pair": amounts[:2],
        "single": amounts[:1],
    }
    df = create_df(
        spark,
        [(name, amount) for name in groups for amount in groups[name]],
        "name string, amount double",
    )
    probabilities = {
        "least": 0.0,
        "low": 0.07,
        "middle": 0.5,
        "high": 0.99,
        "most": 1.0,
    }
    expected = [
        (name, len(group), *np.quantile(group, list(probabilities.values())).tolist())
        for name, group in groups.items()
    ]
    assert_same_rows(
        ranking.exact_quantiles(df, "amount", probabilities, ["name"]), expected
    )


def test_median_of_empty_input_is_null(spark):
    assert collect_rows(
        ranking.exact_quantiles(
            create_df(spark, [], "amount double"), "amount", {"median": 0.5}
        )
    ) == [(0, None)]


def test_row_numbers_and_running_totals_continue_across_partitions(spark, amounts):
    df = create_df(spark, enumerate(amounts), "id int, amount double")
    sorted_rows = sorted(enumerate(amounts), key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(amount for _, amount in sorted_rows))
    expected = [
        (*row, i + 1, len(amounts), running_totals[i], running_totals[-1])
        for i, row in enumerate(sorted_rows)
    ]
    assert_same_rows(
        ranking.with_position(
            df, [F.desc("amount"), F.asc("id")], running_total="amount"
        ),
        expected,
    )
