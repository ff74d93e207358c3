import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    split,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tillbook.llm.mixing import mix_sources, plan_mix

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def collect_mix_plan(spark, token_counts: list[int], **kwargs) -> list:
    return sorted(
        plan_mix(
            create_df(spark, enumerate(token_counts), "source int, tokens long"),
            **kwargs,
        ).collect()
    )


def relative_entropy(weights: list[float]) -> float:
    return -sum(weight * math.log(weight) for weight in weights) / math.log(
        len(weights)
    )


def test_exponent_achieves_target_entropy(spark):
    mix_plan = collect_mix_plan(
        spark, [900, 100, 0], target_entropy=relative_entropy([0.75, 0.25]), budget=1001
    )
    assert [(row.exponent, row.weight) for row in mix_plan] == [
        pytest.approx((0.5, 0.75)),
        pytest.approx((0.5, 0.25)),
    ]
    assert [row.quota for row in mix_plan] == [750, 250]


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    large_source, small_source = collect_mix_plan(
        spark, [900, 100], target_entropy=1.0, max_epochs=2.5
    )
    assert (
        small_source.exponent == pytest.approx(0.5)
        and small_source.quota in (249, 250)
        and large_source.quota == 750
    )


@pytest.mark.parametrize(
    ("tokens", "target", "quotas"),
    [
        ([60, 40], 0.5, [60, 40]),
        ([70, 30], 1.0, [50, 50]),
        ([9], 1.0, [9]),
        ([5, 5], 1.0, [5, 5]),
    ],
)
def test_quotas_for_boundary_cases(spark, tokens, target, quotas):
    assert [
        row.quota for row in collect_mix_plan(spark, tokens, target_entropy=target)
    ] == quotas


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="max_epochs"):
        collect_mix_plan(spark, [10, 10], budget=41, max_epochs=2)


def test_quotas_are_filled_evenly_and_deterministically(spark):
    rng = random.Random(1)
    sources = ["web"] * 1700 + ["books"] * 250 + [None] * 50
    rows = [
        (doc_id, "word " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA)
    token_totals_df = docs.groupBy("source").agg(
        F.sum(F.length("text") / 5).cast("long").alias("tokens")
    )
    sampled_rows = mix_sources(docs, max_epochs=10, block_tokens=300).collect()

    for source_plan in plan_mix(token_totals_df, max_epochs=10).collect():
        source_rows = sorted(
            (row for row in sampled_rows if row.source == source_plan.source),
            key=lambda row: row.position,
        )
        assert (
            source_plan.quota - 40
            < sum(row.n_tokens for row in source_rows)
            <= source_plan.quota
        )
        sample_counts = Counter(row.doc_id for row in source_rows)
        full_epochs = source_plan.quota // source_plan.tokens
        assert {
            sample_counts[doc_id]
            for doc_id, _, source in rows
            if source == source_plan.source
        } == {full_epochs, full_epochs + 1}
        end_offsets = [
            round(row.position * source_plan.quota) + row.n_tokens
            for row in source_rows
        ]
        assert [round(row.position * source_plan.quota) for row in source_rows] == [
            0,
            *end_offsets[:-1],
        ]
        if full_epochs > 1:
            assert [row.doc_id for row in source_rows if row.epoch == 0] != [
                row.doc_id for row in source_rows if row.epoch == 1
            ]

    assert_same_rows(
        mix_sources(docs.repartition(5), max_epochs=10, block_tokens=300),
        map(tuple, sampled_rows),
    )
    assert set(
        collect_rows(mix_sources(docs, max_epochs=10, block_tokens=300, seed=1))
    ) != set(map(tuple, sampled_rows))


def test_edge_case_rows_column_name_collisions_and_plan_without_python_udfs(spark):
    rows = [
        (doc_id, text, "only")
        for doc_id, text in [
            *enumerate(EDGE_CASE_TEXTS),
            (3, "one"),
            (None, "w " * 200_000),
        ]
    ]
    docs = with_extra_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "epoch", "size", "block", "row"
    )
    mixed_df = mix_sources(docs)
    expected = [
        (*row, "a.b `c`", "size", "block", "row", len(split(row[1])), 0)
        for row in rows
        if split(row[1])
    ]
    assert_same_rows(mixed_df.drop("position"), expected)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(mixed_df)
    )


@pytest.mark.parametrize("table", [[], [(1, None, "web")]])
def test_input_without_tokens_produces_empty_mix(spark, table):
    assert (
        mix_sources(create_df(spark, table, DOCUMENT_SCHEMA), budget=100).collect()
        == []
    )
