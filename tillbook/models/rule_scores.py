"""Exact top-k scoring of association rules per customer, without evaluating every rule for every buyer.

A best seller has rules for much of the catalogue and is purchased by most customers, so evaluating all rules costs
O(customers * products). Nearly all of those rules are weak. As in the threshold algorithm (Fagin et al., 2003), only
each product's strongest rules are evaluated, and the strength of the next rule is an upper bound on each remaining one.
Weak rules are then looked up only for candidates whose position they could change. Customers for whom the bounds are
inconclusive are rescored with more rules, and eventually with all of them.

Products are identified by their popularity ``rank`` in this module, including in the ``suggestion`` column.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.operators.joins import skew_aware_join
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.spreading import repartition_for_rows, partition_count
from tillbook.sources.scratch import Workspace

_DEPTH_GROWTH_FACTOR = 16
_RULES_PER_ROW = 4_096
_INT64_LIST_TYPE = pa.list_(pa.int64())
_CANDIDATE_SCHEMA = pa.schema(
    {
        "customer_id": pa.int64(),
        "suggestion": pa.int64(),
        "score": pa.int64(),
        "rank": _INT64_LIST_TYPE,
        "purchases": _INT64_LIST_TYPE,
    }
)


@dataclass(frozen=True)
class ScoringLimits:
    """Performance tuning settings for scoring. They do not affect the result."""

    # Maximum number of rules evaluated per product in the first pass.
    first_rules: int = 256
    # Customers with more distinct purchased products than this are scored across multiple tasks.
    owned_products: int = 20_000


def _with_strength_thresholds(rules: DataFrame, depth: int) -> DataFrame:
    """Add ``ceiling``, a per-product strength threshold that at most ``depth`` of the product's rules exceed."""
    cutoff_rules = top_n_per_group(
        rules, [F.desc("strength")], depth + 1, ["rank"]
    ).where(F.col("position") > depth)
    thresholds = cutoff_rules.select("rank", F.col("strength").alias("ceiling"))
    return skew_aware_join(rules, thresholds, ["rank"], "left").fillna({"ceiling": 0})


def _generate_candidates(
    purchased: DataFrame, rules: DataFrame, depth: int, count: int
) -> DataFrame:
    """Return each customer's top-``count`` candidates, with a partial ``score`` from the rules above the threshold.

    Candidates with an ambiguous position list the ``rank`` and ``purchases`` of the purchased products that also have
    weak rules. If weak rules alone could put a product in a customer's top ``count``, that customer gets a single row
    with a null ``suggestion``.
    """

    def select_candidates(
        ranks, purchases, thresholds, source_indices, suggestions, strengths
    ):
        product_indices, products = pd.factorize(np.concatenate([ranks, suggestions]))
        max_weak_score = purchases @ thresholds
        lower_bounds, upper_bounds = np.zeros(len(products), np.int64), np.full(
            len(products), max_weak_score
        )
        np.add.at(
            lower_bounds,
            product_indices[len(ranks) :],
            purchases[source_indices] * strengths,
        )
        np.add.at(
            upper_bounds,
            product_indices[len(ranks) :],
            purchases[source_indices] * (strengths - thresholds[source_indices]),
        )
        candidates, lower_bounds, upper_bounds = (
            values[len(ranks) :] for values in (products, lower_bounds, upper_bounds)
        )

        cutoff = (
            np.partition(lower_bounds, -count)[-count]
            if len(candidates) >= count > 0
            else 0
        )
        if max_weak_score and max_weak_score >= cutoff:
            return [(None, None, [], [])]
        selected = np.flatnonzero(upper_bounds >= cutoff)
        selected = selected[
            np.lexsort((candidates[selected], -lower_bounds[selected]))
        ][: None if max_weak_score else count]
        candidates, lower_bounds, upper_bounds = (
            candidates[selected],
            lower_bounds[selected],
            upper_bounds[selected],
        )
        overlaps = np.searchsorted(
            np.sort(lower_bounds), upper_bounds, "right"
        ) - np.searchsorted(np.sort(upper_bounds), lower_bounds)
        weak_rule_sources = (
            ranks[thresholds > 0].tolist(),
            purchases[thresholds > 0].tolist(),
        )
        results = zip(candidates.tolist(), lower_bounds.tolist(), overlaps > 1)
        return [
            (suggestion, score, *(weak_rule_sources if is_ambiguous else ([], [])))
            for suggestion, score, is_ambiguous in results
        ]

    def score_block(purchase_table: pa.Table, rule_table: pa.Table) -> pa.Table:
        if not rule_table.num_rows:
            return _CANDIDATE_SCHEMA.empty_table()
        purchase_table, rule_table = purchase_table.sort_by(
            "customer_id"
        ), rule_table.sort_by("rank")
        ranks = purchase_table["rank"].to_numpy()
        purchases = purchase_table["purchases"].to_numpy()
        suggestions, strengths = (
            rule_table[name].combine_chunks() for name in ("suggestion", "strength")
        )
        offsets = np.append(0, suggestions.value_lengths().to_numpy().cumsum())
        suggestions = suggestions.flatten().to_numpy()
        strengths = strengths.flatten().to_numpy()

        row_starts, row_stops = (
            np.searchsorted(rule_table["rank"].to_numpy(), ranks, side)
            for side in ("left", "right")
        )
        thresholds = np.where(
            row_stops > row_starts, rule_table["ceiling"].to_numpy()[row_stops - 1], 0
        )
        end_offsets = offsets[row_stops]
        lengths = offsets[row_stops] - offsets[row_starts]

        results, customer_slice = [], slice(0)
        for customer in purchase_table["customer_id"].value_counts().to_pylist():
            customer_slice = slice(
                customer_slice.stop, customer_slice.stop + customer["counts"]
            )
            source_indices = np.repeat(
                np.arange(customer["counts"]), lengths[customer_slice]
            )
            rule_indices = (
                end_offsets[customer_slice] - lengths[customer_slice].cumsum()
            )[source_indices] + np.arange(len(source_indices))
            rows = select_candidates(
                ranks[customer_slice],
                purchases[customer_slice],
                thresholds[customer_slice],
                source_indices,
                suggestions[rule_indices],
                strengths[rule_indices],
            )
            results += [(customer["values"], *row) for row in rows]
        return (
            pa.table(list(zip(*results)), schema=_CANDIDATE_SCHEMA)
            if results
            else _CANDIDATE_SCHEMA.empty_table()
        )

    # Score customers in blocks so that a product's rules are shuffled once per block rather than once per buyer.
    num_blocks = partition_count(purchased.sparkSession, purchased.count())
    purchased = purchased.withColumn(
        "block", F.pmod(F.xxhash64("customer_id"), F.lit(num_blocks)).cast("int")
    )
    strong_rules = F.collect_list(
        F.when(F.col("strength") > F.col("ceiling"), F.struct("suggestion", "strength"))
    )
    rule_lists = rules.groupBy(
        "rank", "ceiling", F.col("suggestion") % math.ceil(depth / _RULES_PER_ROW)
    )
    rule_lists = rule_lists.agg(strong_rules.alias("rules")).select(
        "rank", "ceiling", "rules.suggestion", "rules.strength"
    )
    block_rules = purchased.select("block", "rank").distinct().join(rule_lists, "rank")
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references in the cogroup.
    grouped_purchases, grouped_rules = (
        side.toDF(*side.columns).repartitionById(num_blocks, "block").groupBy("block")
        for side in (purchased, block_rules)
    )
    return grouped_purchases.cogroup(grouped_rules).applyInArrow(
        score_block, from_arrow_schema(_CANDIDATE_SCHEMA)
    )


def _score_contributions(matched_rules: DataFrame) -> DataFrame:
    return matched_rules.select(
        "customer_id",
        "suggestion",
        (F.col("purchases") * F.col("strength")).alias("score"),
    )


def _score_all_suggestions(purchased: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the ``score`` of each customer's unpurchased suggestions by evaluating all rules."""
    rule_counts = rules.groupBy("rank").count()
    num_matches = (
        skew_aware_join(purchased, rule_counts, ["rank"])
        .agg(F.zeroifnull(F.sum("count")))
        .first()[0]
    )
    purchase_markers = purchased.select(
        "customer_id", F.col("rank").alias("suggestion"), F.lit(None).alias("score")
    )
    contributions = _score_contributions(
        skew_aware_join(purchased, rules, ["rank"])
    ).unionByName(purchase_markers)
    totals = repartition_for_rows(
        contributions, num_matches, "customer_id", "suggestion"
    ).groupBy("customer_id", "suggestion")
    totals = totals.agg(
        F.sum("score").alias("score"), F.every(F.isnotnull("score")).alias("new")
    )
    return totals.where("new").drop("new")


def top_suggestions(
    purchased: DataFrame,
    rules: DataFrame,
    count: int,
    workspace: Workspace,
    limits: ScoringLimits = ScoringLimits(),
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products by ``score``, with their ``position``.

    A product's score is the sum, over the rules that suggest it, of the rule's ``strength`` times the customer's
    ``purchases`` of the rule's antecedent. Ties are broken by ``rank``.
    """
    large_customers = workspace.stage(
        purchased.groupBy("customer_id")
        .count()
        .where(F.col("count") > limits.owned_products)
    )
    score_dfs = []
    pending = purchased
    depth = limits.first_rules
    if not large_customers.isEmpty():
        score_dfs.append(
            _score_all_suggestions(
                workspace.stage(
                    skew_aware_join(
                        purchased, large_customers, ["customer_id"], "left_semi"
                    )
                ),
                rules,
            )
        )
        pending = skew_aware_join(
            purchased, large_customers, ["customer_id"], "left_anti"
        )

    while True:
        thresholded_rules = workspace.stage(_with_strength_thresholds(rules, depth))
        candidates = workspace.stage(
            _generate_candidates(pending, thresholded_rules, depth, count)
        )
        weak_rule_lookups = candidates.select(
            "customer_id", "suggestion", F.inline(F.arrays_zip("rank", "purchases"))
        )
        weak_scores = _score_contributions(
            weak_rule_lookups.join(
                thresholded_rules.where("strength <= ceiling"), ["rank", "suggestion"]
            )
        )
        contributions = (
            candidates.where(F.isnotnull("suggestion"))
            .select(weak_scores.columns)
            .unionByName(weak_scores)
        )
        score_dfs.append(
            contributions.groupBy("customer_id", "suggestion").agg(
                F.sum("score").alias("score")
            )
        )

        unresolved_customers = candidates.where(F.isnull("suggestion")).select(
            "customer_id"
        )
        if unresolved_customers.isEmpty():
            break
        pending = workspace.stage(
            skew_aware_join(
                pending,
                workspace.stage(unresolved_customers),
                ["customer_id"],
                "left_semi",
            )
        )
        rules = skew_aware_join(
            thresholded_rules.drop("ceiling"),
            pending.select("rank").distinct(),
            ["rank"],
            "left_semi",
        )
        depth *= _DEPTH_GROWTH_FACTOR

    scored = reduce(DataFrame.unionByName, score_dfs).withColumnRenamed(
        "suggestion", "rank"
    )
    return top_n_per_group(
        scored, [F.desc("score"), F.asc("rank")], count, ["customer_id"]
    )
