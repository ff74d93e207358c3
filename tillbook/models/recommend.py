"""Product recommendations using item-to-item collaborative filtering.

The cost scales with customers' purchase histories, whereas a matrix factorisation model has to score every customer
against every product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.holdout import split_holdout
from tillbook.models.rule_scores import ScoringLimits, top_suggestions
from tillbook.operators.baskets import products_bought_together
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.products import filter_known_stock_codes
from tillbook.operators.ranking import top_n_per_group, with_position
from tillbook.sources.scratch import Workspace, stage

# Strengths are scaled to integers so that sums and ties do not depend on row order.
_STRENGTH_SCALE = 1_000_000
_RANKS_PER_BLOCK = 10_000


def _mine_association_rules(
    lines: DataFrame, min_orders: int, damping: float
) -> DataFrame:
    """Return association rules from ``stock_code`` (antecedent) to ``suggestion`` (consequent) with positive ``strength``."""
    pairs = products_bought_together(lines, min_orders)
    directed_rules = [
        F.struct(
            F.col(f"stock_code_{antecedent}").alias("stock_code"),
            F.col(f"stock_code_{consequent}").alias("suggestion"),
            F.col(f"confidence_{antecedent}").alias("confidence"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    lift_weight = F.greatest(1 - 1 / F.col("lift"), F.lit(0.0))
    strength = (
        F.ceil(F.col("confidence") * lift_weight**damping * _STRENGTH_SCALE)
        .cast("int")
        .alias("strength")
    )
    rules = pairs.select("lift", F.inline(F.array(*directed_rules))).select(
        "stock_code", "suggestion", strength
    )
    return rules.filter(F.col("strength") > 0)


def _top_unpurchased_products(
    candidates: DataFrame, purchased: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased stock codes by total ``score``, breaking ties by ``rank``."""
    grouped = candidates.unionByName(purchased, allowMissingColumns=True).groupBy(
        "customer_id", "stock_code"
    )
    totals = grouped.agg(
        F.sum("score").alias("score"),
        F.max("rank").alias("rank"),
        F.count("purchases").alias("owned"),
    )
    unpurchased = totals.filter(F.col("owned") == 0).drop("owned")
    return top_n_per_group(
        unpurchased, [F.desc("score"), F.asc("rank")], count, ["customer_id"]
    )


def _popularity_candidates(purchased: DataFrame, count: int) -> DataFrame:
    """Generate enough top popularity ranks per customer to guarantee that ``count`` of them are unpurchased.

    Ranks are generated in blocks to avoid a skewed task when a customer has purchased most of the catalogue.
    """
    max_ranks = purchased.groupBy("customer_id").agg(
        (F.count("*") + count).alias("last")
    )
    blocks = max_ranks.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "last", F.lit(_RANKS_PER_BLOCK)))
    )
    ranks = F.sequence("first", F.least("last", F.col("first") + _RANKS_PER_BLOCK - 1))
    return blocks.repartition("customer_id", "first").select(
        "customer_id", F.explode(ranks).alias("rank")
    )


def _replace_codes_with_ranks(
    df: DataFrame, ranks: DataFrame, code_col: str, rank_col: str
) -> DataFrame:
    """Replace the stock codes in ``code_col`` with their popularity ranks, in a column named ``rank_col``."""
    return (
        skew_aware_join(df, ranks.toDF(code_col, "_rank"), [code_col])
        .drop(code_col)
        .withColumnRenamed("_rank", rank_col)
    )


def recommend_products(
    lines: DataFrame,
    count: int = 10,
    min_orders: int = 10,
    damping: float = 4.0,
    limits: ScoringLimits = ScoringLimits(),
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased stock codes, ranked by ``position``.

    Each purchase adds the strength of its product's association rules to the scores of their consequents. Popularity
    breaks ties, and best sellers are the fallback when the rules yield fewer than ``count`` recommendations.

    A rule requires two products to co-occur in at least ``min_orders`` orders (the minimum support). Its strength is
    proportional to ``confidence * (1 - 1 / lift) ** damping``. Large orders slightly inflate the lift of unrelated
    products, and the exponent down-weights such weak rules without discarding them.
    """
    purchased = stage(
        filter_known_stock_codes(lines)
        .groupBy("customer_id", "stock_code")
        .agg(F.count("*").alias("purchases"))
    )
    buyer_counts = purchased.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    ranks = with_position(buyer_counts, [F.desc("buyers"), F.asc("stock_code")])
    ranks = stage(
        ranks.select("stock_code", F.col("position").cast("int").alias("rank"))
    )

    with Workspace(lines.sparkSession) as workspace:
        rules = _replace_codes_with_ranks(
            _mine_association_rules(lines, min_orders, damping),
            ranks,
            "stock_code",
            "rank",
        )
        rules = workspace.stage(
            _replace_codes_with_ranks(rules, ranks, "suggestion", "suggestion")
        )
        top_scored = top_suggestions(
            workspace.stage(
                _replace_codes_with_ranks(purchased, ranks, "stock_code", "rank")
            ),
            rules,
            count,
            workspace,
            limits,
        )
        rule_recs = stage(skew_aware_join(top_scored, ranks, ["rank"]))

    complete_customers = rule_recs.filter(F.col("position") == count).select(
        "customer_id"
    )
    fallback_purchases = skew_aware_join(
        purchased, complete_customers, ["customer_id"], "left_anti"
    )
    best_sellers = skew_aware_join(
        _popularity_candidates(fallback_purchases, count), ranks, ["rank"]
    )
    partial_recs = rule_recs.join(complete_customers, "customer_id", "left_anti").drop(
        "position"
    )
    padded_recs = _top_unpurchased_products(
        partial_recs.unionByName(best_sellers.withColumn("score", F.lit(0))),
        fallback_purchases,
        count,
    )
    recommendations = rule_recs.join(
        complete_customers, "customer_id", "left_semi"
    ).unionByName(padded_recs)
    return recommendations.select("customer_id", "position", "stock_code")


def backtest_recommendations(
    lines: DataFrame, months: int = 3, count: int = 10
) -> DataFrame:
    """Backtest ``recommend_products`` on the last ``months`` months, flagging whether each product was ``bought``."""
    train, holdout, _ = split_holdout(lines, months)
    holdout_purchases = holdout.select(
        "customer_id", "stock_code", F.lit(True).alias("bought")
    ).distinct()
    labelled = recommend_products(train, count).join(
        holdout_purchases, ["customer_id", "stock_code"], "left"
    )
    return labelled.select("customer_id", "position", "stock_code", "bought").fillna(
        {"bought": False}
    )
