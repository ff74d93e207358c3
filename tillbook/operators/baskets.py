"""Market basket analysis: frequent pairs and frequent itemsets, both computed exactly over all orders."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join
from tillbook.operators.products import filter_known_stock_codes
from tillbook.operators.ranking import top_n_per_group, with_position
from tillbook.operators.spreading import repartition_for_rows
from tillbook.schema import ORDER_KEY
from tillbook.sources.dataset import ensure_min_partitions
from tillbook.sources.scratch import stage

# Number of pairs stored in stripes that use about as much memory as one row of counts.
_PAIRS_PER_ROW = 16


@dataclass(frozen=True)
class PairCountingLimits:
    """Performance tuning settings for pair counting. They do not affect the result."""

    # Orders with more lines than this are bulk orders, which are split across multiple rows.
    basket_lines: int = 2_000
    # Products with more lines than this are sharded across multiple tasks.
    shard_lines: int = 1_000_000


def order_sizes(lines: DataFrame) -> DataFrame:
    """Return the number of ``lines`` in each order. The result is materialised eagerly."""
    return stage(lines.groupBy(*ORDER_KEY).agg(F.count("*").alias("lines")))


def index_stock_codes(lines: DataFrame, min_lines: int = 1) -> DataFrame:
    """Assign a 1-based ``item`` index, by descending line count, to stock codes with at least ``min_lines`` lines."""
    line_counts = (
        filter_known_stock_codes(lines)
        .groupBy("stock_code")
        .agg(F.count("*").alias("lines"))
    )
    ranked = with_position(
        line_counts.filter(F.col("lines") >= min_lines),
        [F.desc("lines"), F.asc("stock_code")],
    )
    return stage(ranked.select("stock_code", "lines", F.col("position").alias("item")))


def build_order_baskets(
    lines: DataFrame, item_index: DataFrame, sizes: DataFrame, max_basket_lines: int
) -> DataFrame:
    """Collect each order's distinct ``items`` into a sorted array. The result is materialised eagerly.

    Bulk orders are hashed by item into ``pieces`` buckets, with one row per bucket.
    """
    num_buckets = F.ceil(F.col("lines") / max_basket_lines).alias("pieces")
    bulk_orders = sizes.filter(F.col("lines") > max_basket_lines).select(
        *ORDER_KEY, num_buckets
    )
    order_items = skew_aware_join(
        lines,
        item_index.select("stock_code", F.col("item").cast("int")),
        ["stock_code"],
    )
    if bulk_orders.isEmpty():
        order_items = order_items.withColumn("pieces", F.lit(1))
    else:
        order_items = skew_aware_join(
            order_items, stage(bulk_orders), ORDER_KEY, "left"
        ).fillna({"pieces": 1})
    baskets = order_items.groupBy(*ORDER_KEY, "pieces", _item_bucket().alias("piece"))
    return stage(baskets.agg(F.sort_array(F.collect_set("item")).alias("items")))


def _item_bucket() -> Column:
    return F.pmod(F.xxhash64("item"), "pieces")


def count_orders_per_item(baskets: DataFrame) -> DataFrame:
    """Count the ``orders`` that contain each item."""
    return (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("orders"))
    )


def _count_basket_pairs(baskets: DataFrame) -> int:
    """Return the total number of item pairs within the rows of ``baskets``."""
    size = F.size("items").cast("bigint")
    return baskets.agg(F.zeroifnull(F.sum(size * (size - 1)))).first()[0] // 2


def _build_stripes(baskets: DataFrame, num_pairs: int) -> DataFrame:
    """Build *stripes*: one row per order and item, with the order's more popular items as ``partners``."""
    baskets = repartition_for_rows(baskets, num_pairs // _PAIRS_PER_ROW, *ORDER_KEY)
    exploded = baskets.select("*", F.posexplode("items").alias("place", "item")).filter(
        F.col("place") > 0
    )
    return exploded.select(
        *ORDER_KEY, "item", F.slice("items", 1, F.col("place")).alias("partners")
    )


def _build_bulk_stripes(order_items: DataFrame, baskets: DataFrame) -> DataFrame:
    """Build one stripe per bucket for each given bulk order item. Joining on the bucket spreads an order across tasks."""
    replicated_baskets = baskets.select(
        *ORDER_KEY,
        "items",
        F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"),
    )
    partners = F.filter("items", lambda partner: partner < F.col("item")).alias(
        "partners"
    )
    return order_items.join(replicated_baskets, [*ORDER_KEY, "piece"]).select(
        *ORDER_KEY, "item", partners
    )


def _shard_counts(item_index: DataFrame, max_shard_lines: int) -> Column:
    """Return the number of shards per item, using the bound that item n has at most 1/n of the hot items' lines."""
    num_hot_items, hot_item_lines = (
        item_index.filter(F.col("lines") > max_shard_lines)
        .agg(F.count("*"), F.sum("lines"))
        .first()
    )
    return F.when(
        F.col("item") <= num_hot_items,
        F.ceil((hot_item_lines or 0) / max_shard_lines / F.col("item")),
    ).otherwise(1)


def _count_cooccurrences(
    stripes: DataFrame, num_shards: Column, num_pairs: int
) -> DataFrame:
    """Count co-occurrences, keeping the pairs that reach their item's minimum count, ``needed``.

    Stripes are partitioned by item, so one task counts an item's partners and prunes infrequent ones locally. Only
    sharded hot items emit partial counts, and those have few partners more popular than themselves.
    The partition count scales with ``num_pairs``, since the counts take many times the memory of the stripes.
    """
    is_frequent = F.col("order_count") >= F.col("needed")
    sharded = stripes.select(
        "item",
        "needed",
        "partners",
        F.pmod(F.xxhash64(*ORDER_KEY), num_shards).alias("shard"),
    )
    return (
        repartition_for_rows(sharded, num_pairs, "item", "shard")
        .withColumn("partner", F.explode("partners"))
        .groupBy("item", "shard", "needed", "partner")
        .agg(F.count("*").alias("order_count"))
        .filter(is_frequent | (num_shards > 1))
        .groupBy("item", "needed", "partner")
        .agg(F.sum("order_count").alias("order_count"))
        .filter(is_frequent)
        .drop("needed")
    )


def _count_pairs_with_prefix_filter(
    baskets: DataFrame, num_shards: Column, min_orders: int
) -> DataFrame:
    """Count frequent pairs while avoiding the quadratic cost of a few very large orders.

    Uses prefix filtering (Chaudhuri et al., 2006). Candidate generation skips up to ``min_orders - 1`` of each
    item's largest bulk orders. A frequent pair shares at least one other order, so it still becomes a candidate.
    The skipped orders are then probed only for the candidate pairs, to complete their counts.
    """
    order_item_key = [*ORDER_KEY, "item"]
    bulk_baskets = baskets.filter(F.col("pieces") > 1)
    bulk_items = stage(
        bulk_baskets.withColumn("item", F.explode("items")).drop("items")
    )
    largest_orders_first = [F.desc("pieces"), *map(F.asc, ORDER_KEY)]
    skipped_items = stage(
        top_n_per_group(
            bulk_items, largest_orders_first, min_orders - 1, ["item"]
        ).select(order_item_key)
    )

    regular_baskets = baskets.filter(F.col("pieces") == 1)
    prefix_items = bulk_items.join(skipped_items, order_item_key, "left_anti")
    bulk_sizes = bulk_baskets.groupBy(*ORDER_KEY).agg(
        F.sum(F.size("items")).alias("size")
    )
    num_bulk_pairs = (
        skew_aware_join(prefix_items, bulk_sizes, ORDER_KEY)
        .agg(F.zeroifnull(F.sum(F.least("size", "item"))))
        .first()[0]
    )
    num_regular_pairs = _count_basket_pairs(regular_baskets)
    stripes = _build_stripes(regular_baskets, num_regular_pairs).unionByName(
        _build_bulk_stripes(prefix_items, bulk_baskets)
    )
    min_counts = skipped_items.groupBy("item").agg(
        (min_orders - F.count("*")).alias("needed")
    )
    stripes = skew_aware_join(stripes, min_counts, ["item"], "left").fillna(
        {"needed": min_orders}
    )
    candidate_pairs = stage(
        _count_cooccurrences(stripes, num_shards, num_regular_pairs + num_bulk_pairs)
    )

    bulk_partners = bulk_items.withColumnRenamed("item", "partner")
    skipped_matches = candidate_pairs.join(skipped_items, "item").join(
        bulk_partners, [*ORDER_KEY, "partner"], "left_semi"
    )
    partial_counts = candidate_pairs.unionByName(
        skipped_matches.select("item", "partner", F.lit(1).alias("order_count"))
    )
    totals = partial_counts.groupBy("item", "partner").agg(
        F.sum("order_count").alias("order_count")
    )
    return totals.filter(F.col("order_count") >= min_orders)


def products_bought_together(
    lines: DataFrame,
    min_orders: int = 10,
    limits: PairCountingLimits = PairCountingLimits(),
) -> DataFrame:
    """Return stock code pairs that co-occur in at least ``min_orders`` orders, with both confidences and lift.

    Each pair is counted in the partition of its less frequent stock code, which avoids a self-join on orders and
    a shuffle of one row per pair and order.
    """
    sizes = order_sizes(lines)
    item_index = index_stock_codes(lines, min_orders)
    num_orders, max_order_lines = sizes.agg(F.count("*"), F.max("lines")).first()
    baskets = build_order_baskets(lines, item_index, sizes, limits.basket_lines)
    num_shards = _shard_counts(item_index, limits.shard_lines)
    if num_orders and max_order_lines > limits.basket_lines:
        pairs = _count_pairs_with_prefix_filter(baskets, num_shards, min_orders)
    else:
        num_pairs = _count_basket_pairs(baskets)
        stripes = _build_stripes(baskets, num_pairs).withColumn(
            "needed", F.lit(min_orders)
        )
        pairs = _count_cooccurrences(stripes, num_shards, num_pairs)

    item_lookup = item_index.join(count_orders_per_item(baskets), "item").select(
        "item", F.struct("stock_code", "orders")
    )
    for join_key, struct_col in (("item", "one"), ("partner", "other")):
        pairs = skew_aware_join(
            pairs, item_lookup.toDF(join_key, struct_col), [join_key]
        )
    a = F.least("one", "other")
    b = F.greatest("one", "other")
    order_count = F.col("order_count")
    return pairs.select(
        a["stock_code"].alias("stock_code_a"),
        b["stock_code"].alias("stock_code_b"),
        order_count,
        (order_count / a["orders"]).alias("confidence_a"),
        (order_count / b["orders"]).alias("confidence_b"),
        (order_count / a["orders"] * num_orders / b["orders"]).alias("lift"),
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend each prefix (``stem``) by each item of ``rest`` but the first; the items before it become the new ``rest``."""
    exploded = ensure_min_partitions(projections).select(
        "*", F.posexplode("rest").alias("place", "item")
    )
    return exploded.filter(F.col("place") > 0).select(
        F.array_append("stem", F.col("item")).alias("stem"),
        F.slice("rest", 1, F.col("place")).alias("rest"),
        "orders",
    )


def frequent_product_sets(
    lines: DataFrame, min_orders: int = 20, min_support: float = 0.002
) -> DataFrame:
    """Return all itemsets of two or more stock codes that meet both ``min_orders`` and ``min_support``.

    Itemsets grow by one item per pass, least frequent item first, and only by items that were already frequent
    with their prefix. Each order keeps only the items that can still extend a prefix; initially that is at most the
    mean order size divided by ``min_support``. Counts use partial aggregation, so unlike in FP-growth no task has to
    hold all the orders of a best seller.
    """
    num_orders = lines.select(*ORDER_KEY).distinct().count()
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * num_orders))
    item_index = index_stock_codes(lines, min_count).drop("lines")
    order_items = skew_aware_join(lines, item_index, ["stock_code"])
    baskets = order_items.groupBy(*ORDER_KEY).agg(
        F.sort_array(F.collect_set("item")).alias("rest")
    )
    projections = baskets.select(
        F.array().cast("array<bigint>").alias("stem"), "rest", F.lit(1).alias("orders")
    )

    levels = []
    while not levels or not levels[-1].isEmpty():
        grouped_projections = projections.filter(F.size("rest") > 1).groupBy(
            "stem", "rest"
        )
        extended = _extend_prefixes(
            stage(grouped_projections.agg(F.sum("orders").alias("orders")))
        )
        candidates = extended.withColumn("item", F.explode("rest")).groupBy(
            "stem", "item"
        )
        levels.append(
            stage(
                candidates.agg(F.sum("orders").alias("order_count")).filter(
                    F.col("order_count") >= min_count
                )
            )
        )
        extensions = (
            levels[-1].groupBy("stem").agg(F.collect_list("item").alias("extensions"))
        )
        extensible = skew_aware_join(extended, extensions, ["stem"])
        projections = extensible.withColumn(
            "rest", F.array_intersect("rest", "extensions")
        )

    itemsets = reduce(DataFrame.unionByName, levels).withColumn(
        "items", F.array_append("stem", F.col("item"))
    )
    itemset_members = (
        itemsets.withColumn("item", F.explode("items"))
        .join(item_index, "item")
        .groupBy("items", "order_count")
    )
    return itemset_members.agg(
        F.sort_array(F.collect_list("stock_code")).alias("stock_codes")
    ).select(
        "stock_codes",
        F.size("items").alias("set_size"),
        "order_count",
        F.try_divide("order_count", F.lit(num_orders)).alias("support"),
    )
