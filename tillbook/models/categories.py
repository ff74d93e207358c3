"""Infer product categories, which the source data lacks, from descriptions and order co-occurrence.

Descriptions are too short to cluster directly, and most of their words, such as colours, do not indicate the product
type. Products are therefore first grouped into product *ranges*: each is assigned to the word in its description with
the highest co-purchase lift. Ranges contain enough words to be clustered with k-means.
"""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.products import (
    build_product_catalogue,
    filter_known_stock_codes,
)
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.spreading import repartition_for_rows
from tillbook.schema import ORDER_KEY
from tillbook.sources.scratch import Workspace, checkpoint, stage

UNCATEGORISED = "uncategorised"

_WORD_PATTERN = r"\p{L}{2,}"
# Number of feature hashing dimensions. Hash collisions add a little noise, but no word is dropped.
_NUM_FEATURES = 2**15
_CATEGORY_NAME_WORDS = 3
# Clusters whose centroids have at least this cosine similarity are merged into one category.
_CATEGORY_SIMILARITY_THRESHOLD = 0.6
# Orders up to this size are processed by one task; larger ones are split across tasks. This does not affect results.
_ORDINARY_ORDER = 2_000


def _get_order_items(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the distinct stock codes of each multi-product order, with their count per order as ``size``."""
    order_items = filter_known_stock_codes(lines).select(*ORDER_KEY, "stock_code")
    large_orders = workspace.stage(
        order_items.groupBy(*ORDER_KEY).count().filter(F.col("count") > _ORDINARY_ORDER)
    )
    small_order_items = repartition_for_rows(
        skew_aware_join(order_items, large_orders, ORDER_KEY, "left_anti"),
        lines.count(),
        *ORDER_KEY,
    )
    items_with_size = small_order_items.distinct().withColumn(
        "size", F.count("*").over(Window.partitionBy(*ORDER_KEY))
    )
    if not large_orders.isEmpty():
        large_order_items = skew_aware_join(
            order_items, large_orders, ORDER_KEY, "left_semi"
        ).distinct()
        order_sizes = large_order_items.groupBy(*ORDER_KEY).agg(
            F.count("*").alias("size")
        )
        items_with_size = items_with_size.unionByName(
            skew_aware_join(large_order_items, order_sizes, ORDER_KEY)
        )
    return items_with_size.filter(F.col("size") > 1)


def _tokenize_descriptions(products: DataFrame) -> DataFrame:
    """Return one row per stock code and distinct ``word`` in its catalogue description."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("description"), F.lit(_WORD_PATTERN), 0)
    )
    return filter_known_stock_codes(products).select(
        "stock_code", F.explode(words).alias("word")
    )


def _compute_word_lifts(product_words: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute each word's ``lift``: how often products containing it are ordered together, relative to chance.

    Lift is derived from word counts per order, which avoids generating product pairs. Small orders are repartitioned
    by order key before their words are exploded, so their (order, word) rows are not shuffled.
    """
    word_lists = product_words.groupBy("stock_code").agg(
        F.array_join(F.collect_list("word"), " ").alias("words")
    )
    items_with_words = skew_aware_join(order_items, word_lists, ["stock_code"])
    is_small_order = F.col("size") <= _ORDINARY_ORDER
    num_word_rows = (
        order_items.groupBy("stock_code")
        .count()
        .join(product_words, "stock_code")
        .agg(F.zeroifnull(F.sum("count")))
        .first()[0]
    )

    def count_words_per_order(items: DataFrame) -> DataFrame:
        return (
            items.withColumn("word", F.explode(F.split("words", " ")))
            .groupBy(*ORDER_KEY, "size", "word")
            .count()
        )

    word_counts = count_words_per_order(
        repartition_for_rows(
            items_with_words.filter(is_small_order), num_word_rows, *ORDER_KEY
        )
    )
    word_counts = word_counts.unionByName(
        count_words_per_order(items_with_words.filter(~is_small_order))
    )
    observed_cooccurrence = F.sum(
        F.col("count") * (F.col("count") - 1) / (F.col("size") - 1)
    ).alias("accompanied")
    word_stats = (
        word_counts.groupBy("word")
        .agg(F.sum("count").alias("orders"), observed_cooccurrence)
        .filter("accompanied > 0")
    )
    expected_cooccurrence = (
        F.col("orders") ** 2 / order_items.groupBy().count().scalar()
    )
    return word_stats.select(
        "word",
        F.round((F.col("accompanied") + 1) / (expected_cooccurrence + 1), 6).alias(
            "lift"
        ),
    )


def _assign_product_ranges(
    product_words: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Assign each stock code a ``range`` ID: the hash of its highest-lift word, or of the code if no lift exceeds 1."""
    candidates = skew_aware_join(
        product_words,
        _compute_word_lifts(product_words, order_items).filter(F.col("lift") > 1),
        ["word"],
        "left",
    )
    top_word_id = F.max(
        F.when(
            F.col("lift").isNotNull(), F.struct("lift", F.xxhash64("word").alias("id"))
        )
    )["id"]
    return candidates.groupBy("stock_code").agg(
        F.coalesce(top_word_id, F.xxhash64(F.lit(0), "stock_code")).alias("range")
    )


def _merge_clusters(centroids: np.ndarray) -> list[int]:
    """Return each cluster's group ID after agglomerative merging down to the cosine similarity threshold.

    ``centroids`` holds one row of word weights per cluster, scaled by the cluster's size.
    """
    dot_products = centroids @ centroids.T

    def cosine_similarity(pair):
        left, right = pair
        squared_norm_product = (
            dot_products[np.ix_(left, left)].sum()
            * dot_products[np.ix_(right, right)].sum()
        )
        return dot_products[np.ix_(left, right)].sum() / (
            np.sqrt(squared_norm_product) or 1.0
        )

    groups = [[cluster] for cluster in range(len(centroids))]
    while (
        len(groups) > 1
        and cosine_similarity(
            closest_pair := max(combinations(groups, 2), key=cosine_similarity)
        )
        >= _CATEGORY_SIMILARITY_THRESHOLD
    ):
        groups = [group for group in groups if group not in closest_pair] + [
            closest_pair[0] + closest_pair[1]
        ]
    return [
        next(min(group) for group in groups if cluster in group)
        for cluster in range(len(centroids))
    ]


def _label_groups(grouped_words: DataFrame, num_ranges: int) -> DataFrame:
    """Build a ``category`` name for each ``group`` of ranges from its top words by TF-IDF."""
    tf_idf = F.count("*") * F.log((num_ranges + 1) / (F.col("ranges") + 1))
    word_weights = (
        grouped_words.groupBy("group", "word", "ranges")
        .agg(tf_idf.alias("weight"))
        .filter("weight > 0")
    )
    top_words = top_n_per_group(
        word_weights, [F.desc("weight"), F.asc("word")], _CATEGORY_NAME_WORDS, ["group"]
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    return top_words.groupBy("group").agg(
        F.array_join(sorted_words, " / ").alias("category")
    )


def _cluster_ranges(
    range_words: DataFrame, max_categories: int, seed: int, workspace: Workspace
) -> DataFrame:
    """Assign a ``category`` to each range that shares a word with another range, using k-means on TF-IDF vectors."""
    shared_words = (
        range_words.groupBy("word")
        .agg(F.count("*").alias("ranges"))
        .filter(F.col("ranges") > 1)
    )
    shared_range_words = workspace.stage(
        skew_aware_join(range_words, shared_words, ["word"])
    )
    # Collect hash buckets instead of words to bound the row size, even for the largest range.
    word_hashes = F.collect_set(
        F.pmod(F.xxhash64("word"), F.lit(8 * _NUM_FEATURES))
    ).alias("words")
    range_documents = checkpoint(
        shared_range_words.groupBy("range")
        .agg(word_hashes)
        .sortWithinPartitions("range")
    )
    if not (num_ranges := range_documents.count()):
        return range_words.select(
            "range", F.lit(UNCATEGORISED).alias("category")
        ).distinct()

    tf_vectors = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="words", outputCol="counts"
    ).transform(range_documents)
    tf_idf_vectors = (
        IDF(inputCol="counts", outputCol="weights")
        .fit(tf_vectors)
        .transform(tf_vectors)
    )
    features = Normalizer(inputCol="weights", outputCol="features").transform(
        tf_idf_vectors
    )
    model = KMeans(k=max_categories, seed=seed, solver="row").fit(features)

    centroids = np.array(
        [
            centroid * size
            for centroid, size in zip(
                model.clusterCenters(), model.summary.clusterSizes
            )
        ]
    )
    group_id = F.get(F.lit(_merge_clusters(centroids)), "prediction").alias("group")
    range_groups = workspace.stage(model.transform(features).select("range", group_id))
    category_names = _label_groups(
        skew_aware_join(shared_range_words, range_groups, ["range"]), num_ranges
    )
    return (
        range_groups.join(F.broadcast(category_names), "group", "left")
        .select("range", "category")
        .fillna(UNCATEGORISED)
    )


def _most_common_category(df: DataFrame, keys: list[str]) -> DataFrame:
    category_counts = df.groupBy(*keys, "category").count()
    return top_n_per_group(
        category_counts, [F.desc("count"), F.asc("category")], 1, keys
    ).select(*keys, "category")


def _infer_categories_from_orders(
    assignments: DataFrame, order_items: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign each stock code missing from ``assignments`` the category that is most often dominant in its orders."""
    unassigned_items = workspace.stage(
        skew_aware_join(order_items, assignments, ["stock_code"], "left_anti")
    )
    co_ordered_items = skew_aware_join(
        order_items,
        unassigned_items.select(*ORDER_KEY).distinct(),
        ORDER_KEY,
        "left_semi",
    )
    order_categories = _most_common_category(
        skew_aware_join(co_ordered_items, assignments, ["stock_code"]), list(ORDER_KEY)
    )
    return _most_common_category(
        skew_aware_join(unassigned_items, order_categories, ORDER_KEY), ["stock_code"]
    )


def categorise_products(
    lines: DataFrame, max_categories: int = 24, seed: int = 1
) -> DataFrame:
    """Return each stock code's ``category`` and ``total_revenue``, without sampling or truncating words or orders."""
    with Workspace(lines.sparkSession) as workspace:
        products = workspace.stage(build_product_catalogue(lines))
        order_items = workspace.stage(_get_order_items(lines, workspace))
        product_words = _tokenize_descriptions(products)
        product_ranges = workspace.stage(
            _assign_product_ranges(product_words, order_items)
        )
        range_words = (
            product_words.join(product_ranges, "stock_code")
            .select("range", "word")
            .distinct()
        )
        assignments = skew_aware_join(
            product_ranges,
            _cluster_ranges(range_words, max_categories, seed, workspace),
            ["range"],
        )
        assignments = workspace.stage(assignments.select("stock_code", "category"))

        categories = assignments.unionByName(
            _infer_categories_from_orders(assignments, order_items, workspace)
        )
        categorised = products.join(categories, "stock_code", "left").fillna(
            {"category": UNCATEGORISED}
        )
        return stage(categorised.select("stock_code", "category", "total_revenue"))


def revenue_by_category(categorised: DataFrame) -> DataFrame:
    """Aggregate the output of ``categorise_products`` into each category's product count, revenue and revenue share."""
    category_totals = categorised.groupBy("category").agg(
        F.count("*").alias("category_size"),
        money_sum("total_revenue").alias("category_revenue"),
    )
    overall_revenue = money_sum("category_revenue", over=Window.partitionBy())
    return category_totals.withColumn(
        "category_share", F.try_divide("category_revenue", overall_revenue)
    )


def with_category_totals(categorised: DataFrame) -> DataFrame:
    """Add category-level totals to each row returned by ``categorise_products``."""
    # Safe to broadcast: there is at most one category per cluster, plus one for uncategorised products.
    category_totals = F.broadcast(revenue_by_category(categorised))
    return categorised.join(category_totals, "category").select(
        *categorised.columns, *category_totals.columns[1:]
    )
