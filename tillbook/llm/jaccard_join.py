"""Exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because signatures saturate a few levels up. Documents are
therefore first assigned to blocks, such that any two similar documents share one, and each block gets its own tree.

1. Count shingle frequencies across the corpus, and order shingles from rare to frequent. Two similar sets always
   share a shingle in their *prefixes*, roughly the rarest fifth of each (Chaudhuri, Ganti and Kaushik, 2006). Most
   documents share no prefix shingle with any other and are pruned here.
2. Collapse documents that differ only in shingles unique to them, including exact duplicates, into an equivalence
   class with one representative set.
3. Use the first set with a shingle in its prefix as that shingle's block key. A set is assigned to the blocks of its
   prefix shingles; near duplicates have only a few. Each pair is compared in the largest block containing both sets.
4. Traverse each block's tree (``signature_tree``), and compute connected components over the resulting links.

Shingles are compared by 64-bit hashes.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    distinct_per_row,
    concat_ranges,
    row_sums,
)
from tillbook.llm.shards import ShardedCorpus, decode_log_frequencies
from tillbook.llm.signature_tiles import meets_jaccard_threshold
from tillbook.llm.signature_tree import find_block_links
from tillbook.llm.words import TokenizedTexts, iter_utf8_slices, hash_windows
from tillbook.operators.components import connected_components
from tillbook.operators.joins import skew_aware_join
from tillbook.sources.scratch import Workspace, stage


def _build_shingle_sets(
    documents: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    shingle_sets, set_sizes = [], []
    for texts in iter_utf8_slices(documents["text"]):
        words = TokenizedTexts(texts, lower=True)
        word_hashes = words.hashes()
        word_counts = np.diff(words.bounds)
        widths = np.minimum(word_counts, shingle_words)
        shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
        offsets = lengths_to_offsets(shingle_counts)
        shingles = np.empty(offsets[-1], np.uint64)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            starts = concat_ranges(words.bounds[rows], shingle_counts[rows])
            shingles[concat_ranges(offsets[rows], shingle_counts[rows])] = hash_windows(
                word_hashes, starts, width
            )
        shingles, offsets = distinct_per_row(shingles, offsets)
        shingle_sets.append(shingles)
        set_sizes.append(np.diff(offsets))
    return np.concatenate(shingle_sets), lengths_to_offsets(np.concatenate(set_sizes))


def _build_shingle_profiles(
    shards: ShardedCorpus, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document, with a unique ``node`` id.

    Link candidates get a ``profile``, a digest of their set size and shared shingles. The first document with each
    profile in a shard also gets those shingles as ``tokens``, and their ``prefix``.
    """
    num_buckets = shards.number

    def profile_shard(documents: pa.Table, frequencies: pa.Table) -> pa.Table:
        shingles, offsets = _build_shingle_sets(documents, shingle_words)
        log_frequencies = decode_log_frequencies(shingles, frequencies, num_buckets)
        sizes = np.diff(offsets)
        shared_counts = row_sums(log_frequencies > 0, offsets)
        min_overlap = np.maximum(
            -(-sizes * threshold.numerator // threshold.denominator), 1
        )
        nodes = (documents["shard"][0].as_py() << 32) + np.arange(len(sizes))
        # Documents that share a profile must link to each other, so salt any that would not with their unique node id.
        salts = np.where(
            meets_jaccard_threshold(shared_counts, 2 * sizes, threshold), -sizes, nodes
        )

        profiles, tokens, prefixes = ([None] * len(sizes) for _ in range(3))
        seen_profiles = set()
        for row in np.flatnonzero(shared_counts >= min_overlap):
            row_slice = slice(offsets[row], offsets[row + 1])
            sorted_shingles = shingles[row_slice][
                np.argsort(log_frequencies[row_slice], kind="stable")
            ][-shared_counts[row] :].view(np.int64)
            profiles[row] = hashlib.blake2b(
                sorted_shingles, digest_size=16, salt=salts[row].tobytes()
            ).digest()
            if profiles[row] not in seen_profiles:
                seen_profiles.add(profiles[row])
                tokens[row], prefixes[row] = (
                    sorted_shingles.tobytes(),
                    sorted_shingles[: shared_counts[row] - min_overlap[row] + 1],
                )
        return pa.table(
            {
                "node": nodes,
                "doc_id": documents["doc_id"],
                "size": sizes,
                "profile": pa.array(profiles, pa.binary()),
                "tokens": pa.array(tokens, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    frequencies = shards.count(
        lambda documents: _build_shingle_sets(documents, shingle_words)[0]
    )
    schema = "node long, doc_id long, size long, profile binary, tokens binary, prefix array<long>"
    return shards.apply(profile_shard, frequencies, schema)


def _assign_blocks(shingle_sets: DataFrame) -> DataFrame:
    prefix_tokens = shingle_sets.select("node", F.explode("prefix").alias("token"))
    token_blocks = prefix_tokens.groupBy("token").agg(
        F.min("node").alias("block"), F.count("*").alias("holders")
    )
    return (
        skew_aware_join(prefix_tokens, token_blocks.filter("holders > 1"), ["token"])
        .select("node", "block")
        .distinct()
    )


def _build_block_members(shingle_sets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per set and block, with the set's largest block (``home``) and its blocks larger than this one."""
    with_sizes = skew_aware_join(
        assignments,
        assignments.groupBy("block").agg(F.count("*").alias("block_size")),
        ["block"],
    )
    blocks_by_size = F.sort_array(
        F.collect_list(F.struct("block_size", "block")), asc=False
    )
    with_blocks = shingle_sets.drop("prefix").join(
        with_sizes.groupBy("node").agg(blocks_by_size.alias("blocks")), "node"
    )
    return with_blocks.select(
        "*", F.posexplode("blocks").alias("rank", "entry")
    ).select(
        "entry.*",
        "node",
        "size",
        "copies",
        "tokens",
        F.col("blocks")[0]["block"].alias("home"),
        F.slice("blocks.block", 1, F.col("rank")).alias("earlier_blocks"),
    )


def _summarise_equivalence_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.select("node", "anchor"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = classes.join(components, "node", "left").join(degrees, "node", "left")
    clustered = clustered.withColumn("component", F.coalesce("component", "node"))
    component_ids = clustered.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return skew_aware_join(clustered, component_ids, ["component"]).select(
        "profile", "component_id", n_links.alias("n_links")
    )


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int | None = None,
    tile_members: int = 1024,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle; a null text, or one without words, has no shingles and is never linked. The threshold is converted to the
    nearest simple fraction and compared in integer arithmetic, so a pair exactly at the threshold is linked.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other rows it is linked to). Other input columns are ignored. Repeated
    rows count as duplicates of each other. A row with a null id is linked as usual but never supplies a component id.
    ``shard_bytes`` and ``tile_members`` bound per-task memory and do not affect the result.

    Exact duplicates and close variants take linear time. A group whose pairwise similarities are near the threshold
    takes a quadratic number of bit operations, distributed across the cluster. Pairs are never materialised as rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    shards = ShardedCorpus(
        documents.select(F.col("doc_id").cast("long"), "text"), shard_bytes
    )
    with Workspace(documents.sparkSession) as workspace:
        profiles = workspace.stage(
            _build_shingle_profiles(shards, shingle_words, min_similarity)
        )
        singletons, candidates = profiles.filter("profile IS NULL"), profiles.filter(
            "profile IS NOT NULL"
        )
        agg_exprs = (
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        classes = workspace.stage(candidates.groupBy("profile").agg(*agg_exprs))
        shingle_sets = candidates.select("node", "size", "tokens", "prefix").join(
            classes.select("node", "copies"), "node"
        )
        block_members = _build_block_members(
            shingle_sets, workspace.stage(_assign_blocks(shingle_sets))
        )
        links = workspace.stage(
            find_block_links(block_members, min_similarity, tile_members, workspace)
        )

        clustered = skew_aware_join(
            candidates, _summarise_equivalence_classes(classes, links), ["profile"]
        )
        singletons = singletons.withColumns(
            {"component_id": F.col("doc_id"), "n_links": F.lit(0).cast("long")}
        )
        results = clustered.unionByName(singletons)
        return stage(
            results.select(
                "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component, with all its columns.

    Documents are identified by ``doc_id``. Rows that share an id are kept or dropped together, then deduplicated by
    text. Rows with a null id are always kept.
    """
    components = jaccard_join(documents, shingle_words, threshold)
    keyed_df = documents.select("doc_id", F.struct("*").alias("row"))
    canonical_df = keyed_df.join(
        components.filter("doc_id = component_id").select("doc_id"),
        "doc_id",
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", F.xxhash64("row.text")).orderBy("doc_id")
    )
    return (
        canonical_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
        .union(documents.filter("doc_id IS NULL"))
    )
