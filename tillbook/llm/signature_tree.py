"""Distributed similarity self-join using a signature tree over each block of candidate sets.

A block's sets are sorted by size and split into tiles. The levels above the tiles are DataFrames traversed with
joins, and the levels below are traversed within tasks (``signature_tiles``), so no task holds more than two tiles of
a block, regardless of block size. A pair of nodes is pruned when the upper bound on its overlap misses the threshold,
and accepted without further comparison when the lower bound meets it.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.signature_tiles import (
    SIGNATURE_WORDS,
    BlockMember,
    Tile,
    build_tiles,
    link_similar_members,
    meets_jaccard_threshold,
    summarise,
)
from tillbook.operators.joins import skew_aware_join
from tillbook.sources.scratch import Workspace

_FAN_OUT = 8
_MAX_TILE_TOKENS = 2**20
_BATCH_BYTES = 2**22
_TILE_SCHEMA = """block long, nodes array<long>, tile array<binary>, summary struct<first long, copies long, smallest long,
    largest long, signature array<long>, collisions long, core long, slack long, home long>"""


def _generate_tile_rows(
    members: Iterator[dict], threshold: Fraction, tile_members: int
) -> Iterator[dict]:
    def flush(
        block: int, block_size: int, pending: list[BlockMember]
    ) -> Iterator[dict]:
        for chunk, tile in build_tiles(pending):
            summary = (
                summarise(chunk, tile, threshold) if len(chunk) < block_size else None
            )
            yield {
                "block": block,
                "nodes": tile.nodes,
                "tile": tile.stored(),
                "summary": summary,
            }

    for key, rows in groupby(members, lambda row: (row["block"], row["block_size"])):
        pending, num_tokens = [], 0
        for row in rows:
            if len(pending) == tile_members or num_tokens > _MAX_TILE_TOKENS:
                yield from flush(*key, pending)
                pending, num_tokens = [], 0
            arrays = np.frombuffer(row["tokens"], np.int64), np.array(
                row["earlier_blocks"], np.int64
            )
            pending.append(
                BlockMember(
                    row["node"], row["size"], row["copies"], row["home"], *arrays
                )
            )
            num_tokens += len(arrays[0])
        yield from flush(*key, pending)


def _split_into_tiles(
    members: DataFrame, threshold: Fraction, tile_members: int
) -> DataFrame:
    """Split blocks into tiles of similar members. Only tiles of a multi-tile block need a ``summary``."""
    schema = StructType.fromDDL(_TILE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_tile_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        pending, pending_bytes = [], 0
        for tile in _generate_tile_rows(rows, threshold, tile_members):
            pending.append(tile)
            pending_bytes += sum(map(len, tile["tile"]))
            if pending_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, pending_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    sort_keys = ["block", "home", "size", F.length("tokens").desc(), "node"]
    return (
        members.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_tile_batches, schema)
    )


def _value_if_all_equal(name: str) -> Column:
    value = F.col(f"summary.{name}")
    return F.when(
        (F.min(value) == F.max(value)) & (F.count(value) == F.count("*")), F.min(value)
    ).alias(name)


def _build_parent_level(level: DataFrame) -> DataFrame:
    empty_signature = F.array_repeat(F.lit(0).cast("long"), SIGNATURE_WORDS)
    signatures = F.collect_list("summary.signature")
    merged_signature = F.aggregate(
        signatures,
        empty_signature,
        lambda acc, sig: F.zip_with(acc, sig, lambda x, y: x.bitwiseOR(y)),
    )
    summary = F.struct(
        F.min("summary.first").alias("first"),
        F.sum("summary.copies").alias("copies"),
        F.min("summary.smallest").alias("smallest"),
        F.max("summary.largest").alias("largest"),
        merged_signature.alias("signature"),
        F.max("summary.collisions").alias("collisions"),
        _value_if_all_equal("core"),
        F.min("summary.slack").alias("slack"),
        _value_if_all_equal("home"),
    )
    return level.groupBy(
        "block", F.floor(F.col("place") / _FAN_OUT).alias("place")
    ).agg(summary.alias("summary"))


def _explode_child_positions(position_col: str) -> Column:
    return F.explode(
        F.sequence(
            F.col(position_col) * _FAN_OUT, (F.col(position_col) + 1) * _FAN_OUT - 1
        )
    )


def _join_both_sides(
    pairs: DataFrame, nodes: DataFrame, key: str, value: str
) -> DataFrame:
    """Add ``left_<value>`` and ``right_<value>`` by joining ``nodes`` on block and ``left_<key>`` / ``right_<key>``."""
    for side in ("left", "right"):
        aliased_nodes = nodes.select(
            "block",
            F.col(key).alias(f"{side}_{key}"),
            F.col(value).alias(f"{side}_{value}"),
        )
        pairs = skew_aware_join(pairs, aliased_nodes, ["block", f"{side}_{key}"])
    return pairs


def _expand_child_pairs(
    pairs: DataFrame, level: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the child pairs that may contain a match, flagged ``certain`` if all their member pairs must match."""
    pairs = pairs.withColumn(
        "left_place", _explode_child_positions("left_place")
    ).withColumn("right_place", _explode_child_positions("right_place"))
    pairs = _join_both_sides(
        pairs.where("left_place <= right_place"), level, "place", "summary"
    )
    a = F.col("left_summary")
    b = F.col("right_summary")
    block = F.col("block")

    common_bits_per_word = F.zip_with(
        a["signature"], b["signature"], lambda x, y: F.bit_count(x.bitwiseAND(y))
    )
    common_bits = F.aggregate(
        common_bits_per_word, F.lit(0), lambda total, bits: total + bits
    )
    max_overlap = F.least(
        common_bits + F.least(a["collisions"], b["collisions"]),
        a["largest"],
        b["largest"],
    )
    all_already_compared = F.coalesce(
        (a["home"] == b["home"]) & (a["home"] != block), F.lit(False)
    )
    none_already_compared = (a["home"] == block) | (b["home"] == block)
    is_certain = (
        (a["core"] == b["core"])
        & (a["slack"] + b["slack"] >= 0)
        & none_already_compared
        & (a["first"] != b["first"])
    )
    return pairs.where(
        meets_jaccard_threshold(max_overlap, a["smallest"] + b["smallest"], threshold)
        & ~all_already_compared
    ).select(
        "block",
        "left_place",
        "right_place",
        a["first"].alias("left_first"),
        b["first"].alias("right_first"),
        a["copies"].alias("left_copies"),
        b["copies"].alias("right_copies"),
        F.coalesce(is_certain, F.lit(False)).alias("certain"),
    )


def _propagate_link_counts(
    certain_pairs: DataFrame, parent_counts: DataFrame | None
) -> DataFrame:
    """For each node of a level, sum the links that each member gains from ``certain`` pairs at this level or above."""
    sides = (
        F.struct(
            F.col(f"{side}_place"),
            F.col(f"{side}_first"),
            F.col(f"{other_side}_copies"),
        ).cast("struct<place long, anchor long, links long>")
        for side, other_side in (("left", "right"), ("right", "left"))
    )
    link_counts = certain_pairs.select("block", F.inline(F.array(*sides)))
    if parent_counts is not None:
        link_counts = link_counts.unionByName(
            parent_counts.withColumn("place", _explode_child_positions("place"))
        )
    return link_counts.groupBy("block", "place").agg(
        F.min("anchor").alias("anchor"), F.sum("links").alias("links")
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            links = []
            for row in batch[start : start + 64].to_pylist():
                tiles = [Tile.restored(buffers) for buffers in row.values()]
                links.append(link_similar_members(tiles[0], tiles[-1], threshold))
            yield pa.record_batch(
                list(np.concatenate(links, axis=1)), ["node", "anchor", "links"]
            )


def _compare(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Find links within each tile of a one-column DataFrame, or between the tiles in each row of a two-column one."""
    return tiles.mapInArrow(
        partial(_link_tiles, threshold=threshold), "node long, anchor long, links long"
    )


def _find_cross_tile_links(
    tiles: DataFrame, threshold: Fraction, workspace: Workspace
) -> Iterator[DataFrame]:
    tiles = tiles.where(F.col("summary").isNotNull()).withColumn(
        "first", F.col("summary.first")
    )
    max_tiles_per_block = tiles.groupBy("block").count().agg(F.max("count")).first()[0]
    if max_tiles_per_block is None:
        return

    # Assign row numbers on a narrow projection to avoid sorting the tile payloads.
    keys = tiles.select(
        "block", "first", "summary.home", "summary.smallest", "summary.largest"
    )
    block_window = Window.partitionBy("block").orderBy(
        "home", "smallest", F.desc("largest"), "first"
    )
    positions = workspace.stage(
        keys.select(
            "block",
            "first",
            (F.row_number().over(block_window) - 1).cast("long").alias("place"),
        )
    )
    indexed_tiles = tiles.join(positions, ["block", "first"])
    levels = [indexed_tiles.select("block", "place", "summary")]
    while _FAN_OUT ** len(levels) < max_tiles_per_block:
        levels.append(workspace.stage(_build_parent_level(levels[-1])))

    pairs = positions.where("place = 0").selectExpr(
        "block", "place AS left_place", "place AS right_place"
    )
    link_counts = None
    for level in reversed(levels):
        child_pairs = workspace.stage(
            _expand_child_pairs(
                pairs.select("block", "left_place", "right_place"), level, threshold
            )
        )
        pairs = child_pairs.where("NOT certain")
        certain_pairs = child_pairs.where("certain")
        link_counts = _propagate_link_counts(certain_pairs, link_counts)
        yield certain_pairs.selectExpr(
            "left_first AS node", "right_first AS anchor", "0L AS links"
        )
    yield indexed_tiles.join(link_counts, ["block", "place"]).select(
        F.explode("nodes").alias("node"), "anchor", "links"
    )

    candidate_pairs = _join_both_sides(
        pairs.where("left_first != right_first"), tiles, "first", "tile"
    )
    # Tile pairs are small but CPU-intensive, so set the partition count explicitly rather than by data size.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidate_pairs = candidate_pairs.repartition(
        num_partitions, "left_first", "right_first"
    )
    yield _compare(candidate_pairs.select("left_tile", "right_tile"), threshold)


def find_block_links(
    members: DataFrame, threshold: Fraction, tile_members: int, workspace: Workspace
) -> DataFrame:
    """Find all similar pairs within blocks, and return them condensed to rows of ``node``, ``anchor`` and ``links``.

    ``members`` has ``block``, ``block_size`` and the fields of ``BlockMember``. The node-to-anchor edges form the same
    connected components as the pairs, and a node's ``links`` sum to the total ``copies`` of all sets similar to it.
    """
    tiles = workspace.stage(_split_into_tiles(members, threshold, tile_members))
    links = _compare(tiles.select("tile"), threshold)
    for cross_tile_links in _find_cross_tile_links(tiles, threshold, workspace):
        links = links.unionByName(cross_tile_links)
    return links
