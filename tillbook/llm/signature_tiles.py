"""Lower levels of a signature tree: tiles of token sets, and dual-tree traversal of two tiles within a task.

A tile stores a bounded number of sets as bitmaps over its own vocabulary. Near-duplicates share most of their
tokens, so their tiles are compact. Each token has its own bit, so the upper bound used to prune pairs of inner
nodes equals the exact overlap at the leaves.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from tillbook.llm.words import mix64

SIGNATURE_WORDS = 512

_FAN_OUT = 4
_MAX_MATRIX_CELLS = 2**24
_WORDS_PER_BATCH = 2**19


class BlockMember(NamedTuple):
    """A token set in a block. ``size`` counts all its tokens; ``tokens`` holds those other documents may share."""

    node: int
    size: int
    copies: int
    home: int
    tokens: np.ndarray
    earlier_blocks: np.ndarray


class Tile(NamedTuple):
    """Members of one block, with their tokens and earlier blocks encoded as bitmaps. All arrays are int64."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    vocabulary: np.ndarray
    token_bits: np.ndarray
    blocks: np.ndarray
    block_bits: np.ndarray

    def stored(self) -> list[bytes]:
        return [array.tobytes() for array in self]

    @classmethod
    def restored(cls, buffers: Sequence[bytes]) -> "Tile":
        return cls(*(np.frombuffer(buffer, np.int64) for buffer in buffers))


def meets_jaccard_threshold(overlap, summed_sizes, threshold: Fraction):
    """Check whether Jaccard similarity reaches ``threshold``, using integer arithmetic. Accepts arrays or columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= summed_sizes * threshold.numerator
    )


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    packed = np.zeros((len(flags), -(-flags.shape[1] // 64) * 8), np.uint8)
    packed[:, : -(-flags.shape[1] // 8)] = np.packbits(flags, axis=1)
    return packed.view(np.uint64)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int64)


def _build_incidence_matrix(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the distinct values and a set-by-value incidence matrix. The matrix is None if it would be too large."""
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    if len(sets) > 1 and len(sets) * len(values) > _MAX_MATRIX_CELLS:
        return values, None
    matrix = np.zeros((len(sets), len(values)), bool)
    matrix[
        offsets_to_row_indices(
            lengths_to_offsets([len(elements) for elements in sets])
        ),
        columns,
    ] = True
    return values, matrix


def build_tiles(
    members: Sequence[BlockMember],
) -> Iterator[tuple[Sequence[BlockMember], Tile]]:
    """Pack members into one tile, splitting recursively if they have too many distinct tokens or earlier blocks."""
    vocabulary, token_matrix = _build_incidence_matrix(
        [member.tokens for member in members]
    )
    blocks, block_matrix = _build_incidence_matrix(
        [member.earlier_blocks for member in members]
    )
    if token_matrix is None or block_matrix is None:
        yield from build_tiles(members[: len(members) // 2])
        yield from build_tiles(members[len(members) // 2 :])
    else:
        nodes, sizes, copies = np.array(
            [(member.node, member.size, member.copies) for member in members]
        ).T
        yield members, Tile(
            nodes,
            sizes,
            copies,
            vocabulary,
            _pack_bits(token_matrix),
            blocks,
            _pack_bits(block_matrix),
        )


def _unpack_bits(bits: np.ndarray, num_rows: int) -> np.ndarray:
    return np.unpackbits(
        bits.view(np.uint8).reshape(num_rows, bits.nbytes // num_rows), axis=1
    ).view(bool)


def summarise(members: Sequence[BlockMember], tile: Tile, threshold: Fraction) -> dict:
    """Summarise a tile as a node of the upper tree.

    ``signature`` is the OR of all tokens hashed to a fixed width, and ``collisions`` bounds how many of a member's
    tokens are lost to hash collisions. The *core* is the set of tokens present in most members. Overlap within a core
    is a lower bound on total overlap, so two members must match if their cores are equal and their slacks sum to >= 0.
    """
    token_matrix = _unpack_bits(tile.token_bits, len(members))[
        :, : len(tile.vocabulary)
    ]
    signature = np.zeros((1, 64 * SIGNATURE_WORDS), bool)
    signature[0, tile.vocabulary % signature.size] = True
    core_mask = 2 * token_matrix.sum(axis=0) > len(members)
    core_balance = 2 * token_matrix[:, core_mask].sum(axis=1) - core_mask.sum()
    slack = (
        core_balance * (threshold.numerator + threshold.denominator)
        - 2 * tile.sizes * threshold.numerator
    )
    home_blocks = {member.home for member in members}
    return {
        "first": int(tile.nodes.min()),
        "copies": int(tile.copies.sum()),
        "smallest": int(tile.sizes.min()),
        "largest": max(len(member.tokens) for member in members),
        "signature": _pack_bits(signature)[0].view(np.int64),
        "collisions": len(tile.vocabulary) - int(signature.sum()),
        "core": int(
            mix64(tile.vocabulary[core_mask].view(np.uint64)).view(np.int64).sum()
        ),
        "slack": int(slack.min()),
        "home": home_blocks.pop() if len(home_blocks) == 1 else None,
    }


class _TreeLevel(NamedTuple):
    """Nodes at one depth, each with the OR of its sets, their minimum size, and the maximum overlap of any one set."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def _build_tree(
    bitmaps: np.ndarray, sizes: np.ndarray, num_leaves: int
) -> list[_TreeLevel]:
    """Build levels bottom-up, to the height at which a tree with ``num_leaves`` leaves has a single root."""
    levels = [_TreeLevel(bitmaps, sizes, _popcount(bitmaps))]
    while _FAN_OUT ** (len(levels) - 1) < num_leaves:
        group_starts = np.arange(0, len(levels[-1].smallest), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        levels.append(
            _TreeLevel(
                *(
                    ufunc.reduceat(values, group_starts)
                    for ufunc, values in zip(reducers, levels[-1])
                )
            )
        )
    return levels


def _align_bitmaps(
    left: Tile, right: Tile, values_attr: str, bits_attr: str
) -> list[np.ndarray]:
    """Project the bitmaps of both tiles onto the values they have in common."""
    if left is right:
        words = getattr(left, bits_attr).view(np.uint64)
        return [words.reshape(len(left.nodes), words.size // len(left.nodes))] * 2
    columns = np.intersect1d(
        getattr(left, values_attr),
        getattr(right, values_attr),
        True,
        return_indices=True,
    )[1:]
    return [
        _pack_bits(_unpack_bits(getattr(tile, bits_attr), len(tile.nodes))[:, idx])
        for tile, idx in zip((left, right), columns)
    ]


def find_similar_pairs(
    left: Tile, right: Tile, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run a dual-tree traversal and yield the indices of similar members in batches of bounded size.

    Pairs that share an earlier block are handled there and skipped here. Pass the same tile twice for a self-join.
    """
    num_leaves = max(len(left.nodes), len(right.nodes))
    left_bits, right_bits = _align_bitmaps(left, right, "vocabulary", "token_bits")
    left_block_bits, right_block_bits = _align_bitmaps(
        left, right, "blocks", "block_bits"
    )
    left_tree = _build_tree(left_bits, left.sizes, num_leaves)
    right_tree = _build_tree(right_bits, right.sizes, num_leaves)
    batch_size = max(
        1,
        _WORDS_PER_BATCH
        // (_FAN_OUT**2 * (left_bits.shape[1] + left_block_bits.shape[1] + 4)),
    )
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)

    def traverse(
        depth: int, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left_level = left_tree[depth]
        right_level = right_tree[depth]
        is_valid = (a < len(left_level.smallest)) & (b < len(right_level.smallest))
        if left is right:
            is_valid &= a <= b if depth else a < b
        a, b = a[is_valid], b[is_valid]
        max_overlap = np.minimum.reduce(
            [
                _popcount(left_level.bitmaps[a] & right_level.bitmaps[b]),
                left_level.largest[a],
                right_level.largest[b],
            ]
        )
        is_candidate = meets_jaccard_threshold(
            max_overlap, left_level.smallest[a] + right_level.smallest[b], threshold
        )
        a, b = a[is_candidate], b[is_candidate]
        if depth == 0:
            is_new = ~(left_block_bits[a] & right_block_bits[b]).any(axis=1)
            yield a[is_new], b[is_new]
            return
        for start in range(0, len(a), batch_size):
            batch = slice(start, start + batch_size)
            children = (
                a[batch, None] * _FAN_OUT + left_child,
                b[batch, None] * _FAN_OUT + right_child,
            )
            yield from traverse(depth - 1, children[0].ravel(), children[1].ravel())

    root = np.zeros(1, np.int64)
    return traverse(len(left_tree) - 1, root, root)


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]


def link_similar_members(left: Tile, right: Tile, threshold: Fraction) -> np.ndarray:
    """Return three rows: the linked nodes, the component root of each, and the number of documents each matches.

    This is sufficient for clustering, and its size is linear in the size of the tiles regardless of the pair count.
    """
    offset = 0 if left is right else len(left.nodes)
    nodes = np.concatenate((left.nodes[:offset], right.nodes))
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for a, b in find_similar_pairs(left, right, threshold):
        np.add.at(link_counts, a, right.copies[b])
        np.add.at(link_counts, b + offset, left.copies[a])
        _union_components(roots, a, b + offset)
    return np.stack((nodes, nodes[roots], link_counts))[:, link_counts > 0]
