"""Per-task computations of the Jaccard similarity join, on the texts of one or two blocks.

Each input row holds a list of ``members``: distinct shingle sets, each with its ``set_key`` and
``text``. In a tile (a pair of blocks) they also have a ``doc_id``, a source row count ``n_rows``,
and the flags ``is_left`` and ``is_right``, which are both true when a block is self-joined.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from signfold.llm.batches import Columns
from signfold.llm.shingles import jaccard_similarities

Slices = Iterator[pa.RecordBatch]


class _Tile(NamedTuple):
    """Similarity and match matrices. ``left``/``right`` map their rows/columns to ``members``."""

    members: pa.StructArray
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray
    is_link: np.ndarray


def find_cores(n_words: int, threshold: float, slices: Slices) -> Iterator[Columns]:
    """Yield ``(set_key, core)`` for sets within half the maximum distance of the centre member."""
    for members in _iter_members(slices):
        keys, is_centre = (
            members.field(name).to_numpy(False) for name in ("set_key", "is_centre")
        )
        (similarity,) = jaccard_similarities(
            members.field("text"), is_centre, ~is_centre, n_words
        )
        nearby_keys = keys[~is_centre][similarity > (1 + threshold) / 2]
        yield [nearby_keys, np.repeat(keys[is_centre], len(nearby_keys))]


def list_pairs(n_words: int, threshold: float, slices: Slices) -> Iterator[Columns]:
    """Yield ``(left_id, right_id, similarity)`` for every matching pair, smaller id first."""
    for tile in _compare_tiles(n_words, threshold, slices):
        rows, columns = np.nonzero(tile.is_link)
        left, right = tile.left[rows], tile.right[columns]
        ids = tile.members.field("doc_id")
        sort_keys = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        lower, higher = np.where(
            sort_keys[left] <= sort_keys[right], [left, right], [right, left]
        )
        yield [ids.take(lower), ids.take(higher), tile.similarity[rows, columns]]


def count_links(n_words: int, threshold: float, slices: Slices) -> Iterator[Columns]:
    """Yield ``(set_key, root, n_linked)``: a set's minimum component key and matched row count."""
    for tile in _compare_tiles(n_words, threshold, slices):
        keys, n_rows = (
            tile.members.field(name).to_numpy() for name in ("set_key", "n_rows")
        )
        n_linked = np.zeros(len(keys), np.int64)
        n_linked[tile.left] += tile.is_link @ n_rows[tile.right]
        n_linked[tile.right] += n_rows[tile.left] @ tile.is_link
        yield [
            column[n_linked > 0]
            for column in (keys, _component_min_keys(keys, tile), n_linked)
        ]


def _iter_members(slices: Slices) -> Iterator[pa.StructArray]:
    return (
        row.values
        for row in itertools.chain.from_iterable(rows["members"] for rows in slices)
    )


def _compare_tiles(n_words: int, threshold: float, slices: Slices) -> Iterator[_Tile]:
    """Yield the tiles that contain matches. Each pair is flagged once, even in a self-join."""
    for members in _iter_members(slices):
        left, right = (
            members.field(side).to_numpy(False) for side in ("is_left", "is_right")
        )
        similarity = jaccard_similarities(members.field("text"), left, right, n_words)
        is_link = similarity >= threshold
        if (left & right).any():
            is_link = np.triu(is_link, 1)
        if is_link.any():
            yield _Tile(
                members,
                np.flatnonzero(left),
                np.flatnonzero(right),
                similarity,
                is_link,
            )


def _component_min_keys(keys: np.ndarray, tile: _Tile) -> np.ndarray:
    """Return the minimum key of each member's component, using hooking and pointer jumping.

    Each member follows one cross-tree edge per iteration, which avoids building the edge list of a
    dense tile.
    """
    parents = np.arange(len(keys))
    while (
        is_cross_edge := tile.is_link
        & (parents[tile.left, None] != parents[tile.right])
    ).any():
        sides = (is_cross_edge, tile.left, tile.right), (
            is_cross_edge.T,
            tile.right,
            tile.left,
        )
        hook_edges = [
            np.stack([sources, targets[adjacency.argmax(axis=1)]])[
                :, adjacency.any(axis=1)
            ]
            for adjacency, sources, targets in sides
        ]
        lower, higher = np.sort(parents[np.hstack(hook_edges)], axis=0)
        np.minimum.at(parents, higher, lower)
        while (parents != parents[parents]).any():
            parents = parents[parents]
    min_keys = keys.copy()
    np.minimum.at(min_keys, parents, keys)
    return min_keys[parents]
