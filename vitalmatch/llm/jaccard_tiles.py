"""Per-task logic of the grouped prefix join: match the index and probe sides of a bounded tile."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

LINK_SCHEMA = "set_id long, root long, n_links long"


class _TileSide:
    """The sets and prefix groups on one side (index or probe) of a tile."""

    def __init__(
        self, tile: pa.Table, row_mask: np.ndarray, prefix_length_col: str
    ) -> None:
        def get_column(name: str) -> np.ndarray:
            return tile[name].to_numpy()[row_mask]

        self.ids = get_column("set_id")
        self.sizes = get_column("size")
        self.copies = get_column("n_copies")
        self.shingles = get_column("shared")
        _, first_rows, self.groups = np.unique(
            get_column("group_id"), return_index=True, return_inverse=True
        )
        self.group_sizes = self.sizes[first_rows]
        prefix_lengths = get_column(prefix_length_col)
        self.prefixes = [
            self.shingles[row][: prefix_lengths[row]] for row in first_rows
        ]


def join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one ``LINK_SCHEMA`` row for each set that has a link within the tile.

    A pair is counted only when its smaller set, by size and then id, is on the index side. This
    holds in exactly one tile, so the per-tile counts sum to a set's total number of links.
    """
    is_index_side = tile["is_host"].to_numpy()
    index_side = _TileSide(tile, is_index_side, "n_indexed")
    probe_side = _TileSide(tile, ~is_index_side, "n_probing")
    index_rows, probe_rows = np.nonzero(
        _find_similar_pairs(index_side, probe_side, threshold)
    )

    ids, nodes = np.unique(
        np.append(index_side.ids, probe_side.ids), return_inverse=True
    )
    src = nodes[index_rows]
    dst = nodes[len(index_side.ids) + probe_rows]
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, probe_side.copies[probe_rows])
    np.add.at(n_links, dst, index_side.copies[index_rows])
    roots = ids[_label_components(len(ids), src, dst)]
    has_links = n_links > 0
    return pa.table(
        {
            "set_id": ids[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }
    )


def _find_similar_pairs(
    index_side: _TileSide, probe_side: _TileSide, threshold: Fraction
) -> np.ndarray:
    """Apply size and prefix filters to group pairs, then verify the candidate set pairs."""
    numerator, denominator = threshold.as_integer_ratio()
    index_prefix_bits, probe_prefix_bits = _build_bitsets(
        index_side.prefixes, probe_side.prefixes
    )
    index_bits, probe_bits = _build_bitsets(index_side.shingles, probe_side.shingles)
    is_similar = np.zeros((len(index_side.ids), len(probe_side.ids)), bool)
    for group, size in enumerate(index_side.group_sizes):
        group_mask = (size <= probe_side.group_sizes) & (
            probe_side.group_sizes * numerator <= size * denominator
        )
        group_mask &= (probe_prefix_bits & index_prefix_bits[group]).any(axis=1)
        member_mask = group_mask[probe_side.groups]
        for index_row in np.flatnonzero(index_side.groups == group):
            is_candidate = member_mask & (
                (probe_side.sizes > size) | (probe_side.ids > index_side.ids[index_row])
            )
            overlap = np.bitwise_count(
                probe_bits[is_candidate] & index_bits[index_row]
            ).sum(1, np.int64)
            union_size = size + probe_side.sizes[is_candidate] - overlap
            is_similar[index_row, is_candidate] = (
                overlap * denominator >= union_size * numerator
            )
    return is_similar


def _build_bitsets(*sides: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Encode each side as one bitset per set, using a shingle vocabulary shared by all sides."""
    sets = [shingle_set for side in sides for shingle_set in side]
    vocabulary, bit_positions = np.unique(np.concatenate(sets), return_inverse=True)
    set_indices = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    bitsets = np.zeros((len(sets), len(vocabulary) // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bit_positions % 64).astype(np.uint64)
    np.add.at(
        bitsets.ravel(), set_indices * bitsets.shape[1] + bit_positions // 64, masks
    )
    return np.split(bitsets, np.cumsum([len(side) for side in sides[:-1]]))


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
