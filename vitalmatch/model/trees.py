"""NumPy routines for gradient boosting: per-task histogram construction and split finding.

A tree is stored as a full binary tree: node 1 is the root, and the children of node ``i`` are
``2i`` and ``2i + 1``. A row goes right if its feature exceeds the threshold, so missing values
(NaN) go left, and a node that was not split has an infinite threshold.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEARNING_RATE = 0.1
# Added to a leaf's Hessian sum, which keeps leaves with few rows from taking large steps.
L2_PENALTY = 1.0
MIN_LEAF_HESSIAN = 1.0
_MIN_GAIN = 1e-9
# Derivatives and leaf values are quantized to this step, so their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-20
# Approximate scoring batch size in rows times trees, small enough to fit in the CPU cache.
_CELLS_PER_BATCH = 12_000
# Features are bundled only while each combination of their bins averages at least this many rows.
_ROWS_PER_COMBINATION = 100


@dataclass(frozen=True)
class Forest:
    """Equal-depth trees: ``feature`` and ``threshold`` indexed by tree and node, ``value`` by leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def blank(cls, n_trees: int, max_leaves: int) -> "Forest":
        """Create unsplit trees with the minimum depth needed for ``max_leaves`` leaves."""
        shape = n_trees, 2 ** (max_leaves - 1).bit_length()
        return cls(np.zeros(shape, np.int8), np.full(shape, np.inf), np.zeros(shape))

    def __getitem__(self, trees: slice) -> "Forest":
        return Forest(self.feature[trees], self.threshold[trees], self.value[trees])

    @property
    def depth(self) -> int:
        """The number of split levels in each tree."""
        return self.value.shape[1].bit_length() - 1

    def open_nodes(self, tree: int, level: int) -> np.ndarray:
        """Return the splittable nodes at a level: the root, or the children of split nodes."""
        nodes = np.arange(2**level, 2 ** (level + 1))
        return nodes[self.threshold[tree, nodes // 2] < np.inf] if level else nodes

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each tree and row."""
        n_trees, width = self.value.shape
        tree_offsets = np.arange(n_trees)[:, None] * width
        row_offsets = np.arange(len(features)) * features.shape[1]
        node = np.ones((n_trees, len(features)), np.intp)
        for _ in range(self.depth):
            flat_index = tree_offsets + node
            feature_values = features.ravel()[
                row_offsets + self.feature.ravel()[flat_index]
            ]
            node += node + (feature_values > self.threshold.ravel()[flat_index])
        return node - width

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values in tree order, so the result is independent of other rows."""
        total = np.zeros(len(features))
        if len(self.value):
            batch_size = _CELLS_PER_BATCH // len(self.value) + 1
            for start in range(0, len(features), batch_size):
                batch = slice(start, start + batch_size)
                leaves = self.leaves(np.ascontiguousarray(features[batch]))
                total[batch] = np.take_along_axis(self.value, leaves, axis=1).cumsum(
                    axis=0
                )[-1]
        return total


class Bins:
    """Candidate split thresholds of all features in one array. Each feature's first bin holds NaN."""

    def __init__(self, values: Sequence[Sequence[float]]) -> None:
        self._edges = [
            np.array([-np.inf, *sorted(feature_values)]) for feature_values in values
        ]
        self.edge = np.concatenate(self._edges)
        self.feature = np.repeat(
            np.arange(len(values)), [len(edges) for edges in self._edges]
        )

    def of(self, features: np.ndarray) -> np.ndarray:
        """Return the global bin index for each row and feature."""
        columns = np.nan_to_num(features, nan=-np.inf, neginf=-np.inf).T
        local_bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self._edges, columns)]
        )
        return local_bins + np.searchsorted(self.feature, np.arange(len(columns)))

    def at(self, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the index of the last bin routed to the left child for each split."""
        is_left = (self.feature == feature[:, None]) & (self.edge <= threshold[:, None])
        return np.searchsorted(self.feature, feature) + is_left.sum(axis=1) - 1


class Residuals:
    """Training state of weighted, labelled rows: logistic loss derivatives and node assignments."""

    def __init__(
        self, features: np.ndarray, label: np.ndarray, weight: np.ndarray, bins: Bins
    ):
        self.features = features
        self._label = label
        self._weight = weight
        self._bins, n_bins = bins, len(bins.edge)
        self._binned = np.ascontiguousarray(
            bins.of(features), np.min_scalar_type(n_bins)
        )
        self._row_start = np.arange(len(features)) * features.shape[1]
        # Histogram layout: each row's cell index per feature bundle, and the cell-to-bin mapping.
        self._cells = self._binned.T
        self._n_cells = n_bins
        self._bins_of_cell = None

    def bundle_features(self) -> None:
        """Bundle features so later histograms aggregate several at once by observed bin combination."""
        n_rows = len(self._binned)
        n_bins = len(self._bins.edge)
        max_combinations = min(
            n_rows // _ROWS_PER_COMBINATION, 4 * _CELLS_PER_BATCH // n_bins
        )
        bundles: list[tuple[list[int], np.ndarray]] = []
        for feature, feature_bins in enumerate(self._binned.T):
            for members, codes in bundles:
                combinations, joint_codes = np.unique(
                    codes * n_bins + feature_bins, return_inverse=True
                )
                if len(combinations) <= max_combinations:
                    members.append(feature)
                    codes[:] = joint_codes
                    break
            else:
                bundles.append(
                    ([feature], np.unique(feature_bins, return_inverse=True)[1])
                )
        offsets = np.cumsum([0, *(codes.max() + 1 for _, codes in bundles)])
        if offsets[-1] > max_combinations * len(bundles):
            return
        self._cells = np.array(
            [codes + offset for (_, codes), offset in zip(bundles, offsets)]
        )
        self._n_cells, self._bins_of_cell = offsets[-1], np.zeros((offsets[-1], n_bins))
        for (members, _), cell in zip(bundles, self._cells):
            self._bins_of_cell[cell[:, None], self._binned[:, members]] = 1

    def start_tree(self, log_odds: np.ndarray) -> None:
        """Reset all rows to the root and compute the loss derivatives at the current ``log_odds``."""
        probability = 1 / (1 + np.exp(-log_odds))
        derivatives = self._label - probability, probability * (1 - probability)
        self._derivatives = [_quantize(self._weight * d) for d in derivatives]
        self.node = np.ones(len(log_odds), np.intp)
        self._level = 0

    def descend(self, forest: Forest, tree: int) -> None:
        """Route each row to its child node at the next level."""
        self._level += 1
        feature = forest.feature[tree, : 2**self._level].astype(np.intp)
        split_bins = self._bins.at(feature, forest.threshold[tree, : len(feature)])
        flat_index = feature.take(self.node)
        flat_index += self._row_start
        goes_right = self._binned.take(flat_index) > split_bins.astype(
            self._binned.dtype
        ).take(self.node)
        self.node += self.node
        self.node += goes_right

    def histograms(self, nodes: np.ndarray) -> np.ndarray:
        """Return the residual and Hessian sums, indexed by position in ``nodes`` and by bin."""
        cells, derivatives = self._cells, self._derivatives
        if self._level:
            node_offsets = np.full(2 ** (self._level + 1), -1)
            node_offsets[nodes] = np.arange(len(nodes)) * self._n_cells
            row_indices = np.flatnonzero((node_offsets >= 0).take(self.node))
            cells = cells.take(row_indices, axis=1) + node_offsets.take(
                self.node.take(row_indices)
            )
            derivatives = [d.take(row_indices) for d in derivatives]
        n_cells = len(nodes) * self._n_cells
        sums = [
            np.bincount(cells.ravel(), np.tile(d, len(cells)), n_cells)
            for d in derivatives
        ]
        sums = np.reshape(sums, (-1, self._n_cells))
        if self._bins_of_cell is not None:
            sums = sums @ self._bins_of_cell
        return sums.reshape(2, len(nodes), -1)

    def child_histograms(
        self, nodes: np.ndarray, parent_histograms: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`histograms` for sibling pairs, using histogram subtraction for the larger."""
        # Either sibling gives the same result, so a sample of rows is enough to pick the smaller.
        sizes = np.bincount(self.node[::16], minlength=nodes[-1] + 1)[nodes]
        smaller = np.arange(0, len(nodes), 2) + (sizes[1::2] < sizes[::2])
        sums = np.empty((2, len(nodes), parent_histograms.shape[2]))
        sums[:, smaller] = self.histograms(nodes[smaller])
        sums[:, smaller ^ 1] = parent_histograms - sums[:, smaller]
        return sums


def split_level(
    forest: Forest,
    tree: int,
    level: int,
    histograms: np.ndarray,
    bins: Bins,
    max_leaves: int,
) -> None:
    """Apply the best splits at a level in place, setting each new leaf to a damped Newton step."""
    cumulative = histograms.cumsum(axis=2)
    total = cumulative[:, :, -1:] / (bins.feature[-1] + 1)
    left = cumulative - total * bins.feature
    right = total - left
    scores = [sums[0] ** 2 / (sums[1] + L2_PENALTY) for sums in (left, right, total)]
    is_valid_split = np.minimum(left[1], right[1]) >= MIN_LEAF_HESSIAN
    gains = np.where(is_valid_split, scores[0] + scores[1] - scores[2], 0)

    remaining_splits = (
        max_leaves - 1 - np.count_nonzero(forest.threshold[tree] < np.inf)
    )
    best_gain = gains.max(axis=1)
    selected = np.argsort(-best_gain, kind="stable")[:remaining_splits]
    selected = selected[best_gain[selected] > _MIN_GAIN]
    nodes = forest.open_nodes(tree, level)[selected]
    split_bins = gains[selected].argmax(axis=1)
    forest.feature[tree, nodes], forest.threshold[tree, nodes] = (
        bins.feature[split_bins],
        bins.edge[split_bins],
    )
    for child, sums in ((2 * nodes, left), (2 * nodes + 1, right)):
        residual, hessian = sums[:, selected, split_bins]
        leaf = (child << (forest.depth - level - 1)) - forest.value.shape[1]
        forest.value[tree, leaf] = _quantize(
            LEARNING_RATE * residual / (hessian + L2_PENALTY)
        )


def boost(state: Residuals, bins: Bins, n_trees: int, max_leaves: int) -> Forest:
    """Fit a model on rows held in local memory, with no cross-partition histogram aggregation."""
    forest = Forest.blank(n_trees, max_leaves)
    log_odds = np.zeros(len(state.features))
    state.bundle_features()
    for tree in range(n_trees):
        state.start_tree(log_odds)
        nodes = forest.open_nodes(tree, 0)
        histograms = state.histograms(nodes)
        for level in range(forest.depth):
            parents = nodes
            nodes = forest.open_nodes(tree, level)
            if len(nodes):
                if level:
                    parent_histograms = histograms[
                        :, np.searchsorted(parents, nodes[::2] // 2)
                    ]
                    histograms = state.child_histograms(nodes, parent_histograms)
                split_level(forest, tree, level, histograms, bins, max_leaves)
            state.descend(forest, tree)
        log_odds += forest.value[tree].take(state.node - forest.value.shape[1])
    return forest


def _quantize(array: np.ndarray) -> np.ndarray:
    return np.rint(array / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
