"""Executor-side boosting routines: build gradient histograms, find splits and apply trees.

Trees are complete binary trees in heap layout, with each level's ``2**level`` nodes stored
contiguously. An unsplit node routes all rows to its left child. Feature matrices have shape
``(num_features, num_rows)``. Gains and leaf values follow second-order boosting; see Chen and
Guestrin, "XGBoost: A Scalable Tree Boosting System", KDD 2016.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# This is the maximum bin index, so using it as a threshold routes every row left.
NO_SPLIT = 255

_MIN_SPLIT_GAIN = 1e-6
_CPU_CACHE_BYTES = 2**18
_CPU_CACHE_ROWS = _CPU_CACHE_BYTES // 16
# Above this many possible paths through the growing trees, only observed paths get an ID.
_MAX_PATHS = 2**16
# Adding one row to a histogram costs about as much as this many terms of a matrix product.
_PRODUCTS_PER_VISIT = 64


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters and the tree growth schedule. Training is deterministic.

    ``min_child_weight`` is the minimum hessian sum in each child, and ``l2`` regularizes leaf
    values. If a level would exceed ``max_leaves``, only its best splits are kept. ``bins`` is the
    maximum number of bins per feature.

    With ``overlap``, each tree starts one pass after the previous one, so training takes about one
    pass over the data per tree. Each level is fitted to the residuals of the trees completed by
    that pass; for the last level and the leaf values, this includes all earlier trees. Without
    ``overlap``, trees are built sequentially, which takes ``max_depth`` times as many passes.
    """

    trees: int
    learning_rate: float
    max_depth: int
    max_leaves: int | None = None
    min_child_weight: float = 1.0
    l2: float = 1.0
    bins: int = 64
    overlap: bool = True

    def __post_init__(self) -> None:
        if (
            not 2 <= self.bins <= NO_SPLIT + 1
            or min(self.l2, self.min_child_weight) <= 0
        ):
            raise ValueError(
                "bins must be 2 to 256, and l2 and min_child_weight above 0"
            )

    @property
    def passes(self) -> int:
        """The number of passes over the data needed to train a model."""
        return (self.trees - 1) * self._stride + self.max_depth if self.max_depth else 0

    def finished_trees(self, passes: int) -> int:
        """Return the number of trees completed after the given number of passes."""
        return min(max((passes - self.max_depth) // self._stride + 1, 0), self.trees)

    def levels(self, passes: int) -> list[int]:
        """Return the next level of each growing tree after the given passes, oldest tree first."""
        growing = range(
            self.finished_trees(passes), min(passes // self._stride + 1, self.trees)
        )
        return [passes - tree_index * self._stride for tree_index in growing]

    @property
    def _stride(self) -> int:
        return 1 if self.overlap else max(self.max_depth, 1)


class BoostingStep(NamedTuple):
    """The inputs for one model in a single training pass.

    ``unapplied`` holds completed trees not yet included in the stored margins. ``growing`` holds
    the trees whose next ``levels`` are being built. ``columns`` indexes the model's features in
    the binned data.
    """

    settings: BoostingSettings
    columns: list[int]
    positive_weight: float
    total_weight: float
    unapplied: np.ndarray
    growing: np.ndarray
    levels: list[int]

    @property
    def work(self) -> tuple:
        """A deduplication key: equal keys give equal histograms for the same rows and margins."""
        shape = (
            self.settings.max_depth,
            self.settings.bins,
            tuple(self.columns),
            tuple(self.levels),
        )
        weights = self.positive_weight, self.total_weight
        return *shape, *weights, self.unapplied.tobytes(), self.growing.tobytes()


class FeatureColumn:
    """One feature's values, with threshold comparisons cached for reuse across trees."""

    def __init__(self, values: np.ndarray) -> None:
        self.values, self._above = values, {}

    def above(self, cut: float) -> np.ndarray:
        """Return a packed bitmask of the rows above ``cut``, which go to the right child."""
        if cut not in self._above:
            self._above[cut] = np.packbits(self.values > cut)
        return self._above[cut]


FeatureData = np.ndarray | Sequence[FeatureColumn]


def to_feature_columns(rows: FeatureData) -> Sequence[FeatureColumn]:
    """Wrap a feature matrix in ``FeatureColumn`` objects so calls can share cached comparisons."""
    return [*map(FeatureColumn, rows)] if isinstance(rows, np.ndarray) else rows


def create_empty_trees(
    count: int, depth: int, threshold_dtype: str = "u1"
) -> np.ndarray:
    """Allocate trees with a ``feature`` and ``cut`` per internal node and a ``value`` per leaf."""
    internal_shape = (2**depth - 1,)
    fields = [
        ("feature", "<u2", internal_shape),
        ("cut", threshold_dtype, internal_shape),
        ("value", "<f8", (2**depth,)),
    ]
    trees = np.zeros(count, fields)
    trees["cut"] = NO_SPLIT
    return trees


def add_tree_predictions(
    margins: np.ndarray, trees: np.ndarray, rows: FeatureData
) -> np.ndarray:
    """Return a copy of ``margins`` with each tree's predictions added in order."""
    depth = trees.dtype["cut"].shape[0].bit_length()
    columns = to_feature_columns(rows)
    margins, chunks = margins.astype(float), _chunk_rows(len(margins))
    for tree in trees:
        leaf_indices = _route_rows_to_nodes(tree, depth, columns)
        leaf_values = tree["value"].copy()
        for chunk in chunks:
            chunk_margins = margins[chunk]
            chunk_margins += leaf_values.take(leaf_indices[chunk], mode="wrap")
    return margins


def probability(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities with the logistic function."""
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def group_identical_fits(
    steps: dict[int, BoostingStep], margins: dict[int, np.ndarray]
) -> list[tuple[BoostingStep, np.ndarray, list[int]]]:
    """Return a block's distinct steps and margins, each with the indices of the fits sharing them.

    Fits that have been identical so far share one margins array, and pickling preserves this.
    """
    groups = {}
    for fit_index in margins.keys() & steps.keys():
        step = steps[fit_index]
        fit_margins = margins[fit_index]
        groups.setdefault((id(fit_margins), step.work), (step, fit_margins, []))[
            2
        ].append(fit_index)
    return list(groups.values())


def build_gradient_histograms(
    step: BoostingStep, bins: FeatureData, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Sum gradients and hessians by feature, reachable node of the growing trees, and bin.

    Consecutive trees split the rows similarly, so rows are aggregated once for several trees,
    grouped by the nodes they reach in all of them. A node's histogram is the sum over its groups.
    """
    bins, num_bins = to_feature_columns(bins), step.settings.bins
    columns = [bins[column_index] for column_index in step.columns]
    chunks = _chunk_rows(len(labels))
    margins = add_tree_predictions(margins, step.unapplied, columns)
    derivatives = [
        _compute_gradients_and_hessians(step, labels[chunk], margins[chunk])
        for chunk in chunks
    ]
    histograms = []
    for offsets, membership in _iter_shared_row_groups(step, columns):
        histograms.append(np.empty((len(columns), len(membership), num_bins), complex))
        for features in _chunk_by_cache_size(
            np.arange(len(columns)), membership.shape[1] * num_bins * 16
        ):
            group_histograms = np.zeros(
                (len(features), membership.shape[1], num_bins), complex
            )
            for chunk, chunk_derivatives in zip(chunks, derivatives, strict=True):
                for feature, feature_histogram in zip(
                    features, group_histograms, strict=True
                ):
                    cell_indices = (
                        offsets[chunk] + columns[feature].values[chunk]
                    ).astype(np.intp)
                    np.add.at(
                        feature_histogram.ravel(), cell_indices, chunk_derivatives
                    )
            histograms[-1][features] = (membership @ group_histograms.view(float)).view(
                complex
            )
    return np.concatenate(histograms, axis=1)


def grow_level(
    step: BoostingStep, histograms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one level from the global histograms; return the updated trees and gain per feature."""
    settings = step.settings
    trees = step.growing.copy()
    feature_gains = np.zeros(len(step.columns))
    best_splits, offset = _find_best_splits(histograms, settings), 0
    for tree, level in zip(trees, step.levels, strict=True):
        nodes = np.flatnonzero(_is_reachable(tree, level))
        features, thresholds, gains, left_sums, totals = (
            array[offset : offset + len(nodes)] for array in best_splits
        )
        offset += len(nodes)
        max_splits = (settings.max_leaves or 2**settings.max_depth) - len(nodes)
        selected = np.argsort(-gains, kind="stable")[
            : min(max_splits, np.sum(gains > _MIN_SPLIT_GAIN))
        ]
        heap_indices = 2**level - 1 + nodes[selected]
        tree["feature"][heap_indices], tree["cut"][heap_indices] = (
            features[selected],
            thresholds[selected],
        )
        np.add.at(feature_gains, features[selected], gains[selected])
        if level == settings.max_depth - 1:
            leaf_sums = np.zeros((2**level, 2), complex)
            leaf_sums[nodes, 0] = totals
            leaf_sums[nodes[selected]] = np.stack(
                [left_sums, totals - left_sums], axis=1
            )[selected]
            newton_steps = -leaf_sums.real / (leaf_sums.imag + settings.l2)
            tree["value"][:] = settings.learning_rate * newton_steps.ravel()
    return trees, feature_gains


def _iter_shared_row_groups(
    step: BoostingStep, bins: FeatureData
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-row histogram offsets and a node-by-group membership matrix per batch of trees.

    A batch ends when adding another tree would make its groups cost more than rescanning the rows.
    Groups are computed from one representative row per distinct path through all growing trees.
    """
    columns = to_feature_columns(bins)
    num_bins = step.settings.bins
    trees = list(zip(step.growing, step.levels, strict=True))
    nodes_by_tree = [
        _route_rows_to_nodes(tree, level, columns) for tree, level in trees
    ]
    path_ids = _encode_paths(nodes_by_tree, step.levels)
    representative_rows = np.full(path_ids.max() + 1, -1)
    representative_rows[path_ids] = np.arange(len(path_ids))
    observed_paths = np.flatnonzero(representative_rows >= 0)

    def expand_to_rows(
        groups: np.ndarray, membership: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.zeros(
            len(representative_rows), np.min_scalar_type(membership.shape[1] * num_bins)
        )
        offsets[observed_paths] = groups * num_bins
        return offsets.take(path_ids, mode="wrap"), membership

    initial_grouping = np.zeros(len(observed_paths), np.intp), np.zeros((0, 1))
    groups, membership = initial_grouping
    for (tree, level), row_nodes in zip(trees, nodes_by_tree, strict=True):
        nodes = row_nodes[representative_rows[observed_paths]]
        reachable_nodes = np.flatnonzero(_is_reachable(tree, level))
        refined = _split_groups(groups, membership, nodes, reachable_nodes)
        if len(membership) and refined[1].size * num_bins > _PRODUCTS_PER_VISIT * len(
            path_ids
        ):
            yield expand_to_rows(groups, membership)
            refined = _split_groups(*initial_grouping, nodes, reachable_nodes)
        groups, membership = refined
    yield expand_to_rows(groups, membership)


def _encode_paths(nodes_by_tree: list[np.ndarray], levels: list[int]) -> np.ndarray:
    """Return a path ID per row. IDs match exactly when rows reach the same node in every tree."""
    path_ids = nodes_by_tree[0]
    num_paths = 2 ** levels[0]
    for nodes, level in zip(nodes_by_tree[1:], levels[1:], strict=True):
        num_paths <<= level
        path_ids = (
            path_ids.astype(np.min_scalar_type(num_paths), copy=False) * 2**level
            + nodes
        )
        if num_paths > _MAX_PATHS:
            observed_paths, path_ids = np.unique(path_ids, return_inverse=True)
            num_paths = len(observed_paths)
    return path_ids.astype(np.intp)


def _split_groups(
    groups: np.ndarray,
    membership: np.ndarray,
    nodes: np.ndarray,
    reachable_nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split row groups by their node assignments in another tree, dropping empty groups."""
    stride = reachable_nodes[-1] + 1
    pair_ids = groups * stride + nodes
    is_used = np.bincount(pair_ids) > 0
    parent_groups, group_nodes = np.divmod(np.flatnonzero(is_used), stride)
    membership = np.vstack(
        [membership[:, parent_groups], reachable_nodes[:, None] == group_nodes]
    )
    return (is_used.cumsum() - 1).take(pair_ids), membership


def _compute_gradients_and_hessians(
    step: BoostingStep, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return each row's gradient and hessian as the real and imaginary parts of a complex number.

    Both are quantized so that any sum over the training rows is exact in float64. This makes the
    histograms independent of row order and partitioning.
    """
    scale = 2.0 ** (52 - math.ceil(math.log2(step.total_weight)))
    probabilities = probability(margins)
    positives = np.flatnonzero(labels != 0)
    derivatives = np.empty((len(labels), 2))
    gradients, hessians = derivatives.T
    np.multiply(probabilities, scale, out=gradients)
    gradients[positives] *= step.positive_weight
    np.multiply(gradients, 1 - probabilities, out=hessians)
    gradients[positives] = step.positive_weight * scale * (probabilities[positives] - 1)
    np.rint(derivatives, out=derivatives)
    derivatives *= 1 / scale
    return derivatives.view(complex).ravel()


def _find_best_splits(
    histograms: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, ...]:
    """Return the best feature, threshold, gain, left-child sums and total sums for each node.

    Ties go to the first feature and threshold. Nodes whose hessian sum is too small for two
    children are skipped.
    """

    def compute_child_scores(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        scores = np.square(gradients)
        scores /= hessians + settings.l2
        np.putmask(scores, hessians < settings.min_child_weight, -np.inf)
        return scores

    totals = histograms[0].sum(axis=1)
    features, thresholds = np.zeros((2, len(totals)), np.intp)
    best_scores = np.full(len(totals), -np.inf)
    best_left_sums = np.zeros_like(totals)
    splittable_nodes = np.flatnonzero(totals.imag >= 2 * settings.min_child_weight)
    for nodes in _chunk_by_cache_size(splittable_nodes, histograms[:, 0].nbytes):
        left_sums = np.cumsum(histograms.swapaxes(0, 1)[nodes], axis=2).reshape(
            len(nodes), -1
        )
        gradients, hessians, parent_sums = (
            left_sums.real.copy(),
            left_sums.imag.copy(),
            totals[nodes, None],
        )
        split_scores = compute_child_scores(gradients, hessians)
        split_scores += compute_child_scores(
            parent_sums.real - gradients, parent_sums.imag - hessians
        )
        best_indices = np.arange(len(nodes)), split_scores.argmax(axis=1)
        features[nodes], thresholds[nodes] = np.divmod(best_indices[1], settings.bins)
        best_scores[nodes], best_left_sums[nodes] = (
            split_scores[best_indices],
            left_sums[best_indices],
        )
    return (
        features,
        thresholds,
        best_scores - totals.real**2 / (totals.imag + settings.l2),
        best_left_sums,
        totals,
    )


def _is_reachable(tree: np.void, level: int) -> np.ndarray:
    """Return a mask of a level's reachable nodes: those whose last right branch is at a split."""
    node_ids = np.arange(2**level, 2 ** (level + 1))
    reachable = (
        tree["cut"].take(node_ids // (node_ids & -node_ids) // 2 - 1) != NO_SPLIT
    )
    reachable[0] = True
    return reachable


def _route_rows_to_nodes(
    tree: np.void, level: int, lines: Sequence[FeatureColumn]
) -> np.ndarray:
    """Return the index of the node that each row reaches at the given level.

    Each node's rows are stored as a packed bitmask and split with bitwise operations, which is much
    faster than traversing the tree row by row.
    """
    features = tree["feature"].tolist()
    thresholds = tree["cut"].tolist()
    num_rows = len(lines[0].values)
    no_split_threshold = NO_SPLIT if tree["cut"].dtype == np.uint8 else np.inf
    row_nodes = np.zeros(num_rows, np.min_scalar_type(2**level - 1))
    root_mask = np.full(math.ceil(num_rows / 8), 255, np.uint8)
    node_masks = {0: root_mask}
    for _ in range(level):
        goes_right = np.zeros(len(root_mask), np.uint8)
        child_masks = {}
        for node, mask in node_masks.items():
            if thresholds[node] != no_split_threshold:
                child_masks[2 * node + 2] = right_mask = mask & lines[
                    features[node]
                ].above(thresholds[node])
                goes_right |= right_mask
                mask ^= right_mask
            child_masks[2 * node + 1] = mask
        node_masks = child_masks
        row_nodes += row_nodes
        row_nodes += np.unpackbits(goes_right, count=num_rows)
    return row_nodes


def _chunk_rows(rows: int) -> list[slice]:
    """Return row slices small enough for their derivatives to fit in the CPU cache."""
    return [
        slice(start, start + _CPU_CACHE_ROWS)
        for start in range(0, rows, _CPU_CACHE_ROWS)
    ]


def _chunk_by_cache_size(items: np.ndarray, bytes_per_item: int) -> list[np.ndarray]:
    """Split items into chunks that fit in the CPU cache, with at least one item per chunk."""
    chunk_size = max(_CPU_CACHE_BYTES // max(bytes_per_item, 1), 1)
    return [
        items[start : start + chunk_size] for start in range(0, len(items), chunk_size)
    ]
