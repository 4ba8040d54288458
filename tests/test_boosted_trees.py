"""Tests for per-task boosting computations against row-by-row tree traversal."""

import numpy as np
import pytest

from mulescope.models.boosted_trees import (
    NO_SPLIT,
    BoostingSettings,
    BoostingStep,
    add_tree_predictions,
    create_empty_trees,
    grow_level,
    build_gradient_histograms,
)


def leaf_value(tree: np.void, row: np.ndarray) -> float:
    node = 0
    while node < len(tree["cut"]):
        node = 2 * node + 1 + int(row[tree["feature"][node]] > tree["cut"][node])
    return tree["value"][node - len(tree["cut"])]


@pytest.mark.parametrize(
    ("depth", "count"), [(0, 5), (1, 5), (6, 0), (6, 1), (6, 3000), (9, 40)]
)
def test_vectorized_predictions_match_row_by_row_traversal(depth, count):
    rng = np.random.default_rng(0)
    trees = create_empty_trees(5, depth)
    for field, limit in {"feature": 3, "cut": 10, "value": 1000}.items():
        trees[field] = rng.integers(0, limit, trees[field].shape)
    features = rng.integers(0, 10, (3, count), np.uint8)
    expected = [sum(leaf_value(tree, row) for tree in trees) for row in features.T]
    assert add_tree_predictions(np.zeros(count), trees, features).tolist() == expected


@pytest.mark.parametrize(("least_weight", "cut"), [(1.0, 0), (1.001, NO_SPLIT)])
def test_split_requires_min_child_weight_in_both_children(least_weight, cut):
    labels = np.repeat(np.uint8([0, 1]), 4)
    settings = BoostingSettings(1, 0.1, max_depth=1, min_child_weight=least_weight)
    step = BoostingStep(
        settings, [0], 1.0, 8.0, create_empty_trees(0, 1), create_empty_trees(1, 1), [0]
    )
    trees, _ = grow_level(
        step, build_gradient_histograms(step, labels[None], labels, np.zeros(8))
    )
    assert trees["cut"].tolist() == [[cut]]
