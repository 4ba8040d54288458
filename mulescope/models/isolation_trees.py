"""Executor-side isolation forest routines: grow a tree and compute path lengths for a batch.

Nodes use heap numbering: the root is 1, and node k has children 2k and 2k + 1.
See Liu, Ting and Zhou, "Isolation Forest", ICDM 2008.
"""

from collections.abc import Iterator

import numpy as np

# Relative and absolute tolerances for treating unscaled values as equal, so that floating-point
# summation order cannot determine a split.
_RELATIVE_NOISE, _ABSOLUTE_NOISE = 1e-12, 1e-9


def get_depth_limit(sample_size: int) -> int:
    """Return the maximum tree depth, which is the depth of a balanced tree over the sample."""
    return (sample_size - 1).bit_length()


def expected_path_length(rows: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one row out of ``rows``."""
    num_others = np.maximum(rows - 1, 1)
    estimate = 2 * (np.log(num_others) + np.euler_gamma) - 2 * num_others / (
        num_others + 1
    )
    return np.where(rows > 2, estimate, rows - 1)


def grow(
    sample: np.ndarray, unscaled: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield each node's ID, depth, row count, feature index and threshold (both None for leaves).

    Splits use the scaled sample, while constant features are detected from the unscaled values.
    Each node has its own random draws, so a change in one branch does not affect the others.
    """
    max_depth = get_depth_limit(len(sample))
    feature_priorities = rng.random((2**max_depth, sample.shape[1]))
    split_fractions = rng.random(2**max_depth)
    stack = [(1, 0, np.arange(len(sample)))]
    while stack:
        node, depth, rows = stack.pop()
        low = sample[rows].min(axis=0)
        high = sample[rows].max(axis=0)
        tolerance = (
            _RELATIVE_NOISE * np.abs(unscaled[rows]).max(axis=0) + _ABSOLUTE_NOISE
        )
        candidates = np.flatnonzero(
            (high > low) & (np.ptp(unscaled[rows], axis=0) > tolerance)
        )
        if depth == max_depth or not len(candidates):
            yield node, depth, len(rows), None, None
            continue
        feature = candidates[feature_priorities[node, candidates].argmax()]
        threshold = low[feature] + split_fractions[node] * (
            high[feature] - low[feature]
        )
        threshold = min(threshold, np.nextafter(high[feature], -np.inf))
        yield node, depth, len(rows), feature, threshold
        goes_right = sample[rows, feature] > threshold
        stack += [
            (2 * node, depth + 1, rows[~goes_right]),
            (2 * node + 1, depth + 1, rows[goes_right]),
        ]


def mean_path_length(
    rows: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    leaf_path_lengths: np.ndarray,
) -> np.ndarray:
    """Return each row's mean path length over trees stored as arrays indexed by tree and node ID.

    ``leaf_path_lengths`` is 0 except at leaves, so traversal can safely continue past a leaf.
    """
    flat_values = rows.ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    total = np.zeros(len(rows))
    for feature, threshold, path_length in zip(
        features, thresholds, leaf_path_lengths, strict=True
    ):
        node = np.ones(len(rows), dtype=np.intp)
        total += path_length[1]
        for _ in range(get_depth_limit(len(threshold)) - 1):
            node = 2 * node + (
                flat_values[row_offsets + feature[node]] > threshold[node]
            )
            total += path_length[node]
    return total / len(features)
