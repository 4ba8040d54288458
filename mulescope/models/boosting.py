"""Class-weighted gradient-boosted trees with logistic loss, fitted on the full training set.

The data is binned once, and all requested models share each pass over it.
"""

import logging
import time
from collections.abc import Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.errors import NotEnoughData
from mulescope.models import binning
from mulescope.models.boosted_trees import (
    NO_SPLIT,
    BoostingSettings,
    add_tree_predictions,
    create_empty_trees,
    probability,
)
from mulescope.models.shared_passes import (
    TrainingState,
    train_in_shared_passes,
    choose_partition_count,
)
from mulescope.plans.literals import create_small_table
from mulescope.schemas import DEPTHWISE, LEAF_CAPPED
from mulescope.sources.store import Store, Transaction

_log = logging.getLogger(__name__)

SAVE_INTERVAL_SETTING = "spark.mulescope.secondsBetweenSaves"

# Hyperparameters for the two models being compared.
PRESETS = {
    DEPTHWISE: BoostingSettings(trees=200, learning_rate=0.1, max_depth=6),
    LEAF_CAPPED: BoostingSettings(
        trees=300, learning_rate=0.05, max_depth=5, max_leaves=30
    ),
}

_DEFAULT_SAVE_INTERVAL = 120
_TREE_SCHEMA = "tree int, feature array<int>, cut array<float>, value array<double>"
_GROWTH_SCHEMA = "fit int, trees binary, gains array<double>, seconds double"


@dataclass(frozen=True)
class FitSpec:
    """A model's hyperparameters, its features and the SQL filter that selects its training rows."""

    settings: BoostingSettings
    features: Sequence[str]
    rows: str = "true"

    @property
    def row_set(self) -> binning.TrainingSubset:
        """The training subset. Fits with the same subset share their binned data."""
        return binning.TrainingSubset(self.rows, self.settings.bins)


@dataclass(frozen=True, eq=False)
class Booster:
    """A fitted model with its ordered features, gain per feature and share of the training time.

    In ``trees``, a row goes right if its value for a node's ``feature`` exceeds the node's ``cut``.
    """

    features: list[str]
    trees: np.ndarray
    gains: list[float]
    seconds: float

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the most recently saved model from a store."""
        tree_rows = sorted(store.read("trees").collect())
        trees = create_empty_trees(
            len(tree_rows), len(tree_rows[0].cut).bit_length(), "<f4"
        )
        for field in trees.dtype.names:
            trees[field] = [row[field] for row in tree_rows]
        return cls(trees=trees, **store.note("booster"))

    def save(self, transaction: Transaction) -> None:
        """Write a table with one row per tree, along with the model metadata."""
        tree_rows = [(tree_id, *tree) for tree_id, tree in enumerate(self.trees)]
        transaction.replace(
            "trees",
            create_small_table(transaction.store.spark, tree_rows, _TREE_SCHEMA),
        )
        metadata = {
            "features": self.features,
            "gains": self.gains,
            "seconds": self.seconds,
        }
        transaction.set_note("booster", metadata)

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total gain, or all zeros if there are no splits."""
        total_gain = sum(self.gains) or 1.0
        return {
            name: gain / total_gain
            for name, gain in zip(self.features, self.gains, strict=True)
        }

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability of label 1, treating missing feature values as 0."""
        return df.withColumn(output_col, predict_probabilities([self])[0])


def predict_probabilities(boosters: Sequence[Booster]) -> Column:
    """Return an array of each model's probability of label 1, sending features to Python once."""
    features = _get_distinct_features(boosters)
    models = [
        ([*map(features.index, model.features)], model.trees) for model in boosters
    ]

    @F.arrow_udf("array<double>")
    def predict(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy().reshape(-1, len(features)).T
        base_margins = np.zeros(len(rows))
        margins = [
            add_tree_predictions(base_margins, trees, values[columns].copy())
            for columns, trees in models
        ]
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(models)
        return pa.ListArray.from_arrays(
            offsets, probability(np.stack(margins, axis=1)).ravel()
        )

    return predict(binning.build_feature_array(features))


def fit_boosters(
    labelled_df: DataFrame,
    specs: Sequence[FitSpec],
    checkpoint_store: Store | None = None,
) -> list[Booster]:
    """Fit models on ``label`` and feature columns, using only as many jobs as the longest fit.

    Class weights are balanced so that positives and negatives have equal total weight. Each model
    is independent of row order, partitioning and the other fits.

    If ``checkpoint_store`` is given, trees are checkpointed periodically and whenever a fit ends.
    A later call with the same data and specs resumes from there and produces the same models.
    """
    if not specs:
        return []
    if not all(spec.features for spec in specs):
        raise NotEnoughData("a model needs at least one feature")
    features = _get_distinct_features(specs)
    subsets = list(dict.fromkeys(spec.row_set for spec in specs))
    with ExitStack() as cleanup:
        training_df = binning.build_training_rows(
            labelled_df, features, subsets
        ).persist()
        cleanup.callback(training_df.unpersist)
        class_counts = binning.count_classes(training_df, subsets)
        if not all(map(all, class_counts)):
            raise NotEnoughData("a model needs rows of both classes")
        bin_edges = binning.compute_bin_edges(training_df, subsets, len(features))
        num_partitions = choose_partition_count(
            labelled_df.sparkSession, max(map(sum, class_counts)), len(specs)
        )
        binned_df = binning.build_binned_blocks(
            training_df.repartition(num_partitions), bin_edges
        ).persist()
        cleanup.callback(binned_df.unpersist)

        states = []
        for spec in specs:
            subset_id, columns = subsets.index(spec.row_set), [
                *map(features.index, spec.features)
            ]
            initial_values = create_empty_trees(
                spec.settings.trees, spec.settings.max_depth
            ), np.zeros(len(columns))
            states.append(
                TrainingState(
                    spec.settings,
                    subset_id,
                    columns,
                    class_counts[subset_id],
                    *initial_values
                )
            )
        _run_remaining_passes(
            binned_df, states, checkpoint_store, purpose=repr([specs, class_counts])
        )
    return [
        _build_booster(state, features, bin_edges[state.row_set]) for state in states
    ]


def _get_distinct_features(models: Sequence[FitSpec | Booster]) -> list[str]:
    return list(dict.fromkeys(name for model in models for name in model.features))


def _run_remaining_passes(
    binned_df: DataFrame,
    states: list[TrainingState],
    checkpoint_store: Store | None,
    purpose: str,
) -> None:
    """Run the training passes, resuming from the checkpoint if its ``purpose`` matches."""
    spark = binned_df.sparkSession
    final_passes = {state.settings.passes for state in states}
    passes = 0
    save_interval = float(
        spark.conf.get(SAVE_INTERVAL_SETTING, str(_DEFAULT_SAVE_INTERVAL))
    )
    if checkpoint_store and checkpoint_store.note("purpose") == purpose:
        passes = checkpoint_store.note("passes")
        for state, checkpoint in zip(
            states, sorted(checkpoint_store.read("models").collect()), strict=True
        ):
            state.trees[:] = np.frombuffer(checkpoint.trees, state.trees.dtype)
            state.gains[:], state.seconds = checkpoint.gains, checkpoint.seconds

    saved_at = time.monotonic()
    with closing(train_in_shared_passes(binned_df, states, passes)) as training_passes:
        for passes in training_passes:
            _log.debug("pass %d of %d", passes, max(final_passes))
            if checkpoint_store and (
                passes in final_passes or time.monotonic() - saved_at >= save_interval
            ):
                rows = [
                    (i, s.trees.tobytes(), s.gains, s.seconds)
                    for i, s in enumerate(states)
                ]
                with checkpoint_store.transaction() as transaction:
                    transaction.replace(
                        "models", create_small_table(spark, rows, _GROWTH_SCHEMA)
                    )
                    transaction.set_note("purpose", purpose)
                    transaction.set_note("passes", passes)
                saved_at = time.monotonic()


def _build_booster(
    state: TrainingState, features: list[str], bin_edges: list[np.ndarray]
) -> Booster:
    """Build a ``Booster``, converting split thresholds from bin indices to feature values."""
    thresholds = np.full((len(state.columns), NO_SPLIT + 1), np.inf, np.float32)
    for feature_thresholds, column in zip(thresholds, state.columns, strict=True):
        feature_thresholds[: len(bin_edges[column])] = bin_edges[column]
    trees = create_empty_trees(len(state.trees), state.settings.max_depth, "<f4")
    trees["feature"], trees["value"] = state.trees["feature"], state.trees["value"]
    trees["cut"] = thresholds[state.trees["feature"], state.trees["cut"]]
    feature_names = [features[column] for column in state.columns]
    return Booster(feature_names, trees, state.gains.tolist(), state.seconds)
