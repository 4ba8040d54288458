"""Train multiple boosted tree models together, with one Spark job per pass over the data.

Rows are split into partitions and models into groups. Each task builds the gradient histograms
for one partition and one model group. Each model's histograms are reduced across partitions and
its splits are selected on the executors, so only the new tree levels are collected to the driver.

Each model's margins are stored with the blocks of binned rows. As in Spark ML's tree learners, the
blocks are an RDD: they are opaque to Catalyst, and query planning would often outlast a pass.

Models whose trees are identical so far share one margin array and one scan of the rows. Each still
selects its own splits, and sharing stops at the first split that differs.
"""

import math
import time
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

from mulescope.models import boosted_trees
from mulescope.models.boosted_trees import (
    BoostingSettings,
    BoostingStep,
    add_tree_predictions,
    group_identical_fits,
    to_feature_columns,
    grow_level,
    build_gradient_histograms,
)
from mulescope.operators.splits import ClassCounts
from mulescope.plans import workers
from mulescope.plans.scratch import RollingCheckpoint

# Serialize these modules with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(boosted_trees)
cloudpickle.register_pickle_by_value(workers)

ROWS_PER_TASK_SETTING = "spark.mulescope.trainingRowsPerTask"

_DEFAULT_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 4_000_000
# With fewer rows per partition, merging a model's histograms costs about as much as building them.
_MIN_ROWS_PER_MERGE = 250_000
# With fewer models per group, the load across groups is unbalanced.
_FITS_PER_GROUP = 4
# A group's histograms use 16 bytes per cell.
_CELLS_PER_GROUP = 2**22
_PARTS_PER_SUM = 32
# Between margin updates, each pass reapplies the trees completed since the last update.
_PASSES_PER_UPDATE = 4
_PASSES_PER_CHECKPOINT = 4 * _PASSES_PER_UPDATE


@dataclass
class TrainingState:
    """A model's training state. Split thresholds are bin indices, and ``gains`` are per feature."""

    settings: BoostingSettings
    row_set: int
    columns: list[int]
    classes: ClassCounts
    trees: np.ndarray
    gains: np.ndarray
    seconds: float = 0.0

    @property
    def cells(self) -> int:
        """The maximum number of histogram cells this model needs in one pass."""
        return len(self.columns) * 2**self.settings.max_depth * self.settings.bins

    def step(self, last_update: int, passes: int) -> BoostingStep:
        """Build this model's next boosting step, given margins as of ``last_update`` passes."""
        first_tree = self.settings.finished_trees(passes)
        levels = self.settings.levels(passes)
        return BoostingStep(
            self.settings,
            self.columns,
            self.classes.positive_weight,
            2 * self.classes.negatives,
            self.trees[self.settings.finished_trees(last_update) : first_tree],
            self.trees[first_tree : first_tree + len(levels)],
            levels,
        )

    def accept(self, passes: int, updated_trees: np.ndarray, gains: np.ndarray) -> None:
        """Store a boosting step's updated trees and accumulate its feature gains."""
        first_tree = self.settings.finished_trees(passes)
        self.trees[first_tree : first_tree + len(updated_trees)] = updated_trees
        self.gains += gains


def choose_partition_count(spark: SparkSession, rows: int, fits: int = 1) -> int:
    """Choose a partition count that keeps all cores busy, within the partition size limits.

    Each partition shuffles every model's histograms on every pass, so partitions are larger when
    model groups already provide enough parallelism. The count is chosen to leave no core idle.
    """
    min_rows = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    cores = spark.sparkContext.defaultParallelism
    target = min(max(cores * _FITS_PER_GROUP / fits, rows / _MIN_ROWS_PER_MERGE), cores)
    divisor = next(
        parts for parts in range(math.ceil(target), cores + 1) if cores % parts == 0
    )
    return min(
        math.ceil(rows / min_rows),
        divisor * math.ceil(rows / divisor / _MAX_ROWS_PER_TASK),
    )


def train_in_shared_passes(
    binned: DataFrame, models: Sequence[TrainingState], passes: int = 0
) -> Iterator[int]:
    """Train the models in place, resuming after ``passes``, and yield the pass count after each.

    A pass's elapsed time is attributed to its models in proportion to their feature counts.
    """
    remaining = range(passes, max(model.settings.passes for model in models))
    if not remaining:
        return
    sc = binned.sparkSession.sparkContext
    binned_rdd = binned.rdd
    num_partitions = binned_rdd.getNumPartitions()
    groups = _teams(models, sc.defaultParallelism // num_partitions)
    # Python transformations before and after the union would each occupy a separate worker process.
    resume_steps = _get_active_steps(models, 0, passes)
    initial_blocks = sc.union(
        [
            _update_margins(_init_margins(binned_rdd, group), resume_steps)
            for group in groups
        ]
    )
    with RollingCheckpoint(binned.sparkSession) as checkpoint:
        blocks, last_update = checkpoint.advance(initial_blocks), passes
        for pass_idx in remaining:
            start_time = time.perf_counter()
            if pass_idx == last_update + _PASSES_PER_UPDATE:
                blocks = _update_margins(
                    blocks, _get_active_steps(models, last_update, pass_idx)
                )
                checkpoint.advance(
                    blocks, durable=(pass_idx - passes) % _PASSES_PER_CHECKPOINT == 0
                )
                last_update = pass_idx
            steps = _get_active_steps(models, last_update, pass_idx)
            results = _one_pass(blocks, steps, num_partitions)
            num_features = sum(len(step.columns) for step in steps.values())
            seconds_per_feature = (time.perf_counter() - start_time) / num_features
            for model_idx, result in results:
                models[model_idx].accept(pass_idx, *result)
                models[model_idx].seconds += seconds_per_feature * len(
                    steps[model_idx].columns
                )
            yield pass_idx + 1


def _get_active_steps(
    models: Sequence[TrainingState], last_update: int, passes: int
) -> dict[int, BoostingStep]:
    return {
        model_idx: model.step(last_update, passes)
        for model_idx, model in enumerate(models)
        if passes < model.settings.passes
    }


def _teams(
    models: Sequence[TrainingState], cores_per_partition: int
) -> list[dict[int, int]]:
    """Assign models to groups in snake order by size. Each group maps model index to row set.

    Models that differ only in ``min_child_weight`` often agree on many rows. They are assigned
    to the same group, provided there are still enough sets of similar models to balance the load.
    """
    min_groups = math.ceil(sum(model.cells for model in models) / _CELLS_PER_GROUP)
    groups = [{} for _ in range(min(max(cores_per_partition, min_groups), len(models)))]
    snake_order = groups + groups[::-1]
    similar = defaultdict(dict)
    by_size = sorted(
        enumerate(models), key=lambda pair: (pair[1].settings.passes, pair[1].cells)
    )
    for model_idx, model in reversed(by_size):
        similarity_key = (
            replace(model.settings, min_child_weight=1.0),
            model.row_set,
            *model.columns,
        )
        similar[similarity_key][model_idx] = model.row_set
    singletons = [{model_idx: model.row_set} for model_idx, model in reversed(by_size)]
    for i, members in enumerate(
        similar.values() if len(similar) >= len(snake_order) else singletons
    ):
        snake_order[i % len(snake_order)].update(members)
    return groups


def _init_margins(binned: RDD, group: dict[int, int]) -> RDD:
    """Build a model group's training blocks: bins, labels and zero-initialized margins per model."""

    def init_block(block: Row) -> Iterator[tuple]:
        labels, bins = (
            np.frombuffer(buffer, np.uint8) for buffer in (block.labels, block.bins)
        )
        if model_indices := [
            model_idx
            for model_idx, row_set in group.items()
            if row_set == block.row_set
        ]:
            yield bins.reshape(-1, len(labels)), labels, dict.fromkeys(
                model_indices, np.zeros(len(labels))
            )

    return binned.flatMap(init_block)


def _update_margins(blocks: RDD, steps: dict[int, BoostingStep]) -> RDD:
    """Update the margins of models still in training, and drop those of finished models."""

    def update_block(block: tuple) -> Iterator[tuple]:
        bins, labels, margins = block
        feature_columns = to_feature_columns(bins)
        updated_margins = {}
        for step, before, model_indices in group_identical_fits(steps, margins):
            after = add_tree_predictions(
                before,
                step.unapplied,
                [feature_columns[column] for column in step.columns],
            )
            updated_margins |= dict.fromkeys(model_indices, after)
        if updated_margins:
            yield bins, labels, updated_margins

    return blocks.flatMap(update_block)


def _one_pass(blocks: RDD, steps: dict[int, BoostingStep], parts: int) -> list[tuple]:
    """Aggregate histograms over all rows and return (model index, ``grow_level`` result) pairs."""

    def build_partition_histograms(
        task_idx: int, task_blocks: Iterator[tuple]
    ) -> Iterator[tuple]:
        workers.freeze_imports()
        totals = {}
        for bins, labels, margins in task_blocks:
            feature_columns = to_feature_columns(bins)
            for step, shared_margins, model_indices in group_identical_fits(
                steps, margins
            ):
                histograms = build_gradient_histograms(
                    step, feature_columns, labels, shared_margins
                )
                for model_idx in model_indices:
                    totals[model_idx] = (
                        histograms + totals[model_idx]
                        if model_idx in totals
                        else histograms
                    )
        return (
            ((model_idx, task_idx % parts), histograms)
            for model_idx, histograms in totals.items()
        )

    def to_merge_key(entry: tuple) -> tuple:
        (model_idx, partition_idx), histograms = entry
        return (model_idx, partition_idx // _PARTS_PER_SUM), histograms

    def get_merge_partition(key: tuple) -> int:
        model_idx, partition_idx = key
        return partition_idx * len(steps) + list(steps).index(model_idx)

    def select_splits(entry: tuple) -> tuple:
        (model_idx, _), histograms = entry
        return model_idx, grow_level(steps[model_idx], histograms)

    histograms_rdd = blocks.mapPartitionsWithIndex(build_partition_histograms)
    num_partials = parts
    while num_partials > 1:
        num_partials = math.ceil(num_partials / _PARTS_PER_SUM)
        num_tasks = min(num_partials * len(steps), blocks.context.defaultParallelism)
        histograms_rdd = histograms_rdd.map(to_merge_key).reduceByKey(
            np.add, num_tasks, get_merge_partition
        )
    splits_rdd = histograms_rdd.map(select_splits)
    results = splits_rdd.collect()
    if parts > 1:
        # Delete shuffle files now, or hundreds of passes' worth accumulate until garbage collection.
        splits_rdd.cleanShuffleDependencies()
    return results
