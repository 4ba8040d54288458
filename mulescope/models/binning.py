"""Bin training features once and reuse the result across fits.

A *training subset* (the ``row_set`` column) is defined by a SQL filter and a bin count. Each subset
has its own exact bin edges, computed from its rows only, so held-out data cannot leak into a model.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import (
    double_literal,
    formulas_to_columns,
    zero_fill_sql,
)
from mulescope.operators.metrics import CLASS_COUNTS
from mulescope.operators.splits import ClassCounts
from mulescope.plans.ordering import add_running_totals
from mulescope.plans.scratch import temporary_scratch

_FLOAT32_MAX = double_literal(np.finfo(np.float32).max)
# With the default Arrow batch size of 10,000, a block has far more rows than histogram cells.
_BATCHES_PER_BLOCK = 8

# Ascending bin edges per subset and feature. Values above an edge fall into the next bin.
BinEdges = list[list[np.ndarray]]


class TrainingSubset(NamedTuple):
    """A SQL filter that selects a model's training rows, and the number of bins per feature."""

    condition: str
    bins: int


def build_feature_array(features: Sequence[str]) -> Column:
    """Build an array of finite float32 values, so summation rounding errors don't affect splits."""
    feature_exprs = [
        f"float(greatest(least({zero_fill_sql(name)}, {_FLOAT32_MAX}), -{_FLOAT32_MAX}))"
        for name in features
    ]
    return F.expr(f"array({', '.join(feature_exprs)})")


def build_training_rows(
    labelled_df: DataFrame, features: list[str], subsets: Sequence[TrainingSubset]
) -> DataFrame:
    """Select each row's ``label`` (1 or 0), feature ``values`` and subset IDs (``row_sets``)."""
    subset_ids_sql = ", ".join(
        f"if({subset.condition}, {i}, NULL)" for i, subset in enumerate(subsets)
    )
    return labelled_df.select(
        F.expr("int(label <=> 1) AS label"),
        build_feature_array(features).alias("values"),
        F.expr(f"array_compact(array({subset_ids_sql})) AS row_sets"),
    )


def count_classes(
    training_df: DataFrame, subsets: Sequence[TrainingSubset]
) -> list[ClassCounts]:
    """Count the positive and negative rows in each training subset."""
    count_rows = (
        _explode_row_sets(training_df)
        .groupBy("row_set")
        .agg(*formulas_to_columns(CLASS_COUNTS))
        .collect()
    )
    counts_by_subset = {
        subset_id: ClassCounts(*counts) for subset_id, *counts in count_rows
    }
    return [
        counts_by_subset.get(subset_id, ClassCounts(0, 0))
        for subset_id in range(len(subsets))
    ]


def compute_bin_edges(
    training_df: DataFrame, subsets: Sequence[TrainingSubset], num_features: int
) -> BinEdges:
    """Compute weighted quantile bin edges, placed midway between adjacent values.

    Each value is weighted by the square root of its count. Weighting by the raw count would leave
    a sparse feature with few bins for its nonzero values.
    """
    group_cols = ["row_set", "feature"]
    weight = F.ceil(F.sqrt("count"))
    values_df = _explode_row_sets(training_df).select(
        "row_set", F.posexplode("values").alias("feature", "value")
    )
    num_bins = F.lit([subset.bins for subset in subsets])[F.col("row_set")]
    bin_index = F.floor(
        (F.col("before") + weight / 2) * num_bins / F.col("total")
    ).alias("bin")
    with temporary_scratch(training_df.sparkSession):
        cumulative_df = add_running_totals(
            values_df.groupBy(*group_cols, "value").count(),
            group_cols,
            ["value"],
            weight,
        )
        bin_bounds = (
            cumulative_df.groupBy(*group_cols, bin_index)
            .agg(F.min("value"), F.max("value"))
            .collect()
        )
    ranges = defaultdict(list)
    for subset_id, feature, _, *bounds in sorted(bin_bounds):
        ranges[subset_id, feature].append(bounds)
    return [
        [_compute_midpoints(ranges[i, feature]) for feature in range(num_features)]
        for i in range(len(subsets))
    ]


def build_binned_blocks(training_df: DataFrame, bin_edges: BinEdges) -> DataFrame:
    """Encode each subset as binary blocks, with one byte per label and per binned feature value."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(
            pa.concat_batches, batched(filter(len, batches), _BATCHES_PER_BLOCK)
        ):
            values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            subset_ids = batch["row_sets"].flatten().to_numpy()
            parent_indices = batch["row_sets"].value_parent_indices().to_numpy()
            for subset_id in np.unique(subset_ids).tolist():
                row_indices = parent_indices[subset_ids == subset_id]
                bins = [
                    np.searchsorted(feature_edges, column[row_indices]).astype(np.uint8)
                    for feature_edges, column in zip(
                        bin_edges[subset_id], values.T, strict=True
                    )
                ]
                arrays = (batch["label"].to_numpy()[row_indices], bins)
                columns = [
                    [subset_id],
                    *([np.array(array, np.uint8).tobytes()] for array in arrays),
                ]
                yield pa.record_batch(columns, names=["row_set", "labels", "bins"])

    return training_df.mapInArrow(encode, "row_set long, labels binary, bins binary")


def _explode_row_sets(df: DataFrame) -> DataFrame:
    return df.withColumn("row_set", F.explode("row_sets"))


def _compute_midpoints(ranges: list[list[float]]) -> np.ndarray:
    """Return float32 midpoints between consecutive ranges, each within ``[end, next_start)``."""
    starts, ends = np.array(ranges).T
    midpoints = ((ends[:-1] + starts[1:]) / 2).astype(np.float32)
    return np.where(midpoints < starts[1:], midpoints, ends[:-1].astype(np.float32))
