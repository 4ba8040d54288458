"""Exact ranks, running totals and quantiles, without sorting a whole group in one task.

Rows are range-partitioned into slices by sort key. Each slice is sorted independently, and a small
table of per-slice totals provides its starting offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mulescope.plans.scratch import materialize

_SLICE = "_slice"
_HASH_SLICE_BITS = 12


def assign_range_slices(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition by ``order_cols`` into evenly sized slices and add the ascending slice ID.

    Range boundaries are sampled, so the result must be materialized or read only once.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        output_col, F.spark_partition_id()
    )


def add_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add the sum of ``weight`` over each group's preceding rows (``before``) and all (``total``).

    Groups can be any size, but there must be few of them, such as one per feature.
    """
    sliced_df = materialize(assign_range_slices(df, [*group_cols, *order_cols], _SLICE))
    return _compute_prefix_sums(sliced_df, group_cols, order_cols, weight)


def row_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers per group, ascending by ``order_cols``. Assumes few groups."""
    with_totals = add_running_totals(df, group_cols, order_cols, F.lit(1))
    return with_totals.withColumn(output_col, F.col("before") + 1).drop(
        "before", "total"
    )


def seeded_hash(key: str, seed: int) -> Column:
    """Return a uniform 64-bit hash that depends only on the key and the seed."""
    return F.xxhash64(F.lit(seed), key)


def rank_by_hash(
    df: DataFrame, group_cols: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Add ``before`` and ``total`` row counts per group, ordered by ``seeded_hash``, then key.

    The hashes are uniform, so their leading bits give balanced slices without sampling the data.
    """
    hashed_df = df.withColumn("_draw", seeded_hash(key, seed))
    sliced_df = hashed_df.withColumn(
        _SLICE, F.shiftright("_draw", 64 - _HASH_SLICE_BITS)
    )
    return _compute_prefix_sums(sliced_df, group_cols, ["_draw", key], F.lit(1)).drop(
        "_draw"
    )


def compute_exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute linearly interpolated percentiles of ``value`` per group. Assumes few groups.

    Returns each group with its ``count``, its ``mean`` and a ``p<percent>`` column per percentile.
    Spark's built-in ``percentile`` would hold all distinct values of a group in one task's memory.
    """
    value_counts = df.groupBy(*group_cols, "value").agg(F.count("*").alias("copies"))
    cumulative_counts = add_running_totals(
        value_counts, group_cols, ["value"], F.col("copies")
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.max("total").alias("count"),
        F.expr("sum(value * copies) / max(total)").alias("mean"),
        *[
            F.expr(_interpolation_expr(percent)).alias(f"p{percent}")
            for percent in percents
        ],
    )


def _interpolation_expr(percent: int) -> str:
    """Build the SQL for a percentile. Positions use integer hundredths so whole ones stay exact."""
    lower = f"max(if(before <= ((total - 1) * {percent}) div 100, value, NULL))"
    upper = f"max(if(before <= ((total - 1) * {percent} + 99) div 100, value, NULL))"
    fraction = f"(max(total) - 1) * {percent} % 100 / 100D"
    return (
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({fraction}))"
    )


def _compute_prefix_sums(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    keys = [*group_cols, _SLICE]
    running_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One row per group and slice, regardless of the input size.
    offsets = (
        sliced_df.groupBy(*keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            (F.sum("_weight").over(running_window) - F.col("_weight")).alias("before"),
            F.sum("_weight").over(total_window).alias("total"),
        )
    )
    slice_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.withColumn("_within", F.sum(weight).over(slice_window) - weight)
        .join(F.broadcast(offsets), keys)
        .withColumn("before", F.col("before") + F.col("_within"))
        .drop(_SLICE, "_within")
    )
