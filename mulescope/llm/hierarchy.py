"""Hierarchical rollups, such as sums by suffix, domain and host, joined back to each row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.plans.scratch import materialize, materialize_unless_small
from mulescope.plans.skew import lookup_join


def elementwise_sum(array_col: str, width: int) -> Column:
    """Return an aggregate expression that sums arrays of length ``width`` element-wise."""
    return F.array(*[F.sum(F.col(array_col)[i]) for i in range(width)])


def aggregate_finest_level(
    df: DataFrame, levels: Sequence[str], array_col: str, width: int
) -> DataFrame:
    """Return one row per finest-level group, with all level columns and its ``sums``.

    Levels are ordered coarse to fine and are never null, and each determines the coarser ones.
    With map-side partial aggregation, a hot key shuffles only one row per task.
    """
    return materialize(
        df.groupBy(*levels).agg(elementwise_sum(array_col, width).alias("sums"))
    )


def with_level_sums(
    df: DataFrame, finest_sums: DataFrame, levels: Sequence[str], width: int
) -> DataFrame:
    """Add ``<level>_sums`` for each level. Rows with hot keys are joined without a shuffle."""
    groups = finest_sums
    for level in levels[:-1]:
        sums = finest_sums.groupBy(level).agg(
            elementwise_sum("sums", width).alias(f"{level}_sums")
        )
        groups = materialize_unless_small(lookup_join(groups, sums, level))
    lookup = groups.drop(*levels[:-1]).withColumnRenamed("sums", f"{levels[-1]}_sums")
    return lookup_join(df, lookup, levels[-1])
