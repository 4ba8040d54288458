"""Size estimates and partition sizing that do not trigger a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession

SHUFFLED_ROWS_SETTING = "spark.mulescope.shuffledRowsPerTask"

_DEFAULT_SHUFFLED_ROWS = 400_000
_NARROW_ROWS_PER_TASK = 250_000


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the plan's inputs. The result is huge if any size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def limit_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a DataFrame of at most ``max_rows`` narrow rows to avoid small tasks and files."""
    return df.coalesce(max_rows // _NARROW_ROWS_PER_TASK + 2)


def estimate_task_count(spark: SparkSession, expected_rows: int) -> int:
    """Estimate the tasks needed to group or sort ``expected_rows`` with bounded memory per task."""
    rows_per_task = int(
        spark.conf.get(SHUFFLED_ROWS_SETTING, str(_DEFAULT_SHUFFLED_ROWS))
    )
    return math.ceil(expected_rows / rows_per_task)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def needs_more_partitions(spark: SparkSession, expected_rows: int) -> bool:
    """Return whether a default shuffle might use too few partitions for ``expected_rows``."""
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return estimate_task_count(spark, expected_rows) > min_partitions


def spread(df: DataFrame, expected_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count to keep partition size bounded.

    By default, Spark never exceeds the configured number of shuffle partitions and coalesces them
    by compressed size, which is a poor estimate of the memory needed to aggregate them.
    """
    spark = df.sparkSession
    if not needs_more_partitions(spark, expected_rows):
        return df.repartition(*keys)
    return df.repartition(estimate_task_count(spark, expected_rows), *keys)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to parallelize expensive processing when input files are too small to split."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    if estimate_input_bytes(df) > sql_conf.filesMaxPartitionBytes():
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
