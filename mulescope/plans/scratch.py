"""Scratch tables and checkpoints that let intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mulescope import files
from mulescope.plans.sizes import is_broadcastable

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_owned_paths: ContextVar[list[str]] = ContextVar("own_paths")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mulescope-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    path = f"{get_checkpoint_dir(spark)}/mulescope-{app_id}/{prefix}-{uuid4().hex}"
    _owned_paths.get([]).append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that were created inside the block.

    Results may be read lazily from these directories, so they must be consumed inside the block.
    """
    created_paths: list[str] = []
    token = _owned_paths.set(created_paths)
    try:
        yield
    finally:
        _owned_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


class RollingCheckpoint(AbstractContextManager):
    """Cache the state of an iterative algorithm and checkpoint it to the shared directory.

    Spark writes a checkpoint with the first job that uses the RDD, so the previous state is kept
    until the next call to ``advance``. All checkpoints and cached RDDs are removed on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._cached: list[RDD] = []
        self._written: list[RDD] = []
        checkpoint_dir = get_checkpoint_dir(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(checkpoint_dir)

    def advance(self, state: RDD, durable: bool = True) -> RDD:
        """Make ``state`` the current state. A job must already have used the previous one.

        A state that is not ``durable`` is only cached. If lost, it is recomputed from the last
        checkpoint.
        """
        self._release(keep=1)
        self._cached.append(state.persist(StorageLevel.MEMORY_AND_DISK))
        if durable:
            state.checkpoint()
            self._written.append(state)
        return state

    def __exit__(self, *exc_info: object) -> None:
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._written) > keep:
            if path := self._written.pop(0).getCheckpointFile():
                file_system, hadoop_path = files.resolve_hadoop_path(self._spark, path)
                file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint. It also lets downstream steps prune columns and
    choose join strategies based on the table's actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, float | None]:
    """Materialize the DataFrame and return it with an aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count."""
    return materialize_with_metric(rows, F.count("*"))


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless it is already broadcastable.

    A lookup derived from large tables may turn out small enough to broadcast once written.
    """
    return rows if is_broadcastable(rows) else materialize(rows)
