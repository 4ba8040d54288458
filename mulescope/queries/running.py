"""Shared helpers for queries that run a job or fit a model."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from mulescope.errors import NotEnoughData
from mulescope.jobs.outcome import JobResult
from mulescope.plans.literals import create_small_table
from mulescope.plans.scratch import new_scratch_path
from mulescope.sources.store import Store

_log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]
Job = Callable[[SparkSession, str, str], JobResult]


def run_job_in_temp_dir(job: Job, spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a job with a temporary output directory, log its report and return its main output."""
    output_dir = new_scratch_path(spark, "job")
    result_df, report = job(spark, data_dir, output_dir)
    _log.info("wrote %s: %s", output_dir, report)
    return result_df


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store in a new temporary directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def empty_on_insufficient_data(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with ``schema`` on ``NotEnoughData``."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NotEnoughData:
                return create_small_table(spark, [], schema)

        return wrapper

    return decorator
