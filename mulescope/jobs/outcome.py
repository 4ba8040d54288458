"""The result type returned by every job."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class JobResult(NamedTuple):
    """A job's main output table, which is cheap to read, and its summary metrics."""

    rows: DataFrame
    report: dict
