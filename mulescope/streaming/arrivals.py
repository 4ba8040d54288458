"""Streaming file sources for incoming Parquet files and replayed tables."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from mulescope.plans.scratch import new_scratch_path
from mulescope.schemas import to_ddl


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using an explicit schema."""
    reader = spark.readStream.schema(to_ddl(columns))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay(df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a table in roughly ``batches`` micro-batches to backfill or test a streaming job."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
        folder
    )
    file_count = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_parquet_stream(
        spark, folder, dict(df.dtypes), max(1, math.ceil(file_count / batches))
    )
