"""Helpers for partitioning rows across Python tasks and processing them in bounded batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mulescope.plans.sizes import estimate_input_bytes, repartition_across_cores

_MAX_BYTES_PER_TASK = 2**27
_UNKNOWN_SIZE_BYTES = 2**62


def estimate_task_count(df: DataFrame) -> int:
    """Return the smallest task count that uses all cores with at most 128 MB of input per task."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= _UNKNOWN_SIZE_BYTES:
        return get_shuffle_partitions(df)
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(input_bytes / _MAX_BYTES_PER_TASK),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into chunks of at most ``text_bytes`` of ``text``, plus one row."""
    for batch in filter(len, batches):
        sizes = (
            pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
            + 1
        )
        total_bytes = int(sizes.sum())
        chunk_ids = (
            (np.cumsum(sizes) - sizes)
            * math.ceil(total_bytes / text_bytes)
            // total_bytes
        )
        for start, end in pairwise(find_group_boundaries(chunk_ids)):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Replace the ``text`` column with the columns ``func`` computes for each chunk of texts."""
    output_schema = StructType([*df.drop("text").schema, *StructType.fromDDL(schema)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            columns = [*chunk.drop_columns("text").columns, *func(chunk["text"])]
            yield pa.record_batch(columns, names=output_schema.names)

    return repartition_across_cores(df).mapInArrow(process_batches, output_schema)


def find_group_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.unique(
        np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric keys so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_start = find_group_boundaries(
            *[combined[key].to_numpy() for key in key_cols]
        )[-2]
        if last_start:
            yield combined.slice(0, last_start)
        pending = [combined.slice(last_start)]
    yield from pending
