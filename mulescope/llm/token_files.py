"""Token files: a corpus's token ids in ``doc_id`` order, in checksummed, range-coded blocks.

A directory holds one Parquet file per *shard*, a range of document ids. Each row is a *segment* of
whole documents: their ``doc_ids`` and ``lengths``, the segment's token offset within the shard
(``before``), its token count (``n_tokens``), and its independently encoded ``blocks``. A segment
has multiple blocks only when a single document exceeds the block size. Using Parquet makes the
files splittable, works on any Hadoop file system, and commits each task's output exactly once.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mulescope.llm.range_coder import CorruptBlockError, decode_block, encode_block
from mulescope.llm.tasks import estimate_task_count
from mulescope.llm.text_arrays import RaggedArray
from mulescope.llm.tokenizing import Vocabulary, portion_sized_batches
from mulescope.plans.literals import parse_arrow_schema

IDS_PER_BLOCK = 2**22

SEGMENT_SCHEMA = (
    "shard int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "blocks array<binary>"
)

# Rows are megabytes each and already compressed; small row groups keep the files splittable.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

Document = tuple[int | None, np.ndarray]


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, path: str, block_ids: int = IDS_PER_BLOCK
) -> None:
    """Tokenize each ``text`` in full, append the end id, and write the ids to a new directory.

    A null or empty text produces only the end id. Every row is written, including duplicates. Rows
    with a null ``doc_id`` sort first, and ties are broken by a hash of the text. Other columns are
    ignored, and empty input produces a directory with no segments.
    """
    schema = parse_arrow_schema(SEGMENT_SCHEMA)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        token_offset = 0
        documents = chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(),
                np.split(ids.values, ids.offsets[1:-1]),
                strict=True,
            )
            for batch, ids in vocabulary.encode(batches)
        )
        for segment in _group_into_segments(documents, block_ids):
            doc_ids, doc_tokens = zip(*segment, strict=True)
            ids = np.concatenate(doc_tokens)
            blocks = list(
                map(encode_block, np.split(ids, range(block_ids, len(ids), block_ids)))
            )
            row = (
                shard,
                token_offset,
                len(ids),
                doc_ids,
                list(map(len, doc_tokens)),
                blocks,
            )
            yield pa.record_batch([[value] for value in row], schema=schema)
            token_offset += len(ids)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sort_keys = ["doc_id", "text_hash"]
    shards = (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(estimate_task_count(texts), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    segments = shards.mapInArrow(encode_shard, SEGMENT_SCHEMA)
    with portion_sized_batches(docs.sparkSession):
        segments.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            values = np.concatenate(list(map(decode_block, segment["blocks"])))
            ids = RaggedArray.of_lengths(values, np.array(segment["lengths"]))
            if not len(values) == ids.offsets[-1] == segment["n_tokens"]:
                raise CorruptBlockError(
                    "a segment's lengths do not add up to its number of ids"
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["shard_start"]
                    + segment["before"]
                    + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per file, regardless of the number of documents.
    shard_sizes = segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    preceding_tokens = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_offsets = shard_sizes.select("shard", preceding_tokens.alias("shard_start"))
    return segments.join(F.broadcast(shard_offsets), "shard").mapInArrow(
        decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def _group_into_segments(
    documents: Iterable[Document], block_ids: int
) -> Iterator[list[Document]]:
    """Group consecutive documents that fit in one block; an oversized one gets its own segment."""
    segment, size = [], 0
    for doc_id, ids in documents:
        if segment and size + len(ids) > block_ids:
            yield segment
            segment, size = [], 0
        segment.append((doc_id, ids))
        size += len(ids)
    if segment:
        yield segment
