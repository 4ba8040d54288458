"""Pack documents into training sequences using best-fit bin packing on a length histogram.

Best-fit-decreasing treats chunks of equal length as interchangeable, so it only needs their counts
(Krell et al., "Efficient sequence packing without cross-contamination", 2021). The histogram has at
most ``capacity`` rows regardless of corpus size, and the plan is equivalent to one global packing.
Chunks are then assigned to slots by joining to the plan on length and rank within that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mulescope.llm.tasks import estimate_task_count, get_shuffle_partitions
from mulescope.llm.text_arrays import RaggedArray
from mulescope.llm.tokenizing import Vocabulary, portion_sized_batches
from mulescope.plans.literals import create_small_table
from mulescope.plans.scratch import materialize
from mulescope.plans.sizes import repartition_across_cores

MAX_SEQUENCE_LENGTH = 4096

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length")
_SALTS_PER_PARTITION = 4


class SlotAllocation(NamedTuple):
    """Slot assignment for chunks of one length with ranks in ``[first_rank, end_rank)``.

    Chunks fill consecutive sequences, ``per_sequence`` in each, contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs_df: DataFrame, vocabulary: Vocabulary, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize ``text``, append the EOS token, and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Null or empty text yields only the EOS token.
    Each row is a separate document, including duplicates and null IDs. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids in vocabulary.encode(batches):
            chunk_counts = -(-token_ids.lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = (
                np.arange(len(row_idx))
                - (np.cumsum(chunk_counts) - chunk_counts)[row_idx]
            )
            lengths = np.minimum(
                token_ids.lengths[row_idx] - chunk_idx * capacity, capacity
            )
            columns = [
                batch["doc_id"].take(row_idx),
                chunk_idx.astype(np.int32),
                chunk_idx * capacity,
                lengths,
            ]
            token_bytes = RaggedArray.of_lengths(token_ids.values, lengths).to_binary()
            yield pa.record_batch(
                [*columns, token_bytes], names=[*_PIECE_COLUMNS, "ids"]
            )

    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    # Use larger partitions so each task can reuse more of the words it has already tokenized.
    partitioned_df = repartition_across_cores(texts_df).coalesce(
        estimate_task_count(texts_df)
    )
    return partitioned_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    chunks_df: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    carry: Sequence[str] = ("ids",),
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and ``offset``, with no gaps between chunks.

    Keeps only the four chunk metadata columns and those in ``carry``. Chunks of equal length are
    assigned in an order determined by their IDs and the session's shuffle partition count.
    Duplicate chunks each get a slot, and empty input returns no rows.
    """
    with portion_sized_batches(chunks_df.sparkSession):
        materialized_df = materialize(chunks_df.select(*_PIECE_COLUMNS, *carry))
    histogram = dict(materialized_df.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    schema = ", ".join(f"{name} long" for name in SlotAllocation._fields)
    plan_df = create_small_table(
        chunks_df.sparkSession, plan_slots(histogram, capacity), schema
    )
    return (
        _rank_within_length(
            materialized_df.select("length", F.struct("*").alias("content")), histogram
        )
        .join(F.broadcast(plan_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "content.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with ``n_tokens`` and ``ids``.

    The ``doc_ids``, ``starts`` and ``offsets`` arrays hold each chunk's source document, position
    in that document, and position in the sequence.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "ids"))
    )
    # Repartition first: map-side aggregation would only add an extra sort of all the token IDs.
    return (
        packed_df.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(parts.ids, X'', (whole, ids) -> concat(whole, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.start AS starts",
            "parts.offset AS offsets",
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots by best-fit-decreasing, batching ranges of sequences with equal free space.

    Each length splits at most one range into three, so the plan size is bounded by capacity alone.
    """
    plan, seq_ranges, next_seq = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit_idx = bisect_left(seq_ranges, (length,))
            if best_fit_idx < len(seq_ranges):
                free_space, first_seq, num_seqs = seq_ranges.pop(best_fit_idx)
            else:
                free_space = capacity
                first_seq = next_seq
                num_seqs = -(-remaining // (capacity // length))
                next_seq += num_seqs
            per_seq = min(free_space // length, remaining)
            num_used = min(num_seqs, remaining // per_seq)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    rank + num_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += num_used * per_seq
            insort(seq_ranges, (free_space - per_seq * length, first_seq, num_used))
            if num_used < num_seqs:
                insort(
                    seq_ranges, (free_space, first_seq + num_used, num_seqs - num_used)
                )
    return plan


def _rank_within_length(
    chunks_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting in proportion to frequency to avoid skew.

    Both broadcast tables have at most one row per length plus a few per shuffle partition.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(chunks_df)
    total = sum(histogram.values())
    salt_counts = [
        (length, -(-count * num_salts // total)) for length, count in histogram.items()
    ]
    salts_df = create_small_table(
        chunks_df.sparkSession, salt_counts, "length long, salts long"
    )
    salted_df = chunks_df.join(F.broadcast(salts_df), "length").selectExpr(
        "length",
        "content",
        "pmod(xxhash64(content.doc_id, content.piece), salts) AS salt",
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    counts_df = salted_df.groupBy("length", "salt").count()
    rank_offsets_df = counts_df.select("length", "salt", rank_offset.alias("earlier"))
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "content.doc_id", "content.piece"
    )
    return (
        salted_df.withColumn("within", F.row_number().over(salt_window))
        .join(F.broadcast(rank_offsets_df), ["length", "salt"])
        .selectExpr("length", "content", "earlier + within - 1 AS rank")
    )
