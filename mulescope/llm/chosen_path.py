"""Candidate buckets for a Jaccard similarity join, built by recursive splits on sampled tokens.

Implements the chosen-path method (Christiani, Pagh and Sivertsen, "Scalable and robust set
similarity join", ICDE 2018). Each set is embedded as its MinHash tokens. A bucket samples
``1 / threshold`` embedding positions on average and assigns each set to one child bucket per
position, keyed by its token there. Two sets at the threshold therefore share one child on average,
while less similar sets are separated. Independent runs are added to reach the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.llm.text_arrays import RaggedArray, mix64
from mulescope.plans.scratch import materialize, materialize_with_metric
from mulescope.plans.sizes import limit_partitions

EMBEDDING_SIZE = 128
# 16-bit token collisions are too rare to noticeably increase the candidate count.
TOKEN_TYPE = np.dtype("<u2")

_MAX_RUNS = 1000
_SET_BATCH_SIZE = 1024
# Approximate task cost of splitting a row, relative to passing one through.
_SPLIT_COST = 4


@dataclass(frozen=True)
class ChosenPathSettings:
    """Similarity threshold and bucket-splitting parameters for the chosen-path search.

    ``recall`` is the minimum probability of finding a pair that is exactly at the threshold and
    whose buckets are all split to the full depth. Recall is much higher for other pairs.
    """

    threshold: float = 0.8
    recall: float = 0.99
    small_bucket: int = 64
    splits_per_pass: int = 5
    passes: int = 3
    seed: int = 0

    def miss_probability(self, similarity: float, runs: int, depth: int) -> float:
        """Return the probability that two sets share no bucket in any run after ``depth`` splits."""
        matches = np.arange(EMBEDDING_SIZE + 1)
        coefficients = np.array(
            [float(math.comb(EMBEDDING_SIZE, count)) for count in matches]
        )
        match_pmf = (
            coefficients * similarity**matches * (1 - similarity) ** matches[::-1]
        )
        extra_prob, num_children = math.modf(1 / self.threshold)
        survival_prob = np.ones(len(matches))
        for _ in range(depth):
            miss_prob = 1 - survival_prob * matches / EMBEDDING_SIZE
            survival_prob = 1 - miss_prob**num_children * (
                1 - extra_prob + extra_prob * miss_prob
            )
        return float(match_pmf @ (1 - survival_prob) ** runs)

    def runs(self) -> int:
        """Return the minimum number of runs needed to reach the target recall."""
        depth = self.splits_per_pass * self.passes
        for runs in range(1, _MAX_RUNS):
            if self.miss_probability(self.threshold, runs, depth) <= 1 - self.recall:
                return runs
        raise ValueError(f"a recall of {self.recall} needs over {_MAX_RUNS} runs")


def assign_leaf_buckets(
    sets: DataFrame, set_count: int, settings: ChosenPathSettings
) -> DataFrame:
    """Return one row per ``set_id`` and shared leaf ``bucket``, with the bucket's ``least_id``.

    The input has ``set_id`` and ``embedding`` columns. All runs are processed together, with
    several splits per pass. A bucket becomes a leaf once it is small, or once it retains as large a
    fraction of its parent as a group of similar sets would, since further splits would not separate
    such a group.
    """
    first_run = settings.seed * _MAX_RUNS + 1
    roots = F.sequence(F.lit(first_run), F.lit(first_run + settings.runs() - 1))
    root_sizes = F.array_repeat(F.lit(math.inf), settings.runs())
    frontier = sets.withColumns(
        {"buckets": roots.cast("array<long>"), "sizes": root_sizes}
    )
    min_retention = settings.threshold**settings.splits_per_pass
    is_final = F.expr(
        f"size <= {settings.small_bucket} OR size >= {min_retention}D * parent_size"
    )
    leaves = []
    for passes_left in reversed(range(settings.passes)):
        members = _split_buckets(
            frontier.select("set_id", "embedding", "buckets", "sizes"), settings
        )
        bucket_stats = materialize(
            members.groupBy("bucket")
            .agg(
                F.count("*").cast("double").alias("size"),
                F.min("set_id").alias("least_id"),
            )
            .filter("size > 1")
        )
        # Spark splits skewed buckets when joining a materialized table, but not an aggregate.
        members_with_stats = members.join(bucket_stats, "bucket")
        members, pending_count = materialize_with_metric(
            members_with_stats.withColumn(
                "is_final", is_final | F.lit(not passes_left)
            ),
            F.count_if(~F.col("is_final")),
        )
        leaves.append(members.filter("is_final").select("set_id", "bucket", "least_id"))
        if not pending_count:
            break
        pending_buckets = (
            members.filter("NOT is_final")
            .groupBy("set_id")
            .agg(F.collect_list(F.struct("bucket", "size")).alias("open"))
            .selectExpr("set_id", "open.bucket AS buckets", "open.size AS sizes")
        )
        estimated_cost = set_count + pending_count * _SPLIT_COST
        frontier = limit_partitions(
            pending_buckets.join(sets, "set_id"), estimated_cost
        )
    return reduce(DataFrame.unionByName, leaves)


def assign_child_buckets(
    embeddings: np.ndarray,
    rows: np.ndarray,
    buckets: np.ndarray,
    settings: ChosenPathSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply one pass of splits and return each child's source index and bucket id."""
    extra_prob, num_children = math.modf(1 / settings.threshold)
    source_idx = np.arange(len(buckets))
    for _ in range(settings.splits_per_pass):
        hashes = mix64(buckets)
        extra_child_parents = np.flatnonzero(hashes >> 32 < extra_prob * 2**32)
        parents = [*[np.s_[:]] * int(num_children), extra_child_parents]
        source_idx = np.concatenate([source_idx[idx] for idx in parents])
        choices = np.concatenate(
            [mix64(hashes[idx] + n) for n, idx in enumerate(parents, 1)]
        )
        buckets = (
            choices
            + embeddings[rows[source_idx], (choices % EMBEDDING_SIZE).view(np.int64)]
        )
    return source_idx, mix64(buckets)


def _split_buckets(frontier: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    def emit_child_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SET_BATCH_SIZE):
                sets = batch.slice(start, _SET_BATCH_SIZE)
                tokens = RaggedArray.of_binary(sets["embedding"], TOKEN_TYPE).values
                rows = pc.list_parent_indices(sets["buckets"]).to_numpy()
                parents = sets["buckets"].flatten().to_numpy().view(np.uint64)
                source_idx, buckets = assign_child_buckets(
                    tokens.reshape(len(sets), -1), rows, parents, settings
                )
                yield pa.record_batch(
                    {
                        "set_id": sets["set_id"].take(rows[source_idx]),
                        "bucket": buckets.view(np.int64),
                        "parent_size": sets["sizes"].flatten().take(source_idx),
                    }
                )

    return frontier.mapInArrow(
        emit_child_buckets, "set_id long, bucket long, parent_size double"
    )
