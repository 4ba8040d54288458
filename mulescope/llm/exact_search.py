"""Exact top-k inner product search on integer vectors, using columnar branch and bound.

Each block stores its vectors by dimension (de Vries et al., "Efficient k-NN search on vertically
decomposed data", SIGMOD 2002). Scores are accumulated a few dimensions at a time, highest energy
first. By Cauchy-Schwarz, the remaining dimensions add at most the product of the residual norms.
A candidate is pruned as soon as that bound cannot beat the query's current k-th best score. Once
few candidates remain they are compacted, so later dimensions are read only for those candidates.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.llm.vectors import (
    QUERIES_PER_BLOCK,
    VECTORS_PER_BLOCK,
    Scores,
    Vectors,
    merge_top_k,
    assign_single_list,
    rank_within_query,
    search_posting_lists,
    clean_vectors,
)
from mulescope.plans.scratch import materialize

_DIMENSIONS_PER_STEP = 8
_MAX_STRIPE_SIZE = 1024
_QUERY_BATCH_SIZE = 128
# Compact the candidates once at most this fraction remains.
_SPARSE_THRESHOLD = 0.1
# Keeps the upper bound above the true score despite rounding errors in the norms.
_TOLERANCE_FACTOR = 1 + 1e-9


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return the valid vectors with each component ``x`` quantized to ``floor(scale * x)``."""
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return materialize(clean_vectors(embeddings).withColumn("embedding", quantized))


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_shape: tuple[int, int] = (QUERIES_PER_BLOCK, VECTORS_PER_BLOCK),
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs come from ``quantize``, so null ids and null or non-finite vectors are excluded, ids
    are deduplicated, and other columns are ignored. A query never matches its own id, ties go to
    the smaller id, and shorter vectors are zero-padded. Empty input returns no rows. The search
    fails if the vectors are large enough that a score could overflow 64 bits.
    """
    return search_posting_lists(
        assign_single_list(queries),
        assign_single_list(vectors),
        branch_and_bound,
        k,
        "long",
        block_shape,
    )


class _ColumnarVectors:
    """Dimension-major vectors split into steps, with the residual norms after each step."""

    def __init__(self, matrix: np.ndarray, dim_order: np.ndarray, dtype: type) -> None:
        by_dimension = np.ascontiguousarray(matrix.T[dim_order])
        starts = np.arange(0, len(dim_order), _DIMENSIONS_PER_STEP)
        self.steps = np.split(by_dimension.astype(dtype), starts[1:])
        squared_norms = np.add.reduceat(by_dimension**2, starts)
        suffix_sums = np.cumsum(squared_norms[::-1], axis=0)[::-1]
        self.remaining = (
            np.sqrt(np.vstack([suffix_sums[1:], np.zeros(len(matrix))]))
            * _TOLERANCE_FACTOR
        )


def branch_and_bound(queries: Vectors, vectors: Vectors, k: int) -> Scores:
    """Return each query's top ``k`` in a block, scanning growing stripes in ascending id order.

    Each stripe raises the pruning thresholds for the next: a later vector must score strictly
    higher than the current k-th best.
    """
    max_score = np.prod(
        [np.linalg.norm(side.matrix, axis=1).max() for side in (queries, vectors)]
    )
    if (
        max_score >= 2**61
        or max(np.abs(side.matrix).max() for side in (queries, vectors)) >= 2**63
    ):
        raise OverflowError("the vectors' inner products may not fit 64 bits")
    # Doubles are much faster to multiply and represent every partial sum in this range exactly.
    dtype = np.float64 if max_score < 2**51 else np.int64
    energy = (queries.matrix**2).sum(axis=0) * (vectors.matrix**2).sum(axis=0)
    dim_order = np.argsort(-energy)
    query_block, vector_block = (
        _ColumnarVectors(side.matrix, dim_order, dtype) for side in (queries, vectors)
    )

    results = []
    for batch_start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        ids = queries.ids[batch := np.s_[batch_start : batch_start + _QUERY_BATCH_SIZE]]
        top_k = Scores(*np.zeros((3, 0), np.int64))
        thresholds = np.full(len(ids), -int(max_score * _TOLERANCE_FACTOR) - 1, dtype)
        start, size = 0, 2 * k
        while start < len(vectors.ids):
            stripe = np.s_[start : start + size]
            rows, columns, scores = _score_with_pruning(
                query_block, batch, vector_block, stripe, thresholds
            )
            candidates = Scores(
                ids[rows], vectors.ids[start + columns], scores.astype(np.int64)
            )
            is_not_self = candidates.query_ids != candidates.vec_ids
            top_k = merge_top_k(
                [top_k, Scores(*[field[is_not_self] for field in candidates])], k
            )
            is_kth = rank_within_query(top_k.query_ids) == k
            thresholds[np.searchsorted(ids, top_k.query_ids[is_kth])] = (
                top_k.scores[is_kth] + 1
            )
            start = start + size
            size = min(2 * size, _MAX_STRIPE_SIZE)
        results.append(top_k)
    return merge_top_k(results, k)


def _score_with_pruning(
    queries: _ColumnarVectors,
    batch: slice,
    vectors: _ColumnarVectors,
    stripe: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query row, vector column and score of every pair that meets its threshold."""
    steps = iter(range(len(vectors.steps)))
    deficit = thresholds[:, None]
    for step in steps:
        deficit = (
            deficit - queries.steps[step][:, batch].T @ vectors.steps[step][:, stripe]
        )
        active = deficit <= np.outer(
            queries.remaining[step, batch], vectors.remaining[step, stripe]
        )
        if np.count_nonzero(active) <= _SPARSE_THRESHOLD * active.size:
            break
    rows, columns = np.divmod(np.flatnonzero(active), active.shape[1])
    deficit = deficit[rows, columns]
    for step in steps:
        query_idx = batch.start + rows
        vector_idx = stripe.start + columns
        terms = queries.steps[step].take(query_idx, 1) * vectors.steps[step].take(
            vector_idx, 1
        )
        deficit -= terms.sum(axis=0)
        active = (
            deficit
            <= queries.remaining[step, query_idx] * vectors.remaining[step, vector_idx]
        )
        rows = rows[active]
        columns = columns[active]
        deficit = deficit[active]
    return rows, columns, thresholds[rows] - deficit
