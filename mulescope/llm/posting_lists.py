"""Approximate maximum inner product search with balanced posting lists.

Based on Chen et al., "SPANN: highly-efficient billion-scale approximate nearest neighbor search"
(NeurIPS 2021). Each vector is assigned to its nearest balanced cluster and, if it lies near a
boundary, replicated to neighbouring clusters. A query traverses an in-memory centroid graph and
probes every list whose centroid distance is within a pruning ratio of the nearest centroid's. The
ratio is calibrated by measuring recall against brute-force search.

Vectors are augmented with one dimension to equalise their norms, which reduces maximum inner
product search to nearest neighbour search. Scores are always computed from the original vectors.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from mulescope.llm.sampling import sample_bottom_k
from mulescope.llm.text_arrays import RaggedArray
from mulescope.llm.vectors import (
    Scores,
    Vectors,
    as_vectors,
    merge_top_k,
    assign_single_list,
    search_posting_lists,
    clean_vectors,
)
from mulescope.plans.scratch import materialize

_log = logging.getLogger(__name__)

_MAX_MATRIX_CELLS = 2**21
_PAIR_BATCH_SIZE = 2**14
# The ratio search ranges from 1 + 1e-9 (probe only the nearest list) to 1 + 1e7 (probe all lists).
_RATIO_EXPONENTS = (-9.0, 7.0)
_BISECTION_STEPS = 11


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Centroids are fitted on at most ``sample_rows`` vectors.

    A vector is assigned to up to ``replicas`` lists whose centroid distance is within
    ``boundary_ratio`` times the nearest centroid's. A list is skipped if its centroid is closer to
    an already assigned centroid than to the vector, since a query would usually probe both.
    """

    vectors_per_list: int = 256
    max_lists: int = 8_192
    sample_rows: int = 131_072
    sample_rows_per_list: int = 64
    replicas: int = 4
    boundary_ratio: float = 1.1
    seed: int = 0


class Calibration(NamedTuple):
    """A pruning ratio with its recall and cost on sampled queries.

    ``scored_share`` is the mean number of postings scored per query, divided by the vector count.
    """

    ratio: float
    recall: float
    scored_share: float


@dataclass(frozen=True, eq=False)
class PostingIndex:
    """A centroid graph, postings (``vec_id``, ``embedding``, ``lists``) and posting list sizes."""

    graph: CentroidGraph
    postings: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> Self:
        """Build an index, skipping null ids and vectors that are null, zero or non-finite.

        Rows are deduplicated by id, shorter vectors are zero-padded, and other columns are
        ignored. Empty input produces an index that returns no results.
        """
        vectors = materialize(_filter_nonzero_vectors(embeddings))
        norm_expr = (
            "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
        )
        vector_count, dim, max_norm = vectors.selectExpr(
            "count(*)",
            "coalesce(max(size(embedding)), 1)",
            f"coalesce(max({norm_expr}), 1D)",
        ).first()

        def augment_to_unit_norm(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
            scaled = as_vectors(batch, dim).matrix / (max_norm or 1.0)
            return np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
            )

        list_count = min(
            math.ceil(vector_count / settings.vectors_per_list), settings.max_lists
        )
        sample_rows = min(
            list_count * settings.sample_rows_per_list, settings.sample_rows
        )
        sample = augment_to_unit_norm(
            sample_bottom_k(vectors, "vec_id", sample_rows, settings.seed).toArrow()
        )
        points = sample if vector_count else np.zeros((1, dim + 1))
        centroids = fit_balanced_centroids(points, list_count, settings.seed)

        def select_nearby_lists(batch: pa.RecordBatch) -> RaggedArray:
            nearest, squared_distances = find_nearest_centroids(
                augment_to_unit_norm(batch), centroids, settings.replicas
            )
            is_assigned = squared_distances <= settings.boundary_ratio**2 * np.maximum(
                squared_distances[:, :1], 0
            )
            for nearer, farther in combinations(range(nearest.shape[1]), 2):
                centroid_diffs = (
                    centroids[nearest[:, nearer]] - centroids[nearest[:, farther]]
                )
                is_separated = (centroid_diffs**2).sum(axis=1) >= squared_distances[
                    :, farther
                ]
                is_assigned[:, farther] &= is_separated | ~is_assigned[:, nearer]
            return RaggedArray.of_lengths(nearest[is_assigned], is_assigned.sum(axis=1))

        postings = _assign_posting_lists(vectors, select_nearby_lists)
        by_list = postings.selectExpr("posexplode(lists) AS (choice, list)").groupBy(
            "list"
        )
        primary_counts, sizes = np.zeros((2, len(centroids)), np.int64)
        for list_id, *counts in by_list.agg(
            F.expr("count_if(choice = 0)"), F.count("*")
        ).collect():
            primary_counts[list_id], sizes[list_id] = counts
        return cls(CentroidGraph.build(centroids, primary_counts), postings, sizes)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_rows: int = 256
    ) -> Calibration:
        """Find the smallest pruning ratio that reaches the target ``recall`` on sampled queries.

        Ground-truth neighbours are computed by brute force in one pass over all indexed vectors.
        """
        sample = materialize(
            sample_bottom_k(
                _filter_nonzero_vectors(queries), "vec_id", sample_rows, seed=1
            )
        )
        exact_neighbours = F.broadcast(self.brute_force(sample, k))
        ground_truth = (
            self.postings.join(exact_neighbours, "vec_id")
            .select("query_id", "lists")
            .toArrow()
        )
        sorted_queries = sample.toArrow().sort_by("vec_id")
        points = _normalise_queries(sorted_queries, self.graph)
        neighbour_indices = pc.list_parent_indices(ground_truth["lists"]).to_numpy()
        query_indices = np.searchsorted(
            sorted_queries["vec_id"], ground_truth["query_id"]
        )[neighbour_indices]
        list_ids = pc.list_flatten(ground_truth["lists"]).to_numpy()

        def evaluate_ratio(exponent: float) -> Calibration:
            is_probed = np.zeros((len(points), len(self.graph.centroids)), bool)
            is_probed[self.graph.within_ratio(points, 1 + 10**exponent, k + 1)] = True
            hits = len(np.unique(neighbour_indices[is_probed[query_indices, list_ids]]))
            scored_share = (is_probed @ self.sizes).sum() / max(
                len(points) * self.graph.members.sum(), 1
            )
            return Calibration(
                1 + 10**exponent,
                hits / len(ground_truth) if len(ground_truth) else 1.0,
                scored_share,
            )

        low, high = _RATIO_EXPONENTS
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            low, high = (
                (low, middle)
                if evaluate_ratio(middle).recall >= recall
                else (middle, high)
            )
        calibration = evaluate_ratio(high)
        _log.info(
            "pruning ratio %.4f has recall %.3f and scores %.3f of the vectors",
            *calibration,
        )
        return calibration

    def brute_force(self, valid_queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top ``k``, equivalent to ``search`` probing every list."""
        search_inputs = assign_single_list(valid_queries), assign_single_list(
            self.postings
        )
        return search_posting_lists(*search_inputs, top_products, k, "double")

    def search(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries are cleaned like the indexed rows. A query's own id is excluded, and ties go to
        the smaller id. ``score`` is the inner product in double precision, summed left to right.
        """
        graph = self.graph

        def select_probe_lists(batch: pa.RecordBatch) -> RaggedArray:
            query_indices, list_ids = graph.within_ratio(
                _normalise_queries(batch, graph), ratio, k + 1
            )
            return RaggedArray.of_lengths(
                list_ids, np.bincount(query_indices, minlength=len(batch))
            )

        probes = _assign_posting_lists(
            _filter_nonzero_vectors(queries), select_probe_lists
        )
        return search_posting_lists(probes, self.postings, top_products, k, "double")


def top_products(queries: Vectors, vectors: Vectors, k: int) -> Scores:
    """Compute each query's top ``k`` inner products within a block by brute force.

    Matrix multiplication selects the candidates. Its rounding depends on the block, so candidates
    are rescored in a fixed summation order to make identical vectors tie exactly across lists.
    """
    results = []
    kth_index = max(len(vectors.ids) - k, 0)
    max_norm = np.linalg.norm(vectors.matrix, axis=1).max()
    batch_size = max(_MAX_MATRIX_CELLS // len(vectors.ids), 1)
    for start in range(0, len(queries.ids), batch_size):
        query_ids, query_matrix = (part[start : start + batch_size] for part in queries)
        is_not_self = query_ids[:, None] != vectors.ids
        approx_scores = np.where(is_not_self, query_matrix @ vectors.matrix.T, -np.inf)
        tolerance = (
            1e-12 * max_norm * np.linalg.norm(query_matrix, axis=1, keepdims=True)
        )
        pairs = np.argwhere(
            is_not_self
            & (
                approx_scores
                >= np.partition(approx_scores, kth_index)[:, [kth_index]] - tolerance
            )
        )
        rescored = []
        for rows, columns in (
            p.T for p in np.array_split(pairs, len(pairs) // _PAIR_BATCH_SIZE + 1)
        ):
            scores = np.cumsum(query_matrix[rows] * vectors.matrix[columns], axis=1)[
                :, -1
            ].copy()
            rescored.append(Scores(query_ids[rows], vectors.ids[columns], scores))
        results.append(merge_top_k(rescored, k))
    return Scores(*map(np.concatenate, zip(*results, strict=True)))


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return clean_vectors(embeddings.filter("exists(embedding, x -> x != 0)"))


def _normalise_queries(
    batch: pa.Table | pa.RecordBatch, graph: CentroidGraph
) -> np.ndarray:
    """Normalise queries to unit length and append a zero for the augmented dimension."""
    matrix = as_vectors(batch, graph.centroids.shape[1] - 1).matrix
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.column_stack(
        [matrix / np.where(norms > 0, norms, 1), np.zeros(len(matrix))]
    )


def _assign_posting_lists(
    vectors: DataFrame, select_lists: Callable[[pa.RecordBatch], RaggedArray]
) -> DataFrame:
    """Materialize the vectors with a ``lists`` column. Replication is deferred to search time."""

    def append_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "lists", select_lists(batch).to_lists().cast(pa.list_(pa.int32()))
            )

    schema = f"{vectors.schema.toNullable().toDDL()}, lists array<int>"
    return materialize(vectors.mapInArrow(append_lists, schema))
