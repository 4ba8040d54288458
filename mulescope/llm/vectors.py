"""Shared vector search utilities: input cleaning and top-k search over size-bounded blocks."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.llm.tasks import find_group_boundaries
from mulescope.llm.text_arrays import RaggedArray
from mulescope.plans.literals import parse_arrow_schema, create_small_table

VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1_024


class Vectors(NamedTuple):
    """Ids in ascending order, and their vectors as the rows of a matrix of doubles."""

    ids: np.ndarray
    matrix: np.ndarray


class Scores(NamedTuple):
    """Scored query-vector pairs, stored as three parallel arrays."""

    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray


BlockSearch = Callable[[Vectors, Vectors, int], Scores]


def clean_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` where both are non-null and every component is finite.

    Ids are deduplicated by keeping the lexicographically smallest valid vector.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return (
        embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def as_vectors(rows: pa.Table | pa.RecordBatch, dim: int) -> Vectors:
    """Convert rows to ``Vectors`` in input order, zero-padded or truncated to length ``dim``."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), max(dim, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    )
    return Vectors(rows["vec_id"].to_numpy(), matrix[:, :dim])


def merge_top_k(partial_results: list[Scores], k: int) -> Scores:
    """Return each query's top ``k`` distinct vectors by query and rank; ties go to smaller ids."""
    query_ids, vec_ids, scores = map(np.concatenate, zip(*partial_results, strict=True))
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[find_group_boundaries(query_ids[order], vec_ids[order])[:-1]]
    order = order[rank_within_query(query_ids[order]) <= k]
    return Scores(query_ids[order], vec_ids[order], scores[order])


def rank_within_query(query_ids: np.ndarray) -> np.ndarray:
    """Number each query's rows from 1; the ids must be sorted."""
    bounds = find_group_boundaries(query_ids)
    return np.arange(1, len(query_ids) + 1) - np.repeat(bounds[:-1], np.diff(bounds))


def search_posting_lists(
    queries: DataFrame,
    vectors: DataFrame,
    search: BlockSearch,
    k: int,
    score_type: str,
    block_shape: tuple[int, int] = (QUERIES_PER_BLOCK, VECTORS_PER_BLOCK),
) -> DataFrame:
    """Find each query's top ``k`` matches among the vectors that share a posting list with it.

    Both inputs have ``vec_id``, ``embedding`` and ``lists`` (posting list ids from a bounded range)
    and are scanned twice. Each list is split into blocks on both sides, so skew in either vectors
    or queries does not overload a task. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    partial_schema = f"query_id long, vec_ids array<long>, scores array<{score_type}>"
    arrow_schema = parse_arrow_schema(partial_schema)

    def search_block(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        if not (len(query_rows) and len(vector_rows)):
            return arrow_schema.empty_table()
        dim = max(pc.max(pc.list_value_length(vector_rows["embedding"])).as_py(), 1)
        hits = search(
            *[
                as_vectors(rows.sort_by("vec_id"), dim)
                for rows in (query_rows, vector_rows)
            ],
            k,
        )
        bounds = find_group_boundaries(hits.query_ids)
        lists = [
            RaggedArray(values, bounds).to_lists()
            for values in (hits.vec_ids, hits.scores)
        ]
        return pa.table([hits.query_ids[bounds[:-1]], *lists], schema=arrow_schema)

    query_counts = _count_rows_per_list(queries)
    vector_counts = _count_rows_per_list(vectors)
    block_counts = [
        (
            list_id,
            -(-query_counts[list_id] // block_shape[0]),
            -(-vector_counts[list_id] // block_shape[1]),
        )
        for list_id in query_counts.keys() & vector_counts.keys()
    ]
    grid_schema = "list int, query_blocks int, vector_blocks int"
    grid = create_small_table(queries.sparkSession, block_counts, grid_schema)

    def group_by_block(df: DataFrame, side: str, other_side: str):
        block_columns = {
            f"{side}_block": F.pmod(F.xxhash64("vec_id"), F.col(f"{side}_blocks")).cast(
                "int"
            ),
            f"{other_side}_block": F.explode(
                F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
            ),
        }
        postings = df.select("vec_id", "embedding", F.explode("lists").alias("list"))
        assigned = postings.join(F.broadcast(grid), "list").withColumns(block_columns)
        # Re-alias the columns to avoid ambiguity when both sides come from the same DataFrame.
        return assigned.toDF(*assigned.columns).groupBy(
            "list", "query_block", "vector_block"
        )

    blocks = group_by_block(queries, "query", "vector").cogroup(
        group_by_block(vectors, "vector", "query")
    )
    return _merge_partial_results(
        blocks.applyInArrow(search_block, partial_schema), k, score_type
    )


def assign_single_list(vectors: DataFrame) -> DataFrame:
    """Assign all rows to a single posting list for brute-force search."""
    return vectors.select("vec_id", "embedding", F.array(F.lit(0)).alias("lists"))


def _count_rows_per_list(df: DataFrame) -> Mapping[int, int]:
    return dict(
        df.select(F.explode("lists").alias("list")).groupBy("list").count().collect()
    )


def _merge_partial_results(
    partial_results: DataFrame, k: int, score_type: str
) -> DataFrame:
    """Merge each query's partial results in a streaming pass, keeping only a running top ``k``."""

    def to_ranked_batch(hits: Scores) -> pa.RecordBatch:
        columns = [
            hits.query_ids,
            rank_within_query(hits.query_ids).astype(np.int32),
            *hits[1:],
        ]
        return pa.record_batch(columns, names=["query_id", "rank", "vec_id", "score"])

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            query_ids = batch["query_id"].take(pc.list_parent_indices(batch["vec_ids"]))
            columns = (query_ids, batch["vec_ids"].flatten(), batch["scores"].flatten())
            top_k = merge_top_k(
                [*pending, Scores(*[column.to_numpy() for column in columns])], k
            )
            last_query_start = find_group_boundaries(top_k.query_ids)[-2]
            yield to_ranked_batch(
                Scores(*[column[:last_query_start] for column in top_k])
            )
            pending = [Scores(*[column[last_query_start:] for column in top_k])]
        yield from map(to_ranked_batch, pending)

    by_query = partial_results.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        merge_partition, f"query_id long, rank int, vec_id long, score {score_type}"
    )
