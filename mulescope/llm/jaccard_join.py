"""Jaccard similarity self-join on documents' word shingles, without materializing the pairs.

1. Documents with identical shingles are deduplicated into one *set*, so duplicates add no cost.
2. ``chosen_path`` assigns similar sets to shared candidate buckets.
3. Sets that share a bucket are grouped into *tiles* of bounded size. Large groups are salted
   across many tiles.
4. Tile pairs are compared exactly by brute force, using only the sets that share a bucket. Each
   pair of sets belongs to one pair of tiles, so links are counted once. A task returns only the
   link count per set and a spanning forest.
5. The connected components of the forests are the final clusters.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.llm.chosen_path import (
    EMBEDDING_SIZE,
    TOKEN_TYPE,
    ChosenPathSettings,
    assign_leaf_buckets,
)
from mulescope.llm.tasks import (
    map_texts,
    find_group_boundaries,
    split_text_batches,
    rebatch_by_group,
)
from mulescope.llm.text_arrays import (
    RaggedArray,
    hash_whitespace_tokens,
    matrix_to_ragged,
    compute_minhashes,
    mix64,
    shingles,
)
from mulescope.plans.components import find_component_roots
from mulescope.plans.scratch import materialize, materialize_counted
from mulescope.plans.sizes import limit_partitions
from mulescope.plans.skew import KeyedRows, lookup_join

SHINGLE_WORDS = 5
SETS_PER_TILE = 512

# When sizing tiles, each set counts as at least this many shingles.
_TYPICAL_SHINGLE_COUNT = 2048
_MAX_MATRIX_CELLS = 2**22


def cluster_similar_documents(
    docs: DataFrame,
    settings: ChosenPathSettings = ChosenPathSettings(),
    shingle_words: int = SHINGLE_WORDS,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``doc_id`` with ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingles is greater than or equal
    to the threshold. Text is lowercased and tokenized on whitespace, and a text shorter than a
    shingle forms a single shingle. ``n_links`` counts a document's matches, including exact
    duplicates, and ``class_id`` is the minimum id in its connected component.

    Null or blank texts have no links. Rows are deduplicated by id, keeping the text with the
    smallest hash, and rows with a null id are dropped. Empty input returns no rows, and other
    columns are ignored.
    """
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(string(text)) AS text_hash",
        "string(text) AS text",
    )
    sketches = materialize(_compute_sketches(texts, shingle_words, settings.seed))
    sets, set_count = materialize_counted(
        sketches.filter("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.expr(
                "min(struct(doc_id AS set_id, text_hash, size, embedding)) AS first"
            ),
            F.count("*").alias("copies"),
        )
        .select("fingerprint", "copies", "first.*")
    )
    candidates = _find_candidate_tiles(
        assign_leaf_buckets(sets, set_count, settings), sets, set_count, tile_sets
    )
    forests, edge_count = materialize_counted(
        _compare_tile_pairs(candidates, texts, shingle_words, settings.threshold)
    )

    link_counts = forests.groupBy("set_id").agg(F.sum("links").alias("links"))
    clustered_sets = (
        sets.join(link_counts, "set_id", "left")
        .filter("copies > 1 OR links > 0")
        .join(_assign_component_ids(forests, edge_count), "set_id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(class_id, set_id) AS class_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    fingerprints = sketches.select("doc_id", "fingerprint")
    linked_sets = materialize(limit_partitions(clustered_sets, set_count))
    return lookup_join(fingerprints, linked_sets, "fingerprint", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _compute_sketches(texts: DataFrame, shingle_words: int, seed: int) -> DataFrame:
    """Compute the shingle count, 128-bit ``fingerprint`` and MinHash embedding per ``doc_id``."""

    def sketch_batch(batch: pa.Array) -> list:
        sets = shingles(hash_whitespace_tokens(batch), shingle_words)
        sums = [
            sets.sums(values, np.uint64) for values in (sets.values, mix64(sets.values))
        ]
        tokens = mix64(compute_minhashes(sets, EMBEDDING_SIZE, seed).astype(np.uint64))
        matrices = np.column_stack(sums), tokens.astype(TOKEN_TYPE)
        return [
            sets.lengths,
            *[matrix_to_ragged(matrix).to_binary() for matrix in matrices],
        ]

    sketch_expr = (
        "min(struct(text_hash, size, hex(sums) AS fingerprint, embedding)) AS sketch"
    )
    sketches = map_texts(
        texts, sketch_batch, "size long, sums binary, embedding binary"
    )
    return (
        sketches.groupBy("doc_id").agg(F.expr(sketch_expr)).select("doc_id", "sketch.*")
    )


def _find_candidate_tiles(
    leaves: DataFrame, sets: DataFrame, set_count: int, tile_sets: int
) -> DataFrame:
    """Assign each set in a shared bucket a ``tile``, and list its buckets' tiles in ``met``.

    Sets are grouped by ``home``, the minimum id among their two-hop neighbours, which is the same
    for most of a group. Tile assignment affects how often a text is shuffled, but never drops a
    candidate pair.
    """
    membership_count = leaves.count()
    min_neighbours = leaves.groupBy("set_id").agg(F.min("least_id").alias("neighbour"))
    set_info = min_neighbours.join(
        sets.select("set_id", "text_hash", "size", "copies"), "set_id"
    )
    set_info = materialize(limit_partitions(set_info, set_count + membership_count))
    second_hop = set_info.selectExpr("set_id AS neighbour", "neighbour AS home")
    keyed_sets = materialize(
        limit_partitions(
            lookup_join(set_info, second_hop, "neighbour"), membership_count
        )
    )
    tiles_needed = F.sum(F.greatest("size", F.lit(_TYPICAL_SHINGLE_COUNT))) / (
        tile_sets * _TYPICAL_SHINGLE_COUNT
    )
    salt_counts = keyed_sets.groupBy("home").agg(F.ceil(tiles_needed).alias("salts"))
    tile = F.xxhash64("home", F.pmod(F.xxhash64("set_id"), F.col("salts")))
    salted = lookup_join(keyed_sets, salt_counts, "home").withColumn("tile", tile)
    tiled = salted.select("set_id", "text_hash", "copies", "tile")
    tiled = materialize(limit_partitions(tiled, membership_count))
    tiles_by_bucket = materialize(
        leaves.join(tiled, "set_id")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_set("tile")).alias("tiles"))
    )
    candidate_tiles = F.array_distinct(F.flatten(F.collect_set("tiles"))).alias("met")
    tiles_by_set = (
        lookup_join(leaves, tiles_by_bucket, "bucket")
        .groupBy("set_id")
        .agg(candidate_tiles)
    )
    return materialize(
        limit_partitions(tiles_by_set.join(tiled, "set_id"), membership_count)
    )


def _compare_tile_pairs(
    candidates: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each linked set's ``links`` count and component ``root`` within each tile pair."""
    pair_keys = ["low_tile", "high_tile"]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingled = (
            batch.drop_columns("text").append_column(
                "shingles",
                shingles(
                    hash_whitespace_tokens(batch["text"]), shingle_words
                ).to_binary(),
            )
            for batch in split_text_batches(batches)
        )
        for batch in rebatch_by_group(shingled, pair_keys):
            sets = RaggedArray.of_binary(batch["shingles"], np.uint64)
            low, high, tile, ids, copies = (
                batch[name].to_numpy()
                for name in (*pair_keys, "tile", "set_id", "copies")
            )
            links = np.zeros(len(batch), np.int64)
            roots = ids.copy()
            for start, end in pairwise(find_group_boundaries(low, high)):
                if end - start > 1:
                    span = np.s_[start:end]
                    offsets = sets.offsets[start : end + 1]
                    group = RaggedArray(
                        sets.values[offsets[0] : offsets[-1]], offsets - offsets[0]
                    )
                    side_masks = tile[span] == low[start], tile[span] == high[start]
                    adjacency = _build_adjacency_matrix(group, *side_masks, threshold)
                    links[span], roots[span] = (
                        adjacency @ copies[span],
                        ids[span][_find_component_roots(adjacency)],
                    )
            yield pa.record_batch(
                {"set_id": ids, "links": links, "root": roots}
            ).filter(links > 0)

    deduplicated_texts = (
        KeyedRows("set_id", texts.withColumnRenamed("doc_id", "set_id"))
        .narrow(candidates)
        .join(candidates, also_on=["text_hash"])
        .rows()
        .dropDuplicates(["set_id", "text_hash"])
    )
    return (
        deduplicated_texts.select(
            "set_id", "copies", "tile", "text", F.explode("met").alias("other")
        )
        .selectExpr(
            "*", "least(tile, other) AS low_tile", "greatest(tile, other) AS high_tile"
        )
        .repartition(*pair_keys)
        .sortWithinPartitions(*pair_keys, "set_id")
        .mapInArrow(compare_tiles, "set_id long, links long, root long")
    )


def _build_adjacency_matrix(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Build a symmetric matrix of left-right pairs meeting the threshold, excluding self-pairs."""
    count = len(left)
    _, tokens = np.unique(sets.values, return_inverse=True)
    cells = np.sort(tokens * count + sets.row_numbers())
    tokens, rows = np.divmod(cells[np.diff(cells, prepend=-1) > 0], count)
    sizes = np.bincount(rows, minlength=count)

    # Only tokens on both sides can be in an intersection. Process them in dense matrix chunks.
    is_shared = (np.bincount(tokens) > 1) & (np.bincount(tokens, left[rows]) > 0)
    is_shared &= np.bincount(tokens, right[rows]) > 0
    shared_mask = is_shared[tokens]
    rows = rows[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[tokens[shared_mask]]
    width = max(min(_MAX_MATRIX_CELLS // count, is_shared.sum()), 1)
    overlap = np.zeros((left.sum(), right.sum()))
    for start, end in pairwise(find_group_boundaries(columns // width)):
        incidence = np.zeros((count, width), np.float32)
        incidence[rows[start:end], columns[start:end] % width] = 1
        overlap += incidence[left] @ incidence[right].T

    similar = np.zeros((count, count), bool)
    similar[np.ix_(left, right)] = (
        overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
    )
    np.fill_diagonal(similar, False)
    return similar | similar.T


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        np.minimum.at(min_roots, roots, min_roots.copy())
        roots = min_roots[min_roots]


def _assign_component_ids(forests: DataFrame, edge_count: int) -> DataFrame:
    """Return each linked ``set_id`` with the minimum id in its component as ``class_id``."""
    edges = forests.filter("set_id != root").selectExpr(
        "set_id AS node", "root AS neighbour"
    )
    members = materialize(
        find_component_roots(limit_partitions(edges.distinct(), edge_count))
    )
    component_ids = members.groupBy("root").agg(F.min("node").alias("class_id"))
    return lookup_join(members, component_ids, "root").selectExpr(
        "node AS set_id", "class_id"
    )
