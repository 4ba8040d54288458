"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from mulescope.llm import queries
from mulescope.llm.chosen_path import (
    EMBEDDING_SIZE,
    ChosenPathSettings,
    assign_child_buckets,
)
from mulescope.llm.jaccard_join import cluster_similar_documents
from tests.llm.corpus import prose, make_texts_df


def brute_force(docs: dict) -> list[tuple]:
    sets = {}
    for doc_id, text in docs.items():
        words = (text or "").lower().split()
        sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    clusters, degrees = {doc_id: {doc_id} for doc_id in docs}, dict.fromkeys(docs, 0)
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        if (common := len(set_a & set_b)) and 5 * common >= 4 * (
            len(set_a) + len(set_b) - common
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sorted((doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in docs)


def edited(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_clusters_chains_and_edge_cases_match_brute_force_with_small_tiles(spark):
    tokens = [f"w{i}" for i in range(400)]
    passage = prose(60, 1)
    long_text = prose(30_000, 2)
    texts = [
        *[edited(prose(150, 0), seed % 4, seed) for seed in range(150)],
        *[" ".join(tokens[start : start + 104]) for start in range(0, 296, 8)],
        *[f"{passage} {prose(15, seed)}" for seed in range(100, 160)],
        *[" ".join(tokens[::-1][:count]) for count in (104, 84, 67)],
        *[
            long_text,
            edited(long_text, 50, 0),
            long_text[: len(long_text) // 2] + prose(15_000, 3),
        ],
        *[None, None, "", " \n", "Two words", "two\nWORDS", "two words more"],
    ]
    docs = dict(enumerate(texts, start=-5))
    rows = [*docs.items(), (0, docs[0]), (200, docs[200]), (None, docs[1])]
    clusters_df = cluster_similar_documents(
        make_texts_df(spark, rows), ChosenPathSettings(small_bucket=8), tile_sets=16
    )
    assert sorted(clusters_df.collect()) == brute_force(docs)


def test_skewed_near_duplicate_cluster_keeps_all_edges(spark, as_if_large):
    near_duplicates = [edited(prose(200, 0), 1, seed) for seed in range(80)]
    docs = dict(
        enumerate([*near_duplicates, *[prose(30, 1 + seed // 2) for seed in range(40)]])
    )
    clusters_df = cluster_similar_documents(
        make_texts_df(spark, list(docs.items())), tile_sets=16
    )
    assert sorted(clusters_df.collect()) == brute_force(docs)


def test_near_duplicate_query_matches_brute_force(spark, samples):
    docs = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pydict()
    actual = queries.near_duplicate_classes(spark, str(samples / "sf0.01")).collect()
    assert sorted(actual) == brute_force(dict(zip(docs["doc_id"], docs["text"])))
    assert any(row.n_links for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(make_texts_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.8, 0.45])
def test_run_count_achieves_target_recall(threshold):
    settings = ChosenPathSettings(threshold, recall=0.9, splits_per_pass=6, passes=1)
    rng = np.random.default_rng(0)
    pairs = 3000
    runs = settings.runs()
    left, right = rng.integers(0, 2**32, (2, pairs, EMBEDDING_SIZE), np.uint32)
    right = np.where(rng.random(left.shape) < threshold, left, right)
    rows = np.repeat(np.arange(pairs), runs)
    roots = np.arange(1, pairs * runs + 1, dtype=np.uint64)
    parents, left_buckets = assign_child_buckets(left, rows, roots, settings)
    _, right_buckets = assign_child_buckets(right, rows, roots, settings)
    miss_rate = (
        1 - len(set(rows[parents[np.isin(left_buckets, right_buckets)]])) / pairs
    )
    assert miss_rate == pytest.approx(
        settings.miss_probability(threshold, runs, 6), abs=0.02
    )
    assert settings.miss_probability(threshold, runs - 1, 6) > 0.1 > miss_rate - 0.02
