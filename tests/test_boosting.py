"""Tests for boosted trees against a brute-force reference, and at full size on holdout data."""

from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import numpy as np
import pytest

from mulescope.errors import NotEnoughData
from mulescope.models import binning, shared_passes
from mulescope.models.boosted_trees import BoostingSettings
from mulescope.models.boosting import (
    PRESETS,
    SAVE_INTERVAL_SETTING,
    Booster,
    FitSpec,
    fit_boosters,
)
from mulescope.models.explanations import compute_feature_effects
from mulescope.models.shared_passes import ROWS_PER_TASK_SETTING
from mulescope.operators.metrics import compute_roc_auc
from mulescope.operators.splits import stratified_split
from mulescope.plans.scratch import get_checkpoint_dir
from mulescope.queries.evaluation import feature_auc
from mulescope.schemas import LABELLED
from mulescope.sources.inputs import InputTables
from mulescope.sources.store import Store
from tests.tables import make_df, make_transfer, write_tables

POINTS_SCHEMA = {"account": "string", "label": "int", "x": "double", "y": "double"}

# Use enough trees to trigger a second checkpoint of the margins.
FAST_SETTINGS = BoostingSettings(trees=18, learning_rate=0.3, max_depth=2)
FAST_MODELS = dict.fromkeys(PRESETS, FAST_SETTINGS)

MULES = [f"mule{i}" for i in range(30)]
SHOPS = [f"shop{i}" for i in range(120)]


def brute_force_scores(
    values: np.ndarray, labels: np.ndarray, settings: BoostingSettings
):
    """Run gradient boosting with an exhaustive split search and return scores and feature gains."""
    weights = np.where(labels, (labels == 0).sum() / labels.sum(), 1.0)
    margins = np.zeros(len(labels))
    gains = np.zeros(len(values))

    def score_node(mask: np.ndarray) -> float:
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + settings.l2)

    def find_best_split(mask: np.ndarray) -> tuple:
        splits = [
            (feature, mask & (column <= threshold), mask & (column > threshold))
            for feature, column in enumerate(values)
            for threshold in np.unique(column[mask])[:-1]
        ]
        candidates = [
            (
                score_node(left) + score_node(right) - score_node(mask),
                feature,
                left,
                right,
            )
            for feature, left, right in splits
            if min(hessians[left].sum(), hessians[right].sum())
            >= settings.min_child_weight
        ]
        return max(
            candidates, key=lambda candidate: candidate[0], default=(0, 0, mask, mask)
        )

    def split_leaves(leaves: list[np.ndarray]) -> list[np.ndarray]:
        next_leaves = []
        max_splits = (settings.max_leaves or np.inf) - len(leaves)
        splits = sorted(map(find_best_split, leaves), key=lambda split: -split[0])
        for rank, (gain, feature, left, right) in enumerate(splits):
            should_split = gain > 1e-6 and rank < max_splits
            gains[feature] += gain * should_split
            next_leaves += [left, right] if should_split else [left | right]
        return next_leaves

    num_pending, active_trees = settings.trees, []
    while num_pending or active_trees:
        if num_pending and (settings.overlap or not active_trees):
            num_pending, active_trees = num_pending - 1, [
                *active_trees,
                (0, [labels >= 0]),
            ]
        probs = 1 / (1 + np.exp(-margins))
        gradients, hessians = weights * (probs - labels), weights * probs * (1 - probs)
        active_trees = [
            (depth + 1, split_leaves(leaves)) for depth, leaves in active_trees
        ]
        if active_trees[0][0] == settings.max_depth:
            for mask in active_trees.pop(0)[1]:
                newton_step = gradients[mask].sum() / (
                    hessians[mask].sum() + settings.l2
                )
                margins[mask] -= settings.learning_rate * newton_step
    return 1 / (1 + np.exp(-margins)), gains


def trees_equal(left: Booster, right: Booster) -> bool:
    return (left.trees.tobytes(), left.gains) == (right.trees.tobytes(), right.gains)


def count_spark_jobs(spark, action) -> int:
    job_group = uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def auc_among_listed(scores_df, inputs: InputTables) -> float:
    positives_df = (
        inputs.alerts.select("acct").distinct().selectExpr("acct", "1 AS label")
    )
    valid_df = scores_df.filter("score IS NOT NULL").select("acct", "score")
    return (
        compute_roc_auc(valid_df.join(positives_df, "acct", "left").fillna(0), [])
        .first()
        .auc
    )


@pytest.fixture(scope="module")
def grid() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    values = rng.integers(0, 8, (2, 600)).astype(float)
    return values, (rng.random(600) < 0.05 + values[0] * values[1] / 90).astype(int)


@pytest.fixture(scope="module")
def points(spark, grid):
    values, labels = grid
    accounts = [f"{i:03d}" for i in range(len(labels))]
    return make_df(
        spark,
        POINTS_SCHEMA,
        zip(accounts, labels.tolist(), *values.tolist(), strict=True),
    )


def test_distributed_fit_matches_brute_force_boosting(points, grid, configure):
    configure(ROWS_PER_TASK_SETTING, "100")
    variants = [
        FAST_SETTINGS,
        replace(FAST_SETTINGS, trees=6, max_depth=3, overlap=False),
        replace(
            FAST_SETTINGS,
            trees=16,
            max_depth=4,
            max_leaves=7,
            min_child_weight=6.0,
            l2=3.0,
        ),
    ]
    boosters = fit_boosters(
        points, [FitSpec(settings, ["x", "y"]) for settings in variants]
    )
    for settings, booster in zip(variants, boosters, strict=True):
        scored_rows = sorted(booster.score(points).select("account", "score").collect())
        expected_scores, gains = brute_force_scores(*grid, settings)
        np.testing.assert_allclose(
            [score for _, score in scored_rows], expected_scores, atol=1e-9
        )
        np.testing.assert_allclose(
            list(booster.importances().values()), gains / gains.sum()
        )
    assert np.isfinite(boosters[-1].trees["cut"]).sum(axis=1).max() == 6


def test_model_is_bitwise_identical_across_task_counts(spark, configure, monkeypatch):
    noise_exprs = "hash(id) / 1e9 AS x", "hash(-id) / 7e8 AS y"
    df = spark.range(900).selectExpr(
        "int(hash(id) + 2e9 * sin(id) > 1e9) AS label", *noise_exprs
    )
    spec = FitSpec(replace(FAST_SETTINGS, trees=4, max_depth=4), ["x", "y"])
    [single_task_model] = fit_boosters(df, [spec])
    configure(ROWS_PER_TASK_SETTING, "130")
    monkeypatch.setattr(shared_passes, "_PARTS_PER_SUM", 3)
    [multi_task_model] = fit_boosters(df.orderBy("y"), [spec])
    assert trees_equal(single_task_model, multi_task_model)


def test_fit_survives_cache_eviction_and_resumes_after_interruption(
    spark, points, tmp_path, configure, monkeypatch
):
    specs = [FitSpec(FAST_SETTINGS, ["x", "y"])]
    passes = []
    original_pass = shared_passes._one_pass
    [baseline] = fit_boosters(points, specs)

    def flaky_pass(blocks, *args):
        passes.append(blocks.unpersist(blocking=True))
        if len(passes) == 6:
            raise InterruptedError
        return original_pass(blocks, *args)

    monkeypatch.setattr(shared_passes, "_one_pass", flaky_pass)
    configure(SAVE_INTERVAL_SETTING, "0")
    with pytest.raises(InterruptedError):
        fit_boosters(points, specs, Store(spark, str(tmp_path)))
    configure(SAVE_INTERVAL_SETTING, "1000")
    for _ in range(2):
        [resumed] = fit_boosters(points, specs, Store(spark, str(tmp_path)))
        assert (
            trees_equal(resumed, baseline) and len(passes) == FAST_SETTINGS.passes + 1
        )
    other_spec = FitSpec(replace(FAST_SETTINGS, trees=1), ["y"])
    [other_model] = fit_boosters(points, [other_spec], Store(spark, str(tmp_path)))
    assert len(other_model.trees) == 1 and other_model.gains[0] > 0


def test_bin_edges_cover_nonzero_values_of_sparse_features(spark, uncoalesced):
    just_above_one = float(np.nextafter(np.float32(1), np.float32(2)))
    columns = [
        "if(id < 9900, 0, id) AS x",
        f"if(id % 2 = 0, 1, {just_above_one}) AS y",
        "7 AS z",
    ]
    subsets = [
        binning.TrainingSubset("true", 10),
        binning.TrainingSubset("x > 9996", 10),
    ]
    df = spark.range(10_000).selectExpr("1 AS label", *columns)
    full_edges, subset_edges = binning.compute_bin_edges(
        binning.build_training_rows(df, ["x", "y", "z"], subsets), subsets, 3
    )
    assert [edges.tolist() for edges in full_edges] == [
        [4950, 9919.5, 9939.5, 9959.5, 9979.5],
        [1],
        [],
    ]
    assert subset_edges[0].tolist() == [9997.5, 9998.5]


def test_fit_cleans_up_checkpoints_and_cached_rdds(spark, points):
    def snapshot_resources() -> tuple:
        checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
        return set(checkpoint_dir.rglob("part-*")), len(
            spark.sparkContext._jsc.getPersistentRDDs()
        )

    before = snapshot_resources()
    fit_boosters(points, [FitSpec(FAST_SETTINGS, ["x"])])
    assert snapshot_resources() == before


def test_model_is_independent_of_row_order_other_fits_and_holdout_fold(points):
    folds_df = points.selectExpr("*", "int(account) % 4 AS fold")
    spec = FitSpec(FAST_SETTINGS, ["x", "y"], rows="fold != 3")
    [baseline] = fit_boosters(folds_df, [spec])
    flipped_df = folds_df.filter("fold = 3").selectExpr(
        "account", "1 - label", "-x", "y", "fold"
    )
    modified_df = folds_df.filter("fold != 3").union(flipped_df)
    _, jointly_trained = fit_boosters(
        modified_df.repartition(7),
        [FitSpec(replace(FAST_SETTINGS, trees=3), ["y"]), spec],
    )
    assert trees_equal(baseline, jointly_trained)


def test_model_save_load_round_trip(spark, points, tmp_path):
    [booster] = fit_boosters(points, [FitSpec(FAST_SETTINGS, ["y", "x"])])
    with Store(spark, str(tmp_path)).transaction() as transaction:
        booster.save(transaction)
    loaded = Booster.load(Store(spark, str(tmp_path)))
    assert trees_equal(loaded, booster) and loaded.features == ["y", "x"]


@pytest.mark.parametrize(
    ("rows", "features"), [("label = 0", ["x"]), ("label = 1", ["x"]), ("true", [])]
)
def test_fit_requires_features_and_both_classes(points, rows, features):
    with pytest.raises(NotEnoughData):
        fit_boosters(points.filter(rows), [FitSpec(FAST_SETTINGS, features)])


def test_two_rows_with_extreme_values_produce_valid_probabilities(spark):
    df = make_df(
        spark, POINTS_SCHEMA, [("a", 1, float("inf"), 1e300), ("b", 0, None, -1e300)]
    )
    [booster] = fit_boosters(df, [FitSpec(FAST_SETTINGS, ["x", "y"])])
    assert all(
        0 < score < 1 for (score,) in booster.score(df).select("score").collect()
    )


def test_feature_effect_equals_score_drop_when_replaced_by_median(spark, points, grid):
    [booster] = fit_boosters(points, [FitSpec(FAST_SETTINGS, ["y", "x"])])
    values, labels = grid
    x, y = np.median(values[:, labels == 0], axis=1).tolist()
    rows = [("own", 0, 7, 6), ("x", 0, x, 6), ("y", 0, 7, y), ("xy", 0, x, y)]
    variants_df = make_df(spark, POINTS_SCHEMA, rows)
    scores = dict(booster.score(variants_df).select("account", "score").collect())
    effect_rows = (
        compute_feature_effects(booster, variants_df, points).orderBy("rank").collect()
    )
    expected = [(name, scores["own"] - scores[name]) for name in "xy"]
    actual = [(row.feature, row.effect) for row in effect_rows if row.account == "own"]
    assert (
        actual == sorted(expected, key=lambda effect: -effect[1]) and actual[0][1] > 0.1
    )
    assert [row[1:] for row in effect_rows if row.account == "xy"] == [
        ("x", x, x, scores["xy"], 0, 1),
        ("y", y, y, scores["xy"], 0, 2),
    ]


@pytest.fixture(scope="module")
def night_owls_dir(tmp_path_factory) -> str:
    ledger = [make_transfer(mule, None, time="23:30:00") for mule in MULES]
    ledger += [make_transfer(shop, None, time="11:30:00") for shop in SHOPS]
    return write_tables(
        tmp_path_factory.mktemp("owls"),
        acct_transaction=ledger,
        acct_alert=[(i, mule, None) for i, mule in enumerate(MULES[5:])],
        acct_predict=[
            (account,) for account in [*MULES[:5], *SHOPS[:5], "ghost", None]
        ],
    )
