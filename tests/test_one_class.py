"""Tests for the isolation forest and its consumers against row-by-row reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from mulescope.errors import NotEnoughData
from mulescope.jobs import one_class as job
from mulescope.jobs import sensitivity
from mulescope.models import one_class
from mulescope.models.isolation_forest import ForestSettings, IsolationForest
from mulescope.models.scaling import FeatureScaler
from mulescope.queries import streams
from mulescope.queries import one_class as queries
from mulescope.queries.pooled_sql import POOLED_PROFILE_ALL_ACCOUNTS
from mulescope.sources.inputs import InputTables
from mulescope.sources.store import Store
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.tables import make_df, read_csv_folder, make_transfer, write_tables

POINTS_SCHEMA = {"acct": "string", "x": "double", "y": "double"}


def average_path_length(n_rows: int) -> float:
    return (
        n_rows - 1
        if n_rows < 3
        else 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows
    )


def traverse_tree(nodes: dict, tree_id: int, row) -> list:
    path = [nodes[tree_id, 1]]
    while (node := path[-1]).feature is not None:
        path.append(
            nodes[tree_id, 2 * node.node_id + (row[node.feature] > node.split_value)]
        )
    return path


@pytest.fixture(scope="module")
def nodes(spark, odd_dir) -> dict:
    return {
        row[:2]: row for row in queries.isolation_forest_fit(spark, odd_dir).collect()
    }


@pytest.fixture(scope="module")
def scaled(spark, odd_dir) -> list:
    return queries.standardize_profiles(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def scores(spark, odd_dir) -> list:
    return queries.isolation_forest_scores(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def thresholds(scores) -> dict:
    alert_scores = [row.score for row in scores if row.cohort == "alert"]
    return {
        level: float(np.percentile(alert_scores, 100 - level))
        for level in (15, 20, 25, 30, 35)
    }


@pytest.fixture(scope="module")
def cloud(spark):
    """Return more Gaussian points than the per-tree sample size, plus one outlier."""
    points = np.random.default_rng(0).normal(size=(3000, 2)).tolist()
    rows = [(f"p{i}", *point) for i, point in enumerate(points)]
    return make_df(spark, POINTS_SCHEMA, [*rows, ("far", 9, -9)])


def test_constant_feature_is_centered_but_not_scaled(spark):
    scaler = FeatureScaler.fit(
        make_df(spark, POINTS_SCHEMA, [("a", 1, 5), ("b", 3, 5 + 1e-15)]), ["x", "y"]
    )
    [row] = scaler.apply(make_df(spark, POINTS_SCHEMA, [("c", 3, 9)])).collect()
    assert (row.x, row.y) == pytest.approx((1, 4))


def test_node_statistics_match_tree_traversal(nodes, scaled):
    alert_rows = [row for row in scaled if row.cohort == "alert"]
    rows_by_node = {key: [] for key in nodes}
    for tree_id in range(42):
        for row in alert_rows:
            for node in traverse_tree(nodes, tree_id, row):
                rows_by_node[node[:2]].append(row)
    for key, node in nodes.items():
        assert node.n_rows == len(rows_by_node[key]) > 0
        assert node.depth == int(math.log2(node.node_id))
        at_max_depth = node.depth == math.ceil(math.log2(len(alert_rows)))
        all_equal = len({row[2:] for row in rows_by_node[key]}) == 1
        assert (
            (node.feature is None)
            == (node.split_value is None)
            == (at_max_depth or all_equal)
        )


def test_scores_match_reference_implementation(nodes, scaled, scores):
    expected = []
    for row in scaled:
        leaves = [traverse_tree(nodes, tree_id, row)[-1] for tree_id in range(42)]
        path_length = (
            sum(leaf.depth + average_path_length(leaf.n_rows) for leaf in leaves) / 42
        )
        expected.append(
            (
                row.cohort,
                row.acct,
                path_length,
                2 ** (-path_length / average_path_length(nodes[0, 1].n_rows)),
            )
        )
    assert_same_rows(scores, expected)


def test_scores_above_threshold_are_flagged(spark, odd_dir, scores, thresholds):
    expected = [
        (
            cohort,
            acct,
            str(level),
            level / 100,
            score,
            threshold,
            int(score > threshold),
        )
        for cohort, acct, _, score in scores
        for level, threshold in thresholds.items()
    ]
    assert_same_rows(queries.detect_one_class(spark, odd_dir), expected)


def test_detect_like_alerts_flags_inliers_and_keeps_unscored_accounts(
    spark, odd_dir, scores, thresholds
):
    predict_accounts = {
        row.acct for row in InputTables(spark, odd_dir).predict.collect()
    } - {None}
    score_by_account = {
        row.acct: row.score for row in scores if row.cohort == "predict"
    }
    expected = [
        (acct, str(level), int(score_by_account.get(acct, math.inf) <= threshold))
        for acct in predict_accounts
        for level, threshold in thresholds.items()
    ]
    labels_df = queries.detect_like_alerts(spark, odd_dir)
    assert_same_rows(labels_df.select("acct", "level", "label"), expected)


def test_flag_rates_match_label_counts(spark, odd_dir, scores, thresholds):
    rates = queries.one_class_flag_rates(spark, odd_dir).collect()
    assert len(rates) == 10
    for rate in rates:
        cohort_scores = np.array(
            [row.score for row in scores if row.cohort == rate.cohort]
        )
        flags = cohort_scores > thresholds[int(rate.level)]
        assert rate[3:] == pytest.approx(
            (len(cohort_scores), flags.sum(), 100 * flags.mean())
        )


def test_final_streaming_scores_match_batch_scores(spark, odd_dir, scores, thresholds):
    expected = [
        (row.acct, row.score, thresholds[25], int(row.score > thresholds[25]))
        for row in scores
        if row.cohort == "predict"
    ]
    streamed_df = streams.stream_one_class_scores(spark, odd_dir)
    assert_same_rows(streamed_df.drop("total_transactions"), expected)


def test_screening_ranks_every_unreported_account(spark, odd_dir, thresholds):
    alert_accounts = {row.acct for row in InputTables(spark, odd_dir).alerts.collect()}
    profiled_accounts = {
        row[0] for row in run_duckdb_sql(POOLED_PROFILE_ALL_ACCOUNTS, odd_dir)[1]
    }
    rows = queries.screen_all_accounts(spark, odd_dir).collect()
    assert {row.acct for row in rows} == profiled_accounts - alert_accounts
    expected = [
        (acct, score, thresholds[25], int(score <= thresholds[25]), rank)
        for rank, (score, acct) in enumerate(
            sorted((row.score, row.acct) for row in rows), start=1
        )
    ]
    assert_same_rows(rows, expected)


def test_backtest_scores_held_out_alerts_as_inliers(spark, tmp_path):
    rng = np.random.default_rng(0)
    mules = [f"mule{i}" for i in range(62)]
    shops = [f"shop{i}" for i in range(80)]
    transfers = [
        make_transfer(m, None, rng.normal(100, 5), 5, "23:00:00") for m in mules * 3
    ]
    transfers += [
        make_transfer(shop, None, rng.normal(9000, 900), 5) for shop in shops * 3
    ]
    alerts = [(i, mule, 9) for i, mule in enumerate(mules)]
    data_dir = write_tables(tmp_path, acct_transaction=transfers, acct_alert=alerts)
    result = queries.one_class_backtest(spark, data_dir).toPandas().sort_values("level")
    inlier, outlier = (group.set_index("level") for _, group in result.groupby("flag"))
    assert (set(result.positives), set(result.negatives)) == ({13}, {80})
    assert (
        list(inlier.tp + outlier.tp) == [13] * 5
        and list(inlier.fp + outlier.fp) == [80] * 5
    )
    assert outlier.tp.is_monotonic_increasing and outlier.fp.is_monotonic_increasing
    assert inlier.auc.min() > 0.9 and np.allclose(inlier.auc + outlier.auc, 1)
    assert np.allclose(result.f1, 2 * result.tp / (result.tp + result.fp + 13))


def test_tree_samples_are_distinct_and_independent_of_partitioning(cloud):
    forest = IsolationForest.fit(cloud, ["x", "y"])
    roots = forest.nodes.to_pandas().query("node_id == 1")
    assert list(roots.n_rows) == [256] * 42 and roots.split_value.is_unique
    repartitioned_forest = IsolationForest.fit(cloud.repartition(5), ["x", "y"])
    pd.testing.assert_frame_equal(
        repartitioned_forest.nodes.to_pandas(), forest.nodes.to_pandas()
    )
    assert forest.score(cloud).orderBy("score", ascending=False).first().acct == "far"


def test_detector_save_load_round_trip(spark, cloud, tmp_path):
    forest = IsolationForest.fit(
        cloud, ["y", "x"], settings=ForestSettings(trees=3, sample_size=5)
    )
    detector = one_class.OneClassDetector(forest, {15: 0.1 + 0.2})
    with Store(spark, str(tmp_path)).transaction() as transaction:
        detector.save(transaction)
    loaded = one_class.OneClassDetector.load(Store(spark, str(tmp_path)))
    assert loaded == detector and loaded.forest.scaling.features == ["y", "x"]


def test_fit_yields_root_only_trees_for_identical_rows_and_rejects_single_row(spark):
    identical_df = make_df(spark, POINTS_SCHEMA, [("a", 1, None), ("b", 1, 0)])
    forest = IsolationForest.fit(identical_df, ["x", "y"])
    assert {row.score for row in forest.score(identical_df).collect()} == {0.5}
    with pytest.raises(NotEnoughData):
        IsolationForest.fit(identical_df.where("acct = 'a'"), ["x", "y"])


def test_extreme_outlier_does_not_prevent_splitting_other_rows(spark):
    rows = [
        (f"a{number}", x, 0.0) for number, x in enumerate([*range(100, 800, 100), 1e13])
    ]
    df = make_df(spark, POINTS_SCHEMA, rows)
    nodes = IsolationForest.fit(df, ["x", "y"]).nodes.to_pandas()
    leaves = nodes[nodes.feature.isna()]
    assert ((leaves.n_rows == 1) | (leaves.depth == 3)).all()
    repartitioned_forest = IsolationForest.fit(
        make_df(spark, POINTS_SCHEMA, rows[::-1]).repartition(3), ["x", "y"]
    )
    pd.testing.assert_frame_equal(repartitioned_forest.nodes.to_pandas(), nodes)


def test_anomalous_alert_accounts_score_high(spark, samples):
    inputs = InputTables(spark, str(samples / "sf0.1"))
    profiles_df = one_class.build_alert_profiles(inputs.ledger, inputs.alerts)
    forest = one_class.OneClassDetector.fit(profiles_df).forest
    scored = forest.scaling.apply(forest.score(profiles_df)).toPandas()
    mean_abs_zscore = scored[forest.scaling.features].abs().mean(axis=1)
    assert len(scored) >= 256 and scored.score.rank().corr(mean_abs_zscore.rank()) > 0.5


def test_sensitivity_results_match_individual_job_runs(spark, odd_dir, tmp_path):
    levels = (10, 40)

    def predict_labels(n_trees: int, seed: int) -> pd.DataFrame:
        df = job.run(
            spark, odd_dir, str(tmp_path), levels=levels, trees=n_trees, seed=seed
        ).rows
        return (
            df.where("cohort = 'predict'")
            .toPandas()
            .set_index(["level", "acct"])
            .sort_index()
        )

    actual = sensitivity.run(
        spark, odd_dir, str(tmp_path), levels, (42, 3), (100, 7)
    ).rows.collect()
    assert len(actual) == 8
    baseline = predict_labels(42, 100)
    variant = predict_labels(3, 7)
    for forest_params, labels in {(42, 100): baseline, (3, 7): variant}.items():
        for row in (row for row in actual if row[:2] == forest_params):
            candidate = labels.loc[row.level]
            base = baseline.loc[row.level]
            changes = (candidate.label > base.label).sum(), (
                candidate.label < base.label
            ).sum()
            stats = (
                candidate.threshold.iloc[0],
                len(candidate),
                candidate.label.sum(),
                *changes,
            )
            assert row[4:] == pytest.approx((*stats, candidate.score.corr(base.score)))
    written_rows = read_csv_folder(
        tmp_path / sensitivity.SUBMISSIONS / "n_trees=3/seed=7/level=40"
    )
    assert {row["acct"]: int(row["label"]) for row in written_rows} == variant.loc[
        "40"
    ].label.to_dict()


def test_variant_forest_scores_correlate_with_but_differ_from_baseline(spark, samples):
    actual = queries.one_class_sensitivity(spark, str(samples / "sf0.1")).collect()
    correlations = {(row.n_trees, row.seed): row.correlation for row in actual}
    assert len(actual) == 9 * 7 and correlations.pop((42, 100)) == pytest.approx(1)
    assert all(0.7 < correlation < 1 for correlation in correlations.values())
