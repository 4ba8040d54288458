"""Test that task, shuffle and worker sizes stay small as tables grow. All data is synthetic."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import RDD

from mulescope.jobs import backtest
from mulescope.models import boosted_trees, shared_passes
from mulescope.models.boosted_trees import BoostingSettings
from mulescope.models.boosting import Booster, FitSpec, fit_boosters
from mulescope.models.explanations import compute_feature_effects
from mulescope.operators import cohorts, directional, incremental, pass_through, pooled
from mulescope.operators.legs import salted_legs
from mulescope.plans import sizes
from mulescope.schemas import ALERTS, LEDGER
from mulescope.sources import ledger_store
from mulescope.sources.store import Store
from tests.compare import assert_same_rows
from tests.tables import make_df, make_transfer


def test_partition_count_prefers_parallel_fits_over_small_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert shared_passes.choose_partition_count(spark, 200_000, fits=1) == min(4, cores)
    assert shared_passes.choose_partition_count(spark, 200_000, fits=4 * cores) == 1
    assert (
        shared_passes.choose_partition_count(spark, 250_000 * cores, fits=4 * cores)
        == cores
    )
    assert (
        shared_passes.choose_partition_count(spark, 5_000_000 * cores, fits=4 * cores)
        == 2 * cores
    )


@pytest.mark.parametrize("alike", [True, False])
def test_histograms_are_exact_and_trees_with_same_splits_share_one_scan(alike):
    rng = np.random.default_rng(0)
    trees = boosted_trees.create_empty_trees(4, 6)
    levels = [5, 4, 3, 2]
    for field, limit in {"feature": 9, "cut": 15}.items():
        trees[field] = rng.integers(0, limit, (1 if alike else 4, 63))
    bins = rng.integers(0, 16, (9, 600), np.uint8)
    labels = rng.integers(0, 2, 600, np.uint8)
    settings = BoostingSettings(4, 0.1, 6, bins=16)
    step = boosted_trees.BoostingStep(
        settings, [*range(9)], 1.0, 600.0, trees[:0], trees, levels
    )
    expected = [np.zeros((9, 2**level, 16), complex) for level in levels]
    for tree, level, histogram in zip(trees, levels, expected, strict=True):
        for row, label in zip(bins.T, labels, strict=True):
            node = 0
            for _ in range(level):
                node = (
                    2 * node + 1 + int(row[tree["feature"][node]] > tree["cut"][node])
                )
            histogram[range(9), node + 1 - 2**level, row] += 0.5 - label + 0.25j
    actual = boosted_trees.build_gradient_histograms(step, bins, labels, np.zeros(600))
    assert np.array_equal(actual, np.concatenate(expected, axis=1))
    assert (len(list(boosted_trees._iter_shared_row_groups(step, bins))) == 1) == alike


@pytest.fixture
def ledger_of(spark, as_if_large, configure):
    """Configure 100 legs per task and return a factory for ledgers without hot keys."""
    configure(sizes.SHUFFLED_ROWS_SETTING, "100")
    return lambda count: make_df(
        spark, LEDGER, [make_transfer(f"a{n}", f"b{n}") for n in range(count)]
    )


def test_state_upsert_partitions_scale_with_batch_size(spark, ledger_of, tmp_path):
    store = Store(spark, str(tmp_path))
    profile = directional.definition()
    for batch_size, num_tasks in ((500, 10), (600, 12), (700, 14)):
        with store.transaction() as transaction:
            updated = incremental.upsert_legs(
                transaction, profile, salted_legs(ledger_of(batch_size))
            )
        assert (
            len(list(Path(store.segments(incremental.TALLIES)[-1]).glob("*.parquet")))
            == num_tasks
        )
    full_ledger = ledger_of(500).union(ledger_of(600)).union(ledger_of(700))
    assert_same_rows(
        updated.drop("is_new"), directional.directional_profile(full_ledger)
    )


def test_backtest_partitions_are_sized_for_legs_across_all_cutoffs(spark, ledger_of):
    alerts = make_df(spark, ALERTS, [(1, "a1", 70)])
    snapshots = backtest._build_labelled_snapshots(
        ledger_of(200), alerts, [31, 61, 91], 30
    )
    assert snapshots.select("account").rdd.getNumPartitions() == 12


def test_stored_account_ids_are_compressed(spark, tmp_path):
    template_df = make_df(spark, LEDGER, [make_transfer("a", "b")]).drop("from_acct")
    transfers = (
        spark.range(20_000)
        .selectExpr("md5(string(id)) AS from_acct")
        .crossJoin(template_df)
    )
    with Store(spark, str(tmp_path)).transaction() as transaction:
        ledger_store.append_transfers(transaction, transfers)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.7 * 32 * 20_000
    )


def test_tallies_are_colocated_by_account_except_for_hot_keys(
    spark, as_if_large, tmp_path
):
    store = Store(spark, str(tmp_path))
    legs = salted_legs(
        make_df(spark, LEDGER, [make_transfer(f"a{n}", "hub") for n in range(200)])
    )
    for _ in range(2):
        with store.transaction() as transaction:
            incremental.upsert_legs(transaction, directional.definition(), legs)
        segment_df = spark.read.parquet(store.segments(incremental.TALLIES)[-1])
        account_files = segment_df.select("account", "_metadata.file_name").distinct()
        assert dict(
            account_files.groupBy("account").count().filter("count > 1").collect()
        ) == {"hub": 3}


def test_snapshot_partitions_are_sized_for_member_legs_across_all_cutoffs(ledger_of):
    accounts = ledger_of(300).selectExpr("from_acct AS acct")
    ledger = ledger_of(1000)
    members = cohorts.get_snapshot_members(accounts, [31, 61, 91, 121])
    assert cohorts.get_member_legs(ledger, members).rows.rdd.getNumPartitions() == 12
    assert pooled.pooled_profile(ledger, members).rdd.getNumPartitions() == 12


def test_payment_delay_partitions_scale_linearly_with_leg_count(ledger_of):
    results = [
        pass_through.compute_payment_delays(ledger_of(count)) for count in (500, 1000)
    ]
    assert [df.rdd.getNumPartitions() for df in results] == [10, 20]


@pytest.fixture
def points(spark):
    columns = (
        "string(id) AS account",
        "int(id % 3 = 0) AS label",
        "id % 6 AS x",
        "id % 7 AS y",
    )
    return spark.range(400).selectExpr(
        *columns, "if(id < 300, 'train', 'validation') AS split"
    )


@pytest.fixture
def merging_tasks(configure, monkeypatch) -> list[int]:
    """Record the task count of each reduceByKey call, with rows partitioned across all cores."""
    task_counts = []
    original_reduce_by_key = RDD.reduceByKey

    def spy_reduce_by_key(rdd, func, num_partitions, *args):
        task_counts.append(num_partitions)
        return original_reduce_by_key(rdd, func, num_partitions, *args)

    configure(shared_passes.ROWS_PER_TASK_SETTING, "1")
    monkeypatch.setattr(RDD, "reduceByKey", spy_reduce_by_key)
    return task_counts


@pytest.fixture
def lineages(monkeypatch) -> list[str]:
    """Record the RDD lineage of each pass's blocks, with the latest transformation first."""
    debug_strings = []
    original_one_pass = shared_passes._one_pass

    def spy_one_pass(blocks, *args):
        debug_strings.append(blocks.toDebugString().decode())
        return original_one_pass(blocks, *args)

    monkeypatch.setattr(shared_passes, "_one_pass", spy_one_pass)
    return debug_strings


def test_block_preparation_uses_one_python_worker_per_task(points, lineages):
    fit_boosters(points, [FitSpec(BoostingSettings(1, 0.1, 1), ["x", "y"])])
    assert lineages[0].count("PythonRDD[") == 1


def test_rolling_week_partitions_scale_linearly_with_leg_count(ledger_of):
    results = [
        pass_through.compute_rolling_week_activity(ledger_of(count))
        for count in (500, 1000)
    ]
    assert [df.rdd.getNumPartitions() for df in results] == [10, 20]


def test_explanations_use_one_python_worker_per_task(points, capsys):
    booster = Booster(
        ["x", "y"], boosted_trees.create_empty_trees(1, 1, "<f4"), [0.0, 0.0], 0.0
    )
    compute_feature_effects(booster, points, points).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_quick_transfer_partitions_scale_linearly_with_leg_count(ledger_of):
    results = [
        directional.count_quick_transfers(ledger_of(count)) for count in (500, 1000)
    ]
    assert [df.rdd.getNumPartitions() for df in results] == [10, 20]


def test_fits_share_histograms_until_they_diverge_and_match_separate_fits(
    points, monkeypatch
):
    fit_groups = []
    original_one_pass = shared_passes._one_pass

    def spy_one_pass(blocks, steps, parts):
        [(_, _, margins)] = blocks.collect()
        fit_groups.append(
            sorted(
                sorted(fits)
                for *_, fits in boosted_trees.group_identical_fits(steps, margins)
            )
        )
        return original_one_pass(blocks, steps, parts)

    fits = [
        FitSpec(BoostingSettings(5, 0.1, 2, min_child_weight=w), ["x", "y"])
        for w in (1, 2, 50)
    ]
    expected = [fit_boosters(points, [fit])[0].trees.tobytes() for fit in fits]
    monkeypatch.setattr(shared_passes, "_one_pass", spy_one_pass)
    monkeypatch.setattr(
        shared_passes, "_teams", lambda *_: [dict.fromkeys(range(3), 0)]
    )
    assert [
        booster.trees.tobytes() for booster in fit_boosters(points, fits)
    ] == expected
    assert (fit_groups[0], fit_groups[-1]) == ([[0, 1, 2]], [[0, 1], [2]])


def test_similar_trials_are_grouped_unless_cores_would_be_idle():
    trials = [
        BoostingSettings(9, 0.1, d, min_child_weight=w)
        for d in (2, 3, 4, 5)
        for w in (1, 9)
    ]
    states = [
        shared_passes.TrainingState(settings, 0, [0], None, None, None)
        for settings in trials
    ]
    assert sorted(map(sorted, shared_passes._teams(states, 2))) == [
        [0, 1, 6, 7],
        [2, 3, 4, 5],
    ]
    assert [*map(len, shared_passes._teams(states, 8))] == [1] * 8


def test_unapplied_tree_count_per_pass_is_bounded(points, monkeypatch):
    unapplied_counts = []
    original_one_pass = shared_passes._one_pass

    def spy_one_pass(blocks, steps, parts):
        unapplied_counts.append(len(steps[0].unapplied))
        return original_one_pass(blocks, steps, parts)

    monkeypatch.setattr(shared_passes, "_one_pass", spy_one_pass)
    fit_boosters(points, [FitSpec(BoostingSettings(10, 0.1, 1), ["x", "y"])])
    assert max(unapplied_counts) == 3


def test_batched_histograms_match_per_tree_histograms_for_deep_trees():
    rng = np.random.default_rng(0)
    trees = boosted_trees.create_empty_trees(4, 10)
    levels = [9, 8, 7, 6]
    for field, limit in {"feature": 5, "cut": 7}.items():
        trees[field] = rng.integers(0, limit, trees[field].shape)
    bins = rng.integers(0, 8, (5, 40_001), np.uint8)
    labels = rng.integers(0, 2, 40_001, np.uint8)
    settings = BoostingSettings(4, 0.1, 10, bins=8)
    margins = rng.normal(size=40_001)

    def build_histograms(subset: slice) -> np.ndarray:
        step = boosted_trees.BoostingStep(
            settings, [*range(5)], 3, 2e5, trees[:0], trees[subset], levels[subset]
        )
        return boosted_trees.build_gradient_histograms(step, bins, labels, margins)

    per_tree_histograms = [build_histograms(slice(i, i + 1)) for i in range(4)]
    assert np.array_equal(
        build_histograms(slice(4)), np.concatenate(per_tree_histograms, axis=1)
    )
