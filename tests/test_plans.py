"""Tests for distributed execution: skew handling, exact ranking and the main physical plans."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mulescope import files
from mulescope.plans import ordering, skew
from mulescope.plans.scratch import materialize, get_checkpoint_dir, temporary_scratch
from mulescope.queries import directional, pooled
from tests.compare import assert_same_rows
from tests.tables import make_df, make_transfer, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key -1 has a third of the rows and other keys at most two each."""
    df = spark.range(0, 3000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, -1, id div 2) AS key", "id")


def max_partition_size(df) -> int:
    with_partition_df = df.withColumn("partition", F.spark_partition_id())
    return max(
        row["count"] for row in with_partition_df.groupBy("partition").count().collect()
    )


def test_lookup_join_avoids_partition_skew_on_hot_key(
    spark, as_if_large, uncoalesced, skewed
):
    lookup_df = spark.range(-1, 900).selectExpr("id AS key", "id * 2 AS twice")
    assert skew.find_hot_keys(skewed, "key") == {-1: 40}
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected_df = skewed.join(lookup_df, "key", how)
        assert_same_rows(skew.lookup_join(skewed, lookup_df, "key", how), expected_df)
    assert max_partition_size(skewed.join(lookup_df, "key")) > 1000
    assert max_partition_size(skew.lookup_join(skewed, lookup_df, "key")) < 400


@pytest.mark.parametrize(("words", "most_kept"), [(2**22, 300), (64, 700), (1, 9000)])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, as_if_large, configure, words, most_kept
):
    configure(skew.FILTER_WORDS_SETTING, str(words))
    filtered = skew.KeyedRows("id", spark.range(9000)).narrow(spark.range(0, 9000, 30))
    retained_ids = {row.id for row in filtered.rows().collect()}
    assert retained_ids >= set(range(0, 9000, 30)) and len(retained_ids) <= most_kept


@pytest.mark.parametrize("words", [2**22, 1])
def test_sparse_match_join_matches_standard_join(
    spark, as_if_large, configure, skewed, words
):
    configure(skew.FILTER_WORDS_SETTING, str(words))
    df = skewed.selectExpr("nullif(key, 7) AS key", "id")
    lookup_df = spark.range(0, 900, 7).selectExpr("id AS key", "id * 2 AS twice")
    for how in ("left", "left_anti"):
        expected_df = df.join(lookup_df, "key", how)
        assert_same_rows(skew.sparse_match_join(df, lookup_df, "key", how), expected_df)


def test_bloom_filter_size_scales_with_key_count_up_to_limit(spark, configure):
    configure(skew.FILTER_WORDS_SETTING, "20000")
    filters = [
        skew._build_bloom_filter(spark.range(n_keys), "id")
        for n_keys in (40_000, 300_000, 400_000)
    ]
    assert 9_000 < filters[0][0].count() <= 10_000 and filters[1][0].count() == 20_000
    assert filters[2] is None


def test_salting_distributes_hot_and_null_keys_in_single_join(
    spark, as_if_large, uncoalesced, skewed, plan_of
):
    df = skewed.selectExpr("if(id % 3 = 1, NULL, key) AS key", "id")
    lookup_df = spark.range(-1, 900).selectExpr("id AS key", "id * 2 AS twice")
    salted = skew.SaltedRows.of(df, "key")
    assert salted.parts == {-1: 40, None: 40}
    for how in ("inner", "left", "left_semi", "left_anti"):
        joined_df = salted.join(lookup_df, how).rows.drop(skew.SALT)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    shuffled_df = salted.join(lookup_df, "left").shuffled()
    assert (
        max_partition_size(shuffled_df) < 900
        and plan_of(shuffled_df).count("Exchange") == 2
    )


def test_with_totals_avoids_partition_skew_on_hot_key(as_if_large, uncoalesced, skewed):
    result_df = skew.KeyedRows.split(skewed, "key").with_totals({"count": F.count("*")})
    assert_same_rows(result_df, skewed.join(skewed.groupBy("key").count(), "key"))
    assert max_partition_size(result_df.filter("count > 0")) < 400


def test_join_does_not_reshuffle_rows_cached_by_key(
    spark, as_if_large, skewed, plan_of
):
    with skew.KeyedRows.split(skewed, "key").kept_by_key() as cached:
        # Spark only knows a cached DataFrame's partitioning once the cache is materialized.
        cached.ordinary.count()
        plan = plan_of(cached.join(spark.range(900).toDF("key")).rows())
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_ranks_are_exact_across_partitions(spark, uncoalesced):
    rng = random.Random(0)
    rows = [(float(rng.choice([0, 0, rng.random()])), str(i)) for i in range(2000)]
    df = make_df(spark, {"score": "double", "id": "string"}, rows)
    ranked_df = ordering.row_numbers(df, ["score", "id"], "rank")
    assert sorted(ranked_df.collect()) == [
        (*row, i) for i, row in enumerate(sorted(rows), start=1)
    ]
    assert (
        max_partition_size(ordering.assign_range_slices(df, ["score", "id"], "slice"))
        < 400
    )


def test_percentiles_are_exact_across_partitions(spark, uncoalesced):
    rng = random.Random(0)
    groups = {
        "mixed": [float(rng.choice([0, 1, rng.gauss()])) for _ in range(999)],
        "doubling": [1.0, 2.0, 4.0, 8.0],
        "single": [0.1],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    percentiles = [0, 10, 50, 85, 100]
    df = make_df(spark, {"name": "string", "value": "double"}, rows)
    expected = [
        (
            name,
            len(values),
            float(np.mean(values)),
            *np.percentile(values, percentiles).tolist(),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(
        ordering.compute_exact_percentiles(df, ["name"], percentiles), expected
    )


@pytest.mark.parametrize(
    "query", [directional.directional_profile, pooled.pooled_profile_all_accounts]
)
def test_profile_plan_uses_one_scan_one_shuffle_and_hash_aggregates(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    for operator in ("Sort", "Window", "Join", "Python", "ObjectHashAggregate"):
        assert operator not in plan


def test_hot_keys_are_pre_aggregated_before_merging_salts(
    spark, as_if_large, odd_dir, plan_of
):
    lines = plan_of(directional.directional_profile(spark, odd_dir)).splitlines()
    shuffles = [
        (line, child) for line, child in zip(lines, lines[1:]) if "Exchange" in line
    ]
    shuffle_flags = [
        (skew.SALT in line, "HashAggregate" in child)
        for line, child in reversed(shuffles)
    ]
    assert shuffle_flags == [(True, False), (False, True), (False, True)]


@pytest.mark.parametrize(
    "query",
    [
        directional.directional_profile,
        pooled.pooled_profile,
        directional.training_set_before_alert,
    ],
)
def test_salted_plan_scans_ledger_once(spark, as_if_large, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert skew.SALT in plan and plan.count("FileScan parquet [from_acct") == 1


def test_hot_key_outside_cohort_does_not_trigger_salting(
    spark, as_if_large, tmp_path, plan_of
):
    ledger = [make_transfer(f"a{number}", "hub") for number in range(100)]
    data_dir = write_tables(tmp_path, acct_transaction=ledger, acct_predict=[("a1",)])
    assert skew.SALT not in plan_of(pooled.pooled_profile(spark, data_dir))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, plan_of):
    counterparties_plan = plan_of(directional.account_counterparties(spark, odd_dir))
    assert "ReadSchema: struct<from_acct:string,to_acct:string>" in counterparties_plan
    first_month_plan = plan_of(pooled.pooled_profile_first_month(spark, odd_dir))
    assert "LessThanOrEqual(txn_date,31)" in first_month_plan


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///scratch"


def test_temporary_scratch_deletes_only_files_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        scratch_files = materialize(spark.range(3)).inputFiles()
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
    assert existing_df.count() == 3
