"""End-to-end tests for batch jobs: output files, reports, reruns and failure recovery."""

import json
from pathlib import Path

import pytest

from mulescope import cli, schemas
from mulescope.jobs import (
    backtest,
    loading,
    one_class,
    profiles,
)
from mulescope.models.boosted_trees import BoostingSettings
from mulescope.queries import directional_sql, ledger_sql, pooled_sql
from mulescope.sources import ledger_store
from mulescope.sources.store import Store
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb_sql
from tests.tables import (
    TABLE_SCHEMAS,
    make_edge_case_tables,
    read_csv_folder,
    make_transfer,
    write_csv_file,
    write_tables,
)

# The model tests cover the jobs' default model sizes; small models suffice to test orchestration.
SMALL_MODELS = {
    "depthwise": BoostingSettings(trees=3, learning_rate=0.5, max_depth=2),
    "leaf_capped": BoostingSettings(trees=2, learning_rate=0.5, max_depth=2),
}


@pytest.fixture
def csv_dir(tmp_path) -> Path:
    """Write the edge-case tables as CSV files, with line order replacing ``row_no``."""
    tables = make_edge_case_tables()
    input_dir = tmp_path / "in"
    for name in (schemas.LEDGER_TABLE, schemas.PREDICT_TABLE, schemas.LABELLED_TABLE):
        write_csv_file(input_dir / f"{name}.csv", TABLE_SCHEMAS[name], tables[name])
    alerts = [row[1:] for row in sorted(tables[schemas.ALERT_TABLE])]
    write_csv_file(input_dir / "acct_alert.csv", ["acct", "event_date"], alerts)
    return input_dir


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def assert_submitted(rows: list, submission_dir: Path) -> None:
    written_rows = [tuple(row.values()) for row in read_csv_folder(submission_dir)]
    assert rows and sorted(written_rows) == sorted(
        (row.acct, str(row.label)) for row in rows
    )


def test_cli_builds_training_set_from_csv(spark, csv_dir, tmp_path, out, capsys):
    # Empty strings in CSV input are read as null, whether or not they are quoted.
    tables = {
        name: [[None if cell == "" else cell for cell in row] for row in rows]
        for name, rows in make_edge_case_tables().items()
    }
    reference_dir = write_tables(tmp_path / "expected", **tables)
    for options in (["--corrected"], []):
        cli.main(["build-training-set", str(csv_dir), str(out), *options])
        report = json.loads(capsys.readouterr().out)
    train, test = (
        read_csv_folder(out / f"{name}_features.csv") for name in ("train", "test")
    )
    assert list(train[0]) == list(schemas.LABELLED) and list(test[0]) == list(
        schemas.UNLABELLED
    )

    expected = run_duckdb_sql(directional_sql.BUILD_TRAINING_SET, reference_dir)[1]
    assert_same_rows(
        [
            (account, *map(float, values))
            for account, *values in map(dict.values, train + test)
        ],
        [
            (row[0], *[float(value) for value in row[2:] if value is not None])
            for row in expected
        ],
    )
    [summary] = run_duckdb_sql(ledger_sql.DATASET_SUMMARY, reference_dir)[1]
    assert list(report.values()) == [summary[0], *summary[3:8]]


def test_cli_options_configure_isolation_forest(spark, odd_dir, out, capsys):
    options = ["--levels", "5", "50", "--trees", "3", "--seed", "7"]
    cli.main(["detect-one-class", odd_dir, str(out), *options])
    assert [row["level"] for row in json.loads(capsys.readouterr().out)["levels"]] == [
        "05",
        "50",
    ]
    assert (
        Store(spark, str(out / one_class.MODEL))
        .read("forest")
        .filter("node_id = 1")
        .count()
        == 3
    )


def test_cli_reports_missing_input_file(spark, tmp_path, out):
    with pytest.raises(SystemExit, match="not found: .*acct_transaction.csv"):
        cli.main(["build-training-set", str(tmp_path), str(out)])


def test_one_class_output_files_match_returned_labels(spark, csv_dir, out):
    outlier_labels = one_class.run(spark, str(csv_dir), str(out)).rows.collect()
    labels, report = one_class.run(
        spark, str(csv_dir), str(out), flag_inliers=True, keep_missing=True
    )
    labels = labels.collect()
    assert_same_rows(
        [r for r in labels if r.score], [(*r[:-1], 1 - r.label) for r in outlier_labels]
    )
    unscored = {(row.acct, row.label) for row in labels if row.score is None}
    assert unscored == {("ghost", 0), ("undated", 0), ("fresh", 0)}

    assert [summary["level"] for summary in report["levels"]] == [
        "15",
        "20",
        "25",
        "30",
        "35",
    ]
    for summary in report["levels"]:
        level_rows = [
            row
            for row in labels
            if (row.cohort, row.level) == ("predict", summary["level"])
        ]
        assert_submitted(
            level_rows, out / one_class.SUBMISSIONS / f"level={summary['level']}"
        )
        assert summary["flagged"] == sum(row.label for row in level_rows)
    profile_rows = read_csv_folder(out / one_class.PROFILES / "cohort=predict")
    assert list(profile_rows[0]) == [*schemas.POOLED_FEATURES, "acct"]
    assert any(row["txn_amt_std_by_day"] == "" for row in profile_rows)


def test_backtest_does_not_leak_data_on_or_after_cutoff(spark, tmp_path, out):
    def run_backtest(name: str, extra_transfers: list, extra_alerts: list):
        mules = {f"mule{n}": 10 + 30 * (n % 3) for n in range(9)}
        ledger = [
            make_transfer(mule, None, day=day, time="23:0:0")
            for mule, day in mules.items()
        ]
        ledger += [
            make_transfer(f"shop{n}", None, day=5) for n in range(10)
        ] + extra_transfers
        alerts = [(mule, day + 30) for mule, day in mules.items()] + [
            ("mule0", 99),
            *extra_alerts,
        ]
        alert_rows = [(row_no, *alert) for row_no, alert in enumerate(alerts)]
        data_dir = write_tables(
            tmp_path / name, acct_transaction=ledger, acct_alert=alert_rows
        )
        settings = SMALL_MODELS["depthwise"]
        scored_df, report = backtest.walk_forward(
            spark, data_dir, str(out), settings=settings
        )
        return {row[:2]: row for row in scored_df.collect()}, report["cutoffs"]

    rows, report = run_backtest("plain", [], [])
    train_sizes = {
        (row.cutoff_date, row.train_rows, row.train_positives) for row in rows.values()
    }
    assert (
        train_sizes == {(61, 13, 3), (91, 26, 6), (121, 39, 9)}
        and len(rows) == 13 + 13 + 10
    )
    assert all(
        (row.score > 0.5) == row.label == ("mule" in row.account)
        for row in rows.values()
    )
    assert [(c["auc"], len(c["sweep"])) for c in report] == [
        (1, 18),
        (1, 18),
        (None, 18),
    ]
    assert len(read_csv_folder(out / backtest.METRICS)) == 3 * 18

    updated_rows, _ = run_backtest(
        "later", [make_transfer("shop1", "shop2", day=61)], [("shop3", 61)]
    )
    assert updated_rows[61, "shop3"].label == 1 and (91, "shop3") not in updated_rows
    assert all(
        updated_rows[key].score == row.score
        for key, row in rows.items()
        if key[0] == 61
    )


def test_append_files_is_idempotent_across_batches_and_interruptions(
    spark, odd_dir, tmp_path, out, stop_before_commit
):
    tables = make_edge_case_tables()
    tables["ledger_lines"] = [
        line for line in tables["ledger_lines"] if line[0] == "plain"
    ]
    loading.append_files(spark, write_tables(tmp_path / "first", **tables), str(out))
    with stop_before_commit(out, 3):
        loading.append_files(spark, odd_dir, str(out))
    assert loading.append_files(spark, odd_dir, str(out)).report == {
        "version": 3,
        "changed": True,
    }
    totals_df, report = loading.append_files(spark, odd_dir, str(out))
    assert report == {"version": 3, "changed": False}
    assert_matches_sql(totals_df, ledger_sql.APPEND_LEDGER_FILES, odd_dir)

    store = Store(spark, str(out))
    assert_matches_sql(
        store.read(ledger_store.LOADED_FILES), ledger_sql.LEDGER_FILE_AUDIT, odd_dir
    )
    loading.read_files(spark, odd_dir, str(tmp_path / "read"))
    quarantine_df = spark.read.parquet(str(tmp_path / "read" / loading.QUARANTINE))
    assert quarantine_df.count() == 5
    assert_same_rows(store.read(ledger_store.REJECTED_LINES), quarantine_df)


@pytest.mark.parametrize(
    ("refresh", "before", "after"),
    [
        (
            profiles.refresh_pooled,
            pooled_sql.POOLED_PROFILE,
            pooled_sql.REFRESH_POOLED_PROFILE,
        ),
        (
            profiles.refresh_directional,
            directional_sql.DIRECTIONAL_PROFILE,
            directional_sql.REFRESH_DIRECTIONAL_PROFILE,
        ),
    ],
    ids=["pooled", "directional"],
)
def test_profile_refresh_is_atomic_and_idempotent(
    spark, odd_dir, out, stop_before_commit, refresh, before, after
):
    with stop_before_commit(out, 2):
        refresh(spark, odd_dir, str(out))
    stored_df = Store(spark, str(out)).read(profiles.PROFILES)
    assert_same_rows(
        stored_df.drop("change", "version"), run_duckdb_sql(before, odd_dir)[1]
    )
    for changed in (True, False):
        refreshed_df, report = refresh(spark, odd_dir, str(out))
        assert report == {"version": 2, "changed": changed}
        assert_matches_sql(refreshed_df, after, odd_dir)


def test_backfill_overwrites_only_requested_snapshots(spark, tmp_path, out):
    def backfill(days: list[int], cutoff_dates: list[int]) -> dict:
        ledger = [make_transfer("a", "b", day=day) for day in days]
        input_path = tmp_path / str(len(days))
        data_dir = write_tables(
            input_path, acct_transaction=ledger, acct_predict=[("a",)]
        )
        snapshots_df = profiles.backfill_snapshots(
            spark, data_dir, str(out), cutoff_dates
        ).rows
        return dict(snapshots_df.select("cutoff_date", "total_transactions").collect())

    assert backfill([30, 31, 70], [31, 61, 91]) == {31: 1, 61: 2, 91: 3}
    assert backfill([40], [31, 61]) == {61: 1, 91: 3}
