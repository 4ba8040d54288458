"""Test that streaming jobs recover from failures just before and just after a commit."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mulescope import files, schemas
from mulescope.jobs import one_class
from mulescope.jobs.watching import watch
from mulescope.plans.scratch import get_checkpoint_dir
from mulescope.queries import streams_sql
from mulescope.sources.inputs import InputTables
from mulescope.sources.store import Store
from mulescope.streaming import monitors
from mulescope.streaming.arrivals import replay
from mulescope.streaming.sink import run_available_now
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import TABLE_SCHEMAS, make_arrow_table, make_edge_case_tables

STORED_TRANSFERS = f"""
SELECT * EXCLUDE (status), NULL AS file_name FROM ({streams_sql.STREAM_LEDGER_STORE})
WHERE status = 'stored'
"""

CASES = {
    "ledger": (schemas.LEDGER_TABLE, STORED_TRANSFERS),
    "flows": (schemas.LEDGER_TABLE, streams_sql.STREAM_ACCOUNT_FLOWS),
    "same_day_matches": (
        schemas.LEDGER_TABLE,
        streams_sql.STREAM_SAME_DAY_PASS_THROUGH,
    ),
    "directional_profiles": (
        schemas.LEDGER_TABLE,
        streams_sql.STREAM_DIRECTIONAL_PROFILE,
    ),
    "scores": (schemas.LEDGER_TABLE, None),
    "pooled_profiles": (schemas.LEDGER_TABLE, streams_sql.STREAM_POOLED_PROFILE),
    "post_alert_legs": (schemas.LEDGER_TABLE, streams_sql.STREAM_POST_ALERT_LEGS),
    "cutoffs": (schemas.ALERT_TABLE, streams_sql.STREAM_ALERT_CUTOFFS),
}


def write_batch_file(
    input_dir: Path, table: str, rows: list, batch_index: int = 0
) -> None:
    (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table], rows),
        input_dir / f"{table}.parquet/{batch_index}.parquet",
    )


@pytest.mark.parametrize("table", CASES)
def test_batches_are_committed_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, stop_before_commit, monkeypatch, table
):
    (source_table, sql), tables = CASES[table], make_edge_case_tables()
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for static_table in {schemas.ALERT_TABLE, schemas.PREDICT_TABLE} - {source_table}:
        write_batch_file(input_dir, static_table, tables[static_table])
    if table == "scores":
        labels = one_class.run(spark, odd_dir, str(input_dir)).rows
    original_publish_json = files.publish_json

    def commit_and_stop(*args):
        original_publish_json(*args)
        raise InterruptedError("stopped after the commit")

    write_batch_file(input_dir, source_table, tables[source_table][0::3], 0)
    watch(spark, str(input_dir), str(output_dir), table)
    write_batch_file(input_dir, source_table, tables[source_table][1::3], 1)
    with stop_before_commit(output_dir / table, 2):
        watch(spark, str(input_dir), str(output_dir), table)
    with monkeypatch.context() as patch:
        patch.setattr(files, "publish_json", commit_and_stop)
        with pytest.raises(StreamingQueryException, match="after the commit"):
            watch(spark, str(input_dir), str(output_dir), table)
    write_batch_file(input_dir, source_table, tables[source_table][2::3], 2)

    result_df, report = watch(spark, str(input_dir), str(output_dir), table)
    assert report == {"batches": 3}
    if table == "scores":
        columns = result_df.drop("total_transactions").columns
        expected = labels.filter("cohort = 'predict' AND level = '25'")
        assert_same_rows(result_df.select(columns), expected.select(columns))
    else:
        assert_matches_sql(result_df, sql, odd_dir)


def test_checkpoint_files_and_superseded_segments_are_cleaned_up(
    spark, odd_dir, tmp_path, as_if_large
):
    store = Store(spark, str(tmp_path), keep_versions=1)
    transfers = replay(
        InputTables(spark, odd_dir).ledger.filter("from_acct = 'a1'"), batches=6
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    initial_paths = set(checkpoint_dir.rglob("*"))
    run_available_now(monitors.track_directional_profiles(transfers, store))
    assert store.version >= 5 and set(checkpoint_dir.rglob("*")) == initial_paths
    segments_on_disk = set(map(str, (tmp_path / "tallies").iterdir()))
    assert (
        segments_on_disk == set(store.segments("tallies"))
        and len(segments_on_disk) < store.version
    )


def test_replay_produces_requested_number_of_batches(spark, odd_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    run_available_now(
        monitors.track_cutoffs(
            replay(InputTables(spark, odd_dir).alerts, batches=4), store
        )
    )
    assert store.version == 4
