from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest

from mulescope.operators import directional, incremental, pooled
from mulescope.operators.legs import salted_legs
from mulescope.schemas import LEDGER, LEDGER_TABLE
from mulescope.sources import ledger_store
from mulescope.sources import store as store_module
from mulescope.sources.store import Store
from tests.compare import assert_same_rows
from tests.tables import make_df, make_edge_case_tables, make_transfer

SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_multi_table_transaction_is_atomic(spark, store):
    with store.transaction() as transaction:
        transaction.append("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.append("numbers", spark.range(100))
        transaction.append("others", spark.range(100))
        transaction.set_note("done", True)
        raise KeyboardInterrupt
    for reader in (store, Store(spark, store.root)):
        assert reader.read("numbers").count() == 3
        assert not reader.has("others") and reader.note("done") is None


def test_commit_waits_for_background_write(spark, store):
    main_write_done = Event()

    def write_in_background() -> None:
        assert main_write_done.wait(timeout=120)
        transaction.append("side", spark.range(5))

    with store.transaction() as transaction:
        transaction.meanwhile(write_in_background)
        transaction.append("main", spark.range(3))
        main_write_done.set()
    reopened = Store(spark, store.root)
    assert (reopened.read("side").count(), reopened.read("main").count()) == (5, 3)


def test_failed_background_write_aborts_transaction(spark, store):
    failing_df = spark.range(1).filter("assert_true(id < 0, 'no such row') IS NULL")
    with pytest.raises(
        Exception, match="no such row"
    ), store.transaction() as transaction:
        transaction.meanwhile(lambda: transaction.append("side", failing_df))
        transaction.set_note("done", True)
    assert store.version == Store(spark, store.root).version == 0


def test_conflicting_commit_from_second_writer_is_rejected(spark, store):
    second_writer = Store(spark, store.root)
    with store.transaction() as transaction:
        transaction.set_note("writer", "first")
    with pytest.raises(FileExistsError), second_writer.transaction() as transaction:
        transaction.set_note("writer", "second")
    assert Store(spark, store.root).note("writer") == "first"


def test_upserts_keep_latest_row_per_key_and_bound_segment_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "SEGMENTS_PER_MERGE", 3)
    expected = {}
    for value, keys in enumerate(["abc", "b", "", "cd", "a"]):
        updates = dict.fromkeys(keys, value)
        expected |= updates
        with store.transaction() as transaction:
            transaction.upsert(
                "table", make_df(spark, SCHEMA, updates.items()), ["key"]
            )
        assert sorted(store.read("table").collect()) == sorted(expected.items())
        assert len(store.segments("table")) <= 3


def test_partitioned_table_accepts_null_partition_keys_and_empty_appends(spark, store):
    batches = [[], [("a", 1), ("b", None)], [], [("c", 1), ("d", 2)]]
    for rows in batches:
        with store.transaction() as transaction:
            transaction.append("table", make_df(spark, SCHEMA, rows), ["value"])
    assert sorted(store.read("table").collect()) == [
        row for rows in batches for row in rows
    ]


def test_recent_ledger_segments_are_compacted_once_without_data_loss(
    spark, store, monkeypatch
):
    monkeypatch.setattr(ledger_store, "MAX_SEGMENTS", 2)
    batches = [
        [make_transfer("a", "b", day=day) for day in (1, 1, i, None)] for i in range(5)
    ]
    history = []
    for rows in batches:
        with store.transaction() as transaction:
            ledger_store.append_transfers(transaction, make_df(spark, LEDGER, rows))
        history.append(store.segments(ledger_store.TRANSFERS))
    assert [len(segments) for segments in history] == [1, 2, 3, 3, 4]
    assert history[-1][:3] == history[-2] and history[-1][:1] == history[0]
    stored_df = store.read(ledger_store.TRANSFERS).drop("file_name")
    assert_same_rows(stored_df, [row for rows in batches for row in rows])


def test_profiles_match_full_recompute_after_tally_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "SEGMENTS_PER_MERGE", 2)
    transfers = make_edge_case_tables()[LEDGER_TABLE]
    for batch_index in range(3):
        legs = salted_legs(make_df(spark, LEDGER, transfers[batch_index::3]))
        with store.transaction() as transaction:
            updated = incremental.upsert_legs(
                transaction, directional.definition(), legs
            )
            transaction.upsert("profiles", updated.drop("is_new"), ["account"])
    assert len(store.segments(incremental.TALLIES)) == 2
    expected = directional.directional_profile(make_df(spark, LEDGER, transfers))
    assert_same_rows(store.read("profiles"), expected)


@pytest.mark.parametrize(
    "profile",
    [directional.definition(), pooled.definition(["account"])],
    ids=["sides", "pooled"],
)
def test_same_day_tallies_accumulate_across_batches(spark, store, profile):
    def make_payment(
        sender: str, amount: float | None, channel: str | None, day: int | None = 1
    ):
        return (
            *make_transfer(sender, None if channel is None else "shop", amount, day)[
                :-1
            ],
            channel,
        )

    batches = [
        [
            make_payment("near", 1e9 + 1, None),
            make_payment("same", 0.1, ""),
            make_payment("gaps", None, ":"),
        ],
        [
            make_payment("near", 1e9 + 2, ""),
            make_payment("same", 0.1, ""),
            make_payment("gaps", 5.0, None, None),
        ],
        [
            make_payment("near", 1e9 + 6, ":"),
            make_payment("same", 0.1, None),
            make_payment("gaps", 7.0, ":"),
        ]
        * 2,
    ]
    for batch in batches:
        legs = salted_legs(make_df(spark, LEDGER, batch))
        with store.transaction() as transaction:
            updated = incremental.upsert_legs(transaction, profile, legs)
    ledger = make_df(spark, LEDGER, [row for batch in batches for row in batch])
    assert_same_rows(updated.drop("is_new"), profile.of(salted_legs(ledger)))


def test_small_upserts_are_compacted_without_rewriting_large_segment(spark, store):
    def upsert(count: int, value: int) -> list[str]:
        with store.transaction() as transaction:
            transaction.upsert(
                "table", spark.range(count).selectExpr("id", f"{value} v"), ["id"]
            )
        return store.segments("table")

    [base_segment] = upsert(50_000, 0)
    history = [upsert(10 - value, value) for value in range(1, 7)]
    assert {segments[0] for segments in history} == {base_segment} and len(
        history[-1]
    ) < len(history[3])
    for keys_df in (spark.range(3, 12), spark.range(3, 2000)):
        matches = (
            store.lookup("table", keys_df.union(spark.range(-5, 0)))
            .orderBy("id")
            .collect()
        )
        assert [row.v for row in matches] == [6, 5, 4, 3, 2, 1] + [0] * (
            keys_df.count() - 6
        )


def test_small_batch_does_not_read_or_write_unaffected_state(
    spark, store, as_if_large, configure
):
    def upsert_transfers(transfers: list):
        legs = salted_legs(make_df(spark, LEDGER, transfers))
        with store.transaction() as transaction:
            return incremental.upsert_legs(transaction, directional.definition(), legs)

    def is_affected(row: dict) -> bool:
        values = ("", "7", "12", "hub", "a7")
        return (
            row["account"] in values and row.get("label", "").split(":")[-1] in values
        )

    configure("spark.sql.shuffle.partitions", "12")
    history = [
        make_transfer(f"a{n}", "hub", day=n % 9, time="12:00:00") for n in range(300)
    ]
    batch = [make_transfer("hub", "a7", day=7, time="12:00:00")]
    upsert_transfers(history)
    num_corrupted_files = 0
    for file in Path(store.root).rglob("*.parquet"):
        if not any(map(is_affected, pq.read_table(file).to_pylist())):
            # Deliberately corrupt the row data, leaving only the Parquet footer readable.
            content = file.read_bytes()
            footer_size = pq.read_metadata(file).serialized_size + 8
            file.write_bytes(
                content[:4]
                + bytes(len(content) - footer_size - 4)
                + content[-footer_size:]
            )
            file.with_name(f".{file.name}.crc").unlink()
            num_corrupted_files += 1
    assert num_corrupted_files >= 16

    expected = directional.directional_profile(make_df(spark, LEDGER, history + batch))
    assert_same_rows(
        upsert_transfers(batch).drop("is_new"),
        expected.filter("account IN ('hub', 'a7')"),
    )
    # Each of the two accounts has one day, one hour and one counterparty in the batch.
    for table, expected_count in ((incremental.TOTALS, 2), (incremental.TALLIES, 6)):
        assert spark.read.parquet(store.segments(table)[-1]).count() == expected_count


def test_writer_expires_only_its_own_superseded_segments(spark, store):
    def replace_table(writer: Store) -> Path:
        with writer.transaction() as transaction:
            transaction.replace("table", spark.range(3))
        return Path(*writer.segments("table"))

    prior_run_segment = replace_table(store)
    writer = Store(spark, store.root, keep_versions=2)
    segments = [replace_table(writer) for _ in range(3)]
    assert [path.exists() for path in [prior_run_segment, *segments]] == [
        True,
        False,
        True,
        True,
    ]
    writer.expire()
    assert [path.exists() for path in [prior_run_segment, *segments]] == [
        True,
        False,
        False,
        True,
    ]
