"""Tests for network metrics on synthetic graphs with known results."""

from itertools import pairwise

import pytest

from mulescope.operators import network
from mulescope.plans import components
from mulescope.schemas import ALERTS, LEDGER
from tests.tables import make_df, make_transfer


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    calls = []
    materialize = components.materialize_counted
    monkeypatch.setattr(
        components, "materialize_counted", lambda df: calls.append(1) or materialize(df)
    )
    chain = [f"c{number:04d}" for number in range(1000)]
    transfers = [make_transfer(b, a) for a, b in pairwise(chain)] + [
        make_transfer("alone", None)
    ]
    alerts_df = make_df(
        spark, ALERTS, [(1, chain[500], None), (2, chain[500], 3), (3, "ghost", 3)]
    )
    actual = network.find_connected_components(
        make_df(spark, LEDGER, transfers), alerts_df
    ).collect()
    assert sorted(actual) == [("alone", "alone", 1, 0)] + [
        (c, chain[0], 1000, 1) for c in chain
    ]
    assert len(calls) < 25


def test_nearest_alert_breaks_distance_ties_by_smallest_id(spark):
    chain = ["z", "one", "middle", "three", "a"]
    transfers = [make_transfer(a, b) for a, b in pairwise(chain)] + [
        make_transfer("x", "y")
    ]
    alerts_df = make_df(spark, ALERTS, [(1, "z", 1), (2, "a", None)])
    actual = network.hop_distances(
        make_df(spark, LEDGER, transfers), alerts_df
    ).collect()
    assert {row.account: tuple(row[1:]) for row in actual} == {
        "z": (0, "z"),
        "one": (1, "z"),
        "middle": (2, "a"),
        "three": (1, "a"),
        "a": (0, "a"),
        "x": (None, None),
        "y": (None, None),
    }


@pytest.mark.parametrize("spread", [network.hop_distances, network.onward_reach])
def test_rows_materialized_per_hop_scale_with_frontier_size(spark, monkeypatch, spread):
    row_counts = []
    materialize = network.materialize_counted

    def materialize_spy(df):
        materialized_df, count = materialize(df)
        row_counts.append(count)
        return materialized_df, count

    monkeypatch.setattr(network, "materialize_counted", materialize_spy)
    tail = ["crowd0", *[f"tail{number}" for number in range(12)]]
    transfers = [make_transfer("mule", f"crowd{number}") for number in range(2000)]
    transfers += [make_transfer(a, b, day=5) for a, b in pairwise(tail)]
    result_df = spread(
        make_df(spark, LEDGER, transfers), make_df(spark, ALERTS, [(1, "mule", 2)])
    )
    [last_node] = result_df.filter("account = 'tail11'").collect()
    assert last_node[1] == (13 if spread is network.hop_distances else 5)
    tail_row_counts = row_counts[row_counts.index(2000) + 1 :]
    assert tail_row_counts.count(1) == 12 and sum(tail_row_counts) < 25


def test_onward_reach_uses_longer_path_with_earlier_arrival(spark):
    long_path = ["mule", *[f"step{number}" for number in range(11)], "target"]
    transfers = [make_transfer(a, b, day=3) for a, b in pairwise(long_path)]
    transfers += [
        make_transfer("mule", "target", day=9),
        make_transfer("target", "beyond", day=4),
    ]
    alerts_df = make_df(spark, ALERTS, [(1, "mule", 10)])
    result_df = network.onward_reach(make_df(spark, LEDGER, transfers), alerts_df)
    assert {("target", 3, True), ("beyond", 4, False)} < set(result_df.collect())


def test_onward_reach_follows_only_chronological_paths(spark):
    edges = [
        ("mule", "too early", 2),
        ("mule", "too late", 10),
        ("mule", "a", 3),
        ("mule", "c", 9),
        ("a", "before", 2),
        ("a", "b", 3),
        ("b", "c", 4),
        ("c", "d", 5),
    ]
    ledger_df = make_df(
        spark, LEDGER, [make_transfer(a, b, day=day) for a, b, day in edges]
    )
    actual = network.onward_reach(
        ledger_df, make_df(spark, ALERTS, [(1, "mule", 10)])
    ).collect()
    assert sorted(actual) == [
        ("a", 3, True),
        ("b", 3, False),
        ("c", 4, True),
        ("d", 5, False),
    ]


def test_risk_propagates_along_transfers_and_restarts_from_dangling_nodes(spark):
    receivers = ["a", "a", "a", "b", "mule"]
    ledger_df = make_df(
        spark, LEDGER, [make_transfer("mule", receiver) for receiver in receivers]
    )
    risk_df = network.propagate_risk(
        ledger_df, make_df(spark, ALERTS, [(1, "mule", 1)]), steps=2
    )
    propagated_risk = 0.85 * 0.15
    expected = {
        "mule": 1 - propagated_risk,
        "a": propagated_risk * 3 / 4,
        "b": propagated_risk / 4,
    }
    assert {row.account: row.risk for row in risk_df.collect()} == pytest.approx(
        expected
    )
    no_alerts_risk_df = network.propagate_risk(ledger_df, make_df(spark, ALERTS, []))
    assert {row.risk for row in no_alerts_risk_df.collect()} == {0}
