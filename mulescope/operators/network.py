"""Graph algorithms over the ledger for multi-hop analysis of alerted accounts.

``links`` is an edge list with ``account`` and ``neighbour`` columns. Every iteration is materialized
to the shared scratch directory, so losing an executor costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import formulas_to_columns
from mulescope.operators.cohorts import get_account_cutoffs
from mulescope.operators.counterparties import (
    filter_inter_account_transfers,
    mark_alerts,
)
from mulescope.operators.legs import get_ledger_accounts
from mulescope.plans.components import (
    symmetrize_edges,
    find_component_roots,
    build_distinct_edges,
)
from mulescope.plans.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metric,
)
from mulescope.plans.skew import KeyedRows, lookup_join

# Prune edges after at least this many iterations, once rereading the frontiers has cost as much as
# pruning would. The overhead of opening a frontier's files is estimated as an equivalent row count.
_STEPS_PER_PRUNING = 8
_ROWS_PER_FILE_READ = 10_000


def hop_distances(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute each account's distance in ``hops`` to its ``nearest_alert``, ignoring direction.

    Ties are broken by smallest id. Both columns are null if no alerted account is reachable.
    """
    accounts = materialize(mark_alerts(get_ledger_accounts(ledger), alerts))
    sources = accounts.filter("is_alert = 1").selectExpr(
        "account", "struct(0 AS hops, account AS nearest_alert) AS best"
    )
    distinct_edges = materialize(build_distinct_edges(ledger, "from_acct", "to_acct"))
    links = symmetrize_edges(distinct_edges).withColumnRenamed("node", "account")
    next_hop_expr = "struct(best.hops + 1 AS hops, best.nearest_alert)"
    distances = _propagate_minimum(links, sources, next_hop_expr, is_spent="true")
    return accounts.join(distances, "account", "left").select("account", "best.*")


def onward_reach(
    ledger: DataFrame, alerts: DataFrame, days_before: int = 7
) -> DataFrame:
    """Find the accounts that funds from alerted accounts could reach, and the earliest date.

    Traversal starts from transfers sent in the ``days_before`` days before the sender's cutoff and
    follows transfers that leave an account on or after the day it was reached. ``is_direct`` marks
    the accounts paid directly by an alerted account in that initial window.
    """
    transfers = materialize(
        filter_inter_account_transfers(ledger)
        .filter("txn_date IS NOT NULL")
        .selectExpr("from_acct AS account", "to_acct AS neighbour", "txn_date")
        .distinct()
    )
    direct_recipients = materialize(
        lookup_join(transfers, get_account_cutoffs(alerts), "account", selective=True)
        .filter(f"txn_date >= cutoff - {days_before} AND txn_date < cutoff")
        .groupBy(F.col("neighbour").alias("account"))
        .agg(F.min("txn_date").alias("best"))
    )
    arrival_expr = "if(txn_date >= best, txn_date, NULL)"
    reachable_df = _propagate_minimum(
        transfers, direct_recipients, arrival_expr, is_spent="best <= txn_date"
    )
    flagged_df = reachable_df.join(
        direct_recipients.selectExpr("account", "true AS paid"), "account", "left"
    )
    return flagged_df.selectExpr(
        "account", "best AS reached_date", "paid IS TRUE AS is_direct"
    )


def propagate_risk(
    ledger: DataFrame, alerts: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute risk scores with personalized PageRank, restarting at alerted accounts.

    Each account distributes its risk to its receivers in proportion to transfer count. Undistributed
    risk is split equally among the alerted accounts, so the scores sum to 1.
    """
    accounts, alert_count = materialize_with_metric(
        mark_alerts(get_ledger_accounts(ledger), alerts), F.sum("is_alert")
    )
    if not alert_count:
        return accounts.withColumn("risk", F.lit(0.0))
    alert_accounts = materialize(
        accounts.filter("is_alert = 1").select("account").hint("rebalance")
    )
    risk = alert_accounts.withColumn("risk", F.lit(1 / alert_count))
    with KeyedRows.split(
        _compute_payment_shares(ledger), "account"
    ).kept_by_key() as payment_shares:
        for _ in range(steps):
            contributions = (
                payment_shares.join(risk)
                .rows()
                .groupBy(F.col("neighbour").alias("account"))
                .agg(F.expr(f"{damping}D * sum(risk * share) AS risk"))
            )
            propagated_risk, total = materialize_with_metric(
                contributions, F.sum("risk")
            )
            restart_risk = alert_accounts.withColumn(
                "risk", F.lit((1 - (total or 0.0)) / alert_count)
            )
            risk = propagated_risk.unionByName(restart_risk)
    agg_exprs = {"is_alert": "max(is_alert)", "risk": "coalesce(sum(risk), 0D)"}
    combined_df = accounts.unionByName(risk, allowMissingColumns=True)
    return combined_df.groupBy("account").agg(*formulas_to_columns(agg_exprs))


def find_connected_components(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each account's connected component (smallest member id), its size and alert count."""
    accounts = mark_alerts(get_ledger_accounts(ledger), alerts)
    edges = build_distinct_edges(ledger, "from_acct", "to_acct")
    roots = find_component_roots(edges).withColumnRenamed("node", "account")
    members = materialize(
        accounts.join(roots, "account", "left").withColumn(
            "root", F.coalesce("root", "account")
        )
    )
    agg_exprs = {
        "component": F.min("account"),
        "accounts": F.count("*"),
        "alert_accounts": F.sum("is_alert"),
    }
    return (
        KeyedRows.split(members, "root")
        .with_totals(agg_exprs)
        .select("account", *agg_exprs)
    )


def _compute_payment_shares(ledger: DataFrame) -> DataFrame:
    """Build sender-to-receiver edges weighted by their ``share`` of the sender's transfers."""
    links = filter_inter_account_transfers(ledger).selectExpr(
        "from_acct AS account", "to_acct AS neighbour"
    )
    counts = materialize(links.groupBy("account", "neighbour").count())
    shares = KeyedRows.split(counts, "account").with_totals({"sent": F.sum("count")})
    return materialize(
        shares.selectExpr("account", "neighbour", "count / sent AS share")
    )


def _propagate_minimum(
    links: DataFrame, start: DataFrame, message_expr: str, is_spent: str
) -> DataFrame:
    """Minimize each account's ``best`` by passing messages along edges until convergence.

    ``message_expr`` is a SQL expression over an edge and its source's ``best``; null sends no
    message. ``is_spent`` is a predicate over an edge and its destination's ``best``. It must be true
    if the edge can never improve that value, and any message on a remaining edge must improve it.

    Each iteration writes only its frontier, the accounts that improved. Edges matching ``is_spent``
    are pruned periodically, after which iterations no longer read the earlier frontiers.
    """
    frontier, frontier_size = materialize_counted(start)
    frontiers, link_count = [frontier], links.count()
    while frontier_size:
        recent_frontiers = [frontier]
        recent_read_cost = frontier_size
        total_read_cost = 0
        with KeyedRows.split(links, "account").kept_by_key() as keyed_links:
            while frontier_size and (
                len(recent_frontiers) <= _STEPS_PER_PRUNING
                or total_read_cost < link_count
            ):
                frontier_links = keyed_links.join(frontier).rows()
                frontier, frontier_size = materialize_counted(
                    _compute_next_frontier(
                        frontier_links, message_expr, _union_frontiers(recent_frontiers)
                    )
                )
                total_read_cost += recent_read_cost
                recent_read_cost += frontier_size + _ROWS_PER_FILE_READ
                recent_frontiers.append(frontier)
        frontiers += recent_frontiers[1:]
        if frontier_size:
            links, link_count = materialize_counted(
                _filter_active_edges(
                    links, _get_min_per_account(recent_frontiers), is_spent
                )
            )
    return _get_min_per_account(frontiers)


def _compute_next_frontier(
    frontier_links: DataFrame, message_expr: str, visited_df: DataFrame
) -> DataFrame:
    """Return each neighbour's minimum message, unless it already has an equal or lower ``best``."""
    messages = frontier_links.groupBy("neighbour").agg(
        F.expr(f"min({message_expr}) AS offered")
    )
    no_improvement = F.expr("account = neighbour AND best <= offered")
    improved_df = messages.filter("offered IS NOT NULL").join(
        visited_df, no_improvement, "left_anti"
    )
    return improved_df.selectExpr("neighbour AS account", "offered AS best")


def _filter_active_edges(
    links: DataFrame, visited_df: DataFrame, is_spent: str
) -> DataFrame:
    targets = visited_df.withColumnRenamed("account", "neighbour")
    joined_df = lookup_join(links, targets, "neighbour", "left")
    return joined_df.filter(f"best IS NULL OR NOT ({is_spent})").select(*links.columns)


def _union_frontiers(frontiers: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, frontiers)


def _get_min_per_account(frontiers: list[DataFrame]) -> DataFrame:
    return (
        _union_frontiers(frontiers).groupBy("account").agg(F.min("best").alias("best"))
    )
