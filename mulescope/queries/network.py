"""Transfer graph queries: account connectivity and exposure to alerted accounts."""

from pyspark.sql import DataFrame, SparkSession

from mulescope.operators import counterparties, network
from mulescope.sources.inputs import InputTables


def counterparty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfers by account and counterparty."""
    return counterparties.aggregate_counterparty_pairs(
        InputTables(spark, data_dir).ledger
    )


def alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's direct exposure to alerted accounts."""
    inputs = InputTables(spark, data_dir)
    return counterparties.compute_alert_exposure(inputs.ledger, inputs.alerts)


def alert_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's nearest alerted account and the distance to it in hops."""
    inputs = InputTables(spark, data_dir)
    return network.hop_distances(inputs.ledger, inputs.alerts)


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to its connected component in the transfer graph."""
    inputs = InputTables(spark, data_dir)
    return network.find_connected_components(inputs.ledger, inputs.alerts)


def alert_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from alerted accounts along transfers using personalized PageRank."""
    inputs = InputTables(spark, data_dir)
    return network.propagate_risk(inputs.ledger, inputs.alerts)


def onward_flow_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts reachable by funds sent in the week before an alert."""
    inputs = InputTables(spark, data_dir)
    return network.onward_reach(inputs.ledger, inputs.alerts)
