"""Cheaper approximations of the exact count, quantile and AUC queries."""

from pyspark.sql import DataFrame, SparkSession

from mulescope.operators import sketches
from mulescope.schemas import DIRECTIONAL_FEATURES
from mulescope.sources.inputs import InputTables


def approx_counterparty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct recipients, senders and counterparties per account."""
    return sketches.estimate_counterparty_counts(InputTables(spark, data_dir).ledger)


def approx_hub_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hub accounts, including all with at least 0.2% of the legs and none with under 0.1%."""
    return sketches.find_hub_accounts(InputTables(spark, data_dir).ledger)


def approx_contamination_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's thresholds for the top 15 to 35 percent of labelled accounts."""
    return sketches.estimate_thresholds(
        InputTables(spark, data_dir).labelled, DIRECTIONAL_FEATURES
    )


def approx_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's ROC AUC without sorting the table."""
    return sketches.estimate_auc(
        InputTables(spark, data_dir).labelled, DIRECTIONAL_FEATURES
    )
