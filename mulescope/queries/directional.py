"""Queries for the directional profile, its feature groups and the training sets built from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.jobs import profiles, training_set
from mulescope.operators import directional, feature_tables, labels, pass_through
from mulescope.queries.running import run_job_in_temp_dir
from mulescope.schemas import DIRECTIONAL_FEATURES
from mulescope.sources.inputs import InputTables


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled and scoring tables and read them back from their CSV files."""
    return run_job_in_temp_dir(training_set.run, spark, data_dir)


def training_set_before_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled table that excludes alerted accounts' activity on or after their cutoff."""
    inputs = InputTables(spark, data_dir)
    return labels.training_set_before_alert(
        inputs.ledger, inputs.alerts, inputs.predict
    )


def directional_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 31 directional features for every account."""
    return directional.directional_profile(InputTables(spark, data_dir).ledger)


def directional_profile_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directional features with true first dates and active days from both sides."""
    return directional.directional_profile(
        InputTables(spark, data_dir).ledger, corrected=True
    )


def refresh_directional_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into the stored directional profiles and return the result."""
    return run_job_in_temp_dir(profiles.refresh_directional, spark, data_dir)


def account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflow and outflow statistics per account."""
    return directional.compute_account_flows(InputTables(spark, data_dir).ledger)


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's active date range and transaction frequency."""
    return directional.compute_account_activity(InputTables(spark, data_dir).ledger)


def account_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's distinct recipients and senders."""
    return directional.count_account_counterparties(InputTables(spark, data_dir).ledger)


def side_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timing, counterparty and channel features per account and side (in or out)."""
    return directional.compute_side_behaviour(InputTables(spark, data_dir).ledger)


def quick_transfer_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each account's receipts matched by a same-day payment."""
    return directional.count_quick_transfers(InputTables(spark, data_dir).ledger)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and receipts per account and active day."""
    return pass_through.compute_daily_counts(InputTables(spark, data_dir).ledger)


def same_day_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each account both received and sent money."""
    return pass_through.same_day_matches(daily_counts(spark, data_dir))


def top_pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top ten not-yet-alerted accounts by same-day matches, for analyst review."""
    inputs = InputTables(spark, data_dir)
    return pass_through.build_review_list(inputs.ledger, inputs.alerts)


def timed_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's rate and mean delay of payments within 24 hours of a receipt."""
    return pass_through.compute_payment_delays(InputTables(spark, data_dir).ledger)


def rolling_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day activity per account and active day."""
    return pass_through.compute_rolling_week_activity(
        InputTables(spark, data_dir).ledger
    )


def alert_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and quartiles for alerted and non-alerted training accounts."""
    profiles_df = training_set.labelled_profiles(InputTables(spark, data_dir)).rows
    train_df = profiles_df.filter(F.col("split") == labels.TRAIN)
    return feature_tables.summarize_features_by_label(train_df, DIRECTIONAL_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the labelled training table and the current profiles."""
    inputs = InputTables(spark, data_dir)
    current_df = directional.directional_profile(inputs.ledger)
    return feature_tables.compute_feature_drift(
        inputs.labelled, current_df, DIRECTIONAL_FEATURES
    )
