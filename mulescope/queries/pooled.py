"""Queries for the pooled profile and its feature groups.

Features for the alert cohort are computed as of each account's cutoff date.
"""

from pyspark.sql import DataFrame, SparkSession

from mulescope.jobs import profiles
from mulescope.operators import pooled
from mulescope.operators.cohorts import union_cohorts
from mulescope.queries.running import run_job_in_temp_dir
from mulescope.sources.inputs import InputTables

_FIRST_MONTH = (1, 31)


def pooled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30 pooled features for the alert and predict cohorts."""
    return _build_cohort_profiles(spark, data_dir)


def pooled_profile_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled features for cohort accounts using only transfers from days 1 to 31."""
    return _build_cohort_profiles(spark, data_dir, day_range=_FIRST_MONTH)


def pooled_profile_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled features for every account over its full history."""
    return pooled.pooled_profile(InputTables(spark, data_dir).ledger)


def pooled_profile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots of the predict cohort's pooled features every 30 days, for backtests."""
    return run_job_in_temp_dir(profiles.backfill_snapshots, spark, data_dir)


def refresh_pooled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into the stored pooled profiles and return the result."""
    return run_job_in_temp_dir(profiles.refresh_pooled, spark, data_dir)


def pooled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount totals, dispersion and turnover for cohort accounts."""
    return _build_cohort_profiles(spark, data_dir, pooled.AMOUNTS)


def pooled_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active days, last-week activity and daily flows for cohort accounts."""
    return _build_cohort_profiles(spark, data_dir, pooled.ACTIVITY)


def pooled_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counterparty counts and cross-bank activity for cohort accounts."""
    return _build_cohort_profiles(spark, data_dir, pooled.COUNTERPARTIES)


def pooled_hours_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-of-day and channel usage features for cohort accounts."""
    return _build_cohort_profiles(spark, data_dir, pooled.HOURS_AND_CHANNELS)


def daily_amount_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean intraday standard deviation of amounts for cohort accounts."""
    return _build_cohort_profiles(spark, data_dir, pooled.VOLATILITY)


def _build_cohort_profiles(
    spark: SparkSession,
    data_dir: str,
    feature_group: pooled.FeatureGroup = pooled.ALL_FEATURES,
    day_range: tuple[int, int] | None = None,
) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    members = union_cohorts(inputs.alerts, inputs.predict)
    return pooled.pooled_profile(inputs.ledger, members, feature_group, day_range)
