"""DuckDB SQL for the queries in ``pooled``."""

from mulescope.queries.ledger_sql import (
    DELIVERED,
    VISIBLE_COHORT_LEGS,
    LEDGER_AND_DELIVERED,
    LEGS,
    cohort_legs_sql,
)
from mulescope.schemas import POOLED_FEATURES

_FEATURES = ", ".join(POOLED_FEATURES)


def _profile_sql(
    legs: str, keys: str = "cohort, acct", columns: str = _FEATURES
) -> str:
    """Build SQL to aggregate legs into pooled profiles, grouped by ``keys``.

    ``columns`` may include any of the 30 pooled features and ``measured_days``.
    """
    return f"""
    WITH history AS MATERIALIZED (
        SELECT *, max(txn_date::BIGINT) OVER (PARTITION BY {keys}) AS last_day,
            count(*) OVER (PARTITION BY {keys}, txn_hour) / count(*) OVER (PARTITION BY {keys})
                AS hour_share
        FROM ({legs})
    ), totals AS (
        SELECT {keys}, count(*) AS n,
            coalesce(sum(txn_amt) FILTER (side = 'in'), 0) AS total_inflow,
            coalesce(sum(txn_amt) FILTER (side = 'out'), 0) AS total_outflow,
            avg(txn_amt) AS avg_transaction_amt,
            min(txn_amt) AS min_transaction_amt,
            max(txn_amt) AS max_transaction_amt,
            if(count(*) = 1, 0, stddev_samp(txn_amt)) AS std_transaction_amt,
            count(DISTINCT txn_date) AS active_days,
            min(txn_date) AS first_txn_date,
            max(txn_date) AS last_txn_date,
            count(*) FILTER (txn_date > last_day - 7) AS late_transaction_count,
            count(DISTINCT counterparty) FILTER (counterparty != acct) AS unique_counterparty_count,
            sum(is_other_bank)::BIGINT AS other_bank_count,
            sum(is_night)::BIGINT AS night_transaction_count,
            -avg(log2(hour_share + 1e-10)) AS time_entropy,
            count(DISTINCT channel_type) AS channel_diversity,
            avg(is_unk) AS unk_channel_ratio
        FROM history GROUP BY {keys}
    ), volatility AS (
        SELECT {keys}, count(spread) AS measured_days, avg(spread) AS mean_spread
        FROM (SELECT {keys}, stddev_samp(txn_amt) AS spread FROM history GROUP BY {keys}, txn_date)
        GROUP BY {keys}
    )
    SELECT {keys}, {columns}
    FROM (
        SELECT *, n AS total_transactions,
            last_txn_date::BIGINT - first_txn_date + 1 AS days_span,
            late_transaction_count / n AS late_transaction_ratio,
            total_inflow - total_outflow AS net_flow,
            total_outflow / nullif(total_inflow + 1e-6, 0) AS turnover_ratio,
            n / (unique_counterparty_count + 1) AS counterparty_concentration,
            other_bank_count / n AS other_bank_ratio,
            night_transaction_count / n AS night_transaction_ratio,
            other_bank_ratio * unique_counterparty_count AS cross_bank_intensity,
            late_transaction_count / (active_days + 1e-6) AS late_activity_intensity,
            n / (days_span + 1e-6) AS txn_frequency,
            total_inflow / (active_days + 1e-6) AS avg_daily_inflow,
            total_outflow / (active_days + 1e-6) AS avg_daily_outflow,
            if(active_days = 1, 0, mean_spread) AS txn_amt_std_by_day
        FROM totals JOIN volatility USING ({keys})
    )
    """


POOLED_PROFILE = _profile_sql(VISIBLE_COHORT_LEGS)

POOLED_PROFILE_FIRST_MONTH = _profile_sql(
    f"FROM ({VISIBLE_COHORT_LEGS}) WHERE txn_date BETWEEN 1 AND 31"
)

POOLED_PROFILE_ALL_ACCOUNTS = _profile_sql(
    f"SELECT *, account AS acct FROM ({LEGS}) WHERE txn_date IS NOT NULL AND txn_hour IS NOT NULL",
    keys="acct",
)

POOLED_PROFILE_SNAPSHOTS = _profile_sql(
    f"""FROM (SELECT *, unnest([31, 61, 91, 121]) AS cutoff_date FROM ({VISIBLE_COHORT_LEGS}))
    WHERE cohort = 'predict' AND txn_date < cutoff_date""",
    keys="acct, cutoff_date",
)

POOLED_AMOUNTS = _profile_sql(
    VISIBLE_COHORT_LEGS,
    columns="""total_transactions, total_inflow, total_outflow, avg_transaction_amt,
    min_transaction_amt, max_transaction_amt, std_transaction_amt, net_flow, turnover_ratio""",
)

POOLED_ACTIVITY = _profile_sql(
    VISIBLE_COHORT_LEGS,
    columns="""active_days, first_txn_date, last_txn_date, days_span, late_transaction_count,
    late_transaction_ratio, late_activity_intensity, txn_frequency, avg_daily_inflow,
    avg_daily_outflow""",
)

POOLED_COUNTERPARTIES = _profile_sql(
    VISIBLE_COHORT_LEGS,
    columns="""unique_counterparty_count, counterparty_concentration, other_bank_count,
    other_bank_ratio, cross_bank_intensity""",
)

POOLED_HOURS_CHANNELS = _profile_sql(
    VISIBLE_COHORT_LEGS,
    columns="""night_transaction_count, night_transaction_ratio, time_entropy, channel_diversity,
    unk_channel_ratio""",
)

DAILY_AMOUNT_VOLATILITY = _profile_sql(
    VISIBLE_COHORT_LEGS, columns="active_days, measured_days, txn_amt_std_by_day"
)

REFRESH_POOLED_PROFILE = f"""
SELECT cohort, acct,
    CASE WHEN old_legs IS NULL THEN 'inserted' WHEN new_legs IS NULL THEN 'kept' ELSE 'updated' END
        AS change,
    {_FEATURES}
FROM ({_profile_sql(cohort_legs_sql(LEDGER_AND_DELIVERED))})
LEFT JOIN (
    SELECT cohort, acct, count(*) AS old_legs FROM ({VISIBLE_COHORT_LEGS}) GROUP BY ALL
) USING (cohort, acct)
LEFT JOIN (
    SELECT cohort, acct, count(*) AS new_legs FROM ({cohort_legs_sql(DELIVERED)}) GROUP BY ALL
) USING (cohort, acct)
"""
