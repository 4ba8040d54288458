"""DuckDB SQL for the queries in ``directional``."""

from mulescope.queries.evaluation_sql import LABELLED_CELLS, unpivot_features_sql
from mulescope.queries.ledger_sql import (
    ALERT_ACCOUNTS,
    ALERT_CUTOFFS,
    DELIVERED,
    LEDGER_ACCOUNTS,
    LEDGER_AND_DELIVERED,
    LEGS,
    PREDICT_ACCOUNTS,
    legs_sql,
)
from mulescope.schemas import DIRECTIONAL_FEATURES

_FEATURES = ", ".join(DIRECTIONAL_FEATURES)


def _side_behaviour_sql(legs: str) -> str:
    return f"""
    SELECT account, side, count(*) AS legs, avg(is_night) AS night_txn_ratio,
        avg(is_other_bank) AS other_bank_ratio, avg(is_unk) AS unk_channel_ratio,
        count(*) FILTER (txn_date > last_day - 7) / count(*) AS late_txn_ratio,
        coalesce(avg(log2(nullif(timed, 0) / in_hour)) FILTER (txn_hour >= 0), 0) AS time_entropy
    FROM (
        SELECT *, max(txn_date::BIGINT) OVER (PARTITION BY account, side) AS last_day,
            count(txn_hour) OVER (PARTITION BY account, side) AS timed,
            count(*) OVER (PARTITION BY account, side, txn_hour) AS in_hour
        FROM {legs}
    )
    GROUP BY account, side
    """


def _same_day_matches_sql(legs: str) -> str:
    return f"""
    SELECT account, txn_date, count(*) FILTER (side = 'out') AS daily_out,
        count(*) FILTER (side = 'in') AS daily_in, least(daily_out, daily_in) AS matched
    FROM {legs} WHERE txn_date IS NOT NULL GROUP BY account, txn_date HAVING matched > 0
    """


def _profile_sql(legs: str, corrected: bool = False) -> str:
    """Build the SQL for the 31 directional features plus ``quick_count``."""
    if corrected:
        date_aggs = """coalesce(min(txn_date), 0) AS first_date, coalesce(max(txn_date), 0) AS last_date,
            greatest(count(DISTINCT txn_date), 1) AS total_active_days"""
    else:
        date_aggs = """
            least(coalesce(min(txn_date) FILTER (side = 'out'), 0),
                coalesce(min(txn_date) FILTER (side = 'in'), 0)) AS first_date,
            greatest(coalesce(max(txn_date) FILTER (side = 'out'), 0),
                coalesce(max(txn_date) FILTER (side = 'in'), 0)) AS last_date,
            greatest(count(DISTINCT txn_date) FILTER (side = 'out'), 1) AS total_active_days"""
    return f"""
    WITH history AS MATERIALIZED (SELECT *, coalesce(txn_amt, 0) AS amount FROM ({legs})),
    totals AS (
        SELECT account, count(*) AS total_transactions, {date_aggs},
            count(*) FILTER (side = 'out') AS out_txn_count,
            count(*) FILTER (side = 'in') AS in_txn_count,
            coalesce(sum(amount) FILTER (side = 'out'), 0) AS total_outflow,
            coalesce(sum(amount) FILTER (side = 'in'), 0) AS total_inflow,
            coalesce(avg(amount) FILTER (side = 'out'), 0) AS avg_out_amt,
            coalesce(avg(amount) FILTER (side = 'in'), 0) AS avg_in_amt,
            coalesce(stddev_samp(amount) FILTER (side = 'out'), 0) AS std_out_amt,
            coalesce(min(amount) FILTER (side = 'out'), 0) AS min_out_amt,
            coalesce(max(amount) FILTER (side = 'out'), 0) AS max_out_amt,
            count(DISTINCT counterparty) FILTER (side = 'out') AS unique_recipients,
            count(DISTINCT counterparty) FILTER (side = 'in') AS unique_senders
        FROM history GROUP BY account
    ), behaviour AS (
        SELECT account, avg(COLUMNS(* EXCLUDE (account, side, legs)))
        FROM ({_side_behaviour_sql("history")}) GROUP BY account
    ), quick AS (
        SELECT account, sum(matched) AS matches FROM ({_same_day_matches_sql("history")}) GROUP BY account
    )
    SELECT *, total_inflow - total_outflow AS net_flow,
        coalesce(total_outflow / nullif(total_inflow + 1, 0), 0) AS turnover_ratio,
        last_date::BIGINT - first_date + 1 AS days_span,
        total_transactions / (days_span + 1) AS txn_frequency,
        unique_recipients + unique_senders AS total_counterparties,
        total_transactions / (total_counterparties + 1) AS counterparty_concentration,
        coalesce(matches, 0)::BIGINT AS quick_count,
        quick_count / (in_txn_count + 1) AS quick_transfer_ratio,
        other_bank_ratio * total_transactions / 100 AS cross_bank_intensity,
        late_txn_ratio * total_transactions / (total_active_days + 1) AS late_activity_intensity,
        total_inflow / (total_active_days + 1) AS avg_daily_inflow,
        total_outflow / (total_active_days + 1) AS avg_daily_outflow
    FROM totals JOIN behaviour USING (account) LEFT JOIN quick USING (account)
    """


_PROFILE = _profile_sql(LEGS)

DIRECTIONAL_PROFILE = f"SELECT account, {_FEATURES} FROM ({_PROFILE})"

DIRECTIONAL_PROFILE_CORRECTED = (
    f"SELECT account, {_FEATURES} FROM ({_profile_sql(LEGS, True)})"
)

ACCOUNT_FLOWS = f"""
SELECT account, out_txn_count, in_txn_count, total_transactions, total_outflow, total_inflow,
    avg_out_amt, avg_in_amt, std_out_amt, min_out_amt, max_out_amt, net_flow, turnover_ratio
FROM ({_PROFILE})
"""

ACCOUNT_ACTIVITY = f"""
SELECT account, first_date, last_date, days_span, total_active_days, txn_frequency,
    avg_daily_inflow, avg_daily_outflow
FROM ({_PROFILE})
"""

ACCOUNT_COUNTERPARTIES = f"""
SELECT account, unique_recipients, unique_senders, total_counterparties, counterparty_concentration
FROM ({_PROFILE})
"""

QUICK_TRANSFER_RATIO = f"""
SELECT account, quick_count, in_txn_count, quick_transfer_ratio FROM ({_PROFILE})
"""

SIDE_BEHAVIOUR = _side_behaviour_sql(f"({LEGS})")

DAILY_COUNTS = f"""
SELECT account, txn_date, count(*) FILTER (side = 'out') AS daily_out,
    count(*) FILTER (side = 'in') AS daily_in
FROM ({LEGS}) WHERE txn_date IS NOT NULL GROUP BY account, txn_date
"""

SAME_DAY_PASS_THROUGH = _same_day_matches_sql(f"({LEGS})")

BUILD_TRAINING_SET = f"""
SELECT account, if(is_test, 'test', 'train') AS split,
    CASE WHEN NOT is_test THEN (account IN ({ALERT_ACCOUNTS}))::INT END AS label, {_FEATURES}
FROM (SELECT *, account IN ({PREDICT_ACCOUNTS}) AS is_test FROM ({_PROFILE}))
"""

_LEGS_BEFORE_ALERT = f"""
SELECT legs.* FROM ({LEGS}) AS legs LEFT JOIN ({ALERT_CUTOFFS}) ON account = acct
WHERE account NOT IN ({PREDICT_ACCOUNTS}) AND (acct IS NULL OR txn_date < event_date)
"""

TRAINING_SET_BEFORE_ALERT = f"""
SELECT account, (account IN ({ALERT_ACCOUNTS}))::INT AS label, {_FEATURES}
FROM ({_profile_sql(_LEGS_BEFORE_ALERT)})
"""

REFRESH_DIRECTIONAL_PROFILE = f"""
SELECT account,
    CASE WHEN account NOT IN ({LEDGER_ACCOUNTS}) THEN 'inserted'
        WHEN account IN (SELECT account FROM ({legs_sql(DELIVERED)})) THEN 'updated'
        ELSE 'kept' END AS change,
    {_FEATURES}
FROM ({_profile_sql(legs_sql(LEDGER_AND_DELIVERED))})
"""

TOP_PASS_THROUGH_ACCOUNTS = f"""
SELECT txn_date,
    (row_number() OVER (PARTITION BY txn_date ORDER BY matched DESC, daily_in DESC, account))::INT
        AS rank,
    account, daily_out, daily_in, matched, coalesce(event_date > txn_date, false) AS alerted_later
FROM ({SAME_DAY_PASS_THROUGH}) LEFT JOIN ({ALERT_CUTOFFS}) ON account = acct
WHERE NOT coalesce(event_date <= txn_date, false)
QUALIFY rank <= 10
"""

ROLLING_WEEK_ACTIVITY = f"""
SELECT DISTINCT ON (account, txn_date) account, txn_date, count(*) OVER week AS week_legs,
    sum(if(side = 'in', coalesce(txn_amt, 0), 0)) OVER week AS week_inflow,
    sum(if(side = 'out', coalesce(txn_amt, 0), 0)) OVER week AS week_outflow,
    count(*) OVER (PARTITION BY account ORDER BY txn_date) AS legs_to_date,
    week_legs / legs_to_date AS late_ratio
FROM ({LEGS}) WHERE txn_date IS NOT NULL
WINDOW week AS (PARTITION BY account ORDER BY txn_date::BIGINT RANGE 6 PRECEDING)
"""

TIMED_PASS_THROUGH = f"""
WITH timed AS MATERIALIZED (
    SELECT account, side, txn_date::BIGINT * 86400 + txn_hour * 3600
        + split_part(txn_time, ':', 2)::INT * 60 + split_part(txn_time, ':', 3)::INT AS moment
    FROM ({LEGS})
    WHERE txn_date IS NOT NULL AND txn_hour IS NOT NULL AND account IS DISTINCT FROM counterparty
), delays AS (
    SELECT receipt.account, payment.moment - receipt.moment AS delay
    FROM (FROM timed WHERE side = 'in') AS receipt
    ASOF LEFT JOIN (FROM timed WHERE side = 'out') AS payment
        ON receipt.account = payment.account AND receipt.moment <= payment.moment
)
SELECT account, count(*) AS receipts, count(*) FILTER (delay <= 86400) AS followed,
    followed / (receipts + 1) AS followed_ratio,
    avg(delay) FILTER (delay <= 86400) AS avg_delay_seconds
FROM delays GROUP BY account
"""

ALERT_FEATURE_CONTRAST = f"""
SELECT feature, label, count(*) AS accounts, avg(value) AS mean, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM ({unpivot_features_sql(f"({BUILD_TRAINING_SET})", DIRECTIONAL_FEATURES, "label")})
WHERE label IS NOT NULL GROUP BY feature, label
"""

FEATURE_DRIFT = f"""
SELECT feature, earlier_mean, earlier_std, current_mean, current_std,
    (current_mean - earlier_mean) / if(kinds = 1, 1, earlier_std) AS shift
FROM (SELECT unnest({list(DIRECTIONAL_FEATURES)}) AS feature)
LEFT JOIN (
    SELECT feature, avg(value) AS earlier_mean, stddev_pop(value) AS earlier_std,
        count(DISTINCT value) AS kinds
    FROM ({LABELLED_CELLS}) GROUP BY feature
) USING (feature)
LEFT JOIN (
    SELECT feature, avg(value) AS current_mean, stddev_pop(value) AS current_std
    FROM ({unpivot_features_sql(f"({DIRECTIONAL_PROFILE})", DIRECTIONAL_FEATURES, "account")}) GROUP BY feature
) USING (feature)
"""
