"""DuckDB SQL for the final output tables of the queries in ``streams``."""

from mulescope.queries import directional_sql, pooled_sql
from mulescope.queries.ledger_sql import (
    ALERT_CUTOFFS,
    AMOUNT,
    LAST_REPORTS,
    LEGS,
    VALID_TIME,
)

STREAM_ACCOUNT_FLOWS = directional_sql.ACCOUNT_FLOWS
STREAM_SAME_DAY_PASS_THROUGH = directional_sql.SAME_DAY_PASS_THROUGH
STREAM_DIRECTIONAL_PROFILE = directional_sql.DIRECTIONAL_PROFILE
STREAM_POOLED_PROFILE = pooled_sql.POOLED_PROFILE
STREAM_ALERT_CUTOFFS = LAST_REPORTS

STREAM_LEDGER_STORE = f"""
SELECT CASE WHEN txn_date IS NULL THEN 'null_day' WHEN {VALID_TIME} THEN 'stored'
        ELSE 'invalid_time' END AS status,
    * REPLACE ({AMOUNT} AS txn_amt)
FROM acct_transaction
"""

STREAM_POST_ALERT_LEGS = f"""
SELECT acct, side, counterparty, txn_date, txn_time, txn_amt,
    txn_date::BIGINT - event_date AS days_after
FROM ({LEGS}) JOIN ({ALERT_CUTOFFS}) ON account = acct WHERE txn_date >= event_date
"""
