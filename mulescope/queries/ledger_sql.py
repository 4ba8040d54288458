"""DuckDB SQL for the queries in ``ledger``, run against views named after the input tables."""

from mulescope.schemas import LEDGER

VALID_TIME = """coalesce(
    regexp_full_match(txn_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
    AND try_cast(split_part(txn_time, ':', 1) AS INT) <= 23
    AND try_cast(split_part(txn_time, ':', 2) AS INT) <= 59
    AND try_cast(split_part(txn_time, ':', 3) AS INT) <= 59, false)"""

AMOUNT = "CASE WHEN NOT isnan(txn_amt) THEN txn_amt END"

ALERT_ACCOUNTS = "SELECT DISTINCT acct FROM acct_alert WHERE acct IS NOT NULL"
PREDICT_ACCOUNTS = "SELECT DISTINCT acct FROM acct_predict WHERE acct IS NOT NULL"

LEDGER_ACCOUNTS = """
SELECT from_acct AS account FROM acct_transaction WHERE from_acct IS NOT NULL
UNION SELECT to_acct FROM acct_transaction WHERE to_acct IS NOT NULL
"""

LAST_REPORTS = """
SELECT acct, row_no, event_date, count(*) OVER (PARTITION BY acct) AS alert_rows
FROM acct_alert WHERE acct IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY acct)
"""

ALERT_CUTOFFS = f"SELECT acct, event_date, alert_rows FROM ({LAST_REPORTS})"


def legs_sql(ledger: str) -> str:
    """Build SQL to split a table or subquery of transfers into outgoing and incoming legs."""
    return f"""
    SELECT account, side, counterparty, {AMOUNT} AS txn_amt, txn_date, txn_time, txn_hour,
        channel_type,
        coalesce(txn_hour >= 22 OR txn_hour < 6, false)::INT AS is_night,
        coalesce(counterparty_type IN ('02', '2'), false)::INT AS is_other_bank,
        coalesce(channel_type = 'UNK', false)::INT AS is_unk
    FROM (
        SELECT *, CASE WHEN {VALID_TIME} THEN split_part(txn_time, ':', 1)::INT END AS txn_hour
        FROM (
            SELECT from_acct AS account, 'out' AS side, to_acct AS counterparty,
                to_acct_type AS counterparty_type, * FROM {ledger}
            UNION ALL
            SELECT to_acct, 'in', from_acct, from_acct_type, * FROM {ledger}
        )
    )
    WHERE account IS NOT NULL
    """


def cohort_legs_sql(ledger: str) -> str:
    """Build SQL to select each cohort's legs that have a valid date and time.

    The alert cohort includes only legs strictly before each account's cutoff date.
    """
    return f"""
    WITH usable AS (
        SELECT * RENAME (account AS acct) FROM ({legs_sql(ledger)})
        WHERE txn_date IS NOT NULL AND txn_hour IS NOT NULL
    )
    SELECT 'predict' AS cohort, * FROM usable WHERE acct IN ({PREDICT_ACCOUNTS})
    UNION ALL
    SELECT 'alert', usable.* FROM usable JOIN ({ALERT_CUTOFFS}) USING (acct)
    WHERE txn_date < event_date
    """


LEGS = legs_sql("acct_transaction")
VISIBLE_COHORT_LEGS = cohort_legs_sql("acct_transaction")

ACCOUNT_LEGS = f"""
SELECT * EXCLUDE (txn_time),
    coalesce(txn_date > max(txn_date::BIGINT) OVER (PARTITION BY account, side) - 7, false)::INT
        AS is_late
FROM ({LEGS})
"""

COHORT_LEGS = f"""
SELECT * EXCLUDE (txn_time),
    (txn_date > max(txn_date::BIGINT) OVER (PARTITION BY cohort, acct) - 7)::INT AS is_late
FROM ({VISIBLE_COHORT_LEGS})
"""

LIST_COVERAGE = f"""
WITH listed AS (
    SELECT 'alert' AS cohort, acct, event_date FROM ({ALERT_CUTOFFS})
    UNION ALL SELECT 'predict', acct, NULL FROM ({PREDICT_ACCOUNTS})
), history AS (
    SELECT account AS acct, count(*) AS all_legs, count(txn_date::BIGINT + txn_hour) AS parseable
    FROM ({LEGS}) GROUP BY ALL
), kept AS (
    SELECT cohort, acct, count(*) AS kept_legs FROM ({VISIBLE_COHORT_LEGS}) GROUP BY ALL
)
SELECT cohort, acct, coalesce(all_legs, 0) AS legs, coalesce(kept_legs, 0) AS usable_legs,
    CASE WHEN all_legs IS NULL THEN 'no_transfers'
        WHEN parseable = 0 THEN 'unparseable'
        WHEN cohort = 'alert' AND event_date IS NULL THEN 'no_cutoff'
        WHEN kept_legs IS NULL THEN 'nothing_before_cutoff'
        ELSE 'profiled' END AS status,
    count(*) OVER (PARTITION BY acct) = 2 AS on_both_lists
FROM listed LEFT JOIN history USING (acct) LEFT JOIN kept USING (cohort, acct)
"""

DATASET_SUMMARY = f"""
WITH train AS (FROM ({LEDGER_ACCOUNTS}) WHERE account NOT IN ({PREDICT_ACCOUNTS}))
SELECT *, accounts - train_accounts AS test_accounts,
    train_positives / nullif(train_accounts, 0) AS positive_rate
FROM (SELECT
    (SELECT count(*) FROM acct_transaction) AS transfers,
    (SELECT count(txn_date) FROM acct_transaction WHERE {VALID_TIME}) AS usable_transfers,
    (SELECT count(*) FROM ({LEDGER_ACCOUNTS})) AS accounts,
    (SELECT count(DISTINCT acct) FROM acct_alert) AS alert_accounts,
    (SELECT count(DISTINCT acct) FROM acct_predict) AS predict_accounts,
    (SELECT count(*) FROM train) AS train_accounts,
    (SELECT count(*) FROM train WHERE account IN ({ALERT_ACCOUNTS})) AS train_positives)
"""

LEDGER_QUALITY_REPORT = f"""
WITH counts AS (
    SELECT count(*) AS everything,
        count(*) - count(from_acct) AS null_sender,
        count(*) - count(to_acct) AS null_receiver,
        count(*) - count(txn_date) AS null_day,
        count(*) - count(channel_type) AS null_channel,
        count(*) - count({AMOUNT}) AS missing_amount,
        count(*) FILTER (txn_amt < 0) AS negative_amount,
        count(*) FILTER (NOT {VALID_TIME}) AS invalid_time,
        count(*) FILTER (txn_date IS NULL OR NOT {VALID_TIME}) AS pooled_dropped,
        count(*) FILTER (from_acct = to_acct) AS self_transfer,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM acct_transaction)) AS repeated
    FROM acct_transaction
)
SELECT check_name, transfers, transfers / greatest(everything, 1) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (everything)) INTO NAME check_name VALUE transfers)
"""

_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^",]*),"""
_HAS_VALID_HEADER = " AND ".join(
    f"len(list_filter(names, lambda n: n = '{c}')) = 1" for c in LEDGER
)
_FIELDS_BY_HEADER = ", ".join(
    f"nullif(fields[list_position(names, '{c}')], '') AS {c}" for c in LEDGER
)

_VALIDATED_LINES = f"""
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM ledger_lines
), closed AS (
    SELECT *, if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) || ',' AS record
    FROM marked
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(record, '({_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(record, '{_CSV_FIELD_PATTERN}'),
        lambda f: if(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2])) END AS fields
    FROM closed
), bound AS (
    SELECT file_name, line_no, line_text, is_header, {_FIELDS_BY_HEADER},
        coalesce({_HAS_VALID_HEADER}, false) AS header_ok,
        coalesce(len(fields) = len(names), false) AS shape_ok
    FROM parsed
    JOIN (SELECT file_name, fields AS names FROM parsed WHERE is_header) USING (file_name)
)
SELECT file_name, line_no, line_text, from_acct, from_acct_type, to_acct, to_acct_type,
    CASE WHEN regexp_full_match(txn_amt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(txn_amt AS DOUBLE)) THEN try_cast(txn_amt AS DOUBLE) END AS txn_amt,
    try_cast(txn_date AS INT) AS txn_date, txn_time, channel_type,
    CASE WHEN is_header THEN NULL
        WHEN line_text = '' THEN 'empty'
        WHEN NOT header_ok THEN 'header'
        WHEN NOT shape_ok THEN 'shape'
        WHEN bound.txn_date IS NULL THEN 'accepted'
        WHEN regexp_full_match(bound.txn_date, '[+-]?[0-9]+')
            AND try_cast(bound.txn_date AS INT) IS NOT NULL THEN 'accepted'
        ELSE 'day' END AS status
FROM bound
"""

READ_LEDGER_FILES = f"""
SELECT * EXCLUDE (line_text, status) FROM ({_VALIDATED_LINES}) WHERE status = 'accepted'
"""

REJECTED_LEDGER_LINES = f"""
SELECT file_name, line_no, line_text, status AS reason FROM ({_VALIDATED_LINES})
WHERE status NOT IN ('accepted', 'empty')
"""

DELIVERED = f"(SELECT * EXCLUDE (file_name, line_no) FROM ({READ_LEDGER_FILES}))"
LEDGER_AND_DELIVERED = f"(FROM acct_transaction UNION ALL BY NAME FROM {DELIVERED})"

LEDGER_FILE_AUDIT = f"""
SELECT file_name, count(status) AS data_lines,
    count(*) FILTER (status = 'empty') AS empty_lines,
    count(*) FILTER (status = 'header') AS rejected_header,
    count(*) FILTER (status = 'shape') AS rejected_shape,
    count(*) FILTER (status = 'day') AS rejected_day,
    count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status = 'accepted' AND txn_amt IS NULL) AS missing_amounts,
    coalesce(sum(txn_amt) FILTER (status = 'accepted'), 0) AS total_amt
FROM ({_VALIDATED_LINES}) GROUP BY file_name
"""

APPEND_LEDGER_FILES = f"""
SELECT txn_date, count(*) AS transfers, count(file_name) AS added_transfers,
    coalesce(sum({AMOUNT}), 0) AS total_amt
FROM (SELECT * FROM acct_transaction UNION ALL BY NAME SELECT * FROM ({READ_LEDGER_FILES}))
GROUP BY txn_date
"""
