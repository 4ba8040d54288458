"""DuckDB SQL for the queries in ``network``."""

from mulescope.queries.ledger_sql import (
    ALERT_ACCOUNTS,
    ALERT_CUTOFFS,
    LEDGER_ACCOUNTS,
    LEGS,
)

_ACCOUNTS = f"""
SELECT account, (account IN ({ALERT_ACCOUNTS}))::INT AS is_alert FROM ({LEDGER_ACCOUNTS})
"""

COUNTERPARTY_PAIRS = f"""
SELECT account, counterparty,
    count(*) FILTER (side = 'out') AS out_txn_count, count(*) FILTER (side = 'in') AS in_txn_count,
    coalesce(sum(txn_amt) FILTER (side = 'out'), 0) AS outflow,
    coalesce(sum(txn_amt) FILTER (side = 'in'), 0) AS inflow,
    min(txn_date) AS first_date, max(txn_date) AS last_date
FROM ({LEGS}) WHERE account != counterparty GROUP BY account, counterparty
"""

ALERT_EXPOSURE = f"""
SELECT account, is_alert, count(*) AS counterparties, count(acct) AS alerted_counterparties,
    count(acct) / count(*) AS alerted_share,
    sum(if(acct IS NULL, 0, outflow)) AS sent_to_alerted,
    sum(if(acct IS NULL, 0, inflow)) AS received_from_alerted
FROM ({COUNTERPARTY_PAIRS}) JOIN ({_ACCOUNTS}) USING (account)
LEFT JOIN ({ALERT_ACCOUNTS}) ON counterparty = acct
GROUP BY account, is_alert
"""

ALERT_HOP_DISTANCE = f"""
WITH RECURSIVE links AS MATERIALIZED ({COUNTERPARTY_PAIRS}),
reached(account, hops, nearest_alert) USING KEY (account) AS (
    SELECT account, 0, account FROM ({_ACCOUNTS}) WHERE is_alert = 1
    UNION ALL
    SELECT counterparty, min(hops) + 1, min(nearest_alert) FROM reached JOIN links USING (account)
    WHERE counterparty NOT IN (SELECT account FROM recurring.reached) GROUP BY counterparty
)
SELECT account, hops, nearest_alert FROM ({LEDGER_ACCOUNTS}) LEFT JOIN reached USING (account)
"""

TRANSFER_COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED ({COUNTERPARTY_PAIRS}),
named(account, component) USING KEY (account) AS (
    SELECT account, account FROM ({LEDGER_ACCOUNTS})
    UNION ALL
    SELECT counterparty, min(latest.component)
    FROM named AS latest JOIN links USING (account)
    JOIN recurring.named AS known ON known.account = counterparty
    WHERE latest.component < known.component GROUP BY counterparty
)
SELECT account, component, count(*) OVER (PARTITION BY component) AS accounts,
    (sum(is_alert) OVER (PARTITION BY component))::BIGINT AS alert_accounts
FROM named JOIN ({_ACCOUNTS}) USING (account)
"""

ONWARD_FLOW_REACH = f"""
WITH RECURSIVE transfers AS MATERIALIZED (
    FROM acct_transaction WHERE from_acct != to_acct AND txn_date IS NOT NULL
), direct AS MATERIALIZED (
    SELECT to_acct, min(txn_date) AS txn_date
    FROM transfers JOIN ({ALERT_CUTOFFS}) ON from_acct = acct
    WHERE txn_date >= event_date::BIGINT - 7 AND txn_date < event_date GROUP BY to_acct
), reached(account, reached_date) USING KEY (account) AS (
    FROM direct
    UNION ALL
    SELECT to_acct, min(txn_date)
    FROM reached AS latest JOIN transfers ON from_acct = latest.account
    LEFT JOIN recurring.reached AS known ON known.account = to_acct
    WHERE txn_date >= latest.reached_date AND coalesce(txn_date < known.reached_date, true)
    GROUP BY to_acct
)
SELECT account, reached_date, account IN (SELECT to_acct FROM direct) AS is_direct FROM reached
"""

ALERT_RISK_PROPAGATION = f"""
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT from_acct AS account, to_acct,
        count(*) / sum(count(*)) OVER (PARTITION BY from_acct) AS share
    FROM acct_transaction WHERE from_acct != to_acct GROUP BY from_acct, to_acct
), accounts AS MATERIALIZED (
    SELECT *, is_alert / greatest(sum(is_alert) OVER (), 1) AS base,
        account IN (SELECT account FROM shares) AS pays
    FROM ({_ACCOUNTS})
), walk(step, account, is_alert, base, pays, risk) AS (
    SELECT 0, account, is_alert, base, pays, base FROM accounts
    UNION ALL
    SELECT step + 1, account, is_alert, base, pays,
        0.15 * base + 0.85 * (coalesce(handed, 0) + base * sum(if(pays, 0, risk)) OVER ())
    FROM walk LEFT JOIN (
        SELECT to_acct, sum(risk * share) AS handed
        FROM walk JOIN shares USING (account) GROUP BY ALL
    ) ON account = to_acct
    WHERE step < 20
)
SELECT account, is_alert, risk FROM walk WHERE step = 20
"""
