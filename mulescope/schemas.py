"""Input table names and schemas, and feature lists for the directional and pooled profiles."""

LEDGER_TABLE = "acct_transaction"
ALERT_TABLE = "acct_alert"
PREDICT_TABLE = "acct_predict"
DELIVERY_TABLE = "ledger_lines"
LABELLED_TABLE = "train_features"
RANKING_TABLE = "feature_ranking"

LEDGER = {
    "from_acct": "string",
    "from_acct_type": "string",
    "to_acct": "string",
    "to_acct_type": "string",
    "txn_amt": "double",
    "txn_date": "int",
    "txn_time": "string",
    "channel_type": "string",
}
ALERTS = {"row_no": "bigint", "acct": "string", "event_date": "int"}
PREDICT = {"acct": "string"}
DELIVERED_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
RANKING = {
    "row_no": "bigint",
    "model": "string",
    "feature": "string",
    "importance": "double",
}

# The two boosted models. F1 ties are broken in favor of the one listed last.
MODELS = DEPTHWISE, LEAF_CAPPED = ("depthwise", "leaf_capped")

# The 31 directional profile features, in output column order.
DIRECTIONAL_FEATURES = (
    "total_transactions",
    "total_inflow",
    "total_outflow",
    "avg_out_amt",
    "avg_in_amt",
    "std_out_amt",
    "min_out_amt",
    "max_out_amt",
    "net_flow",
    "turnover_ratio",
    "days_span",
    "total_active_days",
    "txn_frequency",
    "first_date",
    "last_date",
    "late_txn_ratio",
    "unique_recipients",
    "unique_senders",
    "total_counterparties",
    "counterparty_concentration",
    "night_txn_ratio",
    "time_entropy",
    "other_bank_ratio",
    "unk_channel_ratio",
    "quick_transfer_ratio",
    "cross_bank_intensity",
    "late_activity_intensity",
    "avg_daily_inflow",
    "avg_daily_outflow",
    "out_txn_count",
    "in_txn_count",
)

# Directional features that are ratios in [0, 1], so they can be used directly as scores.
SHARE_FEATURES = (
    "late_txn_ratio",
    "night_txn_ratio",
    "other_bank_ratio",
    "unk_channel_ratio",
    "quick_transfer_ratio",
)

# The 30 pooled profile features, in output column order.
POOLED_FEATURES = (
    "total_transactions",
    "total_inflow",
    "total_outflow",
    "avg_transaction_amt",
    "min_transaction_amt",
    "max_transaction_amt",
    "std_transaction_amt",
    "active_days",
    "first_txn_date",
    "last_txn_date",
    "days_span",
    "late_transaction_count",
    "late_transaction_ratio",
    "net_flow",
    "turnover_ratio",
    "unique_counterparty_count",
    "counterparty_concentration",
    "other_bank_count",
    "other_bank_ratio",
    "night_transaction_count",
    "night_transaction_ratio",
    "time_entropy",
    "channel_diversity",
    "unk_channel_ratio",
    "cross_bank_intensity",
    "late_activity_intensity",
    "txn_frequency",
    "avg_daily_inflow",
    "avg_daily_outflow",
    "txn_amt_std_by_day",
)

UNLABELLED = {"account": "string", **dict.fromkeys(DIRECTIONAL_FEATURES, "double")}
LABELLED = {"account": "string", "label": "int", **UNLABELLED}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
