"""Detect suspicious accounts in a ledger of money transfers using Spark."""
