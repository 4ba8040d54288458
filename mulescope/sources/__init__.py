"""Readers and writers for the ledger, the account lists and the results."""
