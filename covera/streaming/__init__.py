"""Structured Streaming versions of the ledger and feedback jobs."""
