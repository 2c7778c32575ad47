"""Structured Streaming jobs over the repayment ledger."""
