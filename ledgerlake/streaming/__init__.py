"""Structured Streaming jobs: incremental stock balance from arriving
ledger files (``stock_balance``)."""
