"""Structured Streaming jobs: balance upkeep, login-limit audit and ingest.

Sinks write each micro-batch into its own `batch=<id>` folder with overwrite,
so a batch replayed after a failure replaces its own output instead of adding
to it; readers resolve the latest row per key across batches.
"""
