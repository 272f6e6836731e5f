"""Sources and sinks: Parquet ledger folders, the request log, JDBC and JSON."""
