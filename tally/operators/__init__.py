"""Set-based ledger operators: DataFrames in, DataFrames out."""
