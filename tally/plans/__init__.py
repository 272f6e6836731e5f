"""Runnable jobs: read a ledger folder, run operators with their standard
parameters, publish outputs, and return the result as a DataFrame.

Every job takes `(spark, root)` where `root` holds `<table>.parquet` folders.
Jobs that write put each run in a fresh folder below `spark.checkpoint.dir`
(see `tally.session.run_dir`) and mark it complete last.
"""
