"""Shared setup of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tally.ledger import Ledger, read_ledger
from tally.session import configure


def open_ledger(spark: SparkSession, root: str) -> Ledger:
    configure(spark)
    return read_ledger(spark, root)
