"""Publishing a set of tables together.

Parquet folders have no multi-table commit, so a set of tables is written into
one new snapshot folder and a `_COMMITTED` marker is written last. Readers take
the newest folder that has the marker; a crashed or retried run leaves either
no marker or a complete snapshot. One writer per snapshot folder is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def write_tables(tables: dict[str, DataFrame], folder: str,
                 partition_by: dict[str, list[str]] | None = None) -> None:
    partition_by = partition_by or {}
    for name, df in tables.items():
        w = df.write.mode("overwrite")
        if name in partition_by:
            w = w.partitionBy(*partition_by[name])
        w.parquet(f"{folder}/{name}.parquet")


def mark_committed(spark: SparkSession, folder: str, note: str = "") -> None:
    """Write the completion marker (a one-line text file) into `folder`."""
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    spark.createDataFrame([(f"{stamp} {note}".strip(),)], "line string").coalesce(1) \
        .write.mode("overwrite").text(f"{folder}/{MARKER}")


def is_committed(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.text(f"{folder}/{MARKER}").limit(1).collect()
        return True
    except AnalysisException:
        return False


def publish(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
            partition_by: dict[str, list[str]] | None = None, note: str = "") -> str:
    """Write `tables` into `folder` and then the marker; returns `folder`."""
    write_tables(tables, folder, partition_by)
    mark_committed(spark, folder, note)
    return folder
