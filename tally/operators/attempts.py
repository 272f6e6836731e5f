"""The login limiter as an audit: attempts beyond a per-key limit within a
trailing time span.

An attempt at time t counts every attempt with the same key whose time lies in
(t - span, t], itself and ties included, whatever the outcome. To keep one
busy address from landing in a single task, rows are split into time buckets
one span wide, and each row is also copied into the next bucket as context:
the trailing window of a row in bucket b only reaches back into bucket b - 1,
so every count is complete within its (key, bucket) group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIMIT = 5
SPAN_SECONDS = 60


def flag_excess_attempts(events: DataFrame, key: str = "client_ip", ts: str = "attempted_at",
                         limit: int = LIMIT, seconds: int = SPAN_SECONDS, id_col: str = "attempt_id") -> DataFrame:
    """id, key, ts and attempts_in_window for each event with more than
    `limit` events of its key in the trailing `seconds` (range in microseconds)."""
    span = seconds * 1_000_000
    us = F.unix_micros(F.col(ts))
    bucket = F.floor(us / F.lit(span))
    copies = F.explode(F.array(F.struct(bucket.alias("part"), F.lit(True).alias("own")),
                               F.struct((bucket + 1).alias("part"), F.lit(False).alias("own"))))
    rows = events.select(id_col, key, ts, us.alias("_us"), copies.alias("_c"))
    w = Window.partitionBy(key, "_c.part").orderBy("_us").rangeBetween(-(span - 1), 0)
    counted = rows.withColumn("attempts_in_window", F.count(F.lit(1)).over(w))
    return (counted.where(F.col("_c.own") & (F.col("attempts_in_window") > limit))
            .select(id_col, key, ts, "attempts_in_window"))
