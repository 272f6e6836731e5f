"""Increasing ids in arrival order without a global single-task sort.

A window ordered over the whole table would put every row in one task. Here
rows are grouped into buckets of consecutive `seq` values; rows are numbered
within each bucket (one task per bucket), and each bucket's offset is the
running count of the buckets before it, computed over the small table of
bucket counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.ledger import Ledger


SEQ_BUCKET = 1 << 20


def assign_ids(rows: DataFrame, last_id: Column | int, order: str = "seq",
               bucket: int = SEQ_BUCKET, by: tuple[str, ...] = ()) -> DataFrame:
    """Add `id` = last_id + the row's 1-based rank by `order` (unique values)
    among all rows, or among those equal in `by`.

    `last_id` may be a literal or a scalar subquery such as the largest
    stored id."""
    last = F.lit(last_id) if isinstance(last_id, int) else last_id
    b = rows.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket)))
    keys = [*by, "_bucket"]
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = b.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(order)))
    # One row per bucket of `bucket` consecutive seq values: small for any log.
    return (numbered.join(F.broadcast(offsets), keys)
            .withColumn("id", (F.coalesce(last, F.lit(0)) + F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_bucket", "_offset", "_rank"))


def last_issued(opening: Ledger, issued: dict[str, DataFrame]) -> dict[str, int]:
    """The last id given out in each table: the opening one or a later one among
    `issued` (ids by table)."""
    known = dict(opening.last_ids or {})
    unknown = {name: table for name, table in opening.tables().items() if name not in known}
    parts = [df.select(F.lit(name).alias("table_name"), "id") for name, df in [*issued.items(), *unknown.items()]]
    if parts:
        for row in reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(F.max("id").alias("id")).collect():
            known[row["table_name"]] = max(row["id"] or 0, known.get(row["table_name"]) or 0)
    return {name: known.get(name) or 0 for name in opening.tables()}
