"""Ledger snapshots that jobs hand on to each other.

A snapshot is one folder. Its `files` table lists where every table lies, and
every month of the transactions; what a job left alone is listed where an earlier
snapshot wrote it, so only changed tables and months are written again. Beside it
lie the last id ever given out in each table (`last_ids`), the job's reports, and
the completion marker, which is written last.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schema as S
from tally.ledger import Ledger, read_ledger, table_path
from tally.plans.publish import mark_committed, write_tables

FACTS = "ledger_transactions"
FILES = "table_name string, month string, path string"

# The folder name Spark gives to rows without a month.
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Snapshot:
    """A ledger and where its tables lie: path by (table, month), with the month
    '' for a table that is not split by months."""

    ledger: Ledger
    files: dict[tuple[str, str], str] = field(default_factory=dict)


def raw_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """A ledger export as the first snapshot."""
    return Snapshot(read_ledger(spark, root), {(name, ""): table_path(root, name) for name in S.LEDGER_TABLES})


def read_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """The snapshot in `folder`. Its file list has one row for each month."""
    files = {(r["table_name"], r["month"]): r["path"] for r in spark.read.parquet(f"{folder}/files.parquet").collect()}
    last_ids = {r["table_name"]: r["last_id"] for r in spark.read.parquet(f"{folder}/last_ids.parquet").collect()}

    def table(name: str) -> DataFrame:
        paths = sorted(path for (table_name, _), path in files.items() if table_name == name)
        if not paths:
            return spark.createDataFrame([], S.LEDGER_TABLES[name])
        return S.check_schema(spark.read.parquet(*paths), name, S.LEDGER_TABLES[name])

    return Snapshot(Ledger(*[table(name) for name in S.LEDGER_TABLES], last_ids=last_ids), files)


def write_transactions(transactions: DataFrame, path: str) -> None:
    """Transactions partitioned by month of transaction_date, each file holding
    one range of (account, date, id) so Parquet statistics skip data on
    account and date filters. Range partitioning splits a busy account over
    several files instead of sending it to one task."""
    month = F.date_format("transaction_date", "yyyy-MM")
    (transactions.withColumn("month", month)
     .repartitionByRange("month", "account_id", "transaction_date", "id")
     .sortWithinPartitions("month", "account_id", "transaction_date", "id")
     .write.partitionBy("month").parquet(path))


def _in_month(month: str) -> Column:
    """Whether a row is dated in `month`, as a range that Parquet statistics can skip on."""
    day = F.col("transaction_date")
    if month == _NO_MONTH:
        return day.isNull()
    first = dt.date.fromisoformat(f"{month}-01")
    return (day >= first) & (day < (first + dt.timedelta(days=31)).replace(day=1))


def _months(rows: DataFrame) -> set[str]:
    month = F.coalesce(F.date_format("transaction_date", "yyyy-MM"), F.lit(_NO_MONTH))
    return {r[0] for r in rows.select(month).distinct().collect()}


def write_snapshot(spark: SparkSession, folder: str, before: Snapshot, after: Ledger, touched: list[DataFrame],
                   last_ids: dict[str, int], reports: dict[str, DataFrame], note: str,
                   check: Callable[[Snapshot], None] | None = None) -> str:
    """Write the tables of `after` that differ from those of `before`, and list
    the others where they are. `touched` holds the transactions that left or
    joined: only their months are written, once transactions lie by month.
    `check` sees the snapshot as written and may refuse it by raising."""
    files = dict(before.files)
    opening = before.ledger.tables()
    listed = {name for name, _ in files}
    changed = {name: df for name, df in after.tables().items() if df is not opening[name] or name not in listed}
    facts = changed.pop(FACTS, None)
    write_tables(changed, folder)
    files.update({(name, ""): table_path(folder, name) for name in changed})
    if facts is not None:
        by_month = any(name == FACTS and month for name, month in files)
        months = set().union(*[_months(rows) for rows in touched]) if by_month else None
        if months is None or months:
            path = table_path(folder, FACTS)
            if months is not None:
                facts = facts.filter(functools.reduce(Column.__or__, [_in_month(m) for m in sorted(months)]))
            write_transactions(facts, path)
            written = _months(spark.read.schema(S.TRANSACTIONS).parquet(path))
            files = {key: p for key, p in files.items()
                     if key[0] != FACTS or (months is not None and key[1] not in months)}
            files.update({(FACTS, m): f"{path}/month={m}" for m in written})
    write_tables({
        **reports,
        "files": spark.createDataFrame([(*key, p) for key, p in sorted(files.items())], FILES),
        "last_ids": spark.createDataFrame(sorted(last_ids.items()), "table_name string, last_id long"),
    }, folder)
    if check is not None:
        check(read_snapshot(spark, folder))
    mark_committed(spark, folder, note)
    return folder
