"""Continuous validate-and-apply of transaction requests read as a stream.

Each micro-batch is replayed in seq order (`apply_request_log`) on top of the
ledger as left by the batches before it, and its outputs (statuses, rejects,
changed rows and account deltas) are written into its own folder with a
completion marker last, so its rows and balances become visible together.
Restart safety:

* the stream checkpoint records which input files each batch read;
* a batch whose marker exists is skipped when Spark replays it;
* copies of one request (same seq) are dropped across batches by a
  streaming deduplication on seq, whose state lives in the checkpoint.

The current ledger is the base snapshot with every committed batch applied:
rows of ids changed in a batch are replaced by that batch's images (the
latest batch wins) and balances move by the summed deltas. New rows get ids
after the last one ever given out, so a deleted row's id is never used again.

After every so many batches the ledger they add up to is written as the next base
snapshot (only the months they touched), and later batches start from there. So a
batch costs the same however many came before it. A fold cut short by a stop has no
completion marker: the batches it covered still count, and a later batch folds them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally import schema as S
from tally.ledger import Ledger
from tally.operators.balances import apply_balance_deltas
from tally.operators.ids import last_issued
from tally.operators.replay import apply_request_log
from tally.plans.publish import is_committed, publish
from tally.plans.snapshots import Snapshot, raw_snapshot, read_snapshot, write_snapshot
from tally.session import cut_lineage, lineage_scope
from tally.streaming.sinks import stream_source

TX_COLUMNS = S.TRANSACTIONS.fieldNames()

# Batches whose changes are resolved on reading before they are folded.
FOLD_EVERY = 50


def _committed_batches(spark: SparkSession, out: str, name: str, after: int = -1) -> DataFrame | None:
    """A table of all committed batches later than `after`, with their numbers."""
    done = _committed_batch_ids(spark, out)
    folders = [f"{out}/batches/batch={batch}/{name}.parquet" for batch in done if batch > after]
    if not folders:
        return None
    return spark.read.parquet(*folders).withColumn(
        "_batch", F.regexp_extract(F.input_file_name(), r"/batch=([0-9]+)/", 1).cast("long"))


def _committed_batch_ids(spark: SparkSession, out: str) -> list[int]:
    return _numbers(spark, f"{out}/batches/*/_COMMITTED", r"/batch=([0-9]+)/")


def _numbers(spark: SparkSession, markers: str, pattern: str) -> list[int]:
    """The numbers in the names of the folders that have a completion marker."""
    try:
        found = spark.read.text(markers)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    number = F.regexp_extract(F.input_file_name(), pattern, 1).cast("long")
    return sorted(r[0] for r in found.select(number).distinct().collect())


def base_snapshot(spark: SparkSession, ledger_root: str, out: str) -> tuple[Snapshot, int]:
    """The newest folded snapshot and the last batch in it, or the opening tables."""
    folds = _numbers(spark, f"{out}/folds/*/_COMMITTED", r"/upto=([0-9]+)/")
    if folds:
        return read_snapshot(spark, f"{out}/folds/upto={folds[-1]}"), folds[-1]
    return raw_snapshot(spark, ledger_root), -1


def current_ledger(spark: SparkSession, base: Ledger, out: str, after: int = -1) -> Ledger:
    """The base snapshot with all batches committed after batch `after` applied."""
    changed = _committed_batches(spark, out, "ledger_transactions_changed_ids", after)
    if changed is None:
        return base
    latest = changed.groupBy("id").agg(F.max("_batch").alias("_latest"))
    images = _committed_batches(spark, out, "ledger_transactions_replaced", after)
    fresh = (images.join(latest, (images.id == latest.id) & (images._batch == latest._latest), "left_semi")
             .select(*TX_COLUMNS))
    t = (base.transactions.join(latest.select(F.col("id").alias("_cid")), F.col("id") == F.col("_cid"), "left_anti")
         .unionByName(fresh))
    deltas = _committed_batches(spark, out, "account_deltas", after).select("account_id", "delta")
    last_ids = last_issued(base, {"ledger_transactions": changed.select("id")})
    return base.replace(transactions=t, accounts=apply_balance_deltas(base.accounts, deltas), last_ids=last_ids)


def fold_batches(spark: SparkSession, base: Snapshot, after: int, out: str, upto: int) -> str:
    """Write the ledger that all batches from `after` to `upto` add up to as the
    next base snapshot."""
    ledger = current_ledger(spark, base.ledger, out, after)
    changed = _committed_batches(spark, out, "ledger_transactions_changed_ids", after).select(F.col("id").alias("_c"))
    before = base.ledger.transactions.join(changed, F.col("id") == F.col("_c"), "left_semi")
    images = _committed_batches(spark, out, "ledger_transactions_replaced", after)
    return write_snapshot(spark, f"{out}/folds/upto={upto}", base, ledger, [before, images], ledger.last_ids, {},
                          f"batches up to {upto}")


def ingest_batch(spark: SparkSession, ledger_root: str, out: str, fold_every: int):
    """foreachBatch function applying one micro-batch of requests."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/batches/batch={batch_id}"
        base, after = base_snapshot(spark, ledger_root, out)
        if batch_id <= after or is_committed(spark, folder):
            return
        if batch_id - after > fold_every:
            fold_batches(spark, base, after, out, batch_id - 1)
            base, after = base_snapshot(spark, ledger_root, out)
        ledger = current_ledger(spark, base.ledger, out, after)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        with lineage_scope(spark):
            # Read once: the batch comes out of a stateful plan.
            result = apply_request_log(ledger, cut_lineage(batch), now)
            publish(spark, {**result.writes, "status": result.status, "rejected": result.rejected}, folder,
                    note=f"batch {batch_id}")
    return apply


def start_stream_ingest(spark: SparkSession, ledger_root: str, log_root: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Start ingesting the `api_requests` files under `log_root`. After every
    `fold_every` batches their changes become a new base snapshot."""
    source = stream_source(spark, log_root, "api_requests", S.REQUESTS, files_per_batch)
    writer = (source.dropDuplicates(["seq"]).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(ingest_batch(spark, ledger_root, out, fold_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_statuses(spark: SparkSession, out: str) -> DataFrame:
    """Statuses of every applied or rejected request of committed batches."""
    status = _committed_batches(spark, out, "status")
    if status is None:
        return spark.createDataFrame([], "seq long, status string, id long, account_id long, reasons array<string>")
    return status.drop("_batch")


def stream_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drain the request log through the ingest stream; return the statuses."""
    from tally.session import configure, run_dir
    configure(spark)
    base = out or run_dir(spark, "stream_ingest")
    q = start_stream_ingest(spark, root, root, f"{base}/ledger", f"{base}/checkpoint")
    q.awaitTermination()
    return read_statuses(spark, f"{base}/ledger")


__all__ = ["current_ledger", "start_stream_ingest", "read_statuses", "stream_ingest_job"]
