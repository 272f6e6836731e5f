"""Live account balances from the transaction rows read as a stream.

Each stored row is an insert event. A row identical in every column to one
seen before (in this batch or any earlier one) is a delivery copy and counts
once; rows sharing an id but differing are distinct events. The per-account
sum and count are a stateful streaming aggregate in update mode. There is no
watermark: back-dated rows (old transaction_date) must still count, and the
state is one row per account. A balance that returns to zero stays in the
output. What has been counted is remembered on disk, not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally import schema as S
from tally.functions.money import SUM_TYPE, BalanceRule
from tally.streaming.sinks import batch_writer, latest_per_key, state_on_disk, stream_source

TX_COLUMNS = S.TRANSACTIONS.fieldNames()


def row_fingerprint() -> F.Column:
    """A 64-bit hash of all columns and of which are null (so a null in one
    column cannot pass for a null in another): with the id, the
    dedup key. The state then holds 16 bytes per distinct row instead of the
    row; two different rows of one id would have to collide in 64 bits to be
    taken for copies."""
    return F.xxhash64(*TX_COLUMNS, *[F.col(c).isNull() for c in TX_COLUMNS])


def balance_updates(stream: DataFrame, rule: BalanceRule = BalanceRule(on_unknown="zero")) -> DataFrame:
    """Streaming aggregate of account_id, balance, transaction_count."""
    events = (stream.select("*", row_fingerprint().alias("_fp"))
              .dropDuplicates(["id", "_fp"]))
    return (events.groupBy("account_id")
            .agg(F.sum(rule.delta("type", "amount")).cast(SUM_TYPE).alias("balance"),
                 F.count(F.lit(1)).alias("transaction_count")))


def start_stream_balances(spark: SparkSession, root: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the balance stream over the `ledger_transactions` files under `root`."""
    stream = stream_source(spark, root, "ledger_transactions", S.TRANSACTIONS, files_per_batch)
    writer = (balance_updates(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


def read_balances(spark: SparkSession, out: str) -> DataFrame:
    """The current balance of every account seen, from the written updates."""
    return latest_per_key(spark, out, ["account_id"]).select(
        "account_id", F.col("balance").cast(SUM_TYPE), F.col("transaction_count").cast("bigint"))


def stream_balances_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drain the stored transaction rows through the stream and return the
    resulting balances."""
    from tally.session import configure, run_dir
    configure(spark)
    base = out or run_dir(spark, "stream_balances")
    q = start_stream_balances(spark, root, f"{base}/updates", f"{base}/checkpoint")
    q.awaitTermination()
    return read_balances(spark, f"{base}/updates")
