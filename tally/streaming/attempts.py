"""The login-limit audit over the login log read as a stream.

Attempts are split by time into stretches and, within each, by address into
shares. Each share of a stretch is a group: a busy address spreads over many
tasks, and quiet ones are counted together instead of one by one. An attempt
within one span of a stretch's end is also copied into the next stretch, where
it is counted but never reported; so every trailing span is complete in its group.

State per group holds its attempts (id, address and time) and the count last reported for
each. Each micro-batch adds the new attempts, recounts every held attempt over
its address's trailing span (sorted times and a binary search), and reports those whose
count is above the limit and changed. A late attempt raises the counts of later
ones, which are then reported again; the latest report per attempt is the result.
Once the event-time watermark, `lateness` behind the newest attempt, has passed a
stretch's end, nothing can change its counts any more and its state goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tally import schema as S
from tally.operators.attempts import LIMIT, SPAN_SECONDS
from tally.streaming.sinks import batch_writer, latest_per_key, stream_source

OUTPUT_SCHEMA = "attempt_id long, client_ip string, attempted_at timestamp, attempts_in_window long"
STATE_SCHEMA = "ids array<long>, ips array<string>, times array<long>, reported array<long>"
LATENESS = "15 minutes"
STRETCH_SECONDS = 3600
# Groups that the addresses of a stretch are dealt into.
SHARES = 8

# What a copied attempt counts as reported with: no count is above it.
_NEVER = np.iinfo(np.int64).max


def _recount(ips: np.ndarray, times: np.ndarray, span_us: int) -> np.ndarray:
    """For each attempt, those of its address in the span that ends with it."""
    address = pd.factorize(ips, use_na_sentinel=False)[0].astype("int64")
    # One time line on which addresses follow each other, more than a span apart.
    times = times - times.min()
    times = times + address * (times.max() + span_us + 1)
    order = np.argsort(times, kind="stable")
    st = times[order]
    upto = np.searchsorted(st, st, side="right")
    before = np.searchsorted(st, st - span_us, side="right")
    counts = np.empty_like(times)
    counts[order] = upto - before
    return counts


def make_step(limit: int, seconds: int, stretch: int):
    """The step of a group. Its key is a share of the addresses, told apart by a
    column `client_ip`, or without that column a single address; and the stretch."""
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        share, part = key
        if state.hasTimedOut:
            state.remove()
            return
        held = state.get if state.exists else ([], [], [], [])
        fresh = [(pdf["attempt_id"], np.broadcast_to(pdf.get("client_ip", share), len(pdf)), pdf["us"],
                  np.where(pdf["own_part"] == part, 0, _NEVER))
                 for pdf in batches]
        ids, ips, times, reported = (
            np.concatenate([np.asarray(old, dtype=kind), *[np.asarray(column, dtype=kind) for column in new]])
            for kind, old, new in zip(("int64", object, "int64", "int64"), held, zip(*fresh)))
        counts = _recount(ips, times, seconds * 1_000_000)
        emit = (counts > limit) & (counts > reported)
        reported = np.where(emit, counts, reported)
        state.update((ids.tolist(), ips.tolist(), times.tolist(), reported.tolist()))
        state.setTimeoutTimestamp(max((int(part) + 1) * stretch * 1000, state.getCurrentWatermarkMs() + 1))
        if emit.any():
            yield pd.DataFrame({
                "attempt_id": ids[emit],
                "client_ip": ips[emit],
                "attempted_at": pd.to_datetime(times[emit], unit="us", utc=True),
                "attempts_in_window": counts[emit],
            })

    return step


def excess_attempt_updates(stream: DataFrame, limit: int = LIMIT, seconds: int = SPAN_SECONDS,
                           lateness: str = LATENESS, stretch: int = STRETCH_SECONDS) -> DataFrame:
    """Attempts above `limit` in their trailing `seconds`, again whenever their count rises."""
    us = F.unix_micros("attempted_at")
    part_of = lambda time: F.floor(time / F.lit(stretch * 1_000_000))
    return (stream.withWatermark("attempted_at", lateness)
            .select("attempt_id", "client_ip", "attempted_at", us.alias("us"), part_of(us).alias("own_part"),
                    F.explode(F.sequence(part_of(us), part_of(us + (seconds * 1_000_000 - 1)))).alias("part"))
            .withColumn("share", F.pmod(F.xxhash64("client_ip"), F.lit(SHARES)))
            .groupBy("share", "part")
            .applyInPandasWithState(make_step(limit, seconds, stretch), OUTPUT_SCHEMA, STATE_SCHEMA, "update",
                                    GroupStateTimeout.EventTimeTimeout))


def start_stream_excess_attempts(spark: SparkSession, root: str, out: str, checkpoint: str,
                                 files_per_batch: int | None = None, available_now: bool = True,
                                 stretch: int = STRETCH_SECONDS) -> StreamingQuery:
    """Start the audit stream over the `login_attempts` files under `root`."""
    source = stream_source(spark, root, "login_attempts", S.LOGIN_ATTEMPTS, files_per_batch)
    writer = (excess_attempt_updates(source.select("attempt_id", "client_ip", "attempted_at"), stretch=stretch)
              .writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_flags(spark: SparkSession, out: str) -> DataFrame:
    """The latest reported count of every flagged attempt."""
    try:
        df = latest_per_key(spark, out, ["attempt_id"])
    except Exception as err:  # no batch reported any flag yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], OUTPUT_SCHEMA)
        raise
    return df.select("attempt_id", "client_ip", "attempted_at", F.col("attempts_in_window").cast("bigint"))


def stream_excess_attempts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from tally.session import configure, run_dir
    configure(spark)
    base = out or run_dir(spark, "stream_excess_attempts")
    q = start_stream_excess_attempts(spark, root, f"{base}/flags", f"{base}/checkpoint")
    q.awaitTermination()
    return read_flags(spark, f"{base}/flags")
