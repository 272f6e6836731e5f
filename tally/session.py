"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession


# Shuffles are dealt into so many partitions, and small ones are joined up to this size.
SHUFFLE_PARTITIONS = 600
PARTITION_SIZE = "12m"
# A join splits partitions beyond this size.
SKEWED_SIZE = "48m"
# Files are read in parts of this size.
FILE_PART_SIZE = "32m"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes.

    * UTC session time zone, so dates and `received_at` days are UTC days.
    * ANSI mode, so decimal overflow and bad casts raise instead of nulling.
    * Duplicate JSON keys resolve to the last value, as JSON.parse does.
    * Adaptive execution with skew-join handling, so hot accounts are split.
    * Small parts of files and shuffles for each task: ledger rows take some
      twenty times their stored size in a sort, join or aggregate, and a task
      must hold its part. A busy account's rows are split before they grow large.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SHUFFLE_PARTITIONS))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", PARTITION_SIZE)
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", SKEWED_SIZE)
    spark.conf.set("spark.sql.files.maxPartitionBytes", FILE_PART_SIZE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs write their outputs and lineage cuts below it, so every executor sees
    them. On a cluster it must be set by whoever creates the session. Only a
    local-mode session without it (a test or a laptop run) gets a fresh scratch
    folder of its own, because there driver and executors share one disk.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def lasting_dir(spark: SparkSession, job: str, source: str) -> str:
    """Where `job` keeps its outputs for the tables in `source`, in every session
    alike. Spark's own checkpoint folder has a new name in each session, so this
    lies beside it, in the configured folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    source = source.rstrip("/")
    return f"{base.rstrip('/')}/tally/{job}/{source.rsplit('/', 1)[-1]}-{crc32(source.encode()):08x}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/tally/{job}/{uuid.uuid4().hex}"


# Lineage copies made inside the innermost open `lineage_scope`. Every thread
# has its own, so a stream's batch never files a copy under another job.
_SCOPE: ContextVar[list[str] | None] = ContextVar("lineage_scope", default=None)


@contextmanager
def lineage_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the lineage copies that `cut_lineage` makes inside the block
    when the block ends. A job opens one around its work and publishing, so
    its intermediate copies do not pile up in the shared folder; anything it
    returns must then read only published output."""
    made: list[str] = []
    outer = _SCOPE.set(made)
    try:
        yield
    finally:
        _SCOPE.reset(outer)
        for path in made:
            _remove(spark, path)


def _remove(spark: SparkSession, made: str) -> None:
    """Remove a folder that this run has made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df, rows_per_file: int = 0):
    """Write `df` as Parquet under the shared folder and continue from the copy.

    Used where one decision table feeds several outputs, so the decisions are
    computed once (a reliable `checkpoint()` would compute an unpersisted plan
    twice: once for the action, once for the write) and survive the loss of
    the executors that computed them.

    Writers and readers of Parquet hold many rows at a time, however large they
    are. For rows of megabytes, `rows_per_file` says how many they may hold."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tally/lineage/{uuid.uuid4().hex}"
    (df.write.option("maxRecordsPerFile", rows_per_file) if rows_per_file else df.write).parquet(path)
    made = _SCOPE.get()
    if made is not None:
        made.append(path)
    return spark.read.parquet(path)


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Relay:
    """Hands rows from one step of a long job to the next as Parquet files under
    the shared folder, so that the disk holds one step at a time.

    A step may be written in several parts, one after another. The shuffle files
    of each part go when it is written, and the rows a step has read go when it
    is done. What the last step wrote stays, like a copy by `cut_lineage`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.last: str | None = None

    def step(self, parts: Iterable[DataFrame]) -> DataFrame:
        made = f"{shared_dir(self.spark)}/tally/lineage/{uuid.uuid4().hex}"
        before = self.spark.conf.get(_FREE_SHUFFLES)
        self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            for part in parts:
                part.write.mode("append").parquet(made)
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        if self.last is not None:
            _remove(self.spark, self.last)
        self.last = made
        if (scope := _SCOPE.get()) is not None:
            scope.append(made)
        return self.spark.read.parquet(made)
