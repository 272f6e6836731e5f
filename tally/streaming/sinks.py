"""Idempotent per-batch Parquet output and latest-per-key resolution."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on the executors' disks,
    so that memory does not grow with the keys they remember."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch to `<folder>/batch=<id>`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def latest_per_key(spark: SparkSession, folder: str, key: list[str]) -> DataFrame:
    """The row of the highest batch id for each key, read from all batches."""
    df = spark.read.parquet(folder)
    cols = [c for c in df.columns if c != "batch"]
    return (df.groupBy(*key)
            .agg(F.max_by(F.struct(*[c for c in cols if c not in key]), F.col("batch")).alias("_last"))
            .select(*key, "_last.*"))


def stream_source(spark: SparkSession, root: str, table: str, schema, files_per_batch: int | None = None):
    """A streaming reader over one table under `root`.

    A table stored as a folder of Parquet files is streamed file by file. A
    table stored as a single file is streamed from its parent folder, filtered
    to that file name (the file source watches folders, not files)."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)
    return reader.parquet(path)
