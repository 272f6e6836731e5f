"""Deal rows into shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.columns import number_rows

# A key jumps about ln(shards) times, so 128 jumps are never used up in practice;
# stopping there would still move keys only into added shards.
MAX_JUMPS = 128

# Rows of one shard are numbered in so many cells, each a window partition.
SLOT_CELLS = 1024


def jump_hash(key: Column, shards: int) -> Column:
    """The shard (0 to shards - 1) of a 64-bit key.

    A key's draws give one increasing series of landing places, whatever the
    number of shards; its shard is the last place below that number. Adding a
    shard therefore either leaves a row where it is or moves it into the new one.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) * F.lit(2.0 ** -53)
        landing = F.floor(F.least((state["next"] + 1) / draw, F.lit(float(2 ** 31))))
        inside = state["next"] < shards
        return F.struct(F.when(inside, state["next"]).otherwise(state["at"]).alias("at"),
                        F.when(inside, landing).otherwise(state["next"]).alias("next"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda s: s["at"].cast("int"))


def shard_rows(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's shard now and with one more shard, and its slot in the shard.

    Returns the key, `size` (UTF-8 bytes of the text plus 8 for its length),
    `text_crc32`, `shard`, `slot` (0, 1, ... without gaps in each shard) and
    `grown_shard`. The key and the shard count alone decide the shard, so a
    third of all rows sharing one key share its shard; their slots are still
    numbered over many tasks. A null key counts as one key. A null text has
    size 8 and the checksum of the empty text. An empty table gives no rows.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")
    checksum = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    hashed = F.xxhash64(F.col(key))
    rows = docs.select(F.col(key), size.alias("size"), checksum.alias("text_crc32"),
                       jump_hash(hashed, shards).alias("shard"),
                       jump_hash(hashed, shards + 1).alias("grown_shard"))
    rows = rows.withColumn("__cell", F.pmod(F.xxhash64(key, "size", "text_crc32"), F.lit(SLOT_CELLS)))
    return (number_rows(rows, ["shard"], "__cell", [key, "size", "text_crc32"], "slot")
            .select(key, "size", "text_crc32", "shard", "slot", "grown_shard"))
