"""Find documents whose whole texts are equal."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.columns import lower_ascii
from tally.session import cut_lineage


def first_128_bits(digest: Column) -> Column:
    """The content hash: the first 128 bits of the text's SHA-256."""
    return F.substring(digest, 1, 32)


def _groups(texts: DataFrame) -> DataFrame:
    return texts.groupBy("hash", "body").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def exact_copies(docs: DataFrame, text: str = "text",
                 content_hash: Callable[[Column], Column] = first_128_bits) -> DataFrame:
    """One row per document, with the copy that stays for it.

    Texts are equal when they are the same bytes after lower-casing A-Z; null
    counts as empty. Documents are grouped by a 128-bit content hash together
    with the text itself, so texts are compared byte by byte inside a hash's
    group. Copies are summed up before the shuffle: a group holding a third of
    the table costs one row per task. Should unequal texts ever share a hash,
    their documents find their group by text instead of by hash.

    Returns doc_id, keep_id (largest doc_id of the group), group_size, kept and
    text_sha256. Rows repeating an id and its text are one document delivered
    twice: each counts in group_size and all share one verdict. Null ids are
    kept only where their whole group has no id. An empty table gives no rows.
    """
    body = lower_ascii(F.coalesce(F.col(text), F.lit("")))
    read = (docs.select("doc_id", body.alias("body"))
            .withColumn("text_sha256", F.sha2(F.col("body").cast("binary"), 256))
            .withColumn("hash", content_hash(F.col("text_sha256"))))
    groups = cut_lineage(_groups(read).drop("body"))
    shared = groups.groupBy("hash").count().filter("count > 1").select("hash")
    if shared.isEmpty():
        found = read.drop("body").join(groups, "hash")
    else:
        met = read.join(shared, "hash", "left_semi")
        found = (read.drop("body").join(shared, "hash", "left_anti").join(groups, "hash")
                 .unionByName(met.join(_groups(met), ["hash", "body"]).drop("body")))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `exact_copies` keeps, one for each text, with
    all their columns. A document delivered twice is kept once."""
    kept = exact_copies(docs).filter("kept").select("doc_id", F.col("text_sha256").alias("__sha")).distinct()
    body = lower_ascii(F.coalesce(F.col("text"), F.lit("")))
    rows = docs.withColumn("__sha", F.sha2(body.cast("binary"), 256))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["__sha"] == kept["__sha"])
    return (rows.join(kept, same, "left_semi").dropDuplicates(["__sha"])
            .drop("__sha"))
