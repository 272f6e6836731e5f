"""Drop lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.columns import SPACES, hash128, lower_ascii
from tally.session import cut_lineage


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without white space at its ends
    and with A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, text: str = "text") -> DataFrame:
    """Each document's text without the lines that `min_docs` documents share.

    A line shorter than `min_chars` code points (by its key) always stays. A
    shared line stays in the document with the largest doc_id that has it, as
    often as it stands there, and loses every place in the others.

    Only hashes and positions of long lines are shuffled to find the shared
    ones. They are counted once per document and summed up before the shuffle,
    so a line found in a third of the documents is one row per task. The texts
    move once, to meet the positions they lose.

    Returns doc_id, text (remaining lines joined by newlines), n_lines and
    n_dropped. Null and empty texts are one empty line. doc_id identifies a
    document: rows repeating an id count as one document, and each row keeps
    its own text. An empty table gives no rows.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    long = (docs.select("doc_id", F.posexplode(lines).alias("pos", "line"))
            .select("doc_id", "pos", line_key(F.col("line")).alias("key"))
            .filter(F.char_length("key") >= min_chars)
            .select("doc_id", "pos", hash128(F.col("key")).alias("hash"))
            .select("doc_id", "pos", F.col("hash.a").alias("a"), F.col("hash.b").alias("b")))
    shared = (long.groupBy("a", "b", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("a", "b").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
              .filter(F.col("n_docs") >= min_docs).select("a", "b", "keeper"))
    # Written first: a join with a plain table can split a line that a third of all documents hold.
    shared = cut_lineage(shared)
    lost = (long.join(shared, ["a", "b"]).filter(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_set("pos").alias("lost")))
    split = docs.select("doc_id", lines.alias("lines"))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    stays = F.when(F.col("lost").isNull(), F.col("lines")).otherwise(
        F.transform(F.array_except(places, "lost"), lambda p: F.get(F.col("lines"), p)))
    return (split.join(lost, "doc_id", "left")
            .select("doc_id", stays.alias("stays"), F.size("lines").cast("long").alias("n_lines"))
            .select("doc_id", F.array_join("stays", "\n").alias("text"), "n_lines",
                    (F.col("n_lines") - F.size("stays")).alias("n_dropped")))
