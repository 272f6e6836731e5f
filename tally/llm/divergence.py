"""Audit how the sources of each language differ in their words.

Within a language, every source is compared with every other one and with the
language as a whole, by the chi-square distance of their term frequencies in
parts per billion. The terms that set a source apart most are listed.

Documents are dealt out by language and source first, so that the tasks that
count their terms pass on few counts, each of many documents. A term can be among the k that set a source apart most only if fewer than k terms
beat it in everything the ranking looks at: they are at least as frequent in the
source, at most as frequent in the language, and earlier in UTF-8 order. Each
partition keeps just those terms (a skyband), and what is left is ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.words import word_table, words_of
from tally.session import cut_lineage

BILLION = 1_000_000_000

_TERMS = word_table(digits=False)

# Distinct terms a counting task holds before it passes its counts on.
_MOST_TERMS = 300_000

# Rows compared with each other at a time, and held before a skyband is taken.
_BLOCK = 512
_PENDING = 50_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, term, the number of documents with it and of occurrences."""
    docs: dict[tuple[str, str], Counter] = {}
    uses: dict[tuple[str, str], Counter] = {}
    added = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in uses.items():
            terms = list(counts)
            in_docs = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)),
                 pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array([in_docs[t] for t in terms], pa.int64()), pa.array(list(counts.values()), pa.int64())],
                names=["lang", "source", "term", "docs", "uses"])
        docs.clear()
        uses.clear()

    for batch in batches:
        for lang, source, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                       words_of(batch.column(2), _TERMS)):
            found = uses.setdefault((lang, source), Counter())
            before = len(found)
            found.update(words)
            docs.setdefault((lang, source), Counter()).update(set(words))
            added += len(found) - before
            if added > _MOST_TERMS:
                yield from flush()
                added = 0
    yield from flush()


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, term, uses and `by_source` (source, uses) of every term that
    `min_docs` documents of its language have."""
    # Texts of one source share most of their terms. Large sources are still split.
    docs = docs.hint("rebalance", F.col("lang"), F.col("source"))
    counts = docs.mapInArrow(_count_terms, "lang string, source string, term string, docs long, uses long")
    return (counts.repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"),
                                         F.collect_list(F.struct("source", "uses")).alias("by_source"))
            .filter(F.col("docs") >= min_docs).drop("docs"))


def _first_of_equal(high: np.ndarray, low: np.ndarray, k: int) -> np.ndarray:
    """The first `k` rows of each pair of values, in their order."""
    order = np.lexsort((low, high))
    starts = np.ones(len(order), dtype=bool)
    starts[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    place = np.arange(len(order))
    return np.sort(order[place - np.maximum.accumulate(np.where(starts, place, 0)) < k])


def skyband(high: np.ndarray, low: np.ndarray, k: int) -> np.ndarray:
    """Which rows are beaten by fewer than `k` earlier ones: rows that have at
    least their `high` and at most their `low`. Rows dropped on the way need no
    counting, because k rows that beat them are still there. Most terms are rare
    and equal in both numbers, so the first `k` of equal rows are taken beforehand."""
    rows = _first_of_equal(high, low, k)
    high, low = high[rows], low[rows]
    kept = np.zeros(0, dtype=np.int64)
    for first in range(0, len(high), _BLOCK):
        block = np.arange(first, min(first + _BLOCK, len(high)))
        rivals = np.concatenate((kept, block))
        beats = (high[rivals] >= high[block, None]) & (low[rivals] <= low[block, None]) & (rivals < block[:, None])
        kept = np.concatenate((kept, block[beats.sum(axis=1) < k]))
    return rows[kept]


def _skybands(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Skybands of rows sorted by (lang, source, term), group by group."""
    def keep(table: pa.Table) -> pa.Table:
        return table.take(skyband(table["uses"].to_numpy(), table["lang_uses"].to_numpy(), k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group = None, None
        for batch in batches:
            names = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            edges = [0] + [i for i in range(1, len(names)) if names[i] != names[i - 1]] + [len(names)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                rows = pa.Table.from_batches([batch.slice(first, last - first)])
                if names[first] == group:
                    held = pa.concat_tables([held, rows])
                    if len(held) > _PENDING:
                        held = keep(held)
                else:
                    if held is not None:
                        yield from keep(held).to_batches()
                    held, group = rows, names[first]
        if held is not None:
            yield from keep(held).to_batches()
    return run


def share(uses: Column, total: Column, terms: Column) -> Column:
    """A term's frequency in parts per billion, at least 1. Decimals keep the
    product exact beyond the range of a long."""
    return F.lit(1) + F.call_function(
        "div", (uses + 1).cast("decimal(28,0)") * F.lit(BILLION).cast("decimal(10,0)"),
        (total + terms).cast("decimal(20,0)"))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare_sources(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (each other source of the language) and value, the
    distance summed over all kept terms.

    Terms that both sources have are counted by their pair of frequencies, all
    others by one frequency, so nothing is added up term by term for every pair
    of sources. There are as many pairs as rows to return.
    """
    a, b = F.col("a"), F.col("b")
    one = (terms.select("lang", F.explode("by_source").alias("a")).select("lang", "a.*")
           .groupBy("lang", "source", "uses").agg(F.count("*").alias("n")))
    both = (terms.select("lang", "by_source", F.explode("by_source").alias("a"))
            .select("lang", "a", F.explode("by_source").alias("b")).filter(a["source"] < b["source"])
            .groupBy("lang", a["source"].alias("source"), b["source"].alias("item"),
                     a["uses"].alias("uses"), b["uses"].alias("item_uses")).agg(F.count("*").alias("n")))
    both = both.unionByName(both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                                        F.col("item_uses").alias("uses"), F.col("uses").alias("item_uses"), "n"))
    mine = groups.select("lang", "source", "terms", F.col("total").alias("p_total"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("q_total"))
    zero = F.lit(0).cast("long")
    p = lambda uses: share(uses, F.col("p_total"), F.col("terms"))
    q = lambda uses: share(uses, F.col("q_total"), F.col("terms"))
    base = distance(p(zero), q(zero))
    uses, item_uses = F.col("uses"), F.col("item_uses")
    pairs = mine.join(other, "lang").filter("source <> item")
    some = pairs.filter("terms > 0")
    value = lambda v: (v.cast("decimal(20,0)") * F.col("n")).cast("decimal(38,0)").alias("value")
    key = ["lang", "source", "item"]
    parts = [
        pairs.select(*key, F.lit(0).cast("decimal(38,0)").alias("value")),
        some.withColumn("n", F.col("terms")).select(*key, value(base)),
        some.join(one, ["lang", "source"]).select(*key, value(distance(p(uses), q(zero)) - base)),
        some.join(one.withColumnRenamed("source", "item"), ["lang", "item"])
        .select(*key, value(distance(p(zero), q(uses)) - base)),
        some.join(both, key).select(*key, value(distance(p(uses), q(item_uses)) - distance(p(uses), q(zero))
                                                - distance(p(zero), q(item_uses)) + base)),
    ]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total.groupBy(*key).agg(F.sum("value").cast("long").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200, text: str = "text") -> DataFrame:
    """lang, source, part, item, value and rank.

    Part `pair` compares a source with each other source of its language; part
    `term` lists the `top` terms that are more frequent in the source than in the
    language and set it apart most. Values are ranked downwards, equal ones by
    item in UTF-8 order. Terms count from `min_docs` documents of the language on.
    Null language, source and text count as ''. Texts without terms still make
    their source one to compare; without any kept term all its values are 0.
    Repeated rows count as documents of their own. An empty table gives no rows.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(""))
    docs = docs.select(blank("lang").alias("lang"), blank("source").alias("source"), blank(text).alias("text"))
    terms = cut_lineage(kept_terms(docs, min_docs))
    used = (terms.select("lang", F.col("uses").alias("lang_uses"), "term", F.explode("by_source").alias("s"))
            .select("lang", "s.source", "term", "s.uses", "lang_uses"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("lang_total"))
    groups = (docs.select("lang", "source").distinct()
              .join(used.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    groups = cut_lineage(groups)

    best = (used.sortWithinPartitions("lang", "source", "term").mapInArrow(_skybands(top), used.schema)
            .join(groups, ["lang", "source"]))
    p = share(F.col("uses"), F.col("total"), F.col("terms"))
    q = share(F.col("lang_uses"), F.col("lang_total"), F.col("terms"))
    apart = best.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top_terms = (apart.select("lang", "source", F.lit("term").alias("part"), "item",
                              distance(F.col("p"), F.col("q")).alias("value"))
                 .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))
    pairs = (_compare_sources(terms, groups)
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(order)))
    return pairs.unionByName(top_terms)
