"""Draw the documents that look most like a target set (importance resampling).

Every run of one to three words is a feature, hashed into a bucket. A bucket's
gain is the log ratio of its share in the target to its share in the corpus, and
a document's weight is the sum of the gains of its features. Adding Gumbel noise
to the weights and keeping the highest scores draws documents without
replacement, in proportion to their importance.

Weights are exact integers from bit-sliced sums. The bucket counts of a document
are held as bit planes, one bit a bucket: plane i has the bits worth 2^i. So are
the sizes of the positive and the negative gains. Then a weight is the sum over
pairs of planes of 2^(i+j) times the number of bits set in both.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.columns import number_rows
from tally.llm.words import word_table, words_of
from tally.session import cut_lineage

BUCKETS = 10_000
LONGEST_RUN = 3

_WORDS = word_table(digits=True)

# Words of one text whose features are hashed at a time.
_STRETCH = 1 << 18

# Documents whose bit planes are combined at a time.
_BLOCK = 64


def feature_counts(words: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket is hit by the runs of one to three words, joined
    by a space. A run's checksum continues that of the run one word shorter."""
    total = np.zeros(buckets, dtype=np.int64)
    for first in range(0, len(words), _STRETCH):
        part = words[first:first + _STRETCH + LONGEST_RUN - 1]
        sums = list(map(crc32, part[:_STRETCH]))
        spaced = [b" " + word for word in part]
        hashes = list(sums)
        for later in range(1, LONGEST_RUN):
            sums = list(map(crc32, spaced[later:], sums))
            hashes += sums
        total += np.bincount(np.array(hashes, dtype=np.int64) % buckets, minlength=buckets)
    return total


def bit_planes(counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(i, rows, plane) for every bit i of a (rows x buckets) table of counts:
    the rows that have the bit anywhere, and its packed bits for those rows."""
    width = -(-counts.shape[1] // 64) * 64
    row, bucket = np.nonzero(counts)
    value = counts[row, bucket]
    for bit in range(int(value.max(initial=0)).bit_length()):
        has = (value >> bit & 1).astype(bool)
        if not has.any():
            continue
        rows, at = np.unique(row[has], return_inverse=True)
        flags = np.zeros((len(rows), width), dtype=np.uint8)
        flags[at, bucket[has]] = 1
        yield bit, rows, np.packbits(flags, axis=1).view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(signed power of two, packed bits) of the positive and negative gains."""
    return [(sign << bit, plane[0])
            for sign in (1, -1)
            for bit, _, plane in bit_planes(np.maximum(sign * gains, 0)[None, :])]


def sliced_weights(counts: np.ndarray, gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The sum of count times gain for every row of `counts`, exactly."""
    weights = np.zeros(len(counts), dtype=np.int64)
    for bit, rows, plane in bit_planes(counts):
        for power, gain in gains:
            weights[rows] += np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) * (power << bit)
    return weights


def _bucket_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for words in words_of(batch.column(0), _WORDS):
            total += feature_counts(words)
    hit = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], names=["bucket", "n"])


def bucket_totals(texts: DataFrame, text: str) -> np.ndarray:
    """Features of all texts by bucket. Every task sums its own texts, so at
    most BUCKETS rows a task are shuffled and BUCKETS rows reach the driver."""
    sums = (texts.select(text).mapInArrow(_bucket_totals, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(BUCKETS, dtype=np.int64)
    for row in sums:
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 ln(target share / corpus share)) of each bucket, every bucket
    counted once more than it is hit."""
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float((t + 1) * (all_corpus + BUCKETS))
                                                / float((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _weigh(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = gain_planes(gains)
        for batch in batches:
            n_words, n_features, weights, block = [], [], [], []
            for words in words_of(batch.column(1), _WORDS):
                block.append(feature_counts(words))
                n_words.append(len(words))
                n_features.append(int(block[-1].sum()))
                if len(block) == _BLOCK:
                    weights.append(sliced_weights(np.stack(block), planes))
                    block = []
            if block:
                weights.append(sliced_weights(np.stack(block), planes))
            weight = np.concatenate(weights) if weights else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"])
    return weigh


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """floor(1000 g) for a Gumbel draw g that the seed and the id fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(2.0 ** 32))))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, seed: int = 42,
                     text: str = "text") -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document.

    Of the documents with at least `min_words` words, `percent` in a hundred
    (rounded down) with the highest scores are drawn and ranked from 1, equal
    scores by smaller doc_id; the others have no rank. Null and empty texts have
    no features and weight 0. A null doc_id has no score and is never drawn.
    Repeated rows count each. An empty target makes rare features gain; an empty
    table gives no rows.
    """
    gains = bucket_gains(bucket_totals(docs, text), bucket_totals(target, text))
    weighed = docs.select("doc_id", F.col(text)).mapInArrow(
        _weigh(gains), docs.select("doc_id").schema.add("n_words", "long").add("n_features", "long").add("weight", "long"))
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    open_ = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    scored = cut_lineage(weighed.select("doc_id", "n_features", "weight", score.alias("score"), open_.alias("open")))
    drawn = scored.filter("open").count() * percent // 100
    # Range partitions hold the order; their sizes turn places inside them into ranks.
    order = [F.desc("open"), F.desc("score"), F.asc("doc_id")]
    dealt = cut_lineage(scored.repartitionByRange(*order).withColumn("cell", F.spark_partition_id())
                        .withColumn("all", F.lit(0)))
    return (number_rows(dealt, ["all"], "cell", order, "place")
            .select("doc_id", "n_features", "weight", "score",
                    F.when(F.col("open") & (F.col("place") < drawn), F.col("place") + 1).alias("rank")))
