"""Judge text quality by rules that vote, weighed by how far they can be trusted."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm import textbytes as tb
from tally.session import cut_lineage

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_CAPITAL = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_IS_MARK = np.isin(np.arange(256), list(b"!?#*$%&|<>=+_{}[]\\/~^@"))
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80
_WINDOW = 3


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: does its row hold it twice or more, and earlier than here?"""
    key = tb.mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, dtype=bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    again, twice = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    again[order] = same[:-1]
    twice[order] = same[:-1] | same[1:]
    return twice, again


def text_features(column: pa.Array) -> pa.StructArray:
    """The counts named in FEATURES for every text of an Arrow batch."""
    parts = [np.zeros((0, len(FEATURES)), dtype=np.int64)]
    for first, last, text, offsets in tb.text_slices(column):
        starts, _, first_word = tb.word_bounds(text, offsets)
        words = np.diff(first_word)
        inside = ~tb.SPACE[text]
        hashes = tb.run_hashes(text, starts)
        row_of_word = np.repeat(np.arange(last - first), words)
        window = np.flatnonzero(first_word[row_of_word + 1] - np.arange(len(starts)) >= _WINDOW)
        repeated = np.zeros(len(starts), dtype=bool)
        if len(window):
            triple = sum(hashes[window + k] * np.uint64(2 * k + 3) for k in range(_WINDOW))
            found = window[_repeats(tb.mix(triple), row_of_word[window])[0]]
            for k in range(_WINDOW):
                repeated[found + k] = True
        breaks = np.flatnonzero(text == 0x0A) + 1
        line = np.union1d(offsets[:-1], breaks[breaks < len(text)]).astype(np.int64) if len(text) else np.zeros(0, int)
        line = line[line < len(text)]
        worded = np.diff(np.searchsorted(starts, np.append(line, len(text)))) > 0
        line_hash = tb.run_hashes(text, line, tb.LINE_BYTE)[worded]
        line_row = (np.searchsorted(offsets, line, side="right") - 1)[worded]
        again = _repeats(line_hash, line_row)[1]
        parts.append(np.stack([
            words,
            _per_row(inside & _STARTS_CHAR[text], offsets),
            _per_row(_IS_SYMBOL[text], offsets),
            np.bincount(line_row[again], minlength=last - first),
            np.bincount(row_of_word[repeated], minlength=last - first),
            _per_row(_IS_CAPITAL[text], offsets),
            _per_row(_IS_MARK[text], offsets)], axis=1))
    counts = np.concatenate(parts)
    return pa.StructArray.from_arrays([pa.array(counts[:, i]) for i in range(len(FEATURES))], names=list(FEATURES))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in FEATURES]))
def _features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        yield text_features(column)


@dataclass(frozen=True)
class Vote:
    """A rule on the counts: votes good or bad where one of them holds, else abstains."""
    name: str
    good: str
    bad: str


VOTES = (
    Vote("word_length", "word_chars between 3 * n_words and 8 * n_words",
         "word_chars < 2.5 * n_words or word_chars > 12 * n_words"),
    Vote("symbols", "100 * n_symbols < n_words", "10 * n_symbols > n_words"),
    Vote("marks", "100 * n_marks < 2 * n_words", "4 * n_marks > n_words"),
    Vote("capitals", "100 * n_capitals < 10 * word_chars", "100 * n_capitals > 30 * word_chars"),
    Vote("lines", "false", "n_dup_lines > 2"),
    Vote("repeats", "100 * n_repeat_words < 5 * n_words", "100 * n_repeat_words > 20 * n_words"),
)


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability of good quality for every vote pattern.

    `votes` has a row per pattern and a column per rule (1 good, -1 bad, 0
    abstained); `counts` says how many documents voted so. Expectation
    maximisation of a model in which every rule votes independently given the
    hidden quality. It begins from the balance of votes, so a good class stays
    the one that most votes call good; one document of each kind is added to
    every count, so no vote is ever certain.
    """
    belief = 1 / (1 + np.exp(-votes.sum(axis=1)))
    kinds = np.stack([votes == v for v in (-1, 0, 1)], axis=2)
    for _ in range(rounds):
        weight = np.stack([(1 - belief) * counts, belief * counts])
        seen = np.einsum("cp,prk->crk", weight, kinds) + 1
        rate = seen / seen.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        score = np.log(prior)[:, None] + np.einsum("prk,crk->cp", kinds, np.log(rate))
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -700, 700)))
        if np.abs(new - belief).max(initial=0) < 1e-9:
            break
        belief = new
    return belief


def judge_quality(docs: DataFrame, base_failed: Column, min_quality: float = 0.5,
                  votes: tuple[Vote, ...] = VOTES, text: str = "text") -> DataFrame:
    """doc_id, the counts of FEATURES, base_failed, quality and kept.

    `base_failed` (over those counts) rejects a document outright. The others
    are judged together: each rule votes good or bad or abstains, how far every
    rule can be trusted is estimated from how the votes of all documents agree,
    and a document stays when its quality, the probability that it is good, is
    at least `min_quality`. Only the number of documents per vote pattern (3 to
    the number of rules at most) goes to the driver.

    Null, empty and blank texts have no words and all counts 0. Repeated rows
    vote each. An empty table gives no rows.
    """
    counted = docs.select("doc_id", _features(F.col(text)).alias("f")).select("doc_id", "f.*")
    ballot = [F.when(F.expr(v.bad), -1).when(F.expr(v.good), 1).otherwise(0) for v in votes]
    judged = cut_lineage(counted.withColumn("base_failed", base_failed).withColumn("votes", F.array(*ballot)))
    tally = judged.filter("not base_failed").groupBy("votes").count().collect()
    pattern = np.array([row["votes"] for row in tally], dtype=int).reshape(len(tally), len(votes))
    quality = fit_votes(pattern, np.array([row["count"] for row in tally], dtype=float))
    known = docs.sparkSession.createDataFrame(
        [(row["votes"], float(q)) for row, q in zip(tally, quality)], "votes array<int>, quality double")
    return (judged.join(F.broadcast(known), "votes", "left")
            .withColumn("quality", F.when(F.col("base_failed"), 0.0).otherwise(F.col("quality")))
            .select("doc_id", *FEATURES, "base_failed", "quality",
                    (~F.col("base_failed") & (F.col("quality") >= min_quality)).alias("kept")))
