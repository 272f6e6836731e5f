"""Tell a text's language by error-correcting output codes over letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm import textbytes as tb

UNKNOWN = "und"

# Letter trigrams are hashed to so many features; a model holds one weight for
# each of them and each bit of the codewords.
GRAMS = 8192
# Texts whose features are counted at a time.
COUNTED_ROWS = 32

# Letters as they are in lower case, bytes of non-ASCII characters as they are,
# everything else a gap between words.
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[ord("A"):ord("Z") + 1] += 32
_LETTER[:128][~np.isin(np.arange(128), np.arange(ord("a"), ord("z") + 1))
              & ~np.isin(np.arange(128), np.arange(ord("A"), ord("Z") + 1))] = 0


def gram_counts(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed letter trigrams, one row of GRAMS columns per text.
    Trigrams without a letter and those over a text's edge do not count."""
    rows = len(offsets) - 1
    if len(text) < 3:
        return np.zeros((rows, GRAMS), dtype=np.float32)
    letter = _LETTER[text]
    gram = (letter[:-2] << np.uint32(16)) | (letter[1:-1] << np.uint32(8)) | letter[2:]
    column = (gram * np.uint32(0x9E3779B1)) >> np.uint32(19)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    use = (gram > 0) & (row[:-2] == row[2:])
    return np.bincount(row[:-2][use] * GRAMS + column[use], minlength=rows * GRAMS).reshape(rows, GRAMS).astype(np.float32)


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """A codeword of +1 and -1 for every language, as far apart as can be.

    Up to six languages get every possible split into two sides; more get the
    best of several random codes with 15 bits per doubling of their number."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1.0, -1.0)
    draw = np.random.RandomState(seed)
    best, widest = None, -1
    for _ in range(50):
        code = draw.choice([-1.0, 1.0], (languages, int(np.ceil(15 * np.log2(languages)))))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        apart = code.shape[1] - code @ code.T
        nearest = apart[~np.eye(languages, dtype=bool)].min()
        if nearest > widest:
            best, widest = code, nearest
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language (-1: no letter), its probability, and how far
        the second-best codeword is behind (in loss)."""
        best = np.full(len(column), -1)
        score, lead = np.zeros(len(column)), np.zeros(len(column))
        for first, last, text, offsets in tb.text_slices(column, COUNTED_ROWS):
            grams = gram_counts(text, offsets)
            size = np.maximum(grams.sum(axis=1, keepdims=True), 1)
            # Grams overlap, so a text is as good as fewer independent ones.
            margin = np.clip(grams @ self.weights / np.sqrt(size), -30, 30)
            loss = np.log1p(np.exp(-margin[:, None, :] * self.code[None, :, :])).mean(axis=2)
            share = np.exp(-(loss - loss.min(axis=1, keepdims=True)))
            order = np.sort(loss, axis=1)
            best[first:last] = loss.argmin(axis=1)
            score[first:last] = 1 / share.sum(axis=1)
            lead[first:last] = order[:, 1] - order[:, 0] if loss.shape[1] > 1 else np.inf
            for i in np.flatnonzero(~_has_letter(text, offsets)):
                best[first + i], score[first + i], lead[first + i] = -1, 0, 0
        return best, score, lead


def _has_letter(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    plain = np.concatenate(([0], np.cumsum((_LETTER[text] > 0) & (text < 128))))[offsets]
    found = np.diff(plain) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in text[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"))
    return found


@F.arrow_udf(T.BooleanType())
def has_letter(texts: pa.Array) -> pa.Array:
    """Whether each text has a letter; null has none."""
    found = [_has_letter(text, offsets) for _, _, text, offsets in tb.text_slices(texts)]
    return pa.array(np.concatenate([np.zeros(0, dtype=bool), *found]))


def _sample(labelled: DataFrame, max_docs: int) -> DataFrame:
    """About `max_docs` documents of each language, chosen by a hash of the id;
    all of them where there are fewer. One row per language is collected."""
    rates = {row["lang"]: min(1.0, max_docs / row["count"]) for row in labelled.groupBy("lang").count().collect()}
    if not rates:
        return labelled
    rate = F.create_map(*[F.lit(x) for pair in sorted(rates.items()) for x in pair])
    return labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < rate[F.col("lang")] * 1_000_003)


def fit_languages(labelled: DataFrame, max_docs: int = 5000) -> LanguageModel:
    """Learn from (doc_id, text, lang), using whole texts of a sample of about
    `max_docs` documents per language.

    One binary classifier per bit of the codewords tells the languages with +1
    from those with -1 by the log odds of their trigrams. Trigrams are counted
    in Spark; what reaches the driver is the model's own size, one number per
    language and trigram feature.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, last, text, offsets in tb.text_slices(batch.column(0), COUNTED_ROWS):
                grams = gram_counts(text, offsets)
                for lang in set(langs[first:last]):
                    sums[lang] = sums.get(lang, 0) + grams[langs[first:last] == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            gram = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(gram)), pa.array(gram.astype(np.int32)), pa.array(total[gram])],
                names=["lang", "gram", "n"])

    known = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    rows = (_sample(known, max_docs).select("text", "lang").mapInArrow(count, "lang string, gram int, n double")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    seen = np.zeros((len(languages), GRAMS))
    seen[np.searchsorted(languages, rows["lang"]), rows["gram"]] = rows["n"]
    rate = (seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((GRAMS, 1), dtype=np.float32))
    plus, minus = code > 0, code < 0
    odds = (np.log(rate.T @ (plus / plus.sum(axis=0))) - np.log(rate.T @ (minus / minus.sum(axis=0))))
    return LanguageModel(languages, code, odds.astype(np.float32))


def language_of(text: Column, model: LanguageModel, min_lead: float = 0.05) -> Column:
    """(lang_pred, score, ambiguous) of a text read whole."""
    names = pa.array([*model.languages, UNKNOWN])

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            if model.languages:
                best, score, lead = model.predict(column)
            else:
                best, score, lead = np.full(len(column), -1), np.zeros(len(column)), np.zeros(len(column))
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(np.where(best < 0, len(model.languages), best))), pa.array(score),
                 pa.array(lead < min_lead)], names=["lang_pred", "score", "ambiguous"])

    return predict(text)


def identify_language(docs: DataFrame, learn_from: Column, min_lead: float = 0.05, max_docs: int = 5000,
                      text: str = "text") -> DataFrame:
    """`docs` with lang_pred, score (0 to 1) and ambiguous, replacing columns of
    those names.

    Learns from the rows of `docs` for which `learn_from` holds and `lang` is
    known, then reads every text whole. A text's trigrams give each bit of a
    codeword with a margin; the language whose codeword loses least over all
    bits is the prediction. It is ambiguous when the next codeword loses less
    than `min_lead` more, as texts in two languages or in none do.

    A text that is null or has no letter gets `und`, score 0, and is
    ambiguous; so does every text if there is no language to learn. Repeated
    rows are predicted each. An empty table gives no rows.
    """
    model = fit_languages(docs.filter(learn_from).select("doc_id", F.col(text).alias("text"), "lang"), max_docs)
    return (docs.withColumn("__found", language_of(F.col(text), model, min_lead))
            .withColumns({c: F.col("__found")[c] for c in ("lang_pred", "score", "ambiguous")}).drop("__found"))


def with_a_language(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text is in some language; those without a
    letter go. Learns from all rows with a known `lang`; if there is none, every
    text with a letter stays."""
    model = fit_languages(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.filter(has_letter("text"))
    return docs.filter(language_of(F.col("text"), model)["lang_pred"] != UNKNOWN)
