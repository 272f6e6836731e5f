"""The corpus operators applied to a folder of tables, with production parameters.

Every job takes (spark, folder), reads `<folder>/documents.parquet` or
`<folder>/pages.parquet` whole, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (bpe, divergence, exact, importance, language, lines, mixing, near, phrases, quality, repeats,
                       shards, urls)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts that a mix of 150% of the corpus takes from each document:
    sources weigh 5, 2, 1 in turn and are repeated twice at most."""
    weigh = lambda sources: mixing.cyclic_weights(sources, (5, 2, 1))
    return (mixing.mix_sources(_documents(spark, folder), weigh, share=1.5, max_epochs=2.0)
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents dealt into 24 shards by their ids."""
    return (shards.shard_rows(_documents(spark, folder), 24)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays of each."""
    return exact.exact_copies(_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word phrases."""
    return near.near_duplicates(_documents(spark, folder), percent=85)


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because five or more documents share them."""
    return (lines.drop_shared_lines(_documents(spark, folder), min_docs=5, min_chars=40)
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes each document loses because an earlier one has the same 50 in a row."""
    return (repeats.remove_repeats(_documents(spark, folder), length=50)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a
    known one; the fifth chosen by doc_id is held out to measure accuracy."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = _documents(spark, folder).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return (language.identify_language(docs, ~F.col("held_out") & F.col("doc_id").isNotNull())
            .select("doc_id", "held_out", "lang_pred", "score", "ambiguous"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether its quality lets it stay.
    Documents under 50 words or made of repeated phrases for more than half fail
    outright."""
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (quality.judge_quality(_documents(spark, folder), failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "quality"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the
    text they decode to, with the tokenizer in the folder TOKENIZER_DIR names."""
    coded = bpe.tokenize(_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


URL_RULES = [
    urls.UrlRule("allow", "com"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
]


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every web page by url rules, else by its host's standing."""
    return urls.judge_pages(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def _test_items(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw 5% of the documents of 20 words and more, those most like the
    benchmark texts first in line."""
    return importance.draw_like_target(_documents(spark, folder), _test_items(spark, folder), percent=5)


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the 200 terms that
    set each of them apart most."""
    return divergence.audit_sources(_documents(spark, folder), min_docs=3, top=200)


def find_benchmark_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark text."""
    found = phrases.find_test_items(_documents(spark, folder), _test_items(spark, folder), length=10)
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
