"""Turn a `documents` table into token ids for training, stage by stage.

    run(spark, folder)     all stages over <folder>/documents.parquet

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents, so a lost executor
costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import bpe, exact, language, mixing, near
from tally.session import run_dir


def drop_texts_without_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in a language stay: null, empty and letterless
    texts go, all others are kept. An empty table stays empty."""
    return language.with_a_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts (A-Z lower-cased, null like empty) the one
    with the largest doc_id stays, once even if its row is repeated."""
    return exact.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group sharing 80% of its five-word phrases stays.
    Texts without words are in no group and stay."""
    return near.one_of_each_group(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources weigh 5, 2, 1 in turn in a mix of 150% of the words; none is
    repeated more than twice. A document stands there as often as it is taken.
    A null source is one of its own; null and empty texts have no words and
    come with their source's whole repetitions. An empty table gives no rows."""
    return mixing.mixed_documents(docs, lambda sources: mixing.cyclic_weights(sources, (5, 2, 1)),
                                  share=1.5, max_epochs=2.0)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the tokenizer in the folder TOKENIZER_DIR
    names, and whether they decode to the text they came from. Null and empty
    texts have no ids; repeated rows are encoded each."""
    coded = bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").alias("n_tokens"),
                        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language", drop_texts_without_language),
    ("exact_copies", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents; the output of each stays below the
    session's shared folder, in a folder of this run."""
    out = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
