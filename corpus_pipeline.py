"""A training corpus from raw documents, in stages that each read what the last one wrote.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame. All but
the last return the columns of documents, further ones of any name included; the last
returns token ids. Null texts count as empty. Repeated rows are judged alike, and one of
them stays. A null source or language is a category of its own. Empty tables pass through.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import bpe_words, mixture, ngram_join, secrets_scan, toxic_spans
from streamtally.llm.work import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half, learned from all labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxic_spans.score_toxicity(docs, labels).where("toxicity.score < 0.5").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the first in the stored order."""
    # doc_id may repeat or be null; row numbers follow the partitions of a read, so they are written once
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    classes = ngram_join.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    first = classes.where("doc_id = class_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    found = secrets_scan.find_secrets(docs)
    clean = found.withColumn("text", secrets_scan.redact(F.col("text"), F.col("secret_spans")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def sample_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their target shares of tokens."""
    return mixture.mix_sources(docs).where("mix.sampled").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and what they decode to, with the vocabulary in the folder TOKENIZER_DIR."""
    return bpe_words.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe_words.VOCABULARY))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", sample_mixture),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
