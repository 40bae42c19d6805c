"""The corpus pipeline: from raw documents to token ids.

``STAGES`` names its steps in order.  Each takes ``(spark, docs, folder)`` and returns
the rows that it keeps; every result is written as Parquet and read back as the next
step's input, so a failed run can go on from the last finished step.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflux.llm import bpe, decontaminate, near_join, pii, quality
from postflux.llm.common import stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal or near-equal ones."""
    return near_join.keep_one(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a phrase of the benchmark table."""
    return decontaminate.clean_only(docs, table(spark, folder, "benchmark"))


def private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data.

    ``PII_KEY`` holds the secret key.  Without it each run draws a key that nobody keeps, so
    surrogates can't be undone, and differ from those of other runs.
    """
    replaced = pii.pseudonymise(docs, os.environ.get("PII_KEY") or secrets.token_hex(16)).drop("entities")
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as token ids of the tokenizer in ``$TOKENIZER_DIR``."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), definition)
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("private data", private_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
