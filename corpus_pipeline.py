"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. Its result is written to the shared work folder
and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.line_quality import good_documents
from marketlens.llm.near_copies import keep_one_of_each_group
from marketlens.llm.packing import pack_documents
from marketlens.llm.repeats import remove_repeats
from marketlens.llm.secret_scan import new_ledger, without_secrets
from marketlens.llm.tables import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def as_documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with ``n_chars`` brought up to date; NULL where there is no text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, source_dir, "labels")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each_group(docs).select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages that an earlier document has too, and documents of which nothing is left."""
    rest = remove_repeats(docs)
    emptied = (F.col("n_removed") > 0) & (F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) == "")
    return as_documents(rest.filter(~F.coalesce(emptied, F.lit(False))))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put a placeholder where a secret was."""
    return as_documents(without_secrets(docs, new_ledger(spark)))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a sequence of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
