"""Turn delivered documents into packed training sequences.

The stages run one after another; each reads what the one before it wrote, so a run that breaks
off loses only the stage it was in.

Any column may be NULL, texts may be empty or very long, and ids may repeat or be missing: rows that
share an id are told apart by the rest of them. Documents without letters go in the first stage, and
an empty table gives no sequences. Further columns are carried along up to the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import exact_dedup, language, mixing, near_dedup, packing
from salesmart.llm.queries import word_tokenizer
from salesmart.llm.storage import row_key, stored, without_rows


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language stays in doubt.

    The declared language and the usual languages of the source count besides the text.
    """
    key = row_key(docs, "doc_id")
    found = language.identify(
        docs.withColumn("row_key", key),
        "row_key",
        text=F.col("text"),
        declared=F.col("lang"),
        host=F.col("source"),
        suffix=F.lit(None).cast("string"),
    )
    return without_rows(docs, key, found.where("NOT accepted").select("id"), "rejected")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs, shingle=3, radius=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that sources meet their weights."""
    return mixing.take_mix(docs, weights=(5, 2, 1), cap=3)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens.

    Documents that the mix repeats have a ``copy`` number each, and no sequence holds one twice.
    """
    pieces = packing.pack_documents(docs, word_tokenizer(), size=2048, copies_apart=True)
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_languages),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
