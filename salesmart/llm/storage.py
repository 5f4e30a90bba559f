"""Intermediate tables of the text operators."""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.workspace import new_work_dir

Batch = TypeVar("Batch")

#: What separates words: the space and the control characters from tab to carriage return.
SPACES = r"\x20\x09-\x0D"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files that outlive any executor, and nothing before them is
    computed twice.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def freeing(batches: Iterator[Batch]) -> Iterator[Batch]:
    """The same batches; what earlier ones took is given back to the system in between.

    Arrow keeps freed memory for itself, and Spark keeps Python workers for later stages, so an
    executor would hold the most that each of its workers ever needed.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so once the application has let go of the data frames behind them and collected its
    garbage, which may be half an hour away; a job with several large shuffles would hold all of
    them until then.
    """
    gc.collect()
    for _ in range(2):  # the first only lets go of what still refers to the shuffles
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL, empty and blank texts."""
    inner = F.regexp_replace(text, rf"^[{SPACES}]+|[{SPACES}]+$", "")
    words = F.size(F.split(inner, rf"[{SPACES}]+"))
    return F.when(F.coalesce(inner, F.lit("")) == "", 0).otherwise(words).cast("long")


def row_key(docs: DataFrame, id_col: str) -> Column:
    """Text that tells the rows of ``docs`` apart, even where ids repeat or are missing.

    Only rows that are equal in every column share it. It sorts whole ids from 0 by size, and
    missing ones last.
    """
    name = F.coalesce(F.lpad(F.col(id_col).cast("string"), 20, "0"), F.lit("~"))
    return F.concat(name, F.lit(":"), F.hex(F.xxhash64(*docs.columns)))


def without_rows(docs: DataFrame, key: Column, gone: DataFrame, label: str) -> DataFrame:
    """``docs`` without the rows whose ``key`` stands in the one column of ``gone``.

    The list is written first. Spark then knows its size: a short list is broadcast and no text
    moves; a long one is joined by shuffling.
    """
    listed = stored(gone.toDF("_gone").distinct(), label)
    return docs.join(listed, key == F.col("_gone"), "left_anti")
