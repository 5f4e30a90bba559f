"""Bring each document together with the one that follows it by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from salesmart.operators.keys import with_surrogate_key

_ROWS = 2048
_MOST_BUCKETS = 1 << 18
_QUANTILES = 64


def _id_bucket(docs: DataFrame, id_col: str) -> Column:
    """An expression that cuts the ids into ranges of about ``_ROWS`` rows."""
    ids = docs.select(F.col(id_col).cast("double").alias("id")).where("id IS NOT NULL")
    count = ids.count()
    steps = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    bounds = sorted(set(ids.approxQuantile("id", steps, 0.2 / _QUANTILES))) or [0.0]
    if len(bounds) == 1:
        return F.lit(0).cast("long")
    parts = max(1, min(count // _ROWS, _MOST_BUCKETS) // (len(bounds) - 1))
    at = F.col(id_col).cast("double")
    stretch = sum((at > b).cast("int") for b in bounds[1:-1])
    low = F.element_at(F.array(*map(F.lit, bounds[:-1])), stretch + 1)
    high = F.element_at(F.array(*map(F.lit, bounds[1:])), stretch + 1)
    inside = F.floor((at - low) / (high - low) * parts)
    return stretch * parts + F.greatest(F.lit(0), F.least(inside, F.lit(parts - 1)))


def number_rows(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame | None]:
    """Give each row of ``docs`` a whole number of its own in the order of the ids.

    Returns ``place`` and ``text``, and the ``id`` of each ``place``. Where ids are whole numbers and
    none repeats or is missing, they are the places already and the second part is None.
    """
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if isinstance(kind, IntegralType):
        unclear = rows.groupBy("id").count().where("count > 1 OR id IS NULL")
        if unclear.isEmpty():
            return rows.withColumnRenamed("id", "place"), None
    numbered = with_surrogate_key(rows, ["id", "text"], name="place", repeated=True)
    return numbered.select("place", "text"), numbered.select("place", "id")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text``, ``next_id`` and ``next_text``: the document with the next smaller id.

    The document with the smallest id is followed by the one with the largest. Rows without an
    id are left out; ids must not repeat. NULL texts count as empty.

    Ids are cut into many ranges. The first document of each range also visits the range before
    it, where it comes last, so every document finds the next one in its own range and each text
    moves once.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        _id_bucket(docs, id_col).alias("bucket"),
    )
    heads = rows.groupBy("bucket").agg(F.max("id").alias("head"))
    in_turn = Window.partitionBy(F.lit(0)).orderBy(F.desc("bucket"))
    whole = in_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    visits = heads.select(
        "head", F.coalesce(F.lag("bucket").over(in_turn), F.last("bucket").over(whole)).alias("to")
    )
    # One row per range, at most _MOST_BUCKETS of them.
    placed = rows.join(F.broadcast(visits), F.col("id") == F.col("head"), "left")
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("visits"))
    visit = F.struct(F.col("to").alias("bucket"), F.lit(True).alias("visits"))
    stays = F.when(F.col("to").isNull(), F.array(own)).otherwise(F.array(own, visit))
    order = Window.partitionBy("bucket").orderBy("visits", F.desc("id"))
    return (
        placed.select("id", "text", F.explode(stays).alias("stay"))
        .select("id", "text", "stay.*")
        .withColumn("next_id", F.lead("id").over(order))
        .withColumn("next_text", F.lead("text").over(order))
        .where(~F.col("visits"))
        .select("id", "text", "next_id", "next_text")
    )
