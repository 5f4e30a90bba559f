"""Ranks and medians from counts per value, without a single-task window or a list per group.

Rows are first counted per distinct value, which Spark combines inside each task. The counts are put
in order over all tasks, and every value learns how many rows come before it. A group that holds a
third of all rows is spread over tasks like the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.workspace import ensure_checkpoint_dir

_PART = "_rank_partition"
_OFFSET = "_rank_offset"


def running_total(rows: DataFrame, order_by: Sequence[str], amount: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over all rows before this one, 0 for the first.

    Rows are ordered by ``order_by``, NULLs first, which must tell them apart. Each task adds up a
    range of them; only one sum per task meets in one place. The ranges are stored in the session's
    checkpoint folder, because a second run could cut them elsewhere.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = rows.repartitionByRange(*keys).withColumn(_PART, F.spark_partition_id()).checkpoint()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(_PART).agg(F.sum(amount).alias("_sum"))
    offsets = sums.select(
        _PART, F.coalesce(F.sum("_sum").over(before.orderBy(_PART)), F.lit(0)).alias(_OFFSET)
    )
    inside = F.coalesce(F.sum(amount).over(before.partitionBy(_PART).orderBy(*keys)), F.lit(0))
    # One row per partition of ``ranged``: its size is bounded by the partition count.
    placed = ranged.withColumn(name, inside).join(F.broadcast(offsets), _PART)
    return placed.select(*rows.columns, (F.col(name) + F.col(_OFFSET)).alias(name))


def medians(counts: DataFrame, keys: Sequence[str], value: str, rows: str) -> DataFrame:
    """The exact median of each group as ``median``, from the number of ``rows`` per group and value.

    NULL values don't count; a group without others has no row. An even number of rows gives the mean
    of the two in the middle.
    """
    known = counts.where(F.col(value).isNotNull()).select(*keys, value, rows)
    placed = running_total(known, [*keys, value], rows, "_before")
    groups = placed.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.min("_before").alias("_start"), F.sum(rows).alias("_size")
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    first = F.col("_before") - F.col("_start")

    def holds(place: Column) -> Column:
        return (first <= place) & (place < first + F.col(rows))

    low, high = F.expr("(_size - 1) div 2"), F.expr("_size div 2")
    middle = placed.join(groups, same).where(holds(low) | holds(high))
    number = F.col(value).cast("double")
    return middle.groupBy(*keys).agg(((F.min(number) + F.max(number)) / 2).alias("median"))


def fifths(rows: DataFrame, value: str) -> Column:
    """A score from 1 to 5 for ``value``, larger values being better, as a column over ``rows``.

    It is 1 plus the whole part of five times the share of rows with a strictly smaller value. Scores
    only change at four values at most, so these are looked up once and no row is joined.
    """
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    total = rows.count()
    placed = running_total(counts, [value], "_rows", "_smaller")
    level = F.expr(f"CAST(1 + 5 * _smaller div {max(total, 1)} AS INT)")
    starts = placed.groupBy(level.alias("level")).agg(F.min(value).alias("least")).collect()
    score = F.lit(1)
    for start in sorted(starts, key=lambda s: s.level):
        score = F.when(F.col(value) >= F.lit(start.least), start.level).otherwise(score)
    return score
