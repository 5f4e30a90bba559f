"""Repeatable surrogate keys.

Ids number the rows 1..n in ascending order of the given columns, NULLs first, text by code
point. A global ``row_number`` would pull every row into one task, so the numbering is built
from a range-partitioned sort instead:

1. range-partition on the columns and sort inside each partition, so partition ``p`` holds a
   contiguous slice of the global order;
2. note each row's partition and its position inside it, and materialise that once with a
   reliable checkpoint, because range bounds are sampled and a second evaluation could cut the
   slices elsewhere;
3. count the rows per partition (one small row per partition), turn the counts into offsets
   and add each row's offset to its position.

Only the per-partition counts ever meet in one place; their size is the number of partitions.

Equal rows would all fall into one range. Where rows may repeat, each one gets a number first, which
is stored so that it stays the same, and ranges can then end between equal rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.workspace import ensure_checkpoint_dir

_PART = "_key_partition"
_POS = "_key_position"
_COUNT = "_key_count"
_OFFSET = "_key_offset"
_TWIN = "_key_twin"


def digest(*columns: Column) -> Column:
    """32 hex digits that are equal exactly when all values are: NULL equals NULL and nothing else.

    A join, grouping or shuffle by this short key moves no wide text. The digits are half a SHA-256 of
    the values after the list of their lengths.
    """
    texts = [c.cast("string") for c in columns]
    sizes = [F.coalesce(F.octet_length(t).cast("string"), F.lit("-")) for t in texts]
    whole = F.concat(F.concat_ws(",", *sizes), F.lit(":"), F.concat_ws("", *texts))
    return F.substring(F.sha2(whole, 256), 1, 32)


def lookup_key(values: Sequence[Column], needed: Sequence[Column]) -> Column:
    """A short key to join on: equal exactly when ``values`` are, NULL to NULL.

    A row with a NULL among ``needed`` matches nothing. It gets a key of its own, since rows with
    equal keys would all go to one task.
    """
    findable = F.lit(True)
    for value in needed:
        findable = findable & value.isNotNull()
    alone = F.encode(F.monotonically_increasing_id().cast("string"), "utf-8")
    return F.when(findable, F.unhex(digest(*values))).otherwise(alone)


def with_surrogate_key(
    df: DataFrame, order_by: Sequence[str], name: str = "id", repeated: bool = False
) -> DataFrame:
    """Return ``df`` with a leading ``name`` column numbering the rows in ``order_by`` order.

    The columns should identify a row (the dimensions are distinct on them); ties are numbered
    in an arbitrary order. With ``repeated``, rows that share them are spread over several tasks.
    The result is materialised in the session's checkpoint folder.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    rows = df
    if repeated:
        rows = df.withColumn(_TWIN, F.monotonically_increasing_id()).checkpoint()
        keys.append(F.col(_TWIN).asc())
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    part = F.spark_partition_id()
    positioned = ranged.select(
        "*",
        part.alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(_POS),
    ).checkpoint(eager=True)

    counts = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    ordered = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum(_COUNT).over(ordered), F.lit(0)).alias(_OFFSET)
    )
    # One row per partition of ``positioned``: its size is bounded by the partition count.
    numbered = positioned.join(F.broadcast(offsets), _PART)
    return numbered.select(
        (F.col(_OFFSET) + F.col(_POS) + 1).cast("long").alias(name),
        *[F.col(c) for c in df.columns],
    )
