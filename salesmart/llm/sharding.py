"""Deal documents into shards that all have the corpus's mixture of sources.

Each source's documents are shuffled by a seeded hash and ranked. Sorted by fractional rank
(rank over the source's size), the sources interleave in proportion, so every stretch of that
order has the same mixture; it is cut into shards whose row counts differ by one at most.

No rank comes from one big sort. Rows fall into many small hash buckets; a row's rank is its
place in its bucket plus the rows of the buckets before it. The same is done again with
buckets of fractional rank for the order over all sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

_BUCKET_ROWS = 2048


def _numbered(df: DataFrame, group: list[str], bucket: str, order: list, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0, by bucket first and by ``order`` inside it."""
    keys = [*group, bucket]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    before = (
        Window.partitionBy(*(group or [F.lit(0)]))
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = counts.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    placed = df.withColumn("_place", inside).join(starts, same)
    return placed.withColumn(name, F.col("_start") + F.col("_place")).drop(
        "_place", "_start", *[f"_{k}" for k in keys]
    )


def interleave(
    docs: DataFrame,
    shards: int,
    columns: dict[str, Column],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 29,
) -> DataFrame:
    """Assign every row a ``shard`` (0 to ``shards`` - 1) and a gapless ``slot`` inside it.

    ``columns`` (name to expression) is what the result carries besides ``id``, ``shard`` and
    ``slot``: sizes and checksums, or a struct of all columns when shards are to be written.

    A NULL source is a source of its own; NULL ids and texts are dealt like any others. Rows
    that repeat in id and text are interchangeable. With fewer rows than shards, some shards
    stay empty. An empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            F.struct(
                F.col(id_col).alias("id"), *[c.alias(name) for name, c in columns.items()]
            ).alias("row"),
            F.col(source_col).alias("source"),
            F.col(id_col).alias("tie"),
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 1
            ).alias("hash"),
        ),
        "shard-rows",
    )
    total = rows.count()
    buckets = max(1, total // _BUCKET_ROWS)

    def bucket_of(share: Column) -> Column:
        return F.least(F.floor(share * buckets), F.lit(buckets - 1))

    by_hash = rows.withColumn("bucket", bucket_of(F.col("hash") / float(2**63)))
    ranked = _numbered(by_hash, ["source"], "bucket", ["hash", "tie"], "rank").drop("bucket")
    sizes = rows.groupBy(F.col("source").alias("of")).agg(F.count(F.lit(1)).alias("of_rows"))
    shared = ranked.join(sizes, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "share", (F.col("rank") + 0.5) / F.col("of_rows")
    )
    by_share = shared.withColumn("stretch", bucket_of(F.col("share")))
    placed = _numbered(by_share, [], "stretch", ["share", "source"], "place")
    shard = F.floor(F.col("place") * shards / max(total, 1))
    # The first place of shard s is the smallest p with p * shards >= s * total.
    first = F.ceil(shard * total / shards)
    return placed.select(
        "row.*", shard.cast("int").alias("shard"), (F.col("place") - first).alias("slot")
    )


def write_shards(docs: DataFrame, shards: int, path: str, **names: str) -> None:
    """Write ``docs`` as one folder per shard (``shard=0``, ...).

    A large shard is several files; read in the order of their names they hold its rows in slot
    order. The folder's name replaces a column of ``docs`` called ``shard``.
    """
    whole = interleave(docs, shards, {"doc": F.struct("*")}, **names)
    ordered = whole.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"]
    ordered.select(*kept, "shard").write.partitionBy("shard").parquet(path)
