"""Exact deduplication through an extendible-hash index on shared files.

A text's 64-bit hash is its key. The index keeps one entry per distinct text in buckets, each a range
of keys given by their leading bits. A directory maps a longer run of leading bits to buckets: a
bucket with too many rows is split by one more bit, and when a split needs more bits than the
directory has, the directory doubles. Buckets that are not overfull stay as they are, so several
slots of the directory may point to one bucket.

The directory is built from counts of keys, before any text moves. Each text is then sent to the
task that owns its bucket, and compared there with the texts of the same key, byte by byte, so a hash
collision never merges two texts. No split helps against many copies of one text. Such a bucket is a
chain of pages of bounded size; each page finds its own copies, and the few entries left of all pages
are put together by their digests.

Whoever only wants the copies gone needs no entries: the rows themselves go to their buckets, and the
buckets hand out one row of each text. Texts then move once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.plans.workspace import new_work_dir

#: Rows that a bucket or a page holds at least before it is split.
BUCKET_ROWS = 4096
#: Buckets for each task that owns some, if texts are evenly spread.
_PER_OWNER = 4


def _leading(key: Column, bits: int) -> Column:
    """The first ``bits`` (at most 32) of a 64-bit key."""
    return F.shiftright(F.shiftrightunsigned(key, 32), 32 - bits)


def directory(keys: DataFrame, bucket_rows: int) -> tuple[DataFrame, int]:
    """Split overfull buckets by doubling; return the slots and the number of leading bits.

    One row per used slot of the directory: ``slot``, its bucket as ``depth`` (bits that its keys
    share) and ``prefix`` (those bits), and ``pages``, more than 1 where no split was enough.
    """
    total = keys.count()
    # With even hashes every bucket fits at this depth; three doublings more absorb unevenness.
    bits = min(32, max(0, math.ceil(math.log2(max(1, total / bucket_rows)))) + 3)
    slots = keys.groupBy(_leading(F.col("key"), bits).alias("slot")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    levels = slots.select(
        "slot", "rows", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")
    ).withColumn("prefix", F.floor(F.col("slot") / F.pow(F.lit(2.0), bits - F.col("depth"))))
    full = levels.groupBy("depth", "prefix").agg(F.sum("rows").alias("held"))
    fits = levels.join(full, ["depth", "prefix"]).where(
        (F.col("held") <= bucket_rows) | (F.col("depth") == bits)
    )
    chosen = fits.groupBy("slot").agg(F.min(F.struct("depth", "prefix", "held")).alias("bucket"))
    pages = F.ceil(F.col("bucket.held") / bucket_rows).cast("int")
    return chosen.select("slot", "bucket.depth", "bucket.prefix", pages.alias("pages")), bits


def _placed(rows: DataFrame, slots: DataFrame, bits: int) -> DataFrame:
    """Add each key's bucket. A directory has a fixed number of slots for each task."""
    return rows.withColumn("slot", _leading(F.col("key"), bits)).join(F.broadcast(slots), "slot").drop("slot")


def _stored_directory(keys: DataFrame) -> tuple[DataFrame, int]:
    """The directory for stored ``keys``, written as well, with buckets that suit the session's tasks."""
    owners = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots, bits = directory(keys, max(BUCKET_ROWS, keys.count() // (owners * _PER_OWNER)))
    return stored(slots, "dedup-directory"), bits


def _owned(rows: DataFrame, slots: DataFrame, bits: int, id_: Column) -> DataFrame:
    """Send each row to the task that owns its bucket, or its page of a bucket."""
    page = F.pmod(F.xxhash64(id_), F.col("pages"))
    return _placed(rows, slots, bits).withColumn("page", page).repartition("depth", "prefix", "page")


def build_index(texts: DataFrame, slots: DataFrame, bits: int) -> DataFrame:
    """Write the index of ``texts`` to the session's shared folder and return it.

    ``texts`` has ``id``, ``text`` and ``key``. One row per distinct text: ``key``,
    ``text_sha256``, ``keep_id`` (largest id), ``group_size`` and its bucket ``depth`` and
    ``prefix``, by which the files are laid out.
    """
    spark = texts.sparkSession
    owned = _owned(texts, slots, bits, F.col("id"))
    # Grouped where they are: rows with equal bucket and page are in one task already.
    found = owned.groupBy("depth", "prefix", "page", "key", "text").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    entries = found.select(
        "depth", "prefix", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"
    )
    chained = entries.groupBy("depth", "prefix", "key", "text_sha256").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    path = new_work_dir(spark, "dedup-index")
    (
        chained.repartition("depth", "prefix")
        .sortWithinPartitions("depth", "prefix", "key")
        .write.partitionBy("depth", "prefix")
        .parquet(path)
    )
    schema = "key long, text_sha256 string, keep_id {}, group_size long, depth int, prefix long"
    kind = chained.schema["keep_id"].dataType.simpleString()
    return spark.read.schema(schema.format(kind)).parquet(path)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Returns ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Of equal texts the
    row with the largest id stays. NULL counts as the empty text. Rows that repeat with the same
    id and text share their fate. A row without an id goes if a copy of it has one, and stays
    otherwise. An empty table gives an empty result; other columns play no part.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    probes = stored(
        texts.select("id", "key", F.sha2("text", 256).alias("text_sha256")), "dedup-keys"
    )
    slots, bits = _stored_directory(probes)
    index = build_index(texts, slots, bits)
    found = _placed(probes, slots, bits).join(index, ["depth", "prefix", "key", "text_sha256"])
    kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return found.select("id", "keep_id", "group_size", kept, "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, one with the largest id.

    NULL counts as the empty text. A row without an id stays only if no copy of it has one.
    """
    others = [F.col(c) for c in docs.columns if c != text_col]
    rows = docs.select(
        F.struct(*others).alias("rest"),
        F.col(text_col).isNull().alias("missing"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("key", F.xxhash64("text"))
    slots, bits = _stored_directory(stored(rows.select("key"), "dedup-keys"))
    id_ = F.col("rest")[id_col]

    def first_of(found: DataFrame, *group: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*group).orderBy(id_.desc_nulls_last()))
        return found.withColumn("place", place).where("place = 1").drop("place")

    # Grouped where they are: rows with equal bucket and page are in one task already.
    left = first_of(_owned(rows, slots, bits, id_), "key", "text", "depth", "prefix", "page")
    if not slots.where("pages > 1").isEmpty():
        left = stored(left, "dedup-pages")
        left = left.where("pages = 1").unionByName(first_of(left.where("pages > 1"), "key", "text"))
    text = F.when(~F.col("missing"), F.col("text")).alias(text_col)
    return left.select(*[text if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns])
