"""Mix sources of documents to target weights.

Each source gets a share of all words by its weight. A source that is too small for its share
is repeated, at most ``cap`` times; what it cannot fill is shared out again by weight.

How many words a source gives is a budget, and a budget becomes a threshold on a hash of the
document: every document below the threshold is taken. The threshold is found without sorting
any documents. A histogram sums words by source and leading hash bits; the bucket where the
running sum passes the budget is the only one looked at again, with more bits, until it holds a
few documents. Those are taken in hash order where they still fit, which brings each source
to within one small document of its target. Thresholds nest: a larger budget keeps all that a
smaller one took, but for the documents of the last bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored, word_count

_HASH_BITS = 60
_STEP_BITS = 4


def mixing_targets(sources: DataFrame, weights: Sequence[int], cap: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources take the weights in turn, in code point order, NULL last. Together they share the
    total of ``source_size``; no target exceeds ``cap`` times its source.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1)))
    # Fill the sources that reach their cap first, first. The words per weight left for the
    # others rise while a source is capped rightly and fall after that: the peak is the level.
    limit = F.col("source_size") * float(cap)
    by_room = everything.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    ) / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("level", level)
    return levelled.select(
        "source",
        "source_size",
        F.least(limit, F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def _thresholds(sized: DataFrame, budgets: DataFrame, bucket_rows: int) -> DataFrame:
    """Per source: ``below`` (take smaller hashes) and ``also`` (further hashes to take)."""
    state = budgets.select(
        F.col("source").alias("of"),
        F.col("budget").alias("left"),
        F.lit(0).cast("long").alias("prefix"),
        F.col("n_docs"),
    )
    bits = 0
    while bits < _HASH_BITS:
        largest = state.agg(F.max("n_docs")).first()[0]
        if largest is None or largest <= bucket_rows:
            break
        deeper = bits + _STEP_BITS
        inside = sized.join(
            state,
            F.col("source").eqNullSafe(F.col("of"))
            & (F.shiftright("hash", _HASH_BITS - bits) == F.col("prefix")),
        )
        histogram = inside.groupBy(
            "of", "left", F.shiftright("hash", _HASH_BITS - deeper).alias("bucket")
        ).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        running = Window.partitionBy("of").orderBy("bucket")
        passed = histogram.withColumn("upto", F.sum("words").over(running)).where(
            (F.col("upto") > F.col("left"))
        )
        first = F.min_by(
            F.struct(
                (F.col("left") - F.col("upto") + F.col("words")).alias("left"),
                F.col("bucket").alias("prefix"),
                F.col("rows").alias("n_docs"),
            ),
            "bucket",
        )
        state = stored(
            passed.groupBy("of").agg(first.alias("s")).select("of", "s.*"), "mix-thresholds"
        )
        bits = deeper
    # The last bucket of each source holds few distinct hashes; equal ones go together.
    last = (
        sized.join(
            state,
            F.col("source").eqNullSafe(F.col("of"))
            & (F.shiftright("hash", _HASH_BITS - bits) == F.col("prefix")),
        )
        .groupBy("of", "left", "prefix", "hash")
        .agg(F.sum("size").alias("size"))
        .groupBy("of", "left", "prefix")
        .agg(F.sort_array(F.collect_list(F.struct("hash", "size"))).alias("docs"))
    )
    fill = F.aggregate(
        "docs",
        F.struct(F.col("left"), F.array().cast("array<bigint>").alias("also")),
        lambda acc, doc: F.when(
            doc["size"] <= acc["left"],
            F.struct(
                (acc["left"] - doc["size"]).alias("left"),
                F.concat(acc["also"], F.array(doc["hash"])).alias("also"),
            ),
        ).otherwise(acc),
    )
    return last.select(
        "of",
        F.shiftleft("prefix", _HASH_BITS - bits).alias("below"),
        fill["also"].alias("also"),
    )


def _order(seed: int, id_col: str, text_col: str) -> Column:
    """The hash by which documents of a source are taken."""
    hashed = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    return F.shiftrightunsigned(hashed, 64 - _HASH_BITS)


def _plan(sized: DataFrame, weights: Sequence[int], cap: int, bucket_rows: int) -> DataFrame:
    """One row per source: its target, and which hashes are taken once more than the others."""
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")
    )
    targets = mixing_targets(totals.select("source", "source_size"), weights, cap)
    whole = F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
    ).otherwise(0)
    planned = stored(
        targets.join(
            totals.select(F.col("source").alias("named"), "n_docs"),
            F.col("source").eqNullSafe(F.col("named")),
        )
        .withColumn("whole", whole.cast("int"))
        .withColumn(
            "budget",
            F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"),
        )
        # A budget rounded up to the whole source is one more copy of all of it.
        .withColumn("full", (F.col("source_size") > 0) & (F.col("budget") >= F.col("source_size")))
        .withColumn("whole", F.col("whole") + F.col("full").cast("int"))
        .withColumn("budget", F.when(F.col("full"), 0).otherwise(F.col("budget")).cast("long"))
        .drop("full")
        .drop("named"),
        "mix-targets",
    )
    cuts = _thresholds(sized, planned, bucket_rows)
    return stored(
        planned.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("of"), "source_size", "target", "whole", "budget", "below", "also"
        ),
        "mix-plan",
    )


def _copies(order: Column) -> Column:
    """How often the plan takes the document with this hash."""
    extra = (F.col("budget") > 0) & (
        (order < F.col("below")) | F.array_contains("also", order)
    )
    return F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            _order(seed, id_col, text_col).alias("hash"),
        ),
        "mix-sizes",
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    cap: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
    bucket_rows: int = 256,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies`` (0 to ``cap``). Reruns give the same mix.

    A NULL source is a source of its own. Texts that are NULL, empty or blank have size 0 and
    cost nothing. Rows that repeat with the same id and text are taken or left together. An
    empty table gives an empty result. Columns other than the three named ones play no part.
    """
    sized = _sizes(docs, id_col, text_col, source_col, seed)
    plan = _plan(sized, weights, cap, bucket_rows)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target", _copies(F.col("hash")).alias("copies")
    )


def take_mix(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    cap: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
    bucket_rows: int = 256,
) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix_sources`` takes it.

    Only the small plan, one row per source, is joined to the documents; texts stay in place.
    """
    plan = _plan(_sizes(docs, id_col, text_col, source_col, seed), weights, cap, bucket_rows)
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_col).alias("source"),
        _order(seed, id_col, text_col).alias("hash"),
    )
    taken = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", _copies(F.col("hash")).alias("copies")
    )
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return taken.where("copies > 0").select("doc", repeats.alias("copy")).select("doc.*")
