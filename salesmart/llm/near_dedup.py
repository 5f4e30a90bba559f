"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority of the hashes of its word shingles. Documents
link when their fingerprints differ in at most ``radius`` bits, and linked documents form groups.

Candidates come from a few tables, each keyed by a fingerprint under a fixed bit mask. Bit i has
a code c(i) of radius + 1 bits, and the mask of table v (v = 1, 2, ...) keeps the bits where c(i)
and v share an odd number of ones. At most ``radius`` differing bits have codes that leave some
v with an even number for each, so that table's mask keeps none of them: every pair within the
radius meets in some table.

A table's bucket may hold thousands of fingerprints, so its members are not paired. Each one is
listed under the values half the radius away from it; two are within the radius exactly when
they share such a value, and no value has more than a small fixed number of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.storage import freeing, row_key, stored, without_rows

_SEED = 42
_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """Majority of the XXH64 hashes of all ``shingle``-word windows, as a signed 64-bit number.

    A-Z are lower-cased; a text of fewer words is one shingle, one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    count = len(words) - last
    votes = np.zeros(64, np.int64)
    for done in range(0, count, _BLOCK):
        n = min(_BLOCK, count - done)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(line[a:b], _SEED) for (a, b), _ in zip(spans, range(n))),
            np.dtype(">u8"),
            n,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``fingerprint`` of each row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freeing(batches):
            # One text at a time becomes a Python string.
            marks = pa.array([simhash(t.as_py(), shingle) for t in batch["text"]], pa.int64())
            yield pa.record_batch([batch["id"], marks], names=["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """One mask per table; any ``radius`` bits are all left out by at least one of them."""
    codes = 2 ** (radius + 1)
    code = [i % (codes - 1) + 1 for i in range(64)]
    return [
        sum(1 << i for i in range(64) if (code[i] & v).bit_count() % 2) for v in range(1, codes)
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def linked_fingerprints(marks: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``fingerprint``s within ``radius`` bits.

    Not every such pair is listed, but each is connected through listed pairs.
    """
    if radius % 2:
        raise ValueError("the radius must be even: fingerprints meet halfway")
    tables = []
    for mask in covering_masks(radius):
        free = [i for i in range(64) if not mask >> i & 1]
        steps = [
            _signed(sum(1 << i for i in chosen))
            for n in range(radius // 2 + 1)
            for chosen in combinations(free, n)
        ]
        tables.append(
            F.struct(
                F.lit(_signed(mask)).alias("mask"),
                F.array(*[F.lit(s).cast("long") for s in steps]).alias("steps"),
            )
        )
    keyed = marks.select(
        "fingerprint", F.posexplode(F.array(*[t["mask"] for t in tables])).alias("t", "mask")
    ).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    crowded = (
        keyed.groupBy("t", "key")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low < high")
        .select("t", "key")
    )
    steps = F.element_at(F.array(*[t["steps"] for t in tables]), F.col("t") + 1)
    meeting = (
        keyed.join(crowded, ["t", "key"], "left_semi")
        .select("fingerprint", F.explode(steps).alias("step"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("at"))
    )
    # At most as many distinct fingerprints as there are steps can meet at one value.
    met = meeting.groupBy("at").agg(F.sort_array(F.collect_set("fingerprint")).alias("met"))
    return (
        met.where(F.size("met") > 1)
        .select(F.col("met")[0].alias("a"), F.explode("met").alias("b"))
        .where("a != b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links. NULL, empty and blank
    texts have fingerprint 0 and link like any others. Rows that repeat an id may get different
    components if their texts differ. Rows without an id are linked, but only name a component
    when no row of it has an id (NULL then). An empty table gives an empty result; other
    columns play no part.
    """
    rows = stored(fingerprints(docs, shingle, id_col, text_col), "simhash-rows")
    marks = stored(
        rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "simhash-marks"
    )
    groups = components(linked_fingerprints(marks.select("fingerprint"), radius))
    grouped = stored(
        marks.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
            F.col("fingerprint").alias("of"),
            F.coalesce("component", "fingerprint").alias("component"),
            "least_id",
        ),
        "simhash-groups",
    )
    names = grouped.groupBy(F.col("component").alias("named")).agg(
        F.min("least_id").alias("component_id")
    )
    named = grouped.join(names, F.col("component") == F.col("named")).select("of", "component_id")
    return rows.join(named, F.col("fingerprint") == F.col("of")).select(
        "id", "fingerprint", "component_id"
    )


def drop_near_copies(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows that share an id are told apart by their other columns. Rows that are equal in every
    column stay or go together; exact deduplication removes them.
    """
    key = row_key(docs, id_col)
    keyed = docs.select(key.alias("_key"), F.col(text_col).alias("_text"))
    found = near_duplicates(keyed, shingle, radius, "_key", "_text")
    return without_rows(docs, key, found.where("id != component_id").select("id"), "simhash-dropped")
