"""SimHash fingerprints of documents, and search for those within a Hamming radius.

Every word votes on 64 signed bits with the bits of its hash. A word weighs by how often it
stands in the text and by the cube of its length: short words are common to all texts of a
language and say little. Texts that share much of their weight agree in most bits.

Votes are summed by ordinary aggregation, so a long text is spread over tasks like any other
rows. Each sum holds two bits' votes in the halves of one number.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import SPACES

_HALF = 32
_PAIR = (1 << _HALF) | 1


def simhash(texts: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (a signed 64-bit number), one row per distinct ``keys``.

    Rows that share their keys are fingerprinted as one text. NULL, empty and blank texts have
    fingerprint 0. Equal texts have equal fingerprints. An empty table gives an empty result;
    other columns play no part.
    """
    words = F.explode_outer(F.split(F.lower(F.col(text_col)), f"[{SPACES}]+"))
    length = F.least(F.coalesce(F.char_length("_word"), F.lit(0)), F.lit(12))
    hashed = texts.select(*keys, words.alias("_word")).select(
        *keys,
        F.xxhash64("_word").alias("_hash"),
        F.floor((length * length * length + 26) / 27)
        .cast("long")
        .alias("_weight"),
    )
    voted = hashed.groupBy(*keys).agg(
        F.sum("_weight").alias("_all"),
        *[
            F.sum(
                F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_PAIR)) * F.col("_weight")
            ).alias(f"_votes{i}")
            for i in range(_HALF)
        ],
    )

    def bit(votes: Column, i: int) -> Column:
        return F.when(votes * 2 > F.col("_all"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(
            F.lit(0).cast("long")
        )

    low = F.lit((1 << _HALF) - 1)
    bits = [bit(F.col(f"_votes{i}").bitwiseAND(low), i) for i in range(_HALF)]
    bits += [bit(F.shiftrightunsigned(f"_votes{i}", _HALF), i + _HALF) for i in range(_HALF)]
    return voted.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(64.0)


def within_radius(
    queries: DataFrame, marks: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """All pairs of a query and a mark that differ in at most ``radius`` bits.

    Both inputs have a column ``fingerprint`` of distinct values; the result has ``query`` and
    ``mark``. The 64 bits are cut into ``blocks``; ``radius`` differing bits leave at least
    ``blocks - radius`` of them equal. One table for every choice of that many blocks moves
    them to the front, and only fingerprints that agree there are compared. A pair is taken
    from the first table in which it meets.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    tables = []
    for chosen in combinations(masks, blocks - radius):
        mask = sum(chosen)
        tables.append(mask - (1 << 64) if mask >> 63 else mask)
    fronts = F.array(*[F.lit(t).cast("long") for t in tables])

    def tabled(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.col("fingerprint").alias(name), F.posexplode(fronts).alias("table", "mask")
        ).select(name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("front"))

    apart = F.col("query").bitwiseXOR(F.col("mark"))
    first = F.lit(len(tables))
    for i, table in reversed(list(enumerate(tables))):
        first = F.when(apart.bitwiseAND(F.lit(table).cast("long")) == 0, i).otherwise(first)
    # Rows for all tables are too many to broadcast, even where the queries alone look few.
    left = tabled(queries, "query").alias("q").hint("merge")
    right = tabled(marks, "mark").alias("m")
    return left.join(
        right,
        (F.col("q.table") == F.col("m.table"))
        & (F.col("q.front") == F.col("m.front"))
        & (F.bit_count(apart) <= radius)
        & (first == F.col("q.table")),
    ).select("query", "mark")
