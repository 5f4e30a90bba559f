"""Show how text filters interact: what each one removes first, again, or alone.

A document carries one bit for each filter that it fails. All that an audit needs is how many
documents of a part of the corpus carry each combination of bits, so texts are read once and one
small row per combination is left.

Removing documents is a game among the filters: a coalition is worth the number of documents that
at least one of its members removes. Each step of a filter order is the difference between two
coalitions. What a filter removes on average over all orders, its Shapley value, comes from the
potential of Hart and Mas-Colell: the potential of all filters less that of all but this one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

#: The filters by their bit in ``fails``.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


@dataclass(frozen=True)
class Limits:
    """What a text must hold to pass filters A to D; filter E removes copies."""

    words: int = 100  # A: at least so many words
    distinct: int = 80  # B: at least this percentage of them differ
    capitals: int = 10  # C: at most this percentage of its characters is A-Z
    symbols: bytes = b"#$%&*|"  # D: none of these


def text_fails(text: bytes, limits: Limits) -> int:
    """Bits of the filters A to D that a text fails."""
    words = text.split()
    # Bytes 80 to BF continue a character.
    characters = len(text.decode("utf-8", "replace"))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < limits.words)
        | (100 * len(set(words)) < limits.distinct * len(words)) << 1
        | (100 * capitals > limits.capitals * characters) << 2
        | (len(text) > len(text.translate(None, limits.symbols))) << 3
    )


def find_failures(
    docs: DataFrame,
    part: Column,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id``, ``part`` and ``fails`` of each row of ``docs``.

    A text fails filter E when a row with a smaller id has the same text, whatever part that is in
    and whatever else it fails. Rows that share id and text are no copies of each other; a row
    without an id is no copy and has none. NULL texts count as empty, which fails A alone, or A
    and E. An empty table gives an empty result; other columns play no part.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        part.cast("string").alias("part"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [bytes(t) for t in batch.pop("text")]
            yield batch.assign(
                fails=[text_fails(t, limits) for t in texts],
                digest=[hashlib.sha256(t).digest() for t in texts],
            )

    kind = rows.schema["id"].dataType.simpleString()
    # One short row per document; the texts are not needed again.
    read = stored(
        rows.mapInPandas(judged, f"id {kind}, part string, fails int, digest binary"),
        "audit-rows",
    )
    repeated = (
        read.groupBy(F.col("digest").alias("of"))
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .select("of", "first")
    )
    later = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    return read.join(repeated, F.col("digest") == F.col("of"), "left").select(
        "id", "part", F.when(later, F.col("fails") + _COPY).otherwise(F.col("fails")).alias("fails")
    )


def coalition_worth(failing: np.ndarray) -> np.ndarray:
    """Documents that each set of filters removes, from those that fail exactly each set."""
    sets = np.arange(len(failing))
    return np.array([failing[sets & coalition != 0].sum() for coalition in sets])


def shapley_totals(worth: np.ndarray) -> list[int]:
    """What each filter removes, summed over all orders of the filters.

    The potential of a coalition S is (worth(S) + the potentials of S without each member) / |S|.
    Multiplied by |S|! it is a whole number, so the totals are exact.
    """
    n = len(worth).bit_length() - 1
    potential = [0] * len(worth)
    for coalition in range(1, len(worth)):
        members = [1 << i for i in range(n) if coalition >> i & 1]
        potential[coalition] = factorial(len(members) - 1) * int(worth[coalition]) + sum(
            potential[coalition ^ member] for member in members
        )
    everyone = len(worth) - 1
    return [potential[everyone] - n * potential[everyone ^ 1 << i] for i in range(n)]


def all_orders(part: str, failing: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> pd.DataFrame:
    """Every step of every filter order over one part, from its documents by failed filters."""
    worth, good_worth, toxic_worth = map(coalition_worth, (failing, good, toxic))
    shapley = shapley_totals(worth)
    everyone = len(worth) - 1
    steps = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = worth[after] - worth[before]
            steps.append(
                {
                    "part": part,
                    "filter_order": name,
                    "step": step,
                    "kept": failing.sum() - worth[after],
                    "removed": removed,
                    "redundant": worth[1 << i] - removed,
                    "unique_fails": worth[everyone] - worth[everyone ^ 1 << i],
                    "good_lost": good_worth[after] - good_worth[before],
                    "toxic_lost": toxic_worth[after] - toxic_worth[before],
                    "shapley": shapley[i],
                }
            )
            before = after
    return pd.DataFrame(steps)


def audit_orders(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, in each part of the corpus.

    ``failures`` comes from ``find_failures``; ``labels`` has ``id``, ``good`` and ``toxic``
    (booleans). Returns ``part``, ``filter_order``, ``step`` and numbers of documents: ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail its filter but were removed before),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed by it), and
    ``shapley`` (removed by its filter, summed over all orders).

    A missing part has the empty name. A document is good or toxic if any of its labels says so;
    documents without labels are neither. Without documents there are no parts.
    """
    marked = (
        labels.where("good OR toxic")
        .groupBy(F.col("id").alias("of"))
        .agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    )
    named = failures.withColumn("part", F.coalesce("part", F.lit("")))
    counted = (
        named.join(marked, F.col("id") == F.col("of"), "left")
        .groupBy("part", "fails")
        .agg(
            F.count(F.lit(1)).alias("failing"),
            F.count_if("good").alias("good"),
            F.count_if("toxic").alias("toxic"),
        )
    )

    def played(cells: pd.DataFrame) -> pd.DataFrame:
        by_set = cells.set_index("fails").reindex(range(1 << len(FILTERS)), fill_value=0)
        numbers = [by_set[c].to_numpy(np.int64) for c in ("failing", "good", "toxic")]
        return all_orders(cells["part"].iloc[0], *numbers)

    # A part has at most one row for each combination of filters.
    return counted.groupBy("part").applyInPandas(
        played,
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long",
    )
