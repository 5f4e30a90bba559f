"""Find passages of test sets in documents, with the multi-pattern search of Wu and Manber.

A window is a run of words of a test item. All windows of one length are searched at once. The
search looks at the last two words of where a window could end. A shift table tells how far ahead
the next possible end lies: most pairs of words stand in no window, so most of a text is skipped.
Where a window may end, the pair names a bucket of the windows that end with it, and comparing
whole windows confirms the occurrence.

The tables stay in the memory of every task, so their size is bounded: a test set with more
windows than that is searched in several passes over the documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.words import plain_words

#: Pairs of a window and an item that one pass searches for, about 150 MB in a Python worker.
MOST_WINDOWS = 300_000


class WindowSearch:
    """Shift table and buckets for windows of ``length`` words."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[str | None]]] = defaultdict(dict)

    def add(self, window: bytes, item: str | None) -> None:
        words = window.split()
        for end in range(self.block, self.length + 1):
            pair = tuple(words[end - self.block : end])
            left = self.length - end
            self.shifts[pair] = min(self.shifts.get(pair, self.furthest), left)
        self.buckets[pair].setdefault(window, []).append(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, list[str | None]]]:
        """Where windows start in ``words``, with the items that hold them."""
        end = self.length
        while end <= len(words):
            pair = tuple(words[end - self.block : end])
            shift = self.shifts.get(pair, self.furthest)
            if shift == 0:
                start = end - self.length
                items = self.buckets[pair].get(b" ".join(words[start:end]))
                if items:
                    yield start, items
                shift = 1
            end += shift


def build_searches(windows: Iterable[tuple[bytes, str | None]]) -> list[WindowSearch]:
    """One search for each length of window."""
    searches: dict[int, WindowSearch] = {}
    for window, item in windows:
        length = window.count(b" ") + 1
        searches.setdefault(length, WindowSearch(length)).add(window, item)
    return list(searches.values())


def item_windows(items: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """``window`` and ``item``: every run of ``width`` words, or all words of a shorter item."""
    rows = items.select(
        F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"], strict=True):
                words = plain_words(text)
                last = max(1, len(words) - width + 1) if words else 0
                found = {b" ".join(words[i : i + width]) for i in range(last)}
                yield pd.DataFrame({"window": list(found), "item": item})

    return rows.mapInPandas(cut, "window binary, item string").distinct()


def search_windows(docs: DataFrame, windows: list[tuple[bytes, str | None]]) -> DataFrame:
    """Replace ``text`` by ``n_words``, ``hit`` (places of words in windows) and ``items``."""

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        searches = build_searches(windows)
        for batch in batches:
            sizes, hits, items = [], [], []
            for text in batch.pop("text"):
                words = plain_words(text)
                marks, names = np.zeros(len(words), bool), set()
                for search in searches:
                    for start, held_by in search.occurrences(words):
                        marks[start : start + search.length] = True
                        names.update(held_by)
                sizes.append(len(words))
                hits.append(np.flatnonzero(marks).astype(np.int32))
                items.append([name for name in names if name is not None])
            yield batch.assign(n_words=sizes, hit=hits, items=items)

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.drop("text").schema)
    return docs.mapInPandas(searched, f"{kept}, n_words long, hit array<int>, items array<string>")


def find_leaks(
    docs: DataFrame,
    test_items: DataFrame,
    width: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    most_windows: int = MOST_WINDOWS,
) -> DataFrame:
    """One row per row of ``docs``: how much of it stands in the test items.

    Returns ``id``, ``n_words``, ``n_hit`` (words inside any window of any item) and ``items`` (ids
    of the items with windows in the text, as sorted strings). Words have no case and no
    punctuation. An item of fewer than ``width`` words is one window; one without words has none.
    The words of an item without an id count, but it is not listed. Texts without words, NULL ones
    too, hold nothing. An empty table gives an empty result; other columns play no part.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    windows = stored(item_windows(test_items, width, item_id, item_text), "test-windows")
    passes = max(1, math.ceil(windows.count() / most_windows))
    if passes > 1:
        # Ids may repeat; the number of a row is stored so that all passes agree on it.
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "leak-documents")
    found = []
    for part in range(passes):
        taken = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(passes)) == part)
        found.append(search_windows(rows, [(bytes(r[0]), r[1]) for r in taken.collect()]))
    merged = found[0]
    if passes > 1:
        merged = (
            reduce(DataFrame.unionByName, found)
            .groupBy("row", "id")
            .agg(
                F.max("n_words").alias("n_words"),
                F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"),
                F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            )
        )
    return merged.select(
        "id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.sort_array("items").alias("items")
    )
