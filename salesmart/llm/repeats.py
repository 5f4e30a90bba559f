"""Remove passages that an earlier document already holds.

A byte goes if it lies in a string of ``width`` bytes that also starts in a document with a
smaller id. Finding those strings is a radix sort of all suffixes, most significant digit first,
that stops at ``width`` bytes: suffixes equal that far are exactly the repeated strings.

1. A text that an earlier document equals goes as a whole, and takes no part in what follows.
2. The digit of a suffix is the smallest hash of any gram in its first ``width`` bytes.
   Neighbouring suffixes mostly share it, so one row stands for a run of them. Digits of a
   single document are done: nothing in them repeats.
3. All suffixes of a run are repeats if an earlier document has the whole stretch of text that
   the run covers.
4. Runs that only agree in part, at the edges of shared passages or by chance, go on to the next
   digit, of longer grams. The grams of the last digit are ``width`` bytes long and decide.

Every step is an aggregation that combines early or a join that Spark can split, so a passage
that very many documents share is no heavier for one task than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import free_shuffles, stored

_BLOCK = 1 << 16  # bytes whose hashes fit a core's cache
_LONGEST_RUN = 32
_PLACES = 64  # a run's place is its start times this, plus its length
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _grams(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring bytes."""
    power, width = raw.astype(np.uint64) + np.uint64(1), 1
    found, covered = None, 0
    while True:
        if size & width:
            if found is None:
                found = power
            else:
                n = len(raw) - covered - width + 1
                step = np.uint64(pow(_BASE, width, 1 << 64))
                found = found[:n] * step + power[covered : covered + n]
            covered += width
        if covered == size:
            found = found ^ (found >> np.uint64(32))
            found = found * _MIX
            return found ^ (found >> np.uint64(29))
        power = power[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + power[width:]
        width *= 2


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse, as 64-bit numbers."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _digest(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``data``, from sums over all bytes before it."""
    up, down = _powers(_BLOCK + 1024)
    sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)]))
    )
    found = (sums[ends] - sums[starts]) * down[starts]
    return ((found ^ (found >> np.uint64(32))) * _MIX).view(np.int64)


def _all(offsets: np.ndarray, width: int) -> np.ndarray:
    """Where strings of ``width`` bytes start that lie within one text."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(width, len(ends) + width) <= ends)


def _listed(offsets: np.ndarray, places: pa.ListArray) -> np.ndarray:
    """Where the suffixes at the texts' ``places`` start, in order."""
    start, length = np.divmod(places.flatten().to_numpy(), _PLACES)
    start = start + np.repeat(offsets[:-1], places.value_lengths().to_numpy())
    upto = np.cumsum(length)
    return np.sort(np.arange(length.sum()) + np.repeat(start - upto + length, length))


def runs(
    data: np.ndarray, suffixes: np.ndarray, width: int, gram: int, stretch: bool = True
) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring ``suffixes`` that share a digit.

    Returns each run's digit, start and length, and if asked a hash of the stretch that it covers.
    """
    parts = [(np.zeros(0, np.int64),) * (3 + stretch)]
    for at in range(0, len(data), _BLOCK):
        low, high = np.searchsorted(suffixes, (at, at + _BLOCK))
        if low == high:
            continue
        here = suffixes[low:high] - at
        block = data[at : at + _BLOCK + width - 1]
        digits = _least(_grams(block, gram), width - gram + 1)[here]
        breaks = (digits[1:] != digits[:-1]) | (here[1:] != here[:-1] + 1)
        first = np.concatenate(([0], np.flatnonzero(breaks) + 1))
        lengths = np.diff(np.concatenate((first, [len(here)])))
        if lengths.max() > _LONGEST_RUN:
            pieces = -(-lengths // _LONGEST_RUN)
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = np.repeat(first, pieces) + nth * _LONGEST_RUN
            lengths = np.minimum(np.repeat(lengths, pieces) - nth * _LONGEST_RUN, _LONGEST_RUN)
        starts = here[first]
        found = digits[first].view(np.int64), starts + at, lengths
        if stretch:
            found += (_digest(block, starts, starts + lengths + width - 1),)
        parts.append(found)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _runs_of(
    texts: DataFrame, kind: str, width: int, gram: int, columns: tuple[str, ...]
) -> DataFrame:
    """All runs of the texts, or of their ``places`` where the texts have that column."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                text = batch["text"].cast(pa.large_binary())
                _, ends, values = text.buffers()
                offsets = np.frombuffer(ends, np.int64)[text.offset : text.offset + len(text) + 1]
                data = np.frombuffer(values or b"", np.uint8)[offsets[0] : offsets[-1]]
                offsets = offsets - offsets[0]
                if "places" in batch.schema.names:
                    suffixes = _listed(offsets, batch["places"])
                else:
                    suffixes = _all(offsets, width)
                digit, start, length, *stretch = runs(
                    data, suffixes, width, gram, "stretch" in columns
                )
                row = np.searchsorted(offsets, start, "right") - 1
                made = {"digit": digit, "place": (start - offsets[row]) * _PLACES + length}
                if stretch:
                    made["stretch"] = stretch[0]
                yield pa.record_batch(
                    [pa.array(made[c]) if c in made else batch[c].take(pa.array(row)) for c in columns],
                    names=list(columns),
                )

    kinds = {"id": kind}
    return texts.mapInArrow(found, ", ".join(f"{c} {kinds.get(c, 'long')}" for c in columns))


def _in_several(digits: DataFrame) -> DataFrame:
    """Digits that more than one document has, with the smallest id."""
    ends = digits.groupBy("digit").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    return stored(ends.where("low < high").select("digit", "low"), "repeat-digits")


def _looked_up(unique: DataFrame) -> DataFrame:
    """Ask for a hash join with a table of one short row per key.

    Its partitions stay even whatever the data, and the far longer other side needs no sorting.
    """
    return unique.hint("shuffle_hash")


def _judged(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose whole stretch an earlier document has, and those that need another digit."""
    firsts = stored(
        shared.groupBy("digit", "stretch").agg(F.min("id").alias("first")), "repeat-firsts"
    )
    mixed = firsts.groupBy("digit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    known = stored(
        shared.join(_looked_up(firsts), ["digit", "stretch"])
        .join(mixed, "digit", "left")
        .where("id > first OR n > 1")
        .select("id", "tag", "place", (F.col("id") > F.col("first")).alias("done")),
        "repeat-known",
    )
    free_shuffles(shared.sparkSession)
    return known.where("done").drop("done"), known.where("NOT done").drop("done")


def _repeated(texts: DataFrame, kind: str, width: int, grams: tuple[int, ...]) -> DataFrame:
    """``id``, ``tag`` and ``place`` of all runs of repeated suffixes."""
    spark = texts.sparkSession
    whole = ("id", "tag", "digit", "stretch", "place")
    several = _in_several(_runs_of(texts, kind, width, grams[0], ("id", "digit")))
    free_shuffles(spark)
    listed = _runs_of(texts, kind, width, grams[0], whole)
    shared = stored(listed.join(_looked_up(several), "digit", "left_semi"), "repeat-runs")
    free_shuffles(spark)
    repeated, undecided = _judged(shared)
    for gram in (*grams[1:], width):
        places = undecided.groupBy("id", "tag").agg(F.collect_list("place").alias("places"))
        columns = whole if gram < width else ("id", "tag", "digit", "place")
        open_texts = texts.join(places, ["id", "tag"])
        listed = stored(_runs_of(open_texts, kind, width, gram, columns), "repeat-runs")
        free_shuffles(spark)
        several = _looked_up(_in_several(listed))
        if gram < width:
            done, undecided = _judged(listed.join(several, "digit", "left_semi"))
        else:
            done = listed.join(several, "digit").where("id > low").select("id", "tag", "place")
        repeated = repeated.union(done)
    return repeated


def _copies(texts: DataFrame) -> DataFrame:
    """``id`` and ``tag`` of texts that a document with a smaller id equals."""
    whole = stored(texts.select("id", "tag", F.sha2("text", 256).alias("whole")), "repeat-texts")
    several = whole.groupBy("whole").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    later = whole.join(several.where("low < high"), "whole").where("id > low")
    return stored(later.select("id", "tag").distinct(), "repeat-copies")


def remove_repeats(
    docs: DataFrame,
    width: int = 50,
    grams: tuple[int, ...] = (20, 35),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: what is left of its text, as UTF-8 bytes.

    Returns ``id``, ``n_bytes``, ``removed`` (start and end of each maximal removed stretch) and
    ``kept`` (the remaining bytes; a cut may fall inside a character).

    ``grams`` are the lengths, all below ``width``, whose hashes sort the suffixes before their
    whole ``width`` bytes do. They change the cost, not the result.

    Matches never cross documents, overlap freely, and are judged on the input, not on what is
    left. NULL and empty texts stay empty. Rows that share an id never remove from each other.
    Rows without an id stay whole and count for nothing. An empty table gives an empty result;
    other columns play no part.
    """
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(raw).alias("tag"), raw.alias("text")
    )
    kind = texts.schema["id"].dataType.simpleString()
    named = texts.where("id IS NOT NULL")
    copies = _copies(named)
    found = _repeated(named.join(copies, ["id", "tag"], "left_anti"), kind, width, grams)
    parts = found.groupBy("id", "tag").agg(F.collect_list("place").alias("places"))
    gone = stored(
        parts.withColumn("copy", F.lit(False)).unionByName(
            copies.withColumn("copy", F.lit(True)), allowMissingColumns=True
        ),
        "repeat-removals",
    )
    free_shuffles(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                removed, kept = [], []
                for i in range(len(batch)):
                    data = np.frombuffer(batch["text"][i].as_py(), np.uint8)
                    held = batch["places"][i].values
                    if held is None:
                        whole_goes = batch["copy"][i].as_py() and len(data) >= width
                        removed.append([{"start": 0, "end": len(data)}] if whole_goes else [])
                        kept.append(b"" if whole_goes else data.tobytes())
                        continue
                    start, length = np.divmod(held.to_numpy(), _PLACES)
                    depth = np.bincount(start, minlength=len(data) + 1)
                    depth -= np.bincount(start + length + width - 1, minlength=len(data) + 1)
                    inside = np.cumsum(depth[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
                    removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                    kept.append(data[~inside].tobytes())
                spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                sizes = pa.array([len(t.as_py()) for t in batch["text"]], pa.int64())
                yield pa.record_batch(
                    [batch["id"], sizes, spans, pa.array(kept, pa.binary())],
                    names=["id", "n_bytes", "removed", "kept"],
                )

    return texts.join(gone, ["id", "tag"], "left").mapInArrow(
        cut,
        f"id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )
