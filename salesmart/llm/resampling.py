"""Draw documents that look like a target: importance resampling over hashed word runs.

Every run of one or two words falls into a bucket. A bucket gains where the target holds more of
it than the corpus does, and a document weighs the mean gain of its runs. Noise added to the
weights makes taking the highest scores the same as drawing without replacement, and it only
depends on the seed and the document's id, so a draw can be repeated.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.words import plain_words


def run_buckets(words: list[bytes], longest: int, buckets: int) -> Iterator[int]:
    """Bucket of every run of 1 to ``longest`` words, joined by single spaces.

    A run's checksum goes on from that of the run one word shorter, which ends before it.
    """
    sums = [crc32(word) for word in words]
    yield from (s % buckets for s in sums)
    for more in range(1, longest):
        sums = [
            crc32(word, crc32(b" ", s)) for s, word in zip(sums, words[more:], strict=False)
        ]
        yield from (s % buckets for s in sums)


def count_buckets(texts: DataFrame, text_col: str, longest: int, buckets: int) -> Counter[int]:
    """How often each bucket occurs in all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(run_buckets(plain_words(text), longest, buckets))
        yield pd.DataFrame({"bucket": list(seen.keys()), "n": list(seen.values())}, dtype="int64")

    found = (
        texts.select(F.col(text_col).cast("binary").alias("text"))
        .mapInPandas(counted, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
    )
    # At most one row per bucket.
    return Counter({r["bucket"]: r["n"] for r in found.collect()})


def bucket_gains(corpus: Counter[int], target: Counter[int], buckets: int) -> list[int]:
    """For each bucket, 1000 times the log of its share in the target over that in the corpus.

    Every bucket counts one more than it was seen, so that none is impossible.
    """
    all_corpus, all_target = corpus.total() + buckets, target.total() + buckets
    return [
        math.floor(
            1000.0
            * math.log((target[b] + 1) * all_corpus / ((corpus[b] + 1) * all_target))
        )
        for b in range(buckets)
    ]


def noise(id_: Column, seed: int) -> Column:
    """Gumbel noise, times 1000, from the seed and a document's id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit("")))
    digits = F.substring(F.sha2(key, 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000.0 * F.log(-F.log(share))).cast("long")


def weigh(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text: str = "text",
    longest: int = 2,
    buckets: int = 10_000,
) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` of each row of ``docs``.

    Words have no case and no punctuation; features are runs of 1 to ``longest`` of them. Texts
    without words, NULL ones too, have no features and weigh 0. An empty target or table changes
    nothing about this; other columns play no part.
    """
    corpus = count_buckets(docs, text_col, longest, buckets)
    gains = bucket_gains(corpus, count_buckets(target, target_text, longest, buckets), buckets)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, features, weights = [], [], []
            for text in batch.pop("text"):
                words = plain_words(text)
                found = [gains[b] for b in run_buckets(words, longest, buckets)]
                sizes.append(len(words))
                features.append(len(found))
                weights.append(sum(found) // max(1, len(found)))
            yield batch.assign(n_words=sizes, n_features=features, weight=weights)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(weighed, f"id {kind}, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """Add ``score`` and ``rank`` (1, 2, ...) to what ``weigh`` returns; undrawn rows have no rank.

    Of the rows with at least ``least_words`` words, the ``percent`` with the highest scores are
    drawn, rounded down; ties go to the smaller id, missing ids last.

    Scores are whole numbers in a fixed range, so counting the rows of each score tells where the
    draw ends and how many rows stand before each score. Only rows with equal scores are sorted.
    """
    scored = stored(
        weighed.withColumn("score", F.col("weight") + noise(F.col("id"), seed)), "resampling-scores"
    )
    able = F.col("n_words") >= least_words
    held = scored.where(able).groupBy(F.col("score").alias("of")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # One row per score: gains and noise keep within some 100,000 values, however many rows.
    from_top = Window.partitionBy(F.lit(0)).orderBy(F.desc("of"))
    everyone = Window.partitionBy(F.lit(0))
    cuts = held.select(
        "of",
        (F.sum("rows").over(from_top) - F.col("rows")).alias("before"),
        F.floor(F.sum("rows").over(everyone) * percent / 100).alias("wanted"),
    ).where("before < wanted")
    placed = stored(
        scored.join(F.broadcast(cuts), able & (F.col("score") == F.col("of")), "left"),
        "resampling-places",
    )
    in_score = Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last())
    ranked = placed.where("before IS NOT NULL").withColumn(
        "rank", F.col("before") + F.row_number().over(in_score)
    )
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
    undrawn = placed.where("before IS NULL").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(undrawn).drop("of", "before", "wanted")
