"""The text operators applied to whole delivered tables; each is ``query(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    decontamination,
    exact_dedup,
    filter_audit,
    fingerprints,
    language,
    markup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality,
    repeats,
    resampling,
    sharding,
)
from salesmart.llm.storage import stored


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2, 1 takes from each document."""
    mix = mixing.mix_sources(_documents(spark, folder), weights=(5, 2, 1), cap=3)
    return mix.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the document of its group of equal texts that stays."""
    return exact_dedup.find_copies(_documents(spark, folder)).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    packed = packing.pack_documents(_documents(spark, folder), word_tokenizer(), size=2048)
    return packed.select(
        F.col("id").alias("doc_id"),
        "piece",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def proportional_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in 40 shards that all have the corpus's mixture."""
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = {
        "size": (F.octet_length(text) + 16).cast("long"),
        "text_crc32": F.crc32(text.cast("binary")),
    }
    dealt = sharding.interleave(_documents(spark, folder), 40, columns)
    return dealt.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = near_dedup.near_duplicates(_documents(spark, folder), shingle=3, radius=2)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike fingerprints stay when half of a text is replaced by the next document's."""
    return edit_and_compare(_documents(spark, folder)).withColumnRenamed("id", "doc_id")


def edit_and_compare(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, of the text edited, and how alike they are.

    The edited text ends with the start of the next document's, in descending order of the ids; the
    last is followed by the first. Rows that share an id follow each other by their texts, and rows
    without an id come last.

    ``near_documents`` counts, for documents whose id is divisible by 20, all documents within
    3 bits of their fingerprint, themselves included; it is NULL for the others. Where ids repeat,
    are missing or are no whole numbers, the row's place in their order stands for the id there.
    """
    rows, names = neighbours.number_rows(docs, id_col, text_col)
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(
        F.expr("substring(text, 1, char_length(text) - cast(floor(char_length(text) / 2) as int))"),
        F.substring(F.col("next_text"), F.lit(1), half),
    )
    pairs = neighbours.with_next(rows, "place").select(
        "id", "next_id", n_chars.cast("long").alias("n_chars"), "text", edited.alias("edited")
    )
    versions = pairs.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        "id",
        "next_id",
        "n_chars",
        "edited_sha256",
        F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    keys = ["id", "next_id", "n_chars", "edited_sha256"]
    marks = fingerprints.simhash(versions, [*keys, "version"])
    rows = stored(
        marks.groupBy(*keys).agg(
            F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
            F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited"),
        ),
        "fingerprints",
    )
    following = rows.select(F.col("id").alias("of"), F.col("fingerprint").alias("next"))
    copies = rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("documents"))
    asked = rows.where("id % 20 = 0").select("fingerprint").distinct()
    near = (
        fingerprints.within_radius(asked, copies.select("fingerprint"), radius=3)
        .join(copies, F.col("mark") == F.col("fingerprint"))
        .groupBy("query")
        .agg(F.sum("documents").alias("near_documents"))
    )
    found = (
        rows.join(following, F.col("next_id") == F.col("of"))
        .join(near, (F.col("fingerprint") == F.col("query")) & (F.col("id") % 20 == 0), "left")
        .select(
            "id",
            "n_chars",
            "edited_sha256",
            F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
            F.lpad(F.lower(F.hex("edited")), 16, "0").alias("edited_fingerprint"),
            fingerprints.likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
            fingerprints.likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
            "near_documents",
        )
    )
    if names is None:
        return found
    named = names.withColumnRenamed("id", "_name")
    return found.join(named, F.col("id") == F.col("place")).select(
        F.col("_name").alias("id"), *[c for c in found.columns if c != "id"]
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, from rules learnt on three quarters of the labels."""
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2
    measured = stored(quality.statistics(_documents(spark, folder)), "quality-statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        F.col("doc_id").alias("of"), F.col("quality").alias("label")
    )
    labelled = measured.where(~held_out).join(labels, F.col("id") == F.col("of"))
    score = quality.fit_rules(labelled).score()
    return measured.select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each web page, by its text, markup and address."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    named = F.nullif(host, F.lit(""))
    found = language.identify(
        pages,
        "page_id",
        text=markup.page_text("html"),
        declared=F.regexp_extract("html", r"(?i)<html[^<>]*\blang=[\"']?([a-z]+)", 1),
        host=named,
        suffix=F.substring_index(named, ".", -1),
    )
    return found.withColumnRenamed("id", "page_id")


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one holds."""
    left = repeats.remove_repeats(_documents(spark, folder), width=50)
    return left.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each language, at each step of every order."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        F.col("doc_id").alias("id"),
        (F.col("quality") == 1).alias("good"),
        (F.col("toxic") == 1).alias("toxic"),
    )
    failures = filter_audit.find_failures(_documents(spark, folder), part=F.col("lang"))
    return filter_audit.audit_orders(failures, labels)


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents with 20 words or more, drawn to resemble the benchmark."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    weighed = resampling.weigh(_documents(spark, folder), target, longest=2, buckets=10_000)
    drawn = resampling.draw(weighed, percent=25, least_words=20, seed=7)
    return drawn.select(
        F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in runs of ten words that a benchmark item holds."""
    test_items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_leaks(_documents(spark, folder), test_items, width=10)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
