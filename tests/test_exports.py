"""Splitting and loading CSV exports; all texts are made up, many of them damaged on purpose."""

import datetime as dt
import os
import random

from lines import BASE, line, lines_df, listing_df
from salesmart.plans.exports import load_exports
from salesmart.schema import DECLARED_HEADER, SOURCE_NAMES
from salesmart.sources.files import drop_repeated_deliveries
from salesmart.streaming.landing import read_landing_csv, start_append

SCHEMA = "file_name string, landed_at timestamp, byte_size long, content string"


def exports_df(spark, contents, missing_bytes=0):
    landed = dt.datetime(2025, 1, 1)
    rows = [
        (name, landed, len((text or "").encode()) + missing_bytes, text)
        for name, text in contents.items()
    ]
    return spark.createDataFrame(rows, SCHEMA)


def read_by_character(text):
    """Lines of a CSV text as (fields, damaged quotes), character by character."""
    lines, fields, at, start = [], [], 0, 0
    bad = False
    while at < len(text):
        value = ""
        if text[at] == '"':
            at += 1
            while at < len(text) and (text[at] != '"' or text[at : at + 2] == '""'):
                value += text[at]
                at += 2 if text[at] == '"' else 1
            bad |= at == len(text)
            at += 1
            after = at
        else:
            after = None
        while at < len(text) and text[at] not in ",\n" and text[at : at + 2] != "\r\n":
            value += text[at]
            at += 1
        bad |= after is not None and at > max(after, 0) and after < len(text)
        fields.append(value or None)
        if text[at : at + 1] == ",":
            at += 1
            if at < len(text):
                continue
            fields.append(None)
        ended = min(at, len(text))
        at += 2 if text[at : at + 2] == "\r\n" else 1
        if ended > start:
            lines.append((fields, bad))
        fields, bad, start = [], False, at
    return lines


def test_reading_by_character_knows_the_rules():
    assert read_by_character('a,"b ""c"", d"\r\n\n,\n"x"y,z\n"open,\n') == [
        (["a", 'b "c", d'], False),
        ([None, None], False),
        (["xy", "z"], True),
        (["open,\n"], True),
    ]


def sale(**changes):
    row = dict(BASE, product_description="plain", **changes)
    return ",".join(row[n] for n in SOURCE_NAMES)


def test_landing_files_stream_only_good_lines(spark, scratch):
    landing, output = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(landing)
    for name, text in {"a.csv": f"{DECLARED_HEADER}\n{sale()}\nshort,line", "b.csv": "other\n1"}.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write(text)
    checkpoint = os.path.join(scratch, "checkpoint")
    start_append(read_landing_csv(spark, landing, 1), checkpoint, output, available_now=True).awaitTermination()
    assert [r.source_file for r in spark.read.parquet(output).collect()] == ["a.csv"]


def test_a_file_sent_again_counts_once(spark):
    names = ["b.csv", "a.csv", "late.csv"]
    landed = dict(zip(names, (dt.datetime(2024, 1, d) for d in (1, 1, 9)), strict=True))
    listing = listing_df(spark, []).unionByName(
        spark.createDataFrame([(n, t, 1, DECLARED_HEADER) for n, t in landed.items()], listing_df(spark, ["x"]).schema)
    )
    rows = [line(name, customer_age=None) for name in names] + [line("b.csv", product_price="19.990")] * 2
    once = drop_repeated_deliveries(lines_df(spark, rows), listing).collect()
    assert sorted((r.source_file, r.copies, r.product_price) for r in once) == [
        ("a.csv", 3, "19.99"), ("b.csv", 2, "19.990"),
    ]


def test_copies_are_dropped_without_shuffling_text(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        once = drop_repeated_deliveries(lines_df(spark, [line(), line(), line("b.csv")]), listing_df(spark, ["a.csv", "b.csv"]))
        assert [(r.source_file, r.copies) for r in once.collect()] == [("a.csv", 3)]
        plan = once._jdf.queryExecution().executedPlan().toString()
        assert not any("product_description" in text for text in plan.splitlines() if "Exchange" in text)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
