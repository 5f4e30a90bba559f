"""Conversion of delivered text, date shapes, and refreshing from real CSV files."""

import csv
import os
from decimal import Decimal

from pyspark.sql import functions as F

from lines import BASE, line, lines_df
from salesmart.functions.convert import convert_value
from salesmart.functions.dates import parse_us_date
from salesmart.plans import refresh
from salesmart.schema import SOURCE_COLUMNS, SOURCE_NAMES
from salesmart.sources import files

BY_NAME = {c.name: c for c in SOURCE_COLUMNS}


def convert(spark, column, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return [r[0] for r in df.select(convert_value(F.col("v"), BY_NAME[column])).collect()]


def test_decimal_conversion(spark):
    got = convert(spark, "product_price", ["19.99", "19.994", "19.995", " 2", "-1", "4,5", "1,234.50", "N/A", None, "1e3"])
    assert got == [Decimal("19.99"), Decimal("19.99"), Decimal("20.00"), Decimal("2.00"), Decimal("-1.00"), None, None, None, None, None]


def test_out_of_range_becomes_null(spark):
    assert convert(spark, "product_rating", ["12.5", "4.25", "0"]) == [None, Decimal("4.25"), Decimal("0.00")]
    assert convert(spark, "customer_age", ["2147483647", "2147483648", "+7", "7.0"]) == [2147483647, None, 7, None]


def test_sale_date_shapes(spark):
    texts = ["3/7/2021", "03/07/2021", "2021-03-07", "3/7/21", "unknown", "2/30/2021", " 3/7/2021", "3/7/2021 10:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_us_date(F.col("v"))).collect()]
    assert [d.isoformat() if d else None for d in got] == ["2021-03-07", "2021-03-07"] + [None] * 7


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)


def test_a_final_line_break_is_no_number(spark):
    assert convert(spark, "customer_age", ["5", "5\n", " 5 "]) == [5, None, 5]
    assert convert(spark, "product_price", ["5.1\n"]) == [None]


def test_booleans_among_other_text_are_text(spark):
    rows = [line(pet_category="true"), line(pet_category="brown")]
    found = files.infer_sales_schema(lines_df(spark, rows)).collect()
    assert {r.column_name: r.inferred_type for r in found}["pet_category"] == "string"


def test_a_folder_of_csv_files_becomes_the_same_tables_twice(spark, scratch, caplog):
    good = [BASE[n] for n in SOURCE_NAMES]
    os.makedirs(f"{scratch}/in")
    write_csv(f"{scratch}/in/a.csv", SOURCE_NAMES, [good, good])
    write_csv(f"{scratch}/in/b.csv", [n.upper() for n in SOURCE_NAMES], [good])
    write_csv(f"{scratch}/in/c.csv", SOURCE_NAMES, [["x" if v == BASE["sale_quantity"] else v for v in good]])
    write_csv(f"{scratch}/in/d.csv", SOURCE_NAMES, [good[:46], [*good, "more"], good])
    # A checksum that does not fit makes the file system fail while it reads the file.
    write_csv(f"{scratch}/in/e.csv", SOURCE_NAMES, [good] * 50)
    with open(f"{scratch}/in/.e.csv.crc", "wb") as f:
        f.write(b"crc\0" + (512).to_bytes(4, "big") + b"\1" * 4000)
    runs = []
    for _ in range(2):
        counts = refresh.refresh_from_csv(spark, f"{scratch}/in", f"{scratch}/out").collect()
        names = [r.table_name for r in counts]
        tables = {n: sorted(map(str, spark.read.parquet(f"{scratch}/out/{n}").collect())) for n in names}
        runs.append(({r.table_name: r.row_count for r in counts}, tables))
    assert runs[0] == runs[1]
    assert (runs[0][0]["land_sales"], runs[0][0]["fact_sale"], runs[0][0]["quarantine"]) == (3, 3, 1)
    assert "b.csv left out: it has another header" in caplog.text
    assert "e.csv left out: it cannot be read" in caplog.text
    assert "1 lines of d.csv left out: they have too few fields" in caplog.text
    damaged = spark.read.parquet(f"{scratch}/out/_damaged_exports").collect()
    assert sorted((r.file_name, r.line or 0, r.problem, r.fields or 0) for r in damaged) == [
        ("b.csv", 0, "bad_header", 0),
        ("d.csv", 1, "short", 46),
        ("d.csv", 2, "long", 51),
        ("e.csv", 0, "unreadable", 0),
    ]


def test_a_refresh_leaves_no_second_copy_of_the_lines(spark, scratch):
    good = [BASE[n] for n in SOURCE_NAMES]
    os.makedirs(f"{scratch}/in")
    write_csv(f"{scratch}/in/a.csv", SOURCE_NAMES, [good, good])
    shared = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(shared)) if os.path.isdir(shared) else set()
    refresh.refresh_from_csv(spark, f"{scratch}/in", f"{scratch}/out")
    left = set(os.listdir(shared)) - before
    assert not [name for name in left if name.startswith(("csv-", "accepted-", "quarantine-", "twins-"))]
    assert spark.read.parquet(f"{scratch}/out/land_sales").count() == 2
