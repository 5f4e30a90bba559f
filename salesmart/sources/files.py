"""Delivered sales files: auditing deliveries and accepting files.

A delivery is a set of CSV files in a landing folder. Its lines are modelled as a table of
text rows (the 50 fields as delivered plus ``source_file``) and its files as a listing with
``file_name``, ``landed_at``, ``byte_size`` and ``header`` (the first line, NULL when the
file could not be read). ``salesmart.sources.exports`` produces the lines from real files;
``accepted_lines`` and ``ingest_audit`` work on lines and listing however they were obtained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.convert import conform
from salesmart.operators.keys import digest
from salesmart.plans.workspace import new_work_dir
from salesmart.schema import DECLARED_HEADER, SOURCE_FILE, SOURCE_NAMES
from salesmart.sources.tables import read_table, write_table


class NoReadableFilesError(RuntimeError):
    """Raised when a delivery holds no file that can be read."""


def file_status(listing: DataFrame, counts: DataFrame) -> DataFrame:
    """Listing rows with ``row_count`` and ``status`` (unreadable, bad_header, empty, read)."""
    joined = listing.join(
        counts.withColumnRenamed(SOURCE_FILE, "file_name"), "file_name", "left"
    ).withColumn("row_count", F.coalesce(F.col("_lines"), F.lit(0)).cast("long"))
    status = (
        F.when(F.col("header").isNull(), F.lit("unreadable"))
        .when(F.col("header") != F.lit(DECLARED_HEADER), F.lit("bad_header"))
        .when(F.col("row_count") == 0, F.lit("empty"))
        .otherwise(F.lit("read"))
    )
    return joined.withColumn("status", status)


def ingest_audit(text_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Per listed file: its status and how many lines it held."""
    counts = text_lines.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("_lines"))
    return file_status(listing, counts).select("file_name", "status", "row_count")


def accepted_files(listing: DataFrame) -> DataFrame:
    """Names of listed files whose header is exactly the declared one."""
    return listing.where(F.col("header") == F.lit(DECLARED_HEADER)).select(
        F.col("file_name").alias(SOURCE_FILE)
    )


def require_readable(listing: DataFrame) -> None:
    """Fail when no listed file could be read."""
    if listing.where(F.col("header").isNotNull()).limit(1).count() == 0:
        raise NoReadableFilesError("no delivered file could be read")


def accepted_lines(text_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Text lines of accepted files only, repeated lines kept.

    A semi-join on the file name against the accepted part of the listing (one row per
    file); Spark broadcasts it when its measured size allows and shuffles otherwise.
    """
    require_readable(listing)
    return text_lines.join(accepted_files(listing), SOURCE_FILE, "left_semi")


def ingest_sales_files(text_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines of accepted files converted to their declared types, with ``source_file``."""
    return conform(accepted_lines(text_lines, listing))


def drop_repeated_deliveries(text_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Each sale of the accepted files once, as text, with the number of its ``copies``.

    Lines are copies when all 50 delivered fields are equal (NULL equals NULL), whatever file they came
    in. ``source_file`` is the one of them that landed first, then the smallest name. A refresh can load
    these lines instead of all, so that resent files count once.

    The lines are stored once with a number and a digest each. Copies are found among the digests, and
    only the list of repeated lines meets the lines again; Spark broadcasts it unless it is long.
    """
    spark = text_lines.sparkSession
    work = new_work_dir(spark, "copies")
    landed = listing.groupBy(F.col("file_name").alias(SOURCE_FILE)).agg(F.min("landed_at").alias("_landed"))
    numbered = accepted_lines(text_lines, listing).select(
        "*",
        F.unhex(digest(*[F.col(c) for c in SOURCE_NAMES])).alias("_line"),
        F.monotonically_increasing_id().alias("_number"),
    )
    write_table(numbered, work, "lines")
    lines = read_table(spark, work, "lines")
    # Within a file, copies are counted first; no more than one row per line and file is sorted.
    per_file = lines.groupBy("_line", SOURCE_FILE).agg(
        F.min("_number").alias("_number"), F.count(F.lit(1)).alias("_copies")
    )
    first = F.min(F.struct("_landed", SOURCE_FILE, "_number"))
    repeated = (
        per_file.join(landed, SOURCE_FILE, "left")
        .groupBy("_line")
        .agg(first.alias("_first"), F.sum("_copies").alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.col("_line").alias("_repeated"), F.col("_first._number").alias("_kept"), "copies")
    )
    write_table(repeated, work, "repeated")
    found = lines.join(read_table(spark, work, "repeated"), F.col("_line") == F.col("_repeated"), "left")
    return found.where(F.col("_kept").isNull() | (F.col("_kept") == F.col("_number"))).select(
        *SOURCE_NAMES, SOURCE_FILE, F.coalesce("copies", F.lit(1)).cast("long").alias("copies")
    )


_INT_TEXT = r"^[+-]?[0-9]+\z"
_DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INFERRED = ("int", "bigint", "double", "boolean")


def _unpivot(text_lines: DataFrame) -> DataFrame:
    """One row per delivered field: ``column_name`` and its text ``value``."""
    cells = [F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")) for n in SOURCE_NAMES]
    return text_lines.select(F.inline(F.array(*cells)))


def infer_sales_schema(text_lines: DataFrame) -> DataFrame:
    """The narrowest type every non-NULL value of each delivered column parses as.

    Candidates in order: int, bigint, double, boolean, else string; no spaces allowed
    around values. Every value gets the index of the narrowest candidate it parses as
    (int 0, bigint 1, double 2, boolean 3, none 4). Numbers that parse as int also parse as
    bigint and double, and boolean shares no value with them, so a column is the type of its
    highest index when that is at most 2, boolean when every value is boolean, and string
    otherwise (also without any value). The fields are unpivoted into (column, value) rows
    and grouped by column, each value classified once; the grouping is partially
    aggregated before the shuffle, which carries one row per column and task.
    """
    value = F.col("value")
    int_shaped = value.rlike(_INT_TEXT)
    narrowest = (
        F.when(value.isNull(), F.lit(None))
        .when(int_shaped & value.try_cast("int").isNotNull(), 0)
        .when(int_shaped & value.try_cast("bigint").isNotNull(), 1)
        .when(value.rlike(_DOUBLE_TEXT), 2)
        .when(F.lower(value).isin("true", "false"), 3)
        .otherwise(4)
    )
    levels = _unpivot(text_lines).groupBy("column_name").agg(
        F.min(narrowest).alias("_lo"), F.max(narrowest).alias("_hi")
    )
    numeric = F.array(*[F.lit(t) for t in _INFERRED[:3]])
    inferred = (
        F.when(F.col("_hi") <= 2, F.element_at(numeric, F.col("_hi").cast("int") + 1))
        .when((F.col("_lo") == 3) & (F.col("_hi") == 3), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return levels.select("column_name", inferred.alias("inferred_type"))
