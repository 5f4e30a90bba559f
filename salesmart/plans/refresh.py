"""Whole jobs: validate and load the star, publish the reports, refresh everything.

Every write replaces a whole table, so a stopped run is recovered by running it again and a
rerun over the same input writes identical tables (dimension ids are repeatable and the
fact's ids come straight from the scan). Validation runs before the first write: when it
finds a violation nothing is written and ``ValidationError`` names every one of them.
Reports are computed from one stored copy of the sales view, written once per publish, so
the star join runs once however many reports are published.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.convert import conform, convert_value
from salesmart.functions.dates import parse_us_date, year_month
from salesmart.operators import checks, reports, star
from salesmart.operators.keys import digest
from salesmart.plans.versions import VersionedTables
from salesmart.plans.workspace import all_at_once, compiled_wide_rows, new_work_dir, passing_dir
from salesmart.schema import (
    DECLARED_HEADER,
    DIMENSION_BY_TABLE,
    DIMENSIONS,
    SOURCE_COLUMNS,
    SOURCE_FILE,
    SOURCE_NAMES,
)
from salesmart.sources.exports import damage_report, good_lines, read_exports, split_exports
from salesmart.sources.files import accepted_lines
from salesmart.sources.tables import read_table, write_table

_log = logging.getLogger(__name__)

STAR_TABLES: tuple[str, ...] = (
    "land_sales",
    "dim_category",
    "dim_pet",
    "dim_customer",
    "dim_product",
    "dim_seller",
    "dim_store",
    "dim_supplier",
    "fact_sale",
)

_COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


class ValidationError(RuntimeError):
    """Delivered lines break the star's constraints; ``violations`` lists them."""

    def __init__(self, violations: list[str]):
        self.violations = violations
        super().__init__("validation failed:\n" + "\n".join(violations))


def _counts(spark: SparkSession, rows: Iterable[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(rows), _COUNTS_SCHEMA)


def validate(text_lines: DataFrame) -> DataFrame:
    """Return the lines in their declared types; raise ``ValidationError`` naming every violation.

    The typed lines are stored once, apart from any target. The keys are checked on that copy, of
    which each check reads only its columns, and the star is built from it. The message has one
    entry per violation, read partition by partition, so its length follows the number of
    violations and not the number of lines.
    """
    spark = text_lines.sparkSession
    work = new_work_dir(spark, "validation")
    write_table(conform(text_lines), work, "typed_lines")
    typed = read_table(spark, work, "typed_lines")
    broken = (F.col("null_rows") > 0) | (F.col("source_rows") > 0)
    found = {
        "check_not_null": checks.check_not_null(typed).where(broken),
        "check_unique": checks.check_unique(typed),
        "check_domains": checks.check_domains(text_lines),
    }
    messages: list[str] = []
    for name, violations in found.items():
        write_table(violations, work, name)
        for row in read_table(spark, work, name).toLocalIterator():
            detail = ", ".join(f"{k}={v!r}" for k, v in row.asDict().items())
            messages.append(f"{name}: {detail}")
    if messages:
        raise ValidationError(messages)
    return typed


def write_star(conformed: DataFrame, target: str, checked: bool = False) -> dict[str, int]:
    """Replace the nine star tables under ``target``; return row counts of what was written.

    The landing table is written first and everything else is built from that stored copy,
    so the delivered text is converted once; the fact then looks up the stored dimensions
    instead of recomputing them. ``checked`` says that the lines keep the star's constraints, so
    the fact finds customers, sellers, stores and suppliers by their emails alone.
    """
    write_table(star.landing(conformed), target, "land_sales")
    return _model_landed(conformed.sparkSession, target, checked)


def _model_landed(spark: SparkSession, target: str, checked: bool) -> dict[str, int]:
    """The part of ``write_star`` that follows the landing table."""
    landed = read_table(spark, target, "land_sales")

    def write_dimension(table: str) -> DataFrame:
        write_table(star.dimension(landed, table), target, table)
        return read_table(spark, target, table)

    tables = [dim.table for dim in DIMENSIONS]
    dims = dict(zip(tables, all_at_once(spark, write_dimension, tables)))
    write_table(star.fact_sale(landed, dims, unique_keys=checked), target, "fact_sale")
    return {name: read_table(spark, target, name).count() for name in STAR_TABLES}


def build_star(text_lines: DataFrame, listing: DataFrame, target: str) -> DataFrame:
    """Validate the accepted lines, then replace the landing table, dimensions and fact.

    Returns one row per written table with its row count.
    """
    spark = text_lines.sparkSession
    accepted = accepted_lines(text_lines, listing)
    written = write_star(validate(accepted), target, checked=True)
    return _counts(spark, written.items())


def read_star(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The stored star tables, read back by name."""
    return {name: read_table(spark, target, name) for name in STAR_TABLES}


def publish_reports(
    sales: DataFrame, target: str, names: Iterable[str] | None = None
) -> DataFrame:
    """Compute reports from ``sales`` and replace each stored report under ``target``.

    The view is written once under the target and every report reads that copy, so the
    star join is not repeated per report. Several reports are computed at the same time.
    ``names`` limits the run to some reports.
    """
    spark = sales.sparkSession
    chosen = list(names) if names is not None else list(reports.REPORTS)
    unknown = [n for n in chosen if n not in reports.REPORTS]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}")
    write_table(sales, target, "_sales_view")
    stored_view = read_table(spark, target, "_sales_view")

    def publish(name: str) -> tuple[str, int]:
        write_table(reports.REPORTS[name](stored_view), target, name)
        return name, read_table(spark, target, name).count()

    return _counts(spark, all_at_once(spark, publish, chosen))


def refresh_sales_mart(text_lines: DataFrame, listing: DataFrame, target: str) -> DataFrame:
    """Delivered lines to landing table, star and 21 published reports in one run."""
    spark = text_lines.sparkSession
    loaded = build_star(text_lines, listing, target).collect()
    published = publish_reports(star.denormalize(read_star(spark, target)), target).collect()
    return _counts(spark, [(r.table_name, r.row_count) for r in loaded + published])


def _bad_value(col, number: F.Column | None = None) -> F.Column:
    """Whether a text field breaks its type; ``number`` is what it converts to, if that is known."""
    text = F.col(col.name)
    if col.kind == "varchar":
        return F.length(text) > col.size
    if col.is_numeric:
        return text.isNotNull() & (convert_value(text, col) if number is None else number).isNull()
    return F.lit(False)


_ENTITIES = ("dim_customer", "dim_seller", "dim_store", "dim_supplier")
_NULL_KEYS = ("pet_category", "customer_email", "seller_email", "store_email", "supplier_email")


def conflicting_emails(first: DataFrame, entities: tuple[str, ...] = _ENTITIES) -> DataFrame:
    """``(entity, email)`` for every customer, seller, store or supplier email that comes with
    more than one attribute set among the lines of ``first`` that have no ``reason`` yet.
    ``entities`` limits the search to some of the four dimension tables.

    One scan unpivots each line into one entry per entity, with a digest of the attribute set as
    two numbers; lines already set aside carry no set. An email has two or more sets exactly when
    the smallest and largest of either number differ, so one hash aggregation with map-side
    partial results answers it without sorting: an email carried by a third of all lines costs
    one partial row per task. Conditional values instead of a filter keep the plan small for the
    optimizer.
    """
    typed = [convert_value(F.col(c.name), c).alias(c.name) for c in SOURCE_COLUMNS]
    return _shared_emails(first.select(*typed, "reason"), entities)


def _shared_emails(conformed: DataFrame, entities: tuple[str, ...] = _ENTITIES) -> DataFrame:
    """``conflicting_emails`` among lines in their declared types, with their ``reason``."""
    usable = F.col("reason").isNull()
    entries = []
    for table in entities:
        dim = DIMENSION_BY_TABLE[table]
        attributes = digest(*star.entity_values(dim))
        entries.append(
            F.struct(
                F.lit(table).alias("entity"),
                F.col(dim.natural_key).alias("email"),
                F.when(usable, attributes).alias("attributes"),
            )
        )
    first_half, second_half = (
        F.conv(F.substring("attributes", start, 16), 16, -10).cast("long") for start in (1, 17)
    )
    return (
        conformed.select(F.inline(F.array(*entries)))
        .select("entity", "email", first_half.alias("_a"), second_half.alias("_b"))
        .groupBy("entity", "email")
        .agg(*[f(c).alias(f"{c}_{f.__name__}") for c in ("_a", "_b") for f in (F.min, F.max)])
        .where((F.col("_a_min") != F.col("_a_max")) | (F.col("_b_min") != F.col("_b_max")))
        .select("entity", "email")
    )


def first_reasons(accepted: DataFrame) -> DataFrame:
    """Accepted text lines with ``reason`` ``null_key`` or ``bad_value``, NULL otherwise."""
    return accepted.withColumn("reason", _own_reason({}))


def _own_reason(numbers: Mapping[str, F.Column]) -> F.Column:
    """``reason`` of ``first_reasons``; ``numbers`` holds fields that are already converted."""
    null_key = F.lit(False)
    for name in _NULL_KEYS:
        null_key = null_key | F.col(name).isNull()
    bad_value = F.lit(False)
    for col in SOURCE_COLUMNS:
        bad_value = bad_value | _bad_value(col, numbers.get(col.name))
    return F.when(null_key, F.lit("null_key")).when(bad_value, F.lit("bad_value"))


_NUMBERS = {c.name: f"_number_{c.name}" for c in SOURCE_COLUMNS if c.is_numeric}
_LINE = "_line"


def _checked_lines(accepted: DataFrame) -> DataFrame:
    """The output of ``first_reasons`` with a line number, and each number beside its text.

    A field is converted once, for its check and for the landing table.
    """
    numbers = [convert_value(F.col(c.name), c).alias(_NUMBERS[c.name]) for c in SOURCE_COLUMNS if c.is_numeric]
    reason = _own_reason({name: F.col(number) for name, number in _NUMBERS.items()})
    return accepted.select(*SOURCE_NAMES, SOURCE_FILE, *numbers).select(
        "*", reason.alias("reason"), F.monotonically_increasing_id().alias(_LINE)
    )


def _conformed(checked: DataFrame) -> DataFrame:
    """Lines of ``_checked_lines`` in their declared types, with ``reason`` and line number."""
    typed = [F.col(_NUMBERS.get(name, name)).alias(name) for name in SOURCE_NAMES]
    return checked.select(*typed, SOURCE_FILE, "reason", _LINE)


def quarantine_lines(
    accepted: DataFrame, conflicts: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Accepted text lines with ``reason``: why a line is set aside, NULL for a good line.

    Reasons in order: ``null_key`` (a key field is NULL), ``bad_value`` (a field does not
    convert or is too long), ``key_conflict`` (among the other lines, an email of customer,
    seller, store or supplier comes with more than one attribute set). Each line is flagged
    with one left join per entity against ``conflicts``, that entity's part of the output of
    ``conflicting_emails``; a job over large data stores those lists first and passes them in
    (see ``refresh_with_quarantine``), otherwise each entity's list is computed here as part
    of the plan from that entity's attributes alone.
    """
    judged = _with_conflicts(first_reasons(accepted), conflicts)
    return judged.select(*SOURCE_NAMES, SOURCE_FILE, "reason")


def _with_conflicts(first: DataFrame, conflicts: Mapping[str, DataFrame] | None) -> DataFrame:
    """The output of ``first_reasons`` with ``key_conflict`` added; see ``quarantine_lines``."""
    flagged = first
    for table in _ENTITIES:
        email = DIMENSION_BY_TABLE[table].natural_key
        listed = conflicting_emails(first, (table,)) if conflicts is None else conflicts[table]
        hits = listed.select(F.col("email").alias(f"_conflict_{table}"))
        flagged = flagged.join(hits, flagged[email] == hits[f"_conflict_{table}"], "left")
    conflict = F.lit(False)
    for table in _ENTITIES:
        conflict = conflict | F.col(f"_conflict_{table}").isNotNull()
    return flagged.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason")).when(
            conflict, F.lit("key_conflict")
        ),
    )


def quarantine_split(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split accepted text lines into (good lines, quarantined lines with ``reason``)."""
    decided = quarantine_lines(accepted)
    good = decided.where(F.col("reason").isNull()).drop("reason")
    bad = decided.where(F.col("reason").isNotNull())
    return good, bad


def quarantine_report(text_lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Per delivered file and reason: how many of its lines a quarantining refresh sets aside.

    Judges the accepted lines exactly as ``refresh_with_quarantine`` does and counts the lines
    set aside per file and reason, with the file's first landing time, so a bad delivery can
    be traced back to its file. Files with no line set aside do not appear.
    """
    judged = quarantine_lines(accepted_lines(text_lines, listing))
    counted = (
        judged.where(F.col("reason").isNotNull())
        .groupBy(SOURCE_FILE, "reason")
        .agg(F.count(F.lit(1)).alias("quarantined_lines"))
    )
    landed = listing.groupBy(F.col("file_name").alias(SOURCE_FILE)).agg(
        F.min("landed_at").alias("landed_at")
    )
    return counted.join(landed, SOURCE_FILE, "left").select(
        F.col(SOURCE_FILE).alias("file_name"), "landed_at", "reason", "quarantined_lines"
    )


def refresh_with_quarantine(text_lines: DataFrame, listing: DataFrame, target: str) -> DataFrame:
    """Whole refresh that sets lines breaking the constraints aside instead of failing.

    The lines are stored once, with a number, their converted fields and what is wrong with each on
    its own. The conflicting emails are found among them and stored per entity, so Spark knows the
    size of each list: it broadcasts the short ones. For a long one it shuffles only emails and line
    numbers, since the lines to set aside are listed by number first. The quarantine table and the
    landing table are then read from the stored lines, which are deleted before the star is built.
    """
    spark = text_lines.sparkSession
    with compiled_wide_rows(spark):
        with passing_dir(spark, "quarantine") as work:
            write_table(_checked_lines(accepted_lines(text_lines, listing)), work, "lines")
            lines = read_table(spark, work, "lines")
            write_table(_shared_emails(_conformed(lines)), work, "conflicting_emails")
            found = read_table(spark, work, "conflicting_emails")
            conflicts = {}
            for entity in _ENTITIES:
                write_table(found.where(F.col("entity") == entity).select("email"), work, entity)
                conflicts[entity] = read_table(spark, work, entity)
            emails = [DIMENSION_BY_TABLE[entity].natural_key for entity in _ENTITIES]
            judged = _with_conflicts(lines.select(_LINE, "reason", *emails), conflicts)
            write_table(judged.where(F.col("reason").isNotNull()).select(_LINE, "reason"), work, "set_aside")
            aside = read_table(spark, work, "set_aside")
            bad = lines.drop("reason").join(aside, _LINE).select(*SOURCE_NAMES, SOURCE_FILE, "reason")
            write_table(bad, target, "quarantine")
            good = _conformed(lines).join(aside, _LINE, "left_anti")
            write_table(star.landing(good), target, "land_sales")
        counts = [("quarantine", read_table(spark, target, "quarantine").count())]
        counts += _model_landed(spark, target, checked=True).items()
        published = publish_reports(star.denormalize(read_star(spark, target)), target).collect()
    counts += [(r.table_name, r.row_count) for r in published]
    return _counts(spark, counts)


_LEFT_OUT = {
    "unreadable": "it cannot be read",
    "cut": "it is shorter than announced",
    "bad_header": "it has another header",
    "bad_quote": "their quotes are broken",
    "short": "they have too few fields",
    "long": "they have too many fields",
}


def refresh_from_csv(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """A folder of CSV exports to the quarantine table, the star and 21 reports in ``target``.

    Files that cannot be read whole or whose first line is not exactly the declared header, letter
    case included, are left out, as are lines without exactly the declared fields. A warning names
    each such file; ``_damaged_exports`` in ``target`` lists every damaged line with its text. A run
    replaces every table that an earlier run left in ``target``.
    """
    with compiled_wide_rows(spark), passing_dir(spark, "csv") as work:
        exports = read_exports(spark, folder)
        # Of good lines the fields are enough; their text would be stored twice.
        text = F.when(F.col("problem").isNotNull(), F.col("raw"))
        write_table(split_exports(exports).withColumn("raw", text), work, "split")
        split = read_table(spark, work, "split")
        damage = damage_report(split)
        for row in damage.groupBy("file_name", "problem").agg(F.count("line").alias("lines")).toLocalIterator():
            lines = f"{row.lines} lines of " if row.lines else ""
            _log.warning("%s%s left out: %s", lines, row.file_name, _LEFT_OUT[row.problem])
        refused = split.where(F.col("line").isNull()).select(F.col("file_name").alias("_file"), "problem")
        header = F.when(F.col("problem").isNull(), DECLARED_HEADER).when(F.col("problem") == "bad_header", "")
        listing = exports.drop("content").join(refused, F.col("file_name") == F.col("_file"), "left")
        write_table(listing.select("file_name", "landed_at", header.alias("header")), work, "listing")
        counts = refresh_with_quarantine(good_lines(split), read_table(spark, work, "listing"), target)
        write_table(damage, target, "_damaged_exports")
    return counts


def refresh_versioned(
    text_lines: DataFrame, listing: DataFrame, target: str, version: int | None = None
) -> int:
    """``refresh_with_quarantine`` as one version of all its tables; return the version's number.

    Readers of ``VersionedTables`` see the version before until every table is written.
    """
    versions = VersionedTables(text_lines.sparkSession, target)
    folder = versions.new_folder()
    counts = refresh_with_quarantine(text_lines, listing, folder).collect()
    return versions.replace({r.table_name: f"{folder}/{r.table_name}" for r in counts}, version)


def loaded_files(load_log: DataFrame) -> DataFrame:
    """Names of the files for which some run finished its ``star`` step."""
    finished = load_log.where((F.col("step") == "star") & F.col("finished_at").isNotNull())
    return finished.select("file_name").distinct()


def reconcile_sales(
    text_lines: DataFrame, listing: DataFrame, load_log: DataFrame, facts: DataFrame
) -> DataFrame:
    """Sales and revenue per month in ``facts`` against the files that were loaded into them.

    Differences are published minus delivered: a lost load is negative, a doubled one positive.
    Undated sales share the NULL month. Both sides are summed per month before they meet.
    """
    lines = accepted_lines(text_lines, listing).join(
        loaded_files(load_log).withColumnRenamed("file_name", SOURCE_FILE), SOURCE_FILE, "left_semi"
    )
    delivered = conform(lines).withColumn("sale_date", parse_us_date(F.col("sale_date")))
    none, no_money = F.lit(0).cast("long"), F.lit(0).cast("decimal(22,2)")

    def per_month(sales: DataFrame, side: str, other: str) -> DataFrame:
        return sales.groupBy(year_month(F.col("sale_date")).alias("year_month")).agg(
            F.count(F.lit(1)).alias(f"{side}_sales"),
            none.alias(f"{other}_sales"),
            F.coalesce(F.sum("sale_total_price"), no_money).alias(f"{side}_revenue"),
            no_money.alias(f"{other}_revenue"),
        )

    both = per_month(delivered, "delivered", "published").unionByName(
        per_month(facts, "published", "delivered")
    )
    counts, money = ("delivered_sales", "published_sales"), ("delivered_revenue", "published_revenue")
    totals = both.groupBy("year_month").agg(
        *[F.sum(c).alias(c) for c in counts],
        *[F.sum(c).cast("decimal(22,2)").alias(c) for c in money],
    )
    return totals.select(
        "year_month",
        *counts,
        (F.col("published_sales") - F.col("delivered_sales")).alias("sales_difference"),
        *money,
        (F.col("published_revenue") - F.col("delivered_revenue")).alias("revenue_difference"),
    )


def resume_refresh(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Readable delivered files that no run has finished loading, oldest landing first.

    A file is done when a ``star`` step finished for it in any run. ``reason`` is
    ``stopped`` when a run already touched the file and ``new`` otherwise.
    """
    per_file = load_log.groupBy("file_name").agg(
        F.max("run_id").alias("last_run_id"),
        F.max(
            (F.col("step") == "star") & F.col("finished_at").isNotNull()
        ).alias("_done"),
    )
    candidates = files.where(F.col("header").isNotNull()).select("file_name", "landed_at")
    joined = candidates.join(per_file, "file_name", "left")
    pending = joined.where(~F.coalesce(F.col("_done"), F.lit(False)))
    return pending.select(
        "file_name",
        "landed_at",
        "last_run_id",
        F.when(F.col("last_run_id").isNotNull(), F.lit("stopped")).otherwise(F.lit("new")).alias("reason"),
    ).orderBy("landed_at", "file_name")


__all__ = [
    "STAR_TABLES",
    "ValidationError",
    "build_star",
    "publish_reports",
    "conflicting_emails",
    "first_reasons",
    "loaded_files",
    "quarantine_lines",
    "quarantine_report",
    "quarantine_split",
    "read_star",
    "reconcile_sales",
    "refresh_from_csv",
    "refresh_sales_mart",
    "refresh_versioned",
    "refresh_with_quarantine",
    "resume_refresh",
    "validate",
    "write_star",
]
