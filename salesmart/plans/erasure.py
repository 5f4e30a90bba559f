"""Erasing the personal data of customers who asked for it, while sales and reports stay.

An erased customer's address becomes an alias, ``erased-`` and a number, wherever it stood. Sales keep
their keys, so every figure per customer, country or pet stays the same. The mart remembers a digest of
each erased address; ``hide_erased`` looks for it in lines that are delivered again, so that a later
refresh or load doesn't bring the data back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.checks import normalized_email
from salesmart.plans.versions import VersionedTables
from salesmart.plans.workspace import new_work_dir
from salesmart.sources.tables import read_table, write_table

ERASED = "erased_addresses"

_CUSTOMER_DETAILS = (
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_postal_code",
)
_LINE_DETAILS = (*_CUSTOMER_DETAILS, "customer_pet_name")


def _digest(email: Column) -> Column:
    return F.sha2(normalized_email(email), 256)


def erased_addresses(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """``digest`` and ``alias`` of each requested address, once.

    The alias carries the id of the published customer, the smallest if spellings of one address are
    several customers. Without a customer it carries the number of the first request.
    """
    asked = (
        requests.where(F.col("customer_email").isNotNull())
        .groupBy(_digest(F.col("customer_email")).alias("digest"))
        .agg(F.min("request_id").alias("_request"))
    )
    known = customers.groupBy(_digest(F.col("customer_email")).alias("_digest")).agg(
        F.min("id").alias("_id")
    )
    alias = F.coalesce(
        F.concat(F.lit("erased-"), F.col("_id")), F.concat(F.lit("erased-request-"), F.col("_request"))
    )
    return asked.join(known, F.col("digest") == F.col("_digest"), "left").select(
        "digest", alias.alias("alias")
    )


def _with_alias(rows: DataFrame, erased: DataFrame) -> DataFrame:
    listed = erased.select(F.col("digest").alias("_digest"), F.col("alias").alias("_alias"))
    return rows.join(listed, _digest(F.col("customer_email")) == F.col("_digest"), "left").drop("_digest")


def _without(rows: DataFrame, details: tuple[str, ...], alias: Column) -> DataFrame:
    """``rows`` with NULL ``details`` and another address where ``_alias`` is set."""
    gone = F.col("_alias").isNotNull()
    cleared = {c: F.when(~gone, F.col(c)) for c in details}
    cleared["customer_email"] = F.when(gone, alias).otherwise(F.col("customer_email"))
    return rows.withColumns(cleared)


def hide_erased(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """Sales lines, as text or typed, without the details of buyers in ``erased`` and their pets.

    The sale, the buyer's country and the pet's type and breed stay. Apply it to delivered lines
    before any refresh or load that follows an erasure.
    """
    hidden = _without(_with_alias(lines, erased), _LINE_DETAILS, F.col("_alias"))
    return hidden.select(*lines.columns)


def erase_customers(
    requests: DataFrame, customers: DataFrame, pets: DataFrame, lines: DataFrame, target: str
) -> DataFrame:
    """Erase the customers in ``requests`` from both dimensions and the landed ``lines``.

    Addresses match whatever their letter case and surrounding spaces; a NULL address matches nothing.
    The three cleaned tables and the list of erased addresses become the next version under
    ``target``, all at once. Returns the customer dimension as it then is, with the number of
    ``erased_pets`` and ``erased_lines`` of each customer, 0 for those who stay.
    """
    spark = requests.sparkSession
    versions = VersionedTables(spark, target)
    run = versions.new_folder()
    work = new_work_dir(spark, "erasure")
    new = erased_addresses(requests, customers)
    if ERASED in versions.tables():
        earlier = versions.read(ERASED)
        new = earlier.unionByName(new.join(earlier, "digest", "left_anti"))
    write_table(new, run, ERASED)
    erased = read_table(spark, run, ERASED)

    def hits(rows: DataFrame, name: str) -> DataFrame:
        """Rows per erased address; an address in a third of all rows costs one row per task."""
        found = rows.groupBy("customer_email").agg(F.count(F.lit(1)).alias("_rows"))
        found = found.select(_digest(F.col("customer_email")).alias("digest"), "_rows")
        return found.join(erased, "digest", "left_semi").groupBy("digest").agg(F.sum("_rows").alias(name))

    counts = (
        erased.join(hits(pets, "erased_pets"), "digest", "left")
        .join(hits(lines, "erased_lines"), "digest", "left")
        .select("digest", F.col("alias").alias("_alias"), "erased_pets", "erased_lines")
    )
    people = customers.join(counts, _digest(F.col("customer_email")) == F.col("digest"), "left")
    own_alias = F.concat(F.lit("erased-"), F.col("id"))
    report = _without(people, _CUSTOMER_DETAILS, own_alias).select(
        *customers.columns,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("erased_pets", "erased_lines")],
    )
    write_table(report, work, "report")
    report = read_table(spark, work, "report")
    write_table(report.select(*customers.columns), run, "dim_customer")
    owners = _without(_with_alias(pets, erased), ("pet_name",), F.col("_alias"))
    write_table(owners.select(*pets.columns), run, "dim_pet")
    write_table(hide_erased(lines, erased), run, "sales_lines")
    tables = ("dim_customer", "dim_pet", "sales_lines", ERASED)
    versions.replace({name: f"{run}/{name}" for name in tables})
    return report
