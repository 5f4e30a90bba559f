"""Merging customers seen in new sales into the published customer dimension.

Existing customers keep their ids; their attributes take the latest delivered values.
New customers get ids after the largest existing one, in ascending email order. Nothing is
deleted. The latest values per email come from one grouped ``max`` over a struct whose
leading fields are the ordering keys, so a customer in a third of all lines is combined on
the map side like any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.convert import conform
from salesmart.operators.keys import with_surrogate_key
from salesmart.operators.ranking import fifths
from salesmart.plans.workspace import ensure_checkpoint_dir
from salesmart.schema import SOURCE_FILE

ATTRIBUTES: tuple[str, ...] = (
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_country",
    "customer_postal_code",
)
OUTPUT: tuple[str, ...] = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "change",
)


def latest_customers(text_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per email (exact text): the attributes of its latest delivered line.

    Latest means the latest-landed file (ties to the larger file name), then the largest
    line id, then the greatest attribute values in column order.
    """
    lines = conform(text_lines).where(F.col("customer_email").isNotNull())
    listing = files.select(F.col("file_name").alias(SOURCE_FILE), "landed_at")
    with_landing = lines.join(listing, SOURCE_FILE, "left")
    ranked = F.struct(
        F.col("landed_at"), F.col(SOURCE_FILE), F.col("id"), *[F.col(c) for c in ATTRIBUTES]
    )
    latest = with_landing.groupBy("customer_email").agg(F.max(ranked).alias("_latest"))
    return latest.select(
        "customer_email", *[F.col(f"_latest.{c}").alias(c) for c in ATTRIBUTES]
    )


def upsert_customer_dim(
    published: DataFrame, text_lines: DataFrame, files: DataFrame
) -> DataFrame:
    """The merged customer dimension with a ``change`` of inserted, updated or unchanged."""
    source = latest_customers(text_lines, files)
    current = published.select("id", "customer_email", *ATTRIBUTES)
    src = source.select(
        F.col("customer_email").alias("_email"), *[F.col(c).alias(f"_new_{c}") for c in ATTRIBUTES]
    )
    # Kept and new customers both read the merge, so it is stored once.
    ensure_checkpoint_dir(published.sparkSession)
    merged = current.join(src, F.col("customer_email") == F.col("_email"), "full_outer").checkpoint()

    differs = F.lit(False)
    for c in ATTRIBUTES:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    seen = F.col("_email").isNotNull()
    kept = merged.where(F.col("id").isNotNull()).select(
        "id",
        *[F.when(seen, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in ATTRIBUTES],
        "customer_email",
        F.when(seen & differs, F.lit("updated")).otherwise(F.lit("unchanged")).alias("change"),
    )

    newcomers = merged.where(F.col("id").isNull()).select(
        F.col("_email").alias("customer_email"),
        *[F.col(f"_new_{c}").alias(c) for c in ATTRIBUTES],
    )
    top = published.agg(F.max("id").alias("m")).first()["m"] or 0
    numbered = with_surrogate_key(newcomers, ["customer_email"], name="_rank")
    inserted = numbered.select(
        (F.col("_rank") + F.lit(top)).alias("id"),
        *ATTRIBUTES,
        "customer_email",
        F.lit("inserted").alias("change"),
    )
    return kept.unionByName(inserted).select(*OUTPUT)


def customer_drift(published: DataFrame, text_lines: DataFrame) -> DataFrame:
    """Published customers whose email arrives in the delivered lines with other attributes.

    One row per distinct published customer row (id, email, attributes) that at least one
    delivered attribute set differs from (NULL equals NULL): ``changed_columns`` lists the
    attributes that differ in any set, in column order and comma-separated;
    ``drifted_sets`` counts the differing sets, ``drifted_lines`` the lines carrying them and
    ``delivered_lines`` all lines with the email. Lines are counted per (email, attribute set)
    with map-side partial counts before the join, so a customer in a third of all lines is a
    few rows per task, and only those counts meet the published rows.
    """
    lines = conform(text_lines).where(F.col("customer_email").isNotNull())
    sets = lines.groupBy("customer_email", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("_lines"))
    current = published.select(
        "id", "customer_email", *[F.col(c).alias(f"_published_{c}") for c in ATTRIBUTES]
    ).distinct()
    joined = current.join(sets, "customer_email")
    changed = {c: ~F.col(c).eqNullSafe(F.col(f"_published_{c}")) for c in ATTRIBUTES}
    differs = F.lit(False)
    for c in ATTRIBUTES:
        differs = differs | changed[c]
    per_customer = joined.groupBy("id", "customer_email", *[f"_published_{c}" for c in ATTRIBUTES]).agg(
        F.count_if(differs).alias("drifted_sets"),
        F.sum(F.when(differs, F.col("_lines")).otherwise(F.lit(0))).alias("drifted_lines"),
        F.sum("_lines").alias("delivered_lines"),
        *[F.max(changed[c]).alias(f"_changed_{c}") for c in ATTRIBUTES],
    )
    changed_columns = F.concat_ws(
        ",", *[F.when(F.col(f"_changed_{c}"), F.lit(c)) for c in ATTRIBUTES]
    )
    return per_customer.where(F.col("drifted_sets") > 0).select(
        "id",
        "customer_email",
        changed_columns.alias("changed_columns"),
        "drifted_sets",
        F.col("drifted_lines").cast("long").alias("drifted_lines"),
        F.col("delivered_lines").cast("long").alias("delivered_lines"),
    )


def customer_history(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of each customer's attributes over the deliveries, with its period.

    ``lines`` are conformed lines. A file gives one state per email: the attributes of its line
    with the largest id, then the greatest values. Equal states that follow each other by landing
    time are one version; values that come back later start a new one. ``valid_to`` is NULL for
    the version that still holds. Lines are reduced to one state per email and file before they
    are put in order, so a customer in a third of all lines costs one row per file.
    """
    state = F.struct("id", *ATTRIBUTES)
    states = (
        lines.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email", SOURCE_FILE)
        .agg(F.max(state).alias("_state"))
        .select("customer_email", SOURCE_FILE, *[F.col(f"_state.{c}").alias(c) for c in ATTRIBUTES])
        .join(files.select(F.col("file_name").alias(SOURCE_FILE), "landed_at"), SOURCE_FILE)
    )
    in_order = Window.partitionBy("customer_email").orderBy("landed_at", SOURCE_FILE)
    values = F.struct(*ATTRIBUTES)
    first_of_run = states.withColumn("_before", F.lag(values).over(in_order)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values)
    )
    return first_of_run.select(
        "customer_email",
        F.row_number().over(in_order).alias("version"),
        *ATTRIBUTES,
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
    )


def customer_scores(sales: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer of the sales view bought, with scores.

    Scores run from 1 to 5, 5 being best: 1 plus the whole part of five times the share of customers
    who are strictly worse. Equal customers score equally. ``days_since_last`` counts to the latest
    sale of all; sales without an amount add nothing to ``total_spent``.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    spent = F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("decimal(22,2)")
    buyers = (
        sales.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email")
        .agg(
            F.max("sale_date").alias("_last"),
            F.count(F.lit(1)).alias("purchases"),
            spent.alias("total_spent"),
        )
        .checkpoint()
    )
    latest = buyers.agg(F.max("_last")).first()[0]
    return buyers.select(
        "customer_email",
        F.date_diff(F.lit(latest).cast("date"), F.col("_last")).alias("days_since_last"),
        "purchases",
        "total_spent",
        fifths(buyers, "_last").alias("recency_score"),
        fifths(buyers, "purchases").alias("frequency_score"),
        fifths(buyers, "total_spent").alias("spend_score"),
    )
