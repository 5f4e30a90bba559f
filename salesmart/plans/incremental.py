"""Loading newly delivered files into an existing star.

A mart that grows by loads keeps, under its folder, one subfolder ``run_id=N`` per run in each
table: ``fact_sale`` and ``quarantine`` hold what the run added, the dimensions hold their whole
state after it. ``load_log`` says which runs count: a run's files are logged as finished last, in
one file, after everything else is stored. A run that stops before that is never read, and the next
one loads the same files again; no line is lost or repeated, and earlier facts stay untouched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.convert import conform
from salesmart.functions.dates import parse_us_date
from salesmart.operators import star
from salesmart.operators.keys import digest, lookup_key, with_surrogate_key
from salesmart.plans.refresh import first_reasons, publish_reports, resume_refresh
from salesmart.plans.workspace import new_work_dir
from salesmart.schema import DIMENSIONS, NOT_NULL_DIMENSIONS, SOURCE_FILE, Dimension
from salesmart.sources.files import accepted_lines
from salesmart.sources.tables import read_table, write_table

_ADOPTED = "adopt"


def _now(spark: SparkSession):
    return spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]


def adopt_star(published: Mapping[str, DataFrame], load_log: DataFrame, target: str) -> None:
    """Make an existing star (seven dimensions and ``fact_sale``) the first run under ``target``.

    ``load_log`` tells which files the star already holds; its run ids are continued.
    """
    spark = load_log.sparkSession
    started = _now(spark)
    run = (load_log.agg(F.max("run_id")).first()[0] or 0) + 1
    for name, table in published.items():
        write_table(table, target, f"{name}/run_id={run}")
    adopted = spark.range(1).select(
        F.lit(run).cast("long").alias("run_id"),
        F.lit("").alias("file_name"),
        F.lit(_ADOPTED).alias("step"),
        F.lit(started).alias("started_at"),
        F.current_timestamp().alias("finished_at"),
    )
    columns = adopted.columns
    write_table(load_log.select(columns).unionByName(adopted).coalesce(1), target, "load_log")


def _finished_runs(log: DataFrame) -> DataFrame:
    """Ids of the runs whose tables count, from the one that adopted the star on."""
    first = log.where(F.col("step") == _ADOPTED).agg(F.max("run_id").alias("_first"))
    done = log.where(F.col("step").isin(_ADOPTED, "star") & F.col("finished_at").isNotNull())
    return done.join(F.broadcast(first), F.col("run_id") >= F.col("_first")).select("run_id").distinct()


def read_mart(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The star as the last finished run left it: seven dimensions and all facts."""
    runs = _finished_runs(read_table(spark, target, "load_log"))
    last = runs.agg(F.max("run_id")).first()[0]
    tables = {
        d.table: read_table(spark, target, f"{d.table}/run_id={last}") for d in DIMENSIONS
    }
    facts = read_table(spark, target, "fact_sale").join(runs, "run_id", "left_semi")
    return tables | {"fact_sale": facts.select(*star.FACT_COLUMNS)}


def _matched_columns(dim: Dimension) -> tuple[str, ...]:
    """What tells two rows of a dimension apart: the email, or all columns of pets and products."""
    return (dim.natural_key,) if dim.unique else dim.columns


def merge_dimension(known: DataFrame, lines: DataFrame, dim: Dimension) -> DataFrame:
    """``known`` with the entities of conformed ``lines`` (with ``landed_at``) merged in.

    Known rows keep their ids. Rows told apart by one column take the attributes of the latest
    line; unknown ones get the ids after the largest, in ascending order of the matched columns.
    Lines without a category or email add nothing to the dimensions that need one.
    """
    keys = _matched_columns(dim)
    others = [c for c in dim.columns if c not in keys]
    entities = lines.select(
        F.struct("landed_at", SOURCE_FILE, "id").alias("_when"), *star.entity_columns(dim)
    )
    if dim.table in NOT_NULL_DIMENSIONS:
        entities = entities.where(F.col(dim.natural_key).isNotNull())
    latest = (
        entities.groupBy(*keys)
        .agg(F.max(F.struct("_when", *others)).alias("_latest"))
        .select(*[F.col(k).alias(f"_{k}") for k in keys], "_latest")
    )
    same = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_{k}"))
        same = term if same is None else same & term
    seen = F.col("_latest").isNotNull()
    kept = known.join(latest, same, "left").select(
        "id",
        *[
            F.when(seen, F.col(f"_latest.{c}")).otherwise(F.col(c)).alias(c) if c in others else F.col(c)
            for c in dim.columns
        ],
    )
    unknown = latest.join(known, same, "left_anti").select(
        *[F.col(f"_latest.{c}").alias(c) if c in others else F.col(f"_{c}").alias(c) for c in dim.columns]
    )
    top = known.agg(F.max("id")).first()[0] or 0
    added = with_surrogate_key(unknown, keys)
    return kept.unionByName(added.withColumn("id", F.col("id") + F.lit(top)))


def new_facts(lines: DataFrame, dims: Mapping[str, DataFrame], last_id: int) -> DataFrame:
    """One fact per conformed line, numbered after ``last_id``.

    A key is the smallest id that matches; a pet or product with a NULL attribute has none.
    """
    wanted = []
    for dim in DIMENSIONS:
        matched = _matched_columns(dim)
        values = [v for v, c in zip(star.entity_values(dim), dim.columns) if c in matched]
        wanted.append(lookup_key(values, values).alias(f"_{dim.table}"))
    rows = lines.select(
        parse_us_date(F.col("sale_date")).alias("sale_date"), "sale_quantity", "sale_total_price", *wanted
    )
    for dim in DIMENSIONS:
        matched = [c for c in dim.columns if c in _matched_columns(dim)]
        known = F.unhex(digest(*[F.col(c) for c in matched])).alias("_known")
        ids = dims[dim.table].dropna(subset=matched).groupBy(known).agg(F.min("id").alias(dim.fact_key))
        key = f"_{dim.table}"
        rows = rows.join(ids, rows[key] == ids["_known"], "left").drop(key, "_known")
    columns = star.FACT_COLUMNS[1:]
    facts = with_surrogate_key(rows.select(*columns), columns, repeated=True)
    return facts.withColumn("id", F.col("id") + F.lit(last_id))


def load_new_files(text_lines: DataFrame, listing: DataFrame, target: str) -> DataFrame:
    """Load every accepted file that no run has finished, republish the reports, return the new facts.

    All pending files are loaded in one run: where two of them disagree, the later landed one
    counts, as if they had been loaded one after another. Lines with a NULL key or a value that
    does not fit its column go to ``quarantine`` with the reason. Without pending files nothing
    is written and the result is empty.
    """
    spark = text_lines.sparkSession
    work = new_work_dir(spark, "new-files")
    log = read_table(spark, target, "load_log")
    write_table(resume_refresh(listing, log).select("file_name", "landed_at"), work, "pending")
    pending = read_table(spark, work, "pending")
    mart = read_mart(spark, target)
    if pending.isEmpty():
        return mart["fact_sale"].limit(0)
    run = log.agg(F.max("run_id")).first()[0] + 1

    def note(step: str, started, finished) -> None:
        rows = pending.orderBy("landed_at", "file_name").select(
            F.lit(run).cast("long").alias("run_id"),
            "file_name",
            F.lit(step).alias("step"),
            F.lit(started).alias("started_at"),
            F.lit(finished).cast("timestamp").alias("finished_at"),
        )
        write_table(rows.coalesce(1), target, "load_log", mode="append")

    started = _now(spark)
    note("landing", started, None)
    arrived = pending.withColumnRenamed("file_name", SOURCE_FILE)
    new_lines = accepted_lines(text_lines, listing).join(arrived, SOURCE_FILE, "left_semi")
    write_table(first_reasons(new_lines), work, "judged")
    judged = read_table(spark, work, "judged")
    write_table(judged.where(F.col("reason").isNotNull()), target, f"quarantine/run_id={run}")
    good = conform(judged.where(F.col("reason").isNull()))
    write_table(good.join(arrived, SOURCE_FILE), work, "lines")
    lines = read_table(spark, work, "lines")
    note("landing", started, _now(spark))

    started = _now(spark)
    note("star", started, None)
    dims = {}
    for dim in DIMENSIONS:
        place = f"{dim.table}/run_id={run}"
        write_table(merge_dimension(mart[dim.table], lines, dim), target, place)
        dims[dim.table] = read_table(spark, target, place)
    last_id = mart["fact_sale"].agg(F.max("id")).first()[0] or 0
    write_table(new_facts(lines, dims, last_id), target, f"fact_sale/run_id={run}")
    added = read_table(spark, target, f"fact_sale/run_id={run}").select(*star.FACT_COLUMNS)
    everything = dims | {"fact_sale": mart["fact_sale"].unionByName(added)}
    publish_reports(star.denormalize(everything), target)
    note("star", started, _now(spark))
    return added
