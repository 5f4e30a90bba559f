"""Rebuilding a published star from its delivered files.

Lost or doubled loads leave facts that don't match the files, and lost dimension rows leave keys that
lead nowhere. A repair reads all loaded files again, keeps the ids of the dimension rows that are still
there, adds the missing ones and replaces the facts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.convert import conform
from salesmart.operators import star
from salesmart.plans.incremental import merge_dimension, new_facts
from salesmart.plans.refresh import loaded_files, publish_reports
from salesmart.plans.versions import VersionedTables
from salesmart.plans.workspace import new_work_dir
from salesmart.schema import DIMENSIONS, SOURCE_FILE
from salesmart.sources.files import accepted_lines
from salesmart.sources.tables import read_table, write_table


def repair_star(
    published: Mapping[str, DataFrame],
    text_lines: DataFrame,
    listing: DataFrame,
    load_log: DataFrame,
    target: str,
) -> DataFrame:
    """Replace facts, dimensions and reports by what the loaded files hold; return the new facts.

    ``published`` has the seven dimensions by table name. Every line of a loaded file is one fact;
    text that doesn't convert is NULL, and a line without a category or an email has no key there.
    The repaired tables become the next version under ``target`` together. A repair that stops before
    that leaves the star as it was, and can simply run again.
    """
    spark = text_lines.sparkSession
    versions = VersionedTables(spark, target)
    run = versions.new_folder()
    work = new_work_dir(spark, "repair")
    landed = listing.groupBy(F.col("file_name").alias(SOURCE_FILE)).agg(
        F.max("landed_at").alias("landed_at")
    )
    done = landed.join(
        loaded_files(load_log).withColumnRenamed("file_name", SOURCE_FILE), SOURCE_FILE, "left_semi"
    )
    delivered = conform(accepted_lines(text_lines, listing))
    write_table(delivered.join(done, SOURCE_FILE), work, "lines")
    lines = read_table(spark, work, "lines")
    tables = {}
    for dim in DIMENSIONS:
        write_table(merge_dimension(published[dim.table], lines, dim), run, dim.table)
        tables[dim.table] = read_table(spark, run, dim.table)
    write_table(new_facts(lines, tables, 0), run, "fact_sale")
    tables["fact_sale"] = read_table(spark, run, "fact_sale")
    reported = publish_reports(star.denormalize(tables), run).collect()
    names = [*tables, *[r.table_name for r in reported]]
    versions.replace({name: f"{run}/{name}" for name in names})
    return versions.read("fact_sale").select(*star.FACT_COLUMNS)
