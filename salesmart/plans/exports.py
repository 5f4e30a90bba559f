"""Loading CSV exports from their raw text into a landing table that grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.convert import conform
from salesmart.plans.versions import VersionedTables
from salesmart.sources.exports import damage_report, good_lines, split_exports
from salesmart.sources.tables import read_table, write_table


def load_exports(exports: DataFrame, target: str) -> int:
    """Load the exports that ``target`` does not hold yet; return how many files were new.

    Three tables of ``target`` grow at once (see ``VersionedTables``), so a load that stops leaves
    none of its lines and is simply started again:

    - ``land_sales``: good lines in their declared types, with ``source_file``;
    - ``damaged_lines``: the other lines, with file, number, problem and text;
    - ``export_files``: every file that was looked at, with its problem if it was refused whole.
    """
    spark = exports.sparkSession
    tables = VersionedTables(spark, target)
    first = not tables.tables()
    if not first:
        known = tables.read("export_files").select("file_name")
        exports = exports.join(known, "file_name", "left_anti")
    run = tables.new_folder()
    write_table(split_exports(exports), run, "split")
    split = read_table(spark, run, "split")
    damage = damage_report(split)
    refused = damage.where(F.col("line").isNull()).select("file_name", "problem").distinct()
    files = exports.select("file_name", "landed_at", "byte_size").join(refused, "file_name", "left")
    write_table(files, run, "export_files")
    new = read_table(spark, run, "export_files").count()
    if new or first:
        write_table(conform(good_lines(split)), run, "land_sales")
        write_table(damage.where(F.col("line").isNotNull()), run, "damaged_lines")
        names = ("land_sales", "damaged_lines", "export_files")
        tables.append({name: f"{run}/{name}" for name in names})
    return new
