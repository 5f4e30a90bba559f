"""Reading and writing whole tables: Parquet folders or JDBC databases.

A *target* is either a folder (each table is a Parquet folder under it) or a JDBC URL
starting with ``jdbc:``. Writes replace or append whole tables; reads return lazy DataFrames
so that Spark can push filters and column selections into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def is_jdbc(target: str) -> bool:
    return target.startswith("jdbc:")


def table_path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def read_table(
    spark: SparkSession,
    target: str,
    name: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one stored table back by name."""
    if is_jdbc(target):
        return read_jdbc(spark, target, name, properties)
    return spark.read.parquet(table_path(target, name))


def write_table(
    df: DataFrame,
    target: str,
    name: str,
    mode: str = "overwrite",
    properties: Mapping[str, str] | None = None,
    create_options: str | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Store ``df`` as table ``name``: ``mode`` is ``"overwrite"`` (replace) or ``"append"``.

    For JDBC, ``create_options`` is appended to the CREATE TABLE statement Spark issues
    (for example a storage engine clause). ``partition_by`` applies to Parquet folders.
    """
    if is_jdbc(target):
        writer = df.write.mode(mode).format("jdbc").option("url", target).option("dbtable", name)
        for key, value in (properties or {}).items():
            writer = writer.option(key, value)
        if create_options:
            writer = writer.option("createTableOptions", create_options)
        writer.save()
        return
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path(target, name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole JDBC table, split into ``num_partitions`` ranges of ``partition_column``.

    Without a partition column the read is a single task, which only suits small tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_jdbc_query(
    spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the result of a query that the database itself runs."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Name each DataFrame as a temporary view so SQL can refer to it."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def read_delivered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of delivered tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
