"""Streams of delivered sales lines as files land, and the sinks that keep their results.

Files landing in a folder are read with Spark's file stream source, which records in the
query's checkpoint which files it has handed out, so each file is read exactly once across
restarts.

The streams keep what every file delivered, under the file's name. Which files count is decided
on reading, against the listing as it is then: a file whose header is listed after its lines
landed, or while a stream runs, loses nothing, and files with another header never show.

Aggregates are stateless: each micro-batch writes its own sums per file and group into a folder
``batch_id=<n>``, replacing that folder if the batch is replayed after a failure, so a restart
neither loses nor doubles a batch. The current result adds them up, so a line of any age counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.schema import SOURCE_FILE, TEXT_SCHEMA_WITH_FILE
from salesmart.sources.exports import good_lines, split_exports, stream_exports
from salesmart.sources.files import accepted_files

BATCH_COLUMN = "batch_id"


def read_landing_csv(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream of lines from ``*.csv`` sales files landing in ``folder``, plus ``source_file``.

    Files with another header and lines without exactly the declared fields are left out.
    """
    return good_lines(split_exports(stream_exports(spark, folder, files_per_batch)))


def read_landing_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream of delivered lines landing in ``folder`` as Parquet text rows with ``source_file``.

    A batch takes at most ``files_per_batch`` files, or as many as ``bytes_per_batch`` allows (one
    at least). With a limit in bytes, many small files share a batch and keep all cores busy.
    """
    reader = spark.readStream.schema(TEXT_SCHEMA_WITH_FILE)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def of_accepted_files(landed: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows of files whose listed header is the declared one; repeated rows are kept."""
    return landed.join(accepted_files(listing), SOURCE_FILE, "left_semi")


def start_sums(
    lines: DataFrame,
    sums: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    output: str,
    name: str | None = None,
    available_now: bool = False,
    interval: str | None = None,
    fields: Sequence[str] | None = None,
) -> StreamingQuery:
    """Store ``sums`` of each micro-batch of ``lines`` in a folder of its own under ``output``.

    A micro-batch is read with all columns of ``lines``, whatever ``sums`` makes of them. ``fields``
    names the delivered fields that it needs, so that only they and the file's name are read.
    ``available_now`` processes every file landed so far and stops (a scheduled run);
    otherwise the query keeps running, triggered every ``interval`` if given.
    """

    if fields is not None:
        lines = lines.select(SOURCE_FILE, *fields)

    def write(batch: DataFrame, batch_id: int) -> None:
        sums(batch).write.mode("overwrite").parquet(f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def added_up(spark: SparkSession, output: str, listing: DataFrame, keys: list[str]) -> DataFrame:
    """The current result: stored sums of accepted files, added up per group of ``keys``."""
    stored = of_accepted_files(spark.read.parquet(output), listing)
    measures = [f for f in stored.schema if f.name not in (SOURCE_FILE, BATCH_COLUMN, *keys)]
    return stored.groupBy(*keys).agg(
        *(F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures)
    )


def start_append(
    rows: DataFrame,
    checkpoint: str,
    output: str,
    name: str | None = None,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once delivery.

    Spark's file sink commits each batch in the table's metadata log, so a reader of
    ``output`` sees every committed batch once, and a batch replayed after a failure is
    not added again.
    """
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
