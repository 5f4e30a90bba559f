"""Where jobs keep materialised data and the tables they write.

Everything lives under the session's checkpoint folder, which on a cluster must be shared
storage that every executor can reach. Only a local session without one gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

_JOBS_AT_ONCE = 4


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-checkpoint-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint folder for one run of a job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh work folder that is deleted at the end of the ``with`` block."""
    folder = new_work_dir(spark, label)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def compiled_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Run what is computed in the ``with`` block with code that Java compiles, however wide the rows.

    Java only interprets methods of more than 8000 bytes. Spark writes such methods for the 50
    columns of a sales line, unless this limit tells it to use several small ones instead.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "8000")
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def all_at_once(
    spark: SparkSession, job: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Run ``job`` for every item, a few at the same time; return the results in the items' order.

    While the last tasks of one job finish, those of another keep the cores busy. If jobs fail, the
    first error is raised once no job is running any more.
    """
    with ThreadPoolExecutor(_JOBS_AT_ONCE) as pool:
        # Each job needs a copy of its own of the thread's Spark properties.
        running = [pool.submit(inheritable_thread_target(spark)(partial(job, item))) for item in items]
        try:
            return [job.result() for job in running]
        finally:
            for job in running:
                job.cancel()
