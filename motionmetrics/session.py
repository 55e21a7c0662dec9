"""Session-level settings: the checkpoint folder, the table lake and the batches handed to Python.

Intermediate results are cut from their lineage either with ``checkpoint()``
or by writing a table, always under the shared folder the cluster names in
``spark.checkpoint.dir``.  A private temporary folder is only used when no
such folder is configured and Spark runs in local mode (tests, laptops).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

LAKE_CONF = "spark.motionmetrics.lake"
# Texts that go to Python at a time. What is made of them may take more room than the texts, both in Python and in Spark.
BATCH_ROWS = 1000
# Partitions that a task writes side by side. Each open file holds rows in memory.
OPEN_FILES = 8


def _configured(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this session, setting one up only where none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured(spark, "spark.checkpoint.dir")
    if configured is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="motionmetrics-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder (without Spark's per-application sub-folder)."""
    configured = _configured(spark, "spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    return os.path.dirname(checkpoint_dir(spark).rstrip("/"))


def lake_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Folder holding the layer tables built from ``source_dir``.

    ``spark.motionmetrics.lake`` names it explicitly; otherwise it lies under
    the checkpoint folder, one sub-folder per source so that different data
    sets never mix.
    """
    explicit = _configured(spark, LAKE_CONF)
    base = explicit.rstrip("/") if explicit else checkpoint_root(spark) + "/lake"
    if source_dir is None:
        return base
    norm = os.path.normpath(source_dir)
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    name = "".join(ch if ch.isalnum() else "_" for ch in os.path.basename(norm))[:40]
    return f"{base}/{name}-{tag}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    usual = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> AbstractContextManager[None]:
    """Let Spark hand over fewer rows at a time than usual while a result is stored or collected."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def unsorted_partitions(spark: SparkSession, files: int = OPEN_FILES) -> AbstractContextManager[None]:
    """Let a task write up to so many partitions side by side; only one with more sorts its rows by partition."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", files)
