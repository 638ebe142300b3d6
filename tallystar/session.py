"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app_name: str = "tallystar", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder from ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it; it must be set on a
    cluster, since a machine-local folder does not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job state")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def arrow_rows(spark: SparkSession, most: int) -> Iterator[None]:
    """Actions in this block pass at most ``most`` rows at once to Python.

    A batch is held several times, by the executor and its Python worker, so
    batches of long texts take much memory.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if not 0 < int(before) <= most:  # 0 and less mean no limit
        spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
