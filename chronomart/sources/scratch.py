"""Intermediate results, materialized as Parquet in the shared ``spark.checkpoint.dir`` folder.

A materialized result survives executor loss, truncates lineage, and gives the optimizer accurate
size statistics, so Spark broadcasts it only when it is actually small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from chronomart.session import is_single_machine
from chronomart.sources.files import ManagedFolder, create_text, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet's default codec barely compresses hashes and timestamps, which make up most of the data.
CODEC = "zstd"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_folder(spark: SparkSession) -> str:
    """Return a unique path in shared storage. An enclosing ``scratch_scope`` deletes it on exit."""
    return f"{_scope.get() or _shared_root(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block when it exits.

    DataFrames built in the block must be consumed in it. Outside any scope, intermediate results
    remain in the checkpoint folder, like Spark's own checkpoints.
    """
    folder = ManagedFolder(spark, _shared_root(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and return a scan of the result.

    ``spark`` is the session used to read it back. Pass one to move a micro-batch out of its
    streaming session, where adaptive execution is disabled.
    """
    spark = spark or df.sparkSession
    path = new_folder(spark)
    df.write.parquet(path, compression=CODEC)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, spark: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with its ``rows`` count and the named metrics."""
    observed, observation = observe(df, **metrics)
    return materialize(observed, spark), observation.get


def observe(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the ``rows`` count and named metrics during a write."""
    observation = Observation()
    metric_cols = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return df.observe(observation, *metric_cols), observation


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = _local_temp_root().name
    elif not is_single_machine(spark) and root.startswith(("/", "file:")):
        _require_shared_storage(spark, root)
    return f"{root.rstrip('/')}/chronomart"


@cache
def _require_shared_storage(spark: SparkSession, root: str) -> None:
    """Reject a local path on a cluster unless a probe shows that it is a shared mount."""
    if not qualify_path(spark, root).startswith("file:"):
        return
    folder = ManagedFolder(spark, root)
    try:
        create_text(spark, f"{folder.path}/probe", "probe")
        probe_df = spark.read.option("ignoreMissingFiles", True).text(folder.path)
        if probe_df.isEmpty():
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} names {root}, which executors cannot reach"
            )
    finally:
        folder.remove()


@cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="chronomart-")
