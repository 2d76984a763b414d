"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from chronomart import limits

Result = TypeVar("Result")

# These settings only affect performance; results are the same without them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let a task write to several monthly partitions without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # A load has several hundred distinct stages, whose generated code the next load can reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("chronomart").config(
        map=RECOMMENDED_SETTINGS
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session, avoiding the high task counts of the cluster defaults."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # On a local disk, listing folders on the driver is cheaper than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Skip .crc files: Parquet pages have checksums, and each extra file spawns a process.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # With a class loader per session, generated code looks up its classes over the network.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


def is_single_machine(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that should use every core."""
    cores = spark.sparkContext.defaultParallelism
    if is_single_machine(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def memory_bounded_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count needed to sort in bounded memory, or None if one per core is enough.

    Adaptive execution only coalesces partitions, and uses their compressed size, which is far below
    the memory needed to sort them. Large tables therefore need an explicit partition count.
    """
    task_count = row_count // limits.ROWS_PER_TASK.of(spark) + 1
    return task_count if task_count > spark.sparkContext.defaultParallelism else None


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in submission order.

    Exceptions propagate only after all jobs have finished, so none is left running.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[..., Result], *inputs: Iterable
) -> list[Result]:
    """Apply ``job`` to the inputs like ``map``, running the calls with ``run_concurrently``."""
    return run_concurrently(spark, *(partial(job, *args) for args in zip(*inputs)))
