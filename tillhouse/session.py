"""Helpers for creating and tuning Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch of the ad job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_LOCAL_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Skip the .crc sidecar files; Parquet has its own checksums.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}

_TUNING_SETTINGS = {
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# In local mode, launching tasks and opening files is cheap, so even small tables are worth
# spreading over all cores. Listing directories on the driver is also faster than a listing job.
_LOCAL_TUNING_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_STARTUP_SETTINGS)
    return apply_tuning_defaults(builder.config(map=dict(settings or {})).getOrCreate())


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply default performance settings without overriding any already set on the session.

    These settings do not affect query results.
    """
    defaults = dict(_TUNING_SETTINGS)
    if is_local(spark):
        num_cores = spark.sparkContext.defaultParallelism
        defaults |= _LOCAL_TUNING_SETTINGS | {
            "spark.sql.shuffle.partitions": str(num_cores)
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config ``overrides`` that are isolated from concurrent jobs."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            # Static configs cannot be set at runtime, but already apply to every session.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def compute_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that uses every core and caps each task's size at ``max_per_task``."""
    return max(spark.sparkContext.defaultParallelism, ceil(total_size / max_per_task))


def run_concurrently[Result](
    spark: SparkSession, *jobs: Callable[[], Result], at_once: int = MAX_CONCURRENT_JOBS
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    This lets jobs on small tables use the cores that a large one leaves idle. If a job fails, the
    others still finish before its exception is raised.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each of ``items`` concurrently and return the results in order."""
    return run_concurrently(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )
