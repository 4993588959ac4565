"""SparkSession configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep one state row per player indefinitely, which outgrows executor heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression dominates the runtime of small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8

# Fallback when spark.executor.cores is unset and the core count depends on the worker.
_DEFAULT_EXECUTOR_CORES = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Recommended settings apply unless overridden by `settings` or the cluster configuration.
    """
    builder = SparkSession.builder.appName("draftroom").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def heap_per_task_mb(spark: SparkSession) -> float:
    """Return the executor heap size per concurrent task, in MB."""
    sc = spark.sparkContext
    if is_local_mode(spark):
        return (
            spark._jvm.Runtime.getRuntime().maxMemory() / 2**20 / sc.defaultParallelism
        )
    cores = int(sc.getConf().get("spark.executor.cores", str(_DEFAULT_EXECUTOR_CORES)))
    return sc._jsc.sc().executorMemory() / cores


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = _MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run independent Spark jobs from a thread pool and return their results in input order.

    All jobs run to completion even if one fails; the first exception in input order is then raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable
) -> list[Any]:
    """Apply `func` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
