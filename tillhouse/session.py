"""Spark session setup, default job configuration and concurrent execution of independent actions."""

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
JOB_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting order lines when every build-side partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Order data compresses about 10x, so even a few megabytes of file or shuffle data are worth parallelizing.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # 1 MB of Parquet holds about 200,000 lines. Default-sized partitions would be too large to aggregate in memory.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Streaming deduplication (`first_arrivals`) keeps state for every distinct order line, so store it on disk
    # rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def apply_job_defaults(spark: SparkSession) -> None:
    """Apply `JOB_DEFAULTS` and default shuffle and file listing parallelism, without overriding existing settings."""
    for key, value in JOB_DEFAULTS.items():
        _set_default(spark, key, value)
    if is_local(spark):
        # A stream opens one state store per shuffle partition, and the default of 200 is too many for one machine.
        _set_default(
            spark, SHUFFLE_PARTITIONS, str(spark.sparkContext.defaultParallelism)
        )
    # Cap partition discovery tasks at the shuffle partition count instead of running one task per directory.
    _set_default(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.conf.get(SHUFFLE_PARTITIONS),
    )


def _set_default(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A full run compiles several hundred stages, and streams reuse their generated code in every micro-batch.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(extra_conf or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_job_defaults(spark)
    return spark


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run independent actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
