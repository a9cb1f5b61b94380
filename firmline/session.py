"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE coalesce cached shuffle partitions, so a small fact table isn't written as hundreds of tiny files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Use a shuffled hash join, avoiding both sorts, when every build-side partition is below this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Loads, deliveries and micro-batches reuse more generated classes than the default of 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The 4 MB default overestimates the cost of small departments' files, packing all the large files into one task.
    "spark.sql.files.openCostInBytes": "256k",
    # Tables have about 100 department partitions, so the default of 32 would trigger a file listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide skew from adaptive execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming queries keep state for every update seen, so store it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("firmline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with the given config overrides, keeping them isolated from other jobs."""
    cloned_session = spark.newSession()
    initial_conf = cloned_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value:
            cloned_session.conf.set(key, value)
    return cloned_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame so it runs with the given session's config. The DataFrame itself must not be cached."""
    if df.sparkSession is spark:
        return df
    view_name = f"rows_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(f"global_temp.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster underutilised.

    Results are returned in input order. Any failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run a Spark action in a background thread and wait for it on exit. Callers must call the future's `result()`."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))
