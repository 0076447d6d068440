"""Build a Spark session with tuned defaults and share it between jobs."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore"
_PROVIDER_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
)
if sys.platform == "linux":
    _JAVA_OPTIONS += (
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
    )

# Use RocksDB because streaming state holds one row per id and outgrows the JVM heap.
ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": f"{_PROVIDER_PACKAGE}.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, listing a directory on the driver is faster than launching a task.
FILE_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **ROCKSDB_STATE_CONF,
    # Runs and micro-batches repeat the same plans; these settings let Spark reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Data is small on a single machine, so fixed overhead matters: file listing jobs, RocksDB startup,
# and the subprocess that Hadoop spawns to set permissions on each local file.
SINGLE_MACHINE_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    **FILE_LISTING_CONF,
    f"{_STATE_STORE}.providerClass": f"{_PROVIDER_PACKAGE}.HDFSBackedStateStoreProvider",
    "spark.driver.defaultJavaOptions": _JAVA_OPTIONS,
}


def build_session(
    app_name: str = "siltbed",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    settings = dict(DEFAULT_CONF)
    if master:
        settings["spark.master"] = master
        if master.startswith("local"):
            settings.update(SINGLE_MACHINE_CONF)
    settings.update(conf or {})
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all tasks run on the driver's machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver's JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent steps in a thread pool and return their results in input order.

    Their Spark jobs share the cluster and inherit the caller's job group and scheduler pool.
    An exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
