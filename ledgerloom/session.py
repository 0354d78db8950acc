"""Helpers for Spark sessions, the shared scratch directory and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import Concatenate

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Applied to every session, unless the config is already set.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark 4.1 can fail a join ("Can't zip RDDs") after coalescing the inputs of a union whose partitioning it reuses.
    "spark.sql.unionOutputPartitioning": "false",
    # Keep one sketch per branch and year in memory instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Limit Arrow batch size: rows may contain long strings, and a Python worker keeps several copies of its batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Use RocksDB because per-account streaming state outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied in local mode, where a single JVM does all the work. Spark's default heap is 1 GB.
LOCAL_DEFAULTS = {
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": (
        "-XX:InitialRAMPercentage=12 -XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(LOCAL_DEFAULTS if master and _is_local(master) else {}),
            **(settings or {}),
        }
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default configs the jobs are tuned for, without overriding values set by the user."""
    defaults = dict(RUNTIME_DEFAULTS)
    if _is_local(spark.sparkContext.master):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def job[**P, R](
    function: Callable[Concatenate[SparkSession, P], R],
) -> Callable[Concatenate[SparkSession, P], R]:
    """Decorate a job entry point to apply the default configs first. Nothing else modifies the caller's session."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> R:
        return function(apply_defaults(spark), *args, **kwargs)

    return wrapper


def new_session(spark: SparkSession) -> SparkSession:
    """Create a session in the same application, with the same shuffle partition count but separate temporary views."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", get_shuffle_partitions(spark))
    return apply_defaults(session)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared directory."""
    path = (
        str(out_dir)
        if out_dir
        else f"{get_shared_dir(spark)}/ledgerloom-{uuid.uuid4().hex}"
    )
    if set(path) & set("*?[]{}"):
        raise ValueError(
            f"Spark would read {path!r} back as a pattern; choose a folder without * ? [ ] {{ }}."
        )
    return path


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Run an independent Spark action per item in a thread pool, so small jobs can use idle cores."""
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")
