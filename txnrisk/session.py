"""SparkSession defaults and the configurable size limits used by the operators."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MIN_HOT_KEY_ROWS = "spark.txnrisk.minBusyKeyRows"
MAX_BROADCAST_BYTES = "spark.txnrisk.maxBroadcastBytes"
MAX_REMAINDER_EDGES = "spark.txnrisk.maxRemainderEdges"
MAX_TASK_CELLS = "spark.txnrisk.maxTaskCells"

_DEFAULT_LIMITS = {
    MIN_HOT_KEY_ROWS: 2_000,
    MAX_BROADCAST_BYTES: 64 * 1024 * 1024,
    MAX_REMAINDER_EDGES: 20_000,
    MAX_TASK_CELLS: 12_000_000,
}

_MAX_CONCURRENT_JOBS = 8

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # INT96, Spark's default, has no Parquet statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs exceed the default codegen cache size of 100 classes, and isolated streams cannot reuse cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("txnrisk").config(
        map=_SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, conf_key: str) -> int:
    """Return a ``spark.txnrisk`` limit from the session config, falling back to its default."""
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_sort_tasks(spark: SparkSession, num_cells: int) -> int | None:
    """Return the tasks needed to sort ``num_cells`` (rows x columns) in bounded memory, or ``None`` if one per core suffices."""
    num_tasks = math.ceil(num_cells / get_size_limit(spark, MAX_TASK_CELLS))
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run ``job`` for each item in a thread pool, so that cores left idle by one job can run another's tasks."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
