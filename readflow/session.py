"""Spark session setup and parallelism helpers for the CLI, tests and interactive use."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results; they keep large jobs within memory and small jobs fast.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Reduce planning and codegen overhead, since the jobs have large query plans and many stages.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
STORED_BYTES_PER_TASK = 32 << 20
_MOST_TASKS = 1 << 17
_UNKNOWN_SIZE = (1 << 63) - 1


def start_session(
    app_name: str = "readflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings; ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def default_task_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(df: DataFrame, expansion: int = 1) -> int:
    """Double ``default_task_count`` until the largest source table of ``df`` meets the target bytes per task.

    Doubling gives similarly sized inputs the same partition count, so they can be joined without another shuffle.
    For a step whose output is many times its input, pass that factor as ``expansion`` to lower the target.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    max_bytes = max((table.computeStats().sizeInBytes() for table in tables), default=0)
    n_tasks = default_task_count(df.sparkSession)
    while (
        n_tasks * STORED_BYTES_PER_TASK // expansion < max_bytes < _UNKNOWN_SIZE
        and 2 * n_tasks <= _MOST_TASKS
    ):
        n_tasks *= 2
    return n_tasks


def repartition_for_compute(df: DataFrame, *keys: str, expansion: int = 1) -> DataFrame:
    """Repartition ``df``, by ``keys`` if given, before a step that is CPU-intensive for its input size.

    Adaptive query execution sizes partitions by bytes, so it would give such a step too few tasks.
    """
    return df.repartition(estimate_task_count(df, expansion), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results, propagating any exception."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
