"""Spark session setup for the CLI and tests, plus partitioning and concurrency helpers."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Play tables use about four bytes per row, so even small files benefit from parallel reads.
    "spark.sql.files.openCostInBytes": "256k",
    # Iterative jobs and parameter sweeps reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing Python call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under `spark-submit`, which supplies it."""
    builder = SparkSession.builder.appName("playweave")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def plan_partitioning(
    spark: SparkSession, total_size: int, max_group_size: int
) -> tuple[int, int]:
    """Return the number of hash groups and the number of partitions for a workload.

    Groups are sized to fit in memory while amortizing startup overhead. When there are few groups,
    partitions outnumber them, so two groups rarely hash to the same partition.
    """
    shuffle_partitions = get_shuffle_partitions(spark)
    min_groups = total_size / max_group_size
    n_groups = max(
        1, math.ceil(min_groups), min(shuffle_partitions, math.ceil(16 * min_groups))
    )
    return n_groups, 3 * min(n_groups, shuffle_partitions)


def choose_block_count(
    spark: SparkSession, total_size: int, max_block_size: int
) -> int:
    """Return the block count for a workload whose inputs are replicated across blocks.

    Use just enough blocks to cap block size and, unless the workload is small, to distribute them
    evenly across cores.
    """
    cores = min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    min_blocks = total_size / max_block_size
    return max(
        1, min(cores * math.ceil(min_blocks / cores), math.ceil(64 * min_blocks))
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int,
) -> list[Result]:
    """Apply `func` to independent items in a thread pool so their Spark jobs run concurrently.

    Results are returned in input order.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
