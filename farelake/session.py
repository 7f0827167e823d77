"""Helpers for creating a Spark session and running independent Spark actions concurrently."""

import operator
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SETTINGS_LOCK = threading.RLock()

# A task needs about 200 MB to sort or group this many trips.
_ROWS_IN_MEMORY = 500_000

# Shuffled rows expand to over ten times their compressed size when a task groups them.
_SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource and catalog settings are left to `spark-submit`."""
    builder = SparkSession.builder.appName("farelake").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark settings and restore them on exit. Only one thread may enter at a time."""
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def estimate_task_count(rows: DataFrame) -> int:
    """Count the rows and estimate how many tasks are needed for each partition to fit in memory."""
    return rows.count() // _ROWS_IN_MEMORY + 1


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily increase the shuffle partition count if it is too low for `rows`.

    Adaptive query execution coalesces small aggregation partitions but never splits large ones.
    """
    spark = rows.sparkSession
    config_key = "spark.sql.shuffle.partitions"
    num_partitions = max(int(spark.conf.get(config_key)), estimate_task_count(rows))
    with temporary_settings(
        spark, {config_key: str(num_partitions)} | _SMALL_PARTITION_SETTINGS
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    width: int = 4,
) -> list[Result]:
    """Run a Spark action per item, `width` at a time, and return the results in order.

    This overlaps one action's planning, commit and straggler tasks with the work of the others.
    Every action is attempted; the first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run all the given Spark actions at once using `map_concurrently`."""
    return map_concurrently(spark, operator.call, actions, width=len(actions))
