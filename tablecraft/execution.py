"""Helpers for repartitioning, bounded collects and concurrent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Spark creates at most one scan task per 4 MiB, which is too few for expensive per-row work.
SCAN_BYTES_PER_TASK = 4 * 2**20
REPARTITION_BYTES_PER_TASK = 32 * 2**10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input, up to one partition per core, before expensive per-row work.

    The shuffle is skipped if the input's estimated size already yields that many scan tasks.
    """
    if df.isStreaming:
        return df
    size = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = min(cores, size // REPARTITION_BYTES_PER_TASK)
    return (
        df.repartition(partitions)
        if partitions > max(size // SCAN_BYTES_PER_TASK, 1)
        else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows, raising ValueError instead of truncating if there are more."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
