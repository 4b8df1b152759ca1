"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Joins on skewed keys rely on adaptive query execution to split oversized partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs generate more classes than the default codegen cache holds, which would cause repeated
    # recompilation, including on every streaming micro-batch.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site for every expression makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "tillbook", config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    config = {**SPARK_CONFIG, **(config_overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets a small write use executors that a large write leaves idle. The threads
    inherit the caller's context and job group, so cancelling the group cancels them all.
    """
    targets = map(inheritable_thread_target(spark), actions)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
