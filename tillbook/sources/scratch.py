"""Shared scratch storage for intermediate results that must survive executor loss."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import run_concurrently
from tillbook.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Snappy, Spark's default codec, barely compresses IDs and numeric data.
PARQUET_CODEC = "zstd"


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for an unset checkpoint directory, deleted on Python exit."""
    return tempfile.TemporaryDirectory(prefix="tillbook-", ignore_cleanup_errors=True)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return _local_root().name


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_root(spark)}/tillbook-{app_id}/{label}-{uuid4().hex[:12]}"


class Workspace:
    """A unique scratch directory for intermediate results, deleted when the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = scratch_dir(spark, "work")
        self._filesystem, self._folder = files.resolve(spark, self._path)
        self._filesystem.mkdirs(self._folder)
        self._filesystem.deleteOnExit(self._folder)

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to this workspace and read it back to avoid recomputation.

        This truncates the lineage, and the result survives executor loss. Parquet also enables
        downstream column pruning and gives the planner accurate size statistics.
        """
        path = f"{self._path}/{label}-{uuid4().hex[:8]}"
        df.write.parquet(path, compression=PARQUET_CODEC)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def materialize_all(self, **named_dfs: DataFrame) -> list[DataFrame]:
        """Materialize independent DataFrames concurrently and return them in argument order."""
        tasks = [
            functools.partial(self.materialize, df, label)
            for label, df in named_dfs.items()
        ]
        return run_concurrently(self._spark, *tasks)

    def close(self) -> None:
        """Delete the directory immediately. DataFrames materialized in it become unreadable."""
        self._filesystem.cancelDeleteOnExit(self._folder)
        self._filesystem.delete(self._folder, True)


_CURRENT_WORKSPACE: ContextVar[Workspace | None] = ContextVar("workspace", default=None)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Scope :func:`materialize` output to a workspace that is deleted when the block exits."""
    with closing(Workspace(spark)) as workspace:
        token = _CURRENT_WORKSPACE.set(workspace)
        try:
            yield
        finally:
            _CURRENT_WORKSPACE.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back to avoid recomputation.

    The result is valid until the enclosing :func:`temporary_results` block or application exits.
    """
    return (_CURRENT_WORKSPACE.get() or Workspace(df.sparkSession)).materialize(
        df, label
    )


def materialize_all(**named_dfs: DataFrame) -> list[DataFrame]:
    """Like :func:`materialize`, but process several independent DataFrames concurrently."""
    spark = next(iter(named_dfs.values())).sparkSession
    return (_CURRENT_WORKSPACE.get() or Workspace(spark)).materialize_all(**named_dfs)
