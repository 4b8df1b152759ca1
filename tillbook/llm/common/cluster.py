"""Running corpus-sized steps: stored intermediate results, and Python code on the executors."""

import ctypes
import functools
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

import tillbook
from tillbook.operators.joins import MAX_BROADCAST_BYTES
from tillbook.sources import files
from tillbook.sources.scratch import Workspace, scratch_dir

Batches = Iterable[pa.RecordBatch]

# What a broadcast hash table needs for a row of a few numbers, and for each element of its arrays.
_ROW_BYTES = 128
_ELEMENT_BYTES = 48

_WHILE_STORING = {
    # Once a result is stored, no retry needs the shuffles behind it. Left alone, they would fill
    # the executors' disks until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Tasks work on far smaller slices anyway, and both sides of the pipe keep their buffers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Scratch(Workspace):
    """A workspace that frees each step's shuffle files. A ``with`` block closes it."""

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        conf = df.sparkSession.conf
        before = {key: conf.get(key) for key in _WHILE_STORING}
        try:
            for key, value in _WHILE_STORING.items():
                conf.set(key, value)
            return super().materialize(df, label)
        finally:
            for key, value in before.items():
                conf.set(key, value)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Store a result in the shared checkpoint folder for as long as the application runs."""
    return Scratch(df.sparkSession).materialize(df, label)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Measure a stored table of numbers, and have it broadcast if it fits ``MAX_BROADCAST_BYTES``.

    That spares the texts which it is joined to a shuffle. A larger table is shuffled as usual.
    """
    arrays = [
        field.name for field in stored.schema if isinstance(field.dataType, ArrayType)
    ]
    row = sum((F.size(name) * _ELEMENT_BYTES for name in arrays), F.lit(_ROW_BYTES))
    (size,) = stored.agg(F.zeroifnull(F.sum(row))).first()
    return F.broadcast(stored) if size <= MAX_BROADCAST_BYTES else stored


def get_shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@functools.cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, where it need not be installed."""
    root = Path(tillbook.__file__).parent
    if not root.is_dir():
        # It was imported from an archive, which Spark distributes by itself.
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zipped:
        for source in root.rglob("*.py"):
            zipped.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    filesystem, target = files.resolve(spark, f"{scratch_dir(spark, 'package')}.zip")
    stream = filesystem.create(target)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    filesystem.deleteOnExit(target)
    spark.sparkContext.addPyFile(filesystem.makeQualified(target).toString())


def release_memory() -> None:
    """Give freed memory back to the system. Arrow's and C's allocators would keep it for reuse."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    df: DataFrame,
    function: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
    *args: object,
) -> DataFrame:
    """Run ``function(batches, *args)`` over the Arrow batches of each partition.

    Workers outlive their tasks, so each task ends by releasing the memory that it worked in.
    """
    ship_package(df.sparkSession)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from function(batches, *args)
        release_memory()

    run.__name__ = function.__name__.lstrip("_")
    return df.mapInArrow(run, schema)
