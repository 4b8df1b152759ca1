"""Binary file writes and byte-range reads from tasks, which Spark's data sources do not support.

All I/O goes through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import functools
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillbook.sources import files


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` with its URI scheme, so Spark and the tasks resolve the same location."""
    filesystem, path = files.resolve(spark, folder)
    return filesystem.makeQualified(path).toString()


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create an output directory for tasks and return its path from :func:`qualify_path`."""
    files.make_directory(spark, folder)
    return qualify_path(spark, folder)


def make_attempt_filename(stem: str, suffix: str) -> str:
    """Generate a file name unique to this task attempt.

    A task returns its file names as rows, and Spark keeps the rows of only one attempt, so an
    index built from these rows never references a file from a failed or discarded speculative attempt.
    """
    return f"{stem}-{uuid4().hex[:8]}{suffix}"


@functools.lru_cache(maxsize=16)
def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


@contextmanager
def writing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/{name}.open"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def reading(folder: str, name: str) -> pa.NativeFile:
    """Open a file for range reads."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")
