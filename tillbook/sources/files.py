"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file, raising ``FileExistsError`` if it already exists.

    This is safe against concurrent writers only on file systems where rename never overwrites.
    """
    filesystem, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = filesystem.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
