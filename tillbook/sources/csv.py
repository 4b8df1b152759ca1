"""CSV I/O that preserves nulls, empty strings, surrounding whitespace, quotes and line breaks.

Files have a header and follow RFC 4180. A null is an empty field and an empty string is ``""``.
Quoted fields may contain line breaks, so files are not splittable: supply large inputs as
multiple files.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook.sources.schemas import TEXT, require_columns

# Number of low bits that monotonically_increasing_id() uses for the row offset in a partition.
_POSITION_BITS = 33

_DIALECT = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {
    **_DIALECT,
    "recursiveFileLookup": True,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    # The default also reads "" as null, so use a Unicode noncharacter as the sentinel.
    "nullValue": "\uffff",
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "overwrite",
    compression: str = "none",
    rows_per_file: int | None = None,
) -> None:
    """Write ``df`` as a directory of CSV files with headers, overwriting the table by default."""
    writer = df.write.options(partitionOverwriteMode="static", **_WRITE_OPTIONS)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.save(
        path, format="csv", mode=mode, partitionBy=partition_by, compression=compression
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read the ``schema`` columns by name from files or directories, without schema inference.

    Columns may be in any order and extra columns are ignored, but all files must share one header.
    A missing column raises ``MissingColumnError``; a value of the wrong type fails the read.
    """
    header = (
        spark.read.options(**_READ_OPTIONS).csv(paths).columns
        if paths
        else schema.names
    )
    require_columns(str(paths), header, schema.names)
    fields = [
        schema[name] if name in schema.names else StructField(name, TEXT)
        for name in header
    ]
    return (
        spark.read.options(**_READ_OPTIONS)
        .csv(paths, StructType(fields))
        .select(schema.names)
    )


def read_numbered_csv(
    spark: SparkSession, path: str, schema: StructType, id_col: str
) -> DataFrame:
    """Read like :func:`read_csv`, prepending a row ID ordered by file name, then row position.

    IDs are increasing but not consecutive. Only the file list is sorted in a single partition.
    """
    file_name = F.input_file_name().alias("_file")
    files = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select(file_name)
    )
    file_ranks = files.withColumn(
        "_rank", F.row_number().over(Window.orderBy("_file")).cast("long")
    )
    position = F.monotonically_increasing_id() % (1 << _POSITION_BITS)
    df = read_csv(spark, path, schema).select(
        "*", file_name, position.alias("_position")
    )
    row_id = F.shiftleft("_rank", _POSITION_BITS) + F.col("_position")
    return df.join(file_ranks, "_file").select(row_id.alias(id_col), *schema.names)
