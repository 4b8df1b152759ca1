"""Test helpers for building small tables, collecting results and comparing them with DuckDB."""

from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from tillbook.sources.schemas import LANDING_SCHEMAS
from tillbook.sources.store import Transaction, Store

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "1000"}

_TYPE_PARSERS = {
    DecimalType: lambda value: Decimal(str(value)),
    DateType: lambda value: date.fromisoformat(str(value)),
    TimestampNTZType: lambda value: datetime.fromisoformat(str(value)),
}


def create_arrow_table(schema, records):
    """Create an Arrow table from dicts. Decimals, dates and timestamps may be given as strings."""

    def parse_value(field, value):
        parser = _TYPE_PARSERS.get(type(field.dataType))
        return parser(value) if parser and value is not None else value

    columns = {
        f.name: [parse_value(f, record.get(f.name)) for record in records]
        for f in schema
    }
    return pa.table(columns, to_arrow_schema(schema))


def create_df(spark, ddl, *values):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def _build_landed_records(schema, columns, values):
    return [
        {schema.names[0]: row_number, "loaded_on": "2025-01-01"}
        | dict(zip(columns.split(), row, strict=True))
        for row_number, row in enumerate(values, start=1)
    ]


def landed(spark, table, columns, *values):
    """Create a DataFrame with the schema of a landing table.

    Unless listed in ``columns``, the first column is numbered from 1, ``loaded_on`` is
    2025-01-01 and all other columns are null.
    """
    schema = LANDING_SCHEMAS[table]
    records = _build_landed_records(schema, columns, values)
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_landed(data_dir, **tables):
    """Write all landing tables as Parquet and return the directory path.

    Each entry in ``tables`` holds columns and rows as for :func:`landed`. Omitted tables are
    written empty.
    """
    for table, schema in LANDING_SCHEMAS.items():
        columns, *values = tables.get(table, [""])
        records = _build_landed_records(schema, columns, values)
        pq.write_table(
            create_arrow_table(schema, records), f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


def _normalize_row(row):
    return tuple(
        str(value) if isinstance(value, Decimal | date) else value for value in row
    )


def rows(df, columns=None):
    """Collect ``df`` as sorted tuples, converting decimals, dates and timestamps to strings."""
    selected_df = df.select(columns.split()) if columns else df
    sorted_rows = sorted(
        selected_df.collect(), key=lambda row: [(v is None, v) for v in row]
    )
    return list(map(_normalize_row, sorted_rows))


def run_sql(data_dir, sql):
    """Run ``sql`` on the landing tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in LANDING_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, data_dir, sql, unchecked=()):
    """Assert that ``df`` matches the columns and rows of ``sql``, ignoring ``unchecked`` columns.

    Returns the row count so callers can rule out a trivial match between empty results.
    """
    columns, expected = run_sql(data_dir, sql)
    assert [name for name in df.columns if name not in unchecked] == columns
    assert Counter(rows(df.select(columns))) == Counter(map(_normalize_row, expected))
    return len(expected)


def count_scanned_partitions(df):
    """Execute ``df``, a simple filter on a stored table, and count the partitions scanned."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def opened_partitions():
    """Record the partitions that any ``Store`` reads within the block, keyed by table."""
    partitions_by_table = defaultdict(set)
    original_read = Store._read

    def record_read(store, name, writes):
        partitions_by_table[name] |= {
            partition for partition, dirs in writes.items() if dirs
        }
        return original_read(store, name, writes)

    with mock.patch.object(Store, "_read", record_read):
        yield partitions_by_table


@contextmanager
def stopped_before_publishing():
    """Simulate a job failure after tables are written but before the transaction is published."""
    with mock.patch.object(
        Transaction, "publish", side_effect=RuntimeError("power cut")
    ):
        with pytest.raises(Exception, match="power cut"):
            yield
