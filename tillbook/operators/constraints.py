"""Constraint checks for the declared data model that report violations instead of rejecting rows.

Each check takes a mapping of model table names to DataFrames and covers every table in it.
"""

import operator
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.operators.dedup import keep_latest_version
from tillbook.sources.model import MODEL, Default, Field


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _label_columns(table: str, field: Field) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name")]


def domain_violations(field: Field) -> dict[str, Column]:
    """Return violation predicates for raw values of ``field``, by name. Nulls violate none."""
    value = F.col(field.name)
    violations = {}
    if field.allowed:
        violations[f"unknown_{field.name}"] = ~value.isin(*field.allowed)
    if field.positive:
        violations["not_positive"] = value <= 0
    if isinstance(field.dtype, DecimalType):
        violations["money_overflow"] = (
            value.isNotNull() & value.try_cast(field.dtype).isNull()
        )
    if field.max_length is not None:
        violations["too_long"] = F.length(value) > field.max_length
    return violations


def conform_to_schema(extract: DataFrame, table: str, load_time: datetime) -> DataFrame:
    """Conform an extract to the declared schema of ``table`` and flag row validity in ``fits``.

    Missing columns and nulls take their default. A value that cannot be cast to its declared type
    becomes null; strings are never truncated. Versioned extracts keep the latest row per key.
    """
    table_spec = MODEL[table]
    if table_spec.versioned and "updated_at" in extract.columns:
        extract = keep_latest_version(extract, table_spec.key.name)
    missing = [
        field for field in table_spec.fields if field.name not in extract.columns
    ]
    extract = extract.withColumns(
        {field.name: F.lit(None).cast(field.dtype) for field in missing}
    )

    columns, violations = [], []
    for field in table_spec.fields:
        cast_value = F.col(field.name).try_cast(field.dtype)
        default = (
            load_time.isoformat()
            if field.default is Default.LOAD_TIME
            else field.default
        )
        value = F.coalesce(cast_value, F.lit(default).cast(field.dtype))
        columns.append(value.alias(field.name))
        violations += [
            F.isnotnull(field.name) & cast_value.isNull(),
            *domain_violations(field).values(),
        ]
        if field.required:
            violations.append(value.isNull())
    is_valid = F.when(reduce(operator.or_, violations), False).otherwise(True)
    return extract.select(*columns, is_valid.alias("fits"))


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicate primary keys, and values of a unique column shared by multiple keys.

    In a versioned table only a key's latest rows count, so older versions are not duplicates.
    """
    results = []
    for table, df in tables.items():
        table_spec = MODEL[table]
        key = table_spec.key.name
        if table_spec.versioned and "updated_at" in df.columns:
            version_counts = df.groupBy(key, "updated_at").count()
            counts = {
                table_spec.key: version_counts.groupBy(key).agg(
                    F.max_by("count", "updated_at")
                )
            }
        else:
            counts = {table_spec.key: df.groupBy(key).count()}
        for field in table_spec.attributes:
            if field.unique:
                counts[field] = df.groupBy(field.name).agg(F.count_distinct(key))
        results += [
            value_counts.toDF("key_value", "occurrences")
            .filter(F.isnotnull("key_value") & (F.col("occurrences") > 1))
            .select(
                *_label_columns(table, field),
                F.col("key_value").cast("string"),
                "occurrences",
            )
            for field, value_counts in counts.items()
        ]
    return _union(results)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in every required non-key column, in one pass over each table."""
    results = []
    for table, df in tables.items():
        counts = [
            F.struct(
                *_label_columns(table, field),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(field.name)).alias("null_count"),
            )
            for field in MODEL[table].attributes
            if field.required
        ]
        if counts:
            results.append(
                df.agg(F.array(counts).alias("counts")).select(F.inline("counts"))
            )
    return _union(results)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report non-null foreign keys missing from the parent table, with their row counts.

    Foreign keys are aggregated before the join, so a hot key contributes only one row to it.
    """
    results = []
    for table, df in tables.items():
        for field in MODEL[table].attributes:
            if field.references not in tables:
                continue
            parent_key = F.col(MODEL[field.references].key.name).alias("missing_id")
            parent_ids = tables[field.references].select(parent_key).distinct()
            by_foreign_key = df.groupBy(F.col(field.name).alias("missing_id"))
            results.append(
                by_foreign_key.agg(F.count("*").alias("row_count"))
                .filter(F.isnotnull("missing_id"))
                .join(parent_ids, "missing_id", "left_anti")
                .select(*_label_columns(table, field), "missing_id", "row_count")
            )
    return _union(results)


def check_domain(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count values outside their column's domain, by column, violation and key."""
    results = []
    for table, df in tables.items():
        table_spec = MODEL[table]
        checks = [
            (
                predicate,
                F.struct(
                    *_label_columns(table, field), F.lit(violation).alias("violation")
                ),
            )
            for field in table_spec.attributes
            for violation, predicate in domain_violations(field).items()
        ]
        if not checks:
            continue
        invalid_rows = df.filter(
            reduce(operator.or_, (predicate for predicate, _ in checks))
        )
        failed_checks = F.array_compact(
            F.array([F.when(predicate, label) for predicate, label in checks])
        )
        row_id = F.col(table_spec.key.name).alias("row_id")
        results.append(invalid_rows.select(F.inline(failed_checks), row_id))
    violations = _union(results)
    return violations.groupBy(violations.columns).agg(F.count("*").alias("row_count"))
