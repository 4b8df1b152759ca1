"""Load the operational extracts into tables, enforcing all declared constraints.

Parent tables are loaded before their children, and a foreign key must reference an accepted row.
Rejections therefore cascade from a customer to its addresses, orders, lines and payments. Each
table has a ``<table>_quarantine`` table with the unmodified rejected rows and the rejection reason.
"""

from datetime import datetime
from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.constraints import conform_to_schema, domain_violations
from tillbook.operators.dedup import keep_latest_version
from tillbook.operators.hierarchy import find_invalid_subtrees
from tillbook.operators.joins import lookup, salted_lookup
from tillbook.session import run_concurrently
from tillbook.sources.model import OPERATIONAL_TABLES, Field, Table
from tillbook.sources.parquet import read_verified
from tillbook.sources.scratch import temporary_results
from tillbook.sources.store import Transaction, Store, updating


def get_quarantine_name(table: str) -> str:
    """Return the name of the quarantine table for ``table``."""
    return f"{table}_quarantine"


def _flag_rejected(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on rows matching ``condition`` unless already set, and drop ``_found``."""
    return df.withColumn(
        "reason", F.coalesce("reason", F.when(condition, reason))
    ).drop("_found")


def _deduplicate_extract(extract: DataFrame, table_spec: Table) -> DataFrame:
    """Keep the latest version per key; if unversioned, drop duplicates and flag key conflicts."""
    key = table_spec.key.name
    columns = [*table_spec.schema.names, F.lit(None).cast("string").alias("reason")]
    if table_spec.versioned:
        return keep_latest_version(extract, key).select(columns)
    df = extract.select(columns).distinct()
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("_found")).filter("_found > 1")
    )
    return _flag_rejected(
        lookup(df, duplicate_keys, [key]), F.isnotnull("_found"), "conflicting_key"
    )


def _check_values(df: DataFrame, table_spec: Table) -> DataFrame:
    null_checks = [
        F.isnull(field.name) for field in table_spec.fields if field.required
    ]
    violations = [
        condition
        for field in table_spec.fields
        for condition in domain_violations(field).values()
    ]
    df = _flag_rejected(
        df, F.array_contains(F.array(null_checks), True), "missing_value"
    )
    return _flag_rejected(df, F.array_contains(F.array(violations), True), "bad_value")


def _check_unique(df: DataFrame, key: str, field: Field) -> DataFrame:
    """Flag duplicate values of ``field`` among valid rows, accepting only the lowest key."""
    min_keys = (
        df.filter(F.isnull("reason"))
        .groupBy(field.name)
        .agg(F.min(key).alias("_found"))
    )
    is_duplicate = F.col(key) > F.col("_found")
    return _flag_rejected(
        lookup(df, min_keys, [field.name]), is_duplicate, f"duplicate_{field.name}"
    )


def _check_hierarchy(df: DataFrame) -> DataFrame:
    invalid_categories = find_invalid_subtrees(
        df.withColumn("faulty", F.isnotnull("reason"))
    )
    flagged = lookup(
        df, invalid_categories.withColumn("_found", F.lit(True)), ["category_id"]
    )
    return _flag_rejected(flagged, F.col("_found"), "bad_reference")


def _load_table(
    draft: Transaction, table: str, extract: DataFrame, load_time: datetime
) -> None:
    table_spec = OPERATIONAL_TABLES[table]
    key = table_spec.key.name
    df = _check_values(_deduplicate_extract(extract, table_spec), table_spec)
    for field in table_spec.attributes:
        if field.unique:
            df = _check_unique(df, key, field)
        if field.references == table:
            df = _check_hierarchy(df)
        elif field.references:
            parent_key = F.col(OPERATIONAL_TABLES[field.references].key.name).alias(
                field.name
            )
            parents = draft.read(field.references).select(
                parent_key, F.lit(True).alias("_found")
            )
            joined = salted_lookup(df, parents, [field.name], key, probe=extract)
            df = _flag_rejected(
                joined, F.isnotnull(field.name) & F.isnull("_found"), "bad_reference"
            )
    df = draft.materialize(df, table)
    accepted = conform_to_schema(df.filter(F.isnull("reason")), table, load_time).drop(
        "fits"
    )
    run_concurrently(
        draft.spark,
        partial(draft.replace, table, accepted),
        partial(
            draft.replace, get_quarantine_name(table), df.filter(F.isnotnull("reason"))
        ),
    )


def load_operational(
    spark: SparkSession, source_dir: str, store_dir: str, load_time: datetime
) -> Store:
    """Overwrite the operational tables with valid rows from the seven extracts in ``source_dir``.

    Missing creation times default to ``load_time``. All tables are committed atomically, so an
    interrupted run is safe to retry.
    """
    extracts = {
        table: read_verified(spark, source_dir, table) for table in OPERATIONAL_TABLES
    }
    sorter = TopologicalSorter()
    for table, table_spec in OPERATIONAL_TABLES.items():
        sorter.add(
            table,
            *({field.references for field in table_spec.attributes} - {None, table}),
        )
    sorter.prepare()
    with temporary_results(spark), updating(spark, store_dir) as draft:
        while ready := sorter.get_ready():
            loads = [
                partial(_load_table, draft, name, extracts[name], load_time)
                for name in ready
            ]
            run_concurrently(spark, *loads)
            sorter.done(*ready)
    return Store(spark, store_dir)


def get_validation_results(store: Store) -> DataFrame:
    """Return every row ID of every table with its rejection ``reason``, or null if accepted."""
    results = []
    for table, table_spec in OPERATIONAL_TABLES.items():
        id_columns = F.lit(table).alias("table_name"), F.col(table_spec.key.name).alias(
            "row_id"
        )
        results.append(
            store.read(get_quarantine_name(table))
            .select(*id_columns, "reason")
            .distinct()
        )
        results.append(store.read(table).select(*id_columns, F.lit(None)))
    return reduce(DataFrame.union, results)
