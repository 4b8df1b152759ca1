"""A versioned Parquet table store with atomic multi-table commits.

Spark cannot overwrite files that it is reading, and a job that fails between two writes would
leave its tables inconsistent. Jobs therefore write new Parquet directories alongside the active
ones and commit them atomically by creating a small JSON manifest of the active directories::

    <root>/fact_sales/write=1_5be0c7a1/sale_month=2025-01/part-....parquet
    <root>/fact_sales/write=2_90d3f44e/sale_month=2025-02/part-....parquet
    <root>/_published/0000000002.json

A run that stops before committing has no visible effect. If two runs overlap, the second commit
fails. This is only guaranteed on file systems that reject renames onto an existing file, such as
HDFS. On object stores and plain mounts, two simultaneous commits can both succeed and cause a lost
update, so allow only one writer per store at a time.

Data in a store is never overwritten or deleted; see :meth:`Store.obsolete_folders`.
"""

import copy
import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from typing import Any, TypedDict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources import files
from tillbook.sources.scratch import PARQUET_CODEC, Workspace

log = logging.getLogger(__name__)

# Compact a partition's appends once they reach this count, to limit the number of small files.
MAX_APPENDS = 32

# ID suffix for writes that are large enough to be excluded from further compaction.
_SEALED = "_sealed"

# Spark's directory name for a null partition value. Also the manifest key for unpartitioned data.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps each partition of a table to the IDs of the writes that contain its rows.
_Writes = dict[str, list[str]]


class _Table(TypedDict):
    schema: dict[str, Any]
    partition_by: str | None
    writes: _Writes


def _partition_name(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def get_partition_values(df: DataFrame, partition_col: Column | str) -> list[Any]:
    """Collect the distinct partition values in ``df``, one per month, week or bucket."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]


class Store:
    """A snapshot of a store's tables and progress markers, as of the latest commit when opened."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.version = self._latest_version()
        manifest = self._listing(self.version)
        self._tables: dict[str, _Table] = manifest["tables"]
        self.marks: dict[str, Any] = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def read(
        self, name: str, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partition values."""
        if name not in self:
            raise LookupError(f"no table {name} has been published in {self.root}")
        writes = self._tables[name]["writes"]
        if partitions is not None:
            writes = {
                part: writes.get(part, []) for part in map(_partition_name, partitions)
            }
        return self._read(name, writes)

    def obsolete_folders(self) -> list[str]:
        """List directories unreferenced by the last two commits, for a retention job to delete.

        This gives readers a grace period of one commit. In-progress writes are excluded.
        """
        referenced_paths = {
            path
            for version in (self.version - 1, self.version)
            for name, table in self._listing(version)["tables"].items()
            for path in self._folders(name, table["partition_by"], table["writes"])
        }
        candidate_paths = []
        for name in self:
            for write_dir in files.list_names(self.spark, f"{self.root}/{name}"):
                if (
                    int(write_dir.removeprefix("write=").partition("_")[0])
                    <= self.version
                ):
                    path = f"{self.root}/{name}/{write_dir}"
                    candidate_paths += [
                        f"{path}/{part}" for part in self._parts(path)
                    ] or [path]
        return [path for path in candidate_paths if path not in referenced_paths]

    def _read(self, name: str, writes: _Writes) -> DataFrame:
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        paths = self._folders(name, table["partition_by"], writes)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*paths).select(schema.names)

    def _folders(self, name: str, column: str | None, writes: _Writes) -> list[str]:
        return [
            f"{self.root}/{name}/write={write_id}"
            + (f"/{column}={partition}" if column else "")
            for partition, write_ids in writes.items()
            for write_id in write_ids
        ]

    def _parts(self, write_path: str) -> list[str]:
        """List the ``column=value`` partition directories of a single write."""
        return [
            name for name in files.list_names(self.spark, write_path) if "=" in name
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on contiguous versions."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._listing_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def _listing_path(self, version: int) -> str:
        return f"{self.root}/_published/{version:010d}.json"

    def _listing(self, version: int) -> dict[str, Any]:
        if version < 1:
            return {"tables": {}, "marks": {}}
        return json.loads(files.read_text(self.spark, self._listing_path(version)))


class Transaction(Store):
    """A writable store snapshot that can read its own uncommitted changes. See :func:`updating`.

    Partition values are months, dates or numbers. Different tables may be written concurrently.
    """

    def __init__(self, spark: SparkSession, root: str, workspace: Workspace) -> None:
        super().__init__(spark, root)
        self._workspace = workspace
        self._opened_as = copy.deepcopy((self._tables, self.marks))

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize an intermediate result that stays readable until the transaction ends."""
        return self._workspace.materialize(df, label)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the entire table with ``df`` and read it back."""
        self._write(name, df, partition_by, kept={}, sealed=True)
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        replacing: Collection[object] = (),
    ) -> set[str | None]:
        """Append rows to a table, overwriting the partitions listed in ``replacing``.

        Returns the values, as strings, of the partitions that were written or emptied.
        """
        before = self._tables[name]["writes"] if name in self else {}
        replaced_parts = set(map(_partition_name, replacing))
        kept = {
            part: writes
            for part, writes in before.items()
            if part not in replaced_parts
        }
        writes_to_compact = {}
        for part, writes in kept.items():
            uncompacted = [
                write_id for write_id in writes if not write_id.endswith(_SEALED)
            ]
            if len(uncompacted) >= MAX_APPENDS:
                writes_to_compact[part] = uncompacted
                kept[part] = [
                    write_id for write_id in writes if write_id not in uncompacted
                ]
        if writes_to_compact:
            df = df.unionByName(self._read(name, writes_to_compact))
        after = self._write(
            name, df, partition_by, kept, sealed=bool(writes_to_compact)
        )
        changed_parts = {
            part for part in before | after if before.get(part) != after.get(part)
        }
        return {None if part == _NULL_PARTITION else part for part in changed_parts}

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another job has committed in the meantime."""
        if (self._tables, self.marks) != self._opened_as:
            manifest = json.dumps({"tables": self._tables, "marks": self.marks})
            files.create_text_if_absent(
                self.spark, self._listing_path(self.version + 1), manifest
            )
            log.info("published version %d of %s", self.version + 1, self.root)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        kept: _Writes,
        sealed: bool,
    ) -> _Writes:
        write_id = f"{self.version + 1}_{uuid4().hex[:8]}{_SEALED if sealed else ''}"
        write_path = f"{self.root}/{name}/write={write_id}"
        df.write.parquet(
            write_path, partitionBy=partition_by, compression=PARQUET_CODEC
        )
        written_parts = [_NULL_PARTITION]
        if partition_by:
            written_parts = [part.partition("=")[2] for part in self._parts(write_path)]
        writes = kept | {
            part: [*kept.get(part, []), write_id] for part in written_parts
        }
        schema = df.schema.jsonValue()
        self._tables[name] = _Table(
            schema=schema, partition_by=partition_by, writes=writes
        )
        return writes


@contextmanager
def updating(spark: SparkSession, root: str) -> Iterator[Transaction]:
    """Open a transaction on a store and commit it if the block exits without an error."""
    with closing(Workspace(spark)) as workspace:
        txn = Transaction(spark, root, workspace)
        yield txn
        txn.publish()
