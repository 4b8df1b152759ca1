import shutil
from pathlib import Path
from unittest import mock

import pytest

from tests.support import create_df, rows, settings, stopped_before_publishing
from tillbook.session import run_concurrently
from tillbook.sources import scratch, store
from tillbook.sources.csv import read_csv, write_csv
from tillbook.sources.parquet import read_verified, write_table
from tillbook.sources.schemas import INT, TEXT, MissingColumnError, schema_of
from tillbook.sources.store import Store, updating


def monthly(spark, *records):
    return create_df(spark, "n int, month string", *records)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    values = [None, "", " ", " a ", '"', '""', "a,b", "a\nb", "a\r\nb", "\\", '\\"']
    values += ["#", "01", "NULL"]
    df = create_df(
        spark,
        "first string, n int, last string",
        *((v, n, v) for n, v in enumerate(values))
    )
    write_csv(df, str(tmp_path / "out"))
    assert rows(read_csv(spark, str(tmp_path / "out"), df.schema)) == rows(df)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(b"note,n,code\r\nhello,1,01001\r\n")
    assert rows(read_csv(spark, str(path), schema_of(code=TEXT, n=INT))) == [
        ("01001", 1)
    ]
    with pytest.raises(MissingColumnError, match="in.csv lacks the column.*country"):
        read_csv(spark, str(path), schema_of(code=TEXT, country=TEXT))
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(path), schema_of(note=INT)).collect()


def test_read_verified_rejects_extract_with_missing_columns(spark, tmp_path):
    create_df(spark, "customer_id long", (1,)).write.parquet(
        str(tmp_path / "shop_customers.parquet")
    )
    with pytest.raises(MissingColumnError, match="full_name, email, registered_at"):
        read_verified(spark, str(tmp_path), "shop_customers")


def test_write_table_ignores_session_partition_overwrite_mode(spark, store_dir):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_table(monthly(spark, (1, "2025-01")), store_dir, "month")
        stored_df = write_table(monthly(spark, (2, "2025-02")), store_dir, "month")
    assert rows(stored_df) == [(2, "2025-02")]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_dir(cluster_session, "test")


def test_update_cleans_up_intermediate_results(spark, store_dir):
    with updating(spark, store_dir) as txn:
        (file,) = txn.materialize(spark.range(1, numPartitions=1), "test").inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists()
    assert not path.exists()


def test_temporary_results_are_deleted_on_exit_across_threads(spark):
    def write_scratch_file():
        (file,) = scratch.materialize(
            spark.range(1, numPartitions=1), "test"
        ).inputFiles()
        return Path(file.removeprefix("file://"))

    with scratch.temporary_results(spark):
        temp_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
    assert [path.exists() for path in [*temp_paths, write_scratch_file()]] == [
        False,
        False,
        True,
    ]


def test_tables_and_marks_are_committed_atomically(spark, store_dir):
    def write(n):
        with updating(spark, store_dir) as txn:
            txn.replace("whole", monthly(spark, (n, None)))
            txn.append("growing", monthly(spark, (n, "2025-01")), "month")
            txn.marks["n"] = n

    def read_state():
        snapshot = Store(spark, store_dir)
        return (
            rows(snapshot.read("whole"), "n"),
            rows(snapshot.read("growing"), "n"),
            snapshot.marks,
        )

    write(1)
    with stopped_before_publishing():
        write(2)
    assert read_state() == ([(1,)], [(1,)], {"n": 1})
    write(3)
    assert read_state() == ([(3,)], [(1,), (3,)], {"n": 3})


def test_append_overwrites_or_clears_only_specified_partitions(spark, store_dir):
    initial_df = monthly(
        spark, (1, "2025-01"), (2, "2025-02"), (3, "2025-03"), (4, None)
    )
    incoming_df = monthly(spark, (5, "2025-02"), (6, "2025-03"))
    with updating(spark, store_dir) as txn:
        txn.replace("t", initial_df, "month")
        changed_partitions = txn.append(
            "t", incoming_df, "month", replacing=["2025-03", None]
        )
    assert changed_partitions == {"2025-02", "2025-03", None}
    assert rows(Store(spark, store_dir).read("t"), "n") == [(1,), (2,), (5,), (6,)]
    assert rows(Store(spark, store_dir).read("t", ["2025-02", "2031-01"]), "n") == [
        (2,),
        (5,),
    ]


def test_obsolete_folders_exclude_last_two_versions_and_open_transaction(
    spark, store_dir
):
    def overwrite_partitions(txn, n):
        months = ["2025-01", "2025-02"] if n == 0 else ["2025-02"]
        txn.append(
            "t", monthly(spark, *((n, month) for month in months)), "month", months
        )

    versions = []
    for n in range(4):
        with updating(spark, store_dir) as txn:
            overwrite_partitions(txn, n)
        versions.append(Store(spark, store_dir))
    with updating(spark, store_dir) as txn:
        overwrite_partitions(txn, 4)
        obsolete = Store(spark, store_dir).obsolete_folders()
        for folder in obsolete:
            shutil.rmtree(folder)

    assert len(obsolete) == 2
    retained_versions = [*versions[2:], Store(spark, store_dir)]
    assert [rows(version.read("t"), "n") for version in retained_versions] == [
        [(0,), (n,)] for n in (2, 3, 4)
    ]


def test_appends_are_compacted_only_once(spark, store_dir, monkeypatch):
    monkeypatch.setattr(store, "MAX_APPENDS", 2)
    for n in range(7):
        with updating(spark, store_dir) as txn:
            txn.append("t", monthly(spark, (n, "2025-01")), "month")
    table = Store(spark, store_dir).read("t")
    assert rows(table, "n") == list(zip(range(7)))
    write_prefixes = {
        Path(file).parents[1].name.partition("_")[0] for file in table.inputFiles()
    }
    assert write_prefixes == {"write=3", "write=6", "write=7"}


def test_concurrent_write_conflict_raises_and_preserves_first_commit(spark, store_dir):
    with pytest.raises(FileExistsError), updating(spark, store_dir) as slow_txn:
        with updating(spark, store_dir) as fast_txn:
            fast_txn.replace("t", monthly(spark, (1, None)))
        slow_txn.replace("t", monthly(spark, (2, None)))
    assert rows(Store(spark, store_dir).read("t"), "n") == [(1,)]
