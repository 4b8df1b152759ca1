import zlib

import duckdb
import pytest

from tests.llm.corpora import read_sample_rows
from tests.support import rows
from tillbook.llm import __main__ as command_line
from tillbook.llm import queries, queries_sql


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        expected = connection.execute(
            getattr(queries_sql, query.__name__.upper())
        ).fetchall()
    assert rows(query(spark, medium_dir)) == sorted(expected)


def test_cli_writes_token_files(spark, small_dir, tmp_path, monkeypatch, encode):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    path_args = (
        f"--data={small_dir}",
        f"--store={tmp_path}/tokens",
        f"--output={tmp_path}/listed",
    )
    command_line.main(["stored_token_ids", *path_args])
    expected, start = [], 0
    for row in sorted(
        read_sample_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*encode(row["text"]), queries.STORED_END_ID]
        checksum = zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        )
        expected.append((row["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert rows(spark.read.parquet(f"{tmp_path}/listed")) == expected
    assert list(tmp_path.glob("tokens/data/*.tok"))
