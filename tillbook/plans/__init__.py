"""Named queries: functions of ``(spark, data_dir)`` that run operators and jobs on landing tables.

``data_dir`` holds one Parquet table per input, named ``<table>.parquet``. Queries that write
data also accept an output directory; by default they write under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""
