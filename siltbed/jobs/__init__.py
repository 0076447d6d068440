"""Built-in jobs over a directory of Parquet tables: logs, consumer state and a table dump.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is never modified.
Jobs that write to a table first restore their own copy of it under ``spark.checkpoint.dir``.

Each job module has a companion ``*_sql`` module with reference queries in plain DuckDB SQL. The
tests compare the jobs' output against these queries.
"""
