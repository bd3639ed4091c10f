"""Predefined queries over a directory of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in plain
SQL, a ``*_SQL`` constant next to the query holds the DuckDB reference implementation, and the tests compare the two.
"""
