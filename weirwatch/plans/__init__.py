"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data
read back from it. Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL, which the
tests use as a reference.
"""
