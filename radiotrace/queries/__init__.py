"""Predefined queries over a folder of the Parquet tables declared in ``radiotrace.schemas``.

Each query takes a SparkSession and that folder, and returns a DataFrame. Queries that write output
also take a ``folder``, which defaults to a new folder under ``spark.checkpoint.dir``.

Each module has a ``*_sql`` counterpart with reference implementations in plain DuckDB SQL, which
are not optimized for scale. The tests compare the query results against them.
"""
