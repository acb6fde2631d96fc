"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The ``*_sql`` modules hold DuckDB SQL that states what the jobs return, used to check them.
"""
