"""Named queries over a data directory that stores each input table as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a full job give it a new scratch
directory under ``spark.checkpoint.dir``. A companion ``<module>_sql.py`` defines the equivalent DuckDB SQL where
possible, and the tests compare the results of both.
"""
