"""Predefined queries over a directory of Parquet tables. Each is a function taking ``(spark, data_dir)``.

``inputs`` defines the tables. Queries that write output use a new scratch directory on every call.
Each module's ``<module>_sql`` counterpart provides equivalent DuckDB SQL for the queries that SQL can express.
"""
