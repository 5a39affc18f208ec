"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A data directory holds the tables in `schema.TABLE_SCHEMAS` as `<name>.parquet`. Queries that write
output use the cluster's checkpoint directory; call the functions in `jobs` to choose the paths.
Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL for independent validation.
"""
