"""Predefined queries, each taking a SparkSession and the directory of input tables.

Queries that write output use a new directory under `spark.checkpoint.dir`. To choose the output
path, call the underlying job directly. Each module has a matching `_sql` module with equivalent
DuckDB SQL, which the tests use as a reference.
"""
