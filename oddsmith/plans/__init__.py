"""Predefined queries on the heart-screening tables.

Each query takes a SparkSession and the directory containing the tables. Queries that write output
use a new directory under ``spark.checkpoint.dir``; to choose the destination, call the underlying
job directly. The ``*_sql`` modules contain the equivalent queries in DuckDB SQL.
"""
