"""Prebuilt jobs over a retail chain's collections, each a function of ``(spark, folder)``.

The folder contains one Parquet table per collection. Where a job's result can be expressed in plain
SQL, a reference query (DuckDB dialect) follows it as a constant, and the tests compare the two.
"""
