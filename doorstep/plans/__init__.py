"""Job entry points: each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Jobs that can be expressed in SQL have a DuckDB reference query in an adjacent ``*_SQL`` constant.
The queries are written for clarity, not scale; the tests compare each job with its reference query.
"""
