"""End-to-end jobs. Each takes a SparkSession and the directory of a study's raw tables, and returns a DataFrame.

Jobs that write tables or reports also take ``out_dir``, which defaults to a temporary directory kept for the lifetime
of the application. Each ``*_sql`` module holds the DuckDB reference queries used to test the matching job module.
"""
