"""The jobs: each takes ``(spark, tables_dir)`` and returns its result DataFrame.

Every job reads the named Parquet tables of ``tables_dir`` and hands them to
an operator-level function that takes DataFrames, so the same logic runs on
a topic, a stream of files or a test's rows.
"""
