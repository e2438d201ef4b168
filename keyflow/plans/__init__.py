"""End-to-end jobs over a folder of log tables.

Each public job takes ``(spark, tables)``, where ``tables`` is a folder of
Parquet tables (``purchase_log.parquet`` and so on), and returns a DataFrame.
Jobs that also publish results have a ``write_*`` companion taking output
paths.  Reference SQL (DuckDB dialect, one view per table) that states what a
job returns sits beside it as a ``*_SQL`` constant and is used by the tests.
"""
