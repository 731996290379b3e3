"""Jobs over the stored input tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
Parquet tables under ``data_dir`` and returns a lazy result.  Where the
result can be stated in plain SQL, a DuckDB query that computes the same
table sits beside the job as a ``*_SQL`` constant; the tests run both and
compare.
"""
