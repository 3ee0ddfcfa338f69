"""Campaign jobs.  Each public job takes ``(spark, base_dir, ...)`` and returns a DataFrame.

``base_dir`` is the folder that holds the input tables.  The ``*_SQL`` constants next
to a job state the same result in plain SQL over the input tables (DuckDB dialect);
the test suite compares both.
"""
