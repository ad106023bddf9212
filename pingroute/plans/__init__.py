"""Ready-to-run jobs: each reads the tracking tables under a folder and returns a DataFrame.

Every function here takes ``(spark, base_dir)`` (plus optional parameters) and
composes the operators of :mod:`pingroute.operators`. Where a job's result can
be stated in plain SQL, the SQL sits next to it as a ``*_SQL`` constant written
for DuckDB over views named like the tables; the tests compare the two.
"""
