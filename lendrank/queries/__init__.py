"""Predefined queries. Each takes a Spark session and a directory of input tables and returns a DataFrame.

Pass a `Scenario` instead of the directory to use different settings or models. Queries that dry-run a job write to a
new directory under `spark.checkpoint.dir` and return the output read back from it. For queries that can be expressed
in SQL, `sql/` contains the equivalent statement under the default settings.
"""
