"""Runnable queries: each takes ``(spark, data_dir, **params)``, reads the
registry tables from ``data_dir`` and returns a DataFrame.  Reference SQL
for a query sits beside it as a module constant named after what it
computes; the tests run that SQL in DuckDB over the same tables."""
