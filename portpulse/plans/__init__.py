"""Named queries: each takes ``(spark, data_dir)``, runs a job or report on the tables there and returns its result.

Queries write any files to a new directory under ``spark.checkpoint.dir``. Where a query can be expressed
in plain SQL, a DuckDB reference query is defined next to it, and the tests compare the two results.
"""
