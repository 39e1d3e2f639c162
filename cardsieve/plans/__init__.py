"""Built-in jobs that run on a data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Any output files are written under
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Where a job can be
expressed in SQL, the matching ``_sql`` module has a DuckDB reference query that the tests compare
it against.
"""
