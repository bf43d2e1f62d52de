"""Ready-made jobs over a data folder holding one ``<table>.parquet`` per table.

Each job takes ``(spark, data_dir, **parameters)`` and returns a DataFrame. Jobs that must
write (tables, stream sinks, checkpoints) do so under ``spark.checkpoint.dir`` and return what
they wrote, read back. SQL constants beside a job state the same result in plain SQL over views
named after the tables; the tests run them on DuckDB and compare.
"""
