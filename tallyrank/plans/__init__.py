"""Batch jobs that compose sources, operators and sinks.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables defined in `tallyrank.sources.tables`,
and returns a DataFrame. Jobs that also write files take an ``out_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent queries in DuckDB SQL.
"""
