"""Batch jobs: ``job(spark, tables_dir, ...) -> DataFrame``.

Each job reads the stored tables it needs from ``tables_dir`` (one Parquet
dataset per table name), composes operators and returns the result lazily.
Jobs that also persist a result take an output path.
"""
