"""Finished log files, one row per line, with the file they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_log_files(spark: SparkSession, glob: str) -> DataFrame:
    """Lines of every file matching ``glob`` (gzip is decompressed).

    Returns ``source_file, line``. Lines end at a line feed only, so carriage
    returns stay in them. Files are read whole; Spark splits
    uncompressed files across tasks and keeps line order within a file.
    """
    return (spark.read.text(glob, lineSep="\n")
            .select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")))


def read_log_files_stream(spark: SparkSession, glob: str, max_files_per_trigger: int | None = None
                          ) -> DataFrame:
    """Lines of files as they appear. The checkpoint remembers shipped files,
    so a restart never ships a file twice; appends to a seen file are not read."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.load(glob)
            .select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")))
