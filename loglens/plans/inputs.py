"""Loading and preparing the stored tables the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.delivery import envelopes
from loglens.operators.geo import materialize_lookup
from loglens.operators.hosts import host_table
from loglens.operators.records import parse_records, with_line_time
from loglens.sources.tables import read_table, table_path


def ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_records")


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def parsed(spark: SparkSession, tables_dir: str, timed: bool = False) -> DataFrame:
    out = parse_records(ingest(spark, tables_dir))
    return with_line_time(out) if timed else out


def once(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """``columns`` of each envelope's first delivery, with its line time; redeliveries are left out."""
    records = parse_records(ingest(spark, tables_dir), keep=("partition", "offset", "value"))
    kept = list(dict.fromkeys([*columns, "timestamp"]))
    return with_line_time(envelopes(records, kept, time_col="arrival"))


# Compiled lookups of this application, by range-table path and file state.
_LOOKUPS: dict[tuple, tuple[DataFrame, int]] = {}


def _file_state(spark: SparkSession, path: str) -> tuple:
    """Length, file count and modification time of a file or folder."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(jpath)
    return (summary.getLength(), summary.getFileCount(), fs.getFileStatus(jpath).getModificationTime())


def geo_lookup(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """The compiled, checkpointed range lookup; compiled once per application
    for a given range table, and again when its files change. Ranges of
    different countries that overlap are reported and place no address."""
    path = table_path(tables_dir, "geo_ranges")
    token = (spark.sparkContext.applicationId, path, _file_state(spark, path))
    if token not in _LOOKUPS:
        _LOOKUPS[token] = materialize_lookup(read_table(spark, tables_dir, "geo_ranges"), fail_on_overlap=False)
    return _LOOKUPS[token]


def hosts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    return host_table(read_table(spark, tables_dir, "hosts"))
