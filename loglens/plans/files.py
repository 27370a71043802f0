"""Batch jobs over finished log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens import config
from loglens.operators import files, geo
from loglens.operators.records import parse_lines
from loglens.plans import inputs
from loglens.plans.sqltext import PARSED_LINES, PLACED_LINES
from loglens.sources.logfiles import read_log_files
from loglens.sources.tables import reread


def lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.lines(spark, tables_dir)


def backfill(lines: DataFrame, lookup: DataFrame, lookup_rows: int,
             api_output: str | None = None, country_output: str | None = None) -> DataFrame:
    """Endpoint stats and country counts over log lines, as one result table.

    Both tables are written, to new run folders when no path is given; a
    rerun adds a version. Lines are read once and reduced to (endpoint,
    country) rows, from which both results roll up.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines.select("line"), keep_line=False)
    placed = geo.add_country(parsed.select("ip", "api", "duration"), lookup, lookup_rows)
    pairs = placed.groupBy("api", "country").agg(
        F.count(F.lit(1)).alias("n"), F.count("duration").alias("timed"), F.sum(F.col("duration").cast("double")).alias("total"),
        F.min("duration").alias("min"), F.max("duration").alias("max"))
    pairs = reread(pairs, config.run_folder(spark, "backfill"))
    api = pairs.groupBy("api").agg((F.try_divide(F.sum("total"), F.sum("timed"))).alias("avg"),
                                   F.min("min").alias("min"), F.max("max").alias("max"))
    country = pairs.groupBy("country").agg(F.sum("n").alias("number_of_requests"))
    return files.combined_results(reread(api, api_output or config.run_folder(spark, "api_stats")),
                                  reread(country, country_output or config.run_folder(spark, "country_stats")))


def log_backfill(spark: SparkSession, tables_dir: str, api_output: str | None = None,
                 country_output: str | None = None) -> DataFrame:
    lookup, rows = inputs.geo_lookup(spark, tables_dir)
    return backfill(lines_table(spark, tables_dir), lookup, rows, api_output, country_output)


def log_backfill_files(spark: SparkSession, glob: str, tables_dir: str, api_output: str | None = None,
                       country_output: str | None = None) -> DataFrame:
    """The backfill over log files read by glob rather than a stored table."""
    lookup, rows = inputs.geo_lookup(spark, tables_dir)
    return backfill(read_log_files(spark, glob), lookup, rows, api_output, country_output)


def log_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.log_file_audit(parse_lines(lines_table(spark, tables_dir)))


# DuckDB statements stating what the jobs above return (see plans.sqltext).

LOG_BACKFILL_SQL = PLACED_LINES + """
SELECT 'api' AS result, api AS key, avg(duration) AS avg, min(duration) AS min, max(duration) AS max,
  CAST(NULL AS BIGINT) AS requests
FROM placed GROUP BY api
UNION ALL
SELECT 'country', country, NULL, NULL, NULL, count(*) FROM placed GROUP BY country"""

LOG_FILE_AUDIT_SQL = PARSED_LINES + """, f AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE is_valid) AS valid,
    count(*) FILTER (WHERE line = '') AS empty, count(*) - count(DISTINCT line) AS repeated,
    min(line_time) FILTER (WHERE is_valid) AS first_time, max(line_time) FILTER (WHERE is_valid) AS last_time
  FROM timed GROUP BY source_file
), copies AS (
  SELECT r.source_file, count(*) AS copied FROM access_lines r
  WHERE ends_with(r.source_file, '.log.1') AND EXISTS (
    SELECT 1 FROM access_lines o WHERE o.source_file = left(r.source_file, length(r.source_file) - 2) AND o.line = r.line)
  GROUP BY r.source_file)
SELECT f.*, ends_with(f.source_file, '.log.1') AS rotated_copy, coalesce(c.copied, 0) AS copied
FROM f LEFT JOIN copies c ON f.source_file = c.source_file"""
