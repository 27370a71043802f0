"""Batch jobs about the health of the ingest topic and its archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens import config
from loglens.functions.grammar import with_access_fields
from loglens.functions.envelope import envelope
from loglens.operators import delivery, endpoint_stats as es, erasure, hosts
from loglens.operators.records import ACCESS_COLUMNS, decode_envelopes, parse_records
from loglens.plans import inputs
from loglens.plans.sqltext import FAILED_PART, IS_OBJECT, PARSED, decoded_text
from loglens.sources.parts import read_parts, replace_parts
from loglens.sources.tables import publish_table, read_table, write_table
from loglens.streaming.archive import archive_rows


def ingest_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Records failing validation with one reason each.

    All records are written in one pass to a table with a folder for each
    outcome (a new run folder without ``output``): ``accepted=true`` holds the
    typed records, ``accepted=false`` the others with their raw value and
    reason. A bad record never stops the job.
    """
    checked = delivery.quarantine_reasons(inputs.ingest(spark, tables_dir)).withColumn("accepted", F.col("reason").isNull())
    rows = checked.select("partition", "offset", "arrival", *ACCESS_COLUMNS, F.when(~F.col("accepted"), F.col("value")).alias("value"),
                          "reason", "value_bytes", "accepted")
    written = spark.read.parquet(publish_table(rows, output or config.run_folder(spark, "checked_records"), ["accepted"]))
    return written.where("NOT accepted").select("partition", "offset", F.col("arrival").alias("timestamp"), "reason", "value_bytes")


def parse_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.parse_quality_report(inputs.parsed(spark, tables_dir))


def parse_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the unparsable lines of each host leave the line grammar."""
    return delivery.parse_failure_reasons(inputs.parsed(spark, tables_dir))


def client_erasure(spark: SparkSession, tables_dir: str, archive: str | None = None, report: str | None = None) -> DataFrame:
    """The raw archive after erasing every record that mentions an address of the resolver cache.

    ``archive`` is a table of :mod:`loglens.sources.parts` by ingest date; one
    is written from the ingest records when none is given. The number of
    erased records per ingest date is written to ``report`` (a new run folder
    when unset).
    """
    if archive is None:
        archive = config.run_folder(spark, "raw_archive")
        replace_parts(archive_rows(inputs.ingest(spark, tables_dir)), archive, "ingest_date")
    erased = erasure.erase_clients(spark, archive, read_table(spark, tables_dir, "ip_cache").select("ip"))
    publish_table(erased, report or config.run_folder(spark, "erased_records"))
    return read_parts(spark, archive, erasure.ARCHIVE)


def delivery_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_delay_stats(inputs.parsed(spark, tables_dir, timed=True))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.redelivery_report(inputs.ingest(spark, tables_dir))


def api_stats_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint stats counting each distinct envelope once.

    Each record is parsed where it is read; only the envelope fingerprint,
    api and duration travel through the shuffle that removes redeliveries.
    """
    parsed = parse_records(inputs.ingest(spark, tables_dir), keep=("partition", "offset", "value"))
    once = delivery.envelopes(parsed.select("value", "arrival", "partition", "offset", "api", "duration"),
                              ["api", "duration"], time_col="arrival")
    return es.latency_stats(once, "api", with_requests=True)


def archive_replay_stats(spark: SparkSession, tables_dir: str, archive_path: str | None = None,
                         dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Endpoint stats rebuilt from the raw archive alone.

    The archive (``log STRING`` partitioned by ``ingest_date``) is written
    from the ingest records when no ``archive_path`` is given. Only the
    partitions between ``dates`` (inclusive) are read.
    """
    if archive_path is None:
        archive_path = config.run_folder(spark, "archive") + "/raw_archive"
        write_table(archive_rows(inputs.ingest(spark, tables_dir)), archive_path, ["ingest_date"])
    archive = spark.read.parquet(archive_path)
    if dates:
        archive = archive.where(F.col("ingest_date").between(F.lit(dates[0]), F.lit(dates[1])))
    rows = archive.select(envelope(F.col("log")).getField("message").alias("message"))
    parsed = with_access_fields(rows, "message")
    return es.api_stats(parsed)




# DuckDB statements stating what the jobs above return (see plans.sqltext).

INGEST_QUARANTINE_SQL = PARSED + """, r AS (
  SELECT "partition", "offset", arrival AS "timestamp",
    CASE WHEN octet_length(value) > 1000000 THEN 'oversize'
         WHEN value IS NULL OR try(decode(value)) IS NULL THEN 'bad_utf8'
         WHEN NOT (CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END) THEN 'invalid_json'
         WHEN message IS NULL THEN 'no_message'
         WHEN NOT is_valid THEN 'unparsable_line' END AS reason,
    CAST(octet_length(value) AS BIGINT) AS value_bytes
  FROM parsed)
SELECT * FROM r WHERE reason IS NOT NULL"""

PARSE_QUALITY_REPORT_SQL = PARSED + """
SELECT host, ingest_date, count(*) AS records, count(*) FILTER (WHERE message IS NULL) AS bad_envelope,
  count(*) FILTER (WHERE NOT is_valid) AS unparsable, count(*) FILTER (WHERE is_valid AND api = '') AS no_endpoint
FROM parsed GROUP BY host, ingest_date"""

DELIVERY_DELAY_STATS_SQL = PARSED + """, d AS (
  SELECT host, (epoch_us(arrival) - epoch_us(line_time)) / 1e6 AS delay
  FROM timed WHERE is_valid AND line_time IS NOT NULL)
SELECT host, count(*) AS records, count(*) FILTER (WHERE delay > 300) AS late,
  max(delay) AS max_delay_s, avg(delay) AS avg_delay_s
FROM d GROUP BY host"""

REDELIVERY_REPORT_SQL = PARSED + """, e AS (
  SELECT value, arg_min_null(host, ("arrival", "partition", "offset")) AS host,
    CAST(min(("arrival", "partition", "offset"))[1] AS DATE) AS ingest_date, count(*) AS deliveries
  FROM parsed WHERE value IS NOT NULL GROUP BY value)
SELECT host, ingest_date, count(*) AS envelopes, sum(deliveries) AS deliveries,
  count(*) FILTER (WHERE deliveries >= 2) AS redelivered
FROM e GROUP BY host, ingest_date"""

API_STATS_DEDUP_SQL = PARSED + """, e AS (
  SELECT value, any_value(api) AS api, any_value(duration) AS duration
  FROM parsed WHERE value IS NOT NULL GROUP BY value)
SELECT api, count(*) AS requests, avg(duration) AS avg, min(duration) AS min, max(duration) AS max
FROM e GROUP BY api"""

ARCHIVE_REPLAY_STATS_SQL = PARSED + """
SELECT api, avg(duration) AS avg, min(duration) AS min, max(duration) AS max FROM parsed GROUP BY api"""


def shipper_silence(spark: SparkSession, tables_dir: str, longest_seconds: int = 3600) -> DataFrame:
    """Hosts that sent nothing for longer than ``longest_seconds``, until now or ever."""
    return hosts.shipper_silence(decode_envelopes(inputs.ingest(spark, tables_dir)), read_table(spark, tables_dir, "hosts"),
                                 longest_seconds)


SHIPPER_SILENCE_SQL = PARSED + """, g AS (
  SELECT host, arrival AS silent_from, lead(arrival) OVER (PARTITION BY host ORDER BY arrival) AS silent_to FROM parsed
  WHERE host IS NOT NULL
), s AS (
  SELECT *, (epoch_us(coalesce(silent_to, (SELECT max(arrival) FROM parsed))) - epoch_us(silent_from)) / 1e6 AS silent_s FROM g)
SELECT host, host IN (SELECT host FROM hosts) AS listed, silent_from, silent_to, silent_s FROM s WHERE silent_s > 3600
UNION ALL SELECT DISTINCT host, true, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::DOUBLE FROM hosts
WHERE host NOT IN (SELECT host FROM parsed WHERE host IS NOT NULL)"""

PARSE_FAILURE_REASONS_SQL = PARSED + f"""
SELECT host, {FAILED_PART} AS failed_part, count(*) AS records, min(arrival) AS first_seen, max(arrival) AS last_seen,
  min(message) AS example
FROM parsed WHERE NOT is_valid GROUP BY ALL"""

CLIENT_ERASURE_SQL = f"""
WITH archive AS (
  SELECT {decoded_text()} AS text, CAST(timezone('UTC', "timestamp") AS DATE) AS ingest_date FROM ingest_records
), searched AS (
  SELECT text, ingest_date, translate(coalesce(CASE WHEN {IS_OBJECT} THEN json_extract_string(text, '$.message') END, text),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS found_in
  FROM archive
), listed AS (
  SELECT DISTINCT '(^|[^0-9a-z])' || regexp_escape(translate(ip, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
    || '($|[^0-9a-z])' AS address
  FROM ip_cache WHERE regexp_matches(ip, '[0-9A-Za-z]'))
SELECT text AS log, ingest_date FROM searched s
WHERE NOT EXISTS (SELECT 1 FROM listed WHERE regexp_matches(s.found_in, address))"""
