"""Event-time windows over the ingest stream, by the log lines' own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from loglens import config
from loglens.operators.records import parse_records, with_line_time
from loglens.plans.sqltext import PARSED
from loglens.sources.tables import table_path
from loglens.sources.topics import Topic, read_topic_stream
from loglens.streaming.changelog import compact, publisher, read_changelog
from loglens.streaming.runner import await_all, with_trigger

LATENESS = "4 days"


def timed_valid(ingest: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Valid records with a line time, watermarked on that time.

    A line is kept while its time is within ``lateness`` of the greatest
    line time seen in earlier batches; windows older than that are closed
    and their state is dropped.
    """
    timed = with_line_time(parse_records(ingest))
    return (timed.where(F.col("is_valid") & F.col("line_time").isNotNull())
            .withWatermark("line_time", lateness))


def minute_latency(timed: DataFrame) -> DataFrame:
    return (timed.groupBy(F.window("line_time", "1 minute").alias("w"), "api")
            .agg(F.count(F.lit(1)).alias("requests"), F.avg("duration").alias("avg"),
                 F.min("duration").alias("min"), F.max("duration").alias("max"))
            .select(F.col("w.start").alias("window_start"), "api", "requests", "avg", "min", "max"))


def minute_status(timed: DataFrame) -> DataFrame:
    s = F.col("status")
    return (timed.groupBy(F.window("line_time", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(s.between(400, 499), 1)).alias("s4xx"),
                 F.count(F.when(s.between(500, 599), 1)).alias("s5xx"))
            .select(F.col("w.start").alias("window_start"), "requests", "s4xx", "s5xx"))


def window_query(agg: DataFrame, keys: list[str], out: Topic, checkpoint: str, available_now: bool = False,
                 interval: str | None = None):
    """Publish updated windows as keyed changelog rows (update mode)."""
    keyed = agg.withColumn("_key", F.to_json(F.struct(*keys)))
    writer = (keyed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publisher(out, "_key")))
    return with_trigger(writer, available_now, interval).start()


_LATENCY = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("api", T.StringType()),
                         T.StructField("requests", T.LongType()), T.StructField("avg", T.DoubleType()),
                         T.StructField("min", T.LongType()), T.StructField("max", T.LongType())])
_STATUS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("requests", T.LongType()),
                        T.StructField("s4xx", T.LongType()), T.StructField("s5xx", T.LongType())])


def _ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, Topic("access-log", "files", table_path(tables_dir, "ingest_records")))


def latency_by_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = config.run_folder(spark, "latency_by_minute")
    out = Topic("latency_by_minute", "files", f"{run}/table")
    q = window_query(minute_latency(timed_valid(_ingest_stream(spark, tables_dir))), ["window_start", "api"],
                     out, f"{run}/checkpoint", True)
    await_all([q], True)
    return compact(read_changelog(spark, out), _LATENCY)


def status_by_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = config.run_folder(spark, "status_by_minute")
    out = Topic("status_by_minute", "files", f"{run}/table")
    q = window_query(minute_status(timed_valid(_ingest_stream(spark, tables_dir))), ["window_start"],
                     out, f"{run}/checkpoint", True)
    await_all([q], True)
    return compact(read_changelog(spark, out), _STATUS).withColumn(
        "error_share", F.col("s5xx") / F.col("requests"))


# DuckDB statements for the final results (see plans.sqltext).
LATENCY_BY_MINUTE_STREAM_SQL = PARSED + """
SELECT date_trunc('minute', line_time) AS window_start, api, count(*) AS requests, avg(duration) AS avg,
  min(duration) AS min, max(duration) AS max
FROM timed WHERE is_valid AND line_time IS NOT NULL GROUP BY ALL"""

STATUS_BY_MINUTE_STREAM_SQL = PARSED + """
SELECT date_trunc('minute', line_time) AS window_start, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS s4xx, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS s5xx,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_share
FROM timed WHERE is_valid AND line_time IS NOT NULL GROUP BY ALL"""
