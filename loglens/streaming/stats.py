"""Running endpoint latency stats and country request counts over the ingest
stream, published as changelogs to the result topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens import config
from loglens.operators import endpoint_stats as es, geo
from loglens.operators.files import combined_results
from loglens.operators.records import parse_records
from loglens.schemas import COUNTRY_STATS, ENDPOINT_STATS
from loglens.plans.inputs import geo_lookup
from loglens.plans.sqltext import PARSED, PLACED
from loglens.sources.tables import table_path
from loglens.sources.topics import Topic, read_topic_stream
from loglens.streaming.changelog import compact, publisher, read_changelog
from loglens.streaming.runner import await_all, with_trigger


def endpoint_stats_query(ingest: DataFrame, out: Topic, checkpoint: str, available_now: bool = False,
                         interval: str | None = None) -> StreamingQuery:
    """Keep all-time (avg, min, max) per endpoint; publish touched endpoints.

    The aggregate keeps (sum, count, min, max) per key in the state store;
    update mode emits each touched key's whole new value once per batch.
    """
    agg = es.api_stats(parse_records(ingest))
    writer = (agg.writeStream.outputMode("update").queryName(f"endpoint_stats_{out.name}")
              .option("checkpointLocation", checkpoint).foreachBatch(publisher(out, "api")))
    return with_trigger(writer, available_now, interval).start()


def country_stats_query(ingest: DataFrame, lookup: DataFrame, lookup_rows: int, out: Topic, checkpoint: str,
                        available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Keep request counts per country; a stream-static join places each ip."""
    parsed = parse_records(ingest).select("ip")
    agg = es.request_counts(geo.add_country(parsed, lookup, lookup_rows).select("country"))
    writer = (agg.writeStream.outputMode("update").queryName(f"country_stats_{out.name}")
              .option("checkpointLocation", checkpoint).foreachBatch(publisher(out, "country")))
    return with_trigger(writer, available_now, interval).start()


def run_fanout(ingest: DataFrame, lookup: DataFrame, lookup_rows: int, api_topic: Topic, country_topic: Topic,
               checkpoint_root: str, available_now: bool = False, interval: str | None = None) -> None:
    """Both aggregates from one source definition, with separate checkpoints;
    ends when either query ends (or, with ``available_now``, when both have
    drained their input)."""
    q1 = endpoint_stats_query(ingest, api_topic, f"{checkpoint_root}/api_stats", available_now, interval)
    q2 = country_stats_query(ingest, lookup, lookup_rows, country_topic, f"{checkpoint_root}/country_stats",
                             available_now, interval)
    await_all([q1, q2], available_now)


def _ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, Topic("access-log", "files", table_path(tables_dir, "ingest_records")))


def api_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the endpoint job over the stored ingest records until drained, then
    read the published changelog back as the final table."""
    run = config.run_folder(spark, "api_stats_stream")
    out = Topic("api_stats", "files", f"{run}/topic")
    q = endpoint_stats_query(_ingest_stream(spark, tables_dir), out, f"{run}/checkpoint", available_now=True)
    await_all([q], True)
    return compact(read_changelog(spark, out), ENDPOINT_STATS)


def country_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = config.run_folder(spark, "country_stats_stream")
    out = Topic("country_stats", "files", f"{run}/topic")
    lookup, rows = geo_lookup(spark, tables_dir)
    q = country_stats_query(_ingest_stream(spark, tables_dir), lookup, rows, out, f"{run}/checkpoint",
                            available_now=True)
    await_all([q], True)
    return compact(read_changelog(spark, out), COUNTRY_STATS)


def stats_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = config.run_folder(spark, "stats_fanout")
    api_topic = Topic("api_stats", "files", f"{run}/api_topic")
    country_topic = Topic("country_stats", "files", f"{run}/country_topic")
    lookup, rows = geo_lookup(spark, tables_dir)
    run_fanout(_ingest_stream(spark, tables_dir), lookup, rows, api_topic, country_topic,
               f"{run}/checkpoints", available_now=True)
    api = compact(read_changelog(spark, api_topic), ENDPOINT_STATS)
    country = compact(read_changelog(spark, country_topic), COUNTRY_STATS)
    return combined_results(api, country).select(
        "result", "key", "avg", "min", "max", F.col("requests").cast("bigint").alias("requests"))


# DuckDB statements for the final results (see plans.sqltext).
API_STATS_STREAM_SQL = PARSED + """
SELECT api, avg(duration) AS avg, min(duration) AS min, max(duration) AS max FROM parsed GROUP BY api"""

COUNTRY_STATS_STREAM_SQL = PLACED + """
SELECT country, count(*) AS number_of_requests FROM placed GROUP BY country"""

STATS_FANOUT_SQL = PLACED + """
SELECT 'api' AS result, api AS key, avg(duration) AS avg, min(duration) AS min, max(duration) AS max,
  CAST(NULL AS BIGINT) AS requests
FROM placed GROUP BY api
UNION ALL
SELECT 'country', country, NULL, NULL, NULL, count(*) FROM placed GROUP BY country"""
