"""First start on a topic that already holds records.

What the topic held before the first start is aggregated once, in batch. The
stream then starts at the newest record, and its running totals start from that
history: the stored history is the first thing that the stream's own aggregate
reads, so it lives on in the stream's state and is never added again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from loglens import config
from loglens.operators.records import parse_records
from loglens.plans.sqltext import PARSED
from loglens.schemas import ENDPOINT_STATS
from loglens.sources.tables import exists, table_path, write_table
from loglens.sources.topics import Topic, first_start, read_topic, read_topic_stream, stream_parquet
from loglens.streaming.changelog import compact, publisher, read_changelog
from loglens.streaming.runner import await_all, with_trigger

# What endpoint stats are made of, so that parts can be added up.
PARTS = T.StructType([
    T.StructField("api", T.StringType()), T.StructField("history_requests", T.LongType()),
    T.StructField("live_requests", T.LongType()), T.StructField("timed", T.LongType()),
    T.StructField("total", T.DecimalType(38, 0)), T.StructField("min", T.LongType()), T.StructField("max", T.LongType())])

HANDOVER_STATS = T.StructType([ENDPOINT_STATS["api"], PARTS["history_requests"], PARTS["live_requests"],
                               *ENDPOINT_STATS.fields[1:]])


def _parts(records: DataFrame, live: bool) -> DataFrame:
    """Each record as a part of its endpoint's stats."""
    one, timed = F.lit(1).cast("long"), F.col("duration").isNotNull().cast("long")
    return parse_records(records).select(
        "api", (one * int(not live)).alias("history_requests"), (one * int(live)).alias("live_requests"), timed.alias("timed"),
        F.coalesce("duration", F.lit(0)).cast("decimal(38,0)").alias("total"), F.col("duration").alias("min"),
        F.col("duration").alias("max"))


def _added_up(parts: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("history_requests", "live_requests", "timed")]
    return parts.groupBy("api").agg(*sums, F.sum("total").cast("decimal(38,0)").alias("total"),
                                    F.min("min").alias("min"), F.max("max").alias("max"))


def handover_query(spark: SparkSession, topic: Topic, out: Topic, folder: str, start: dt.datetime | None = None,
                   available_now: bool = False, interval: str | None = None, max_files_per_trigger: int | None = None):
    """Endpoint stats over all records of ``topic``, published to ``out`` whenever they change.

    On the first start, ``start`` (by default now) divides history from live
    records by their timestamps. It is kept in ``folder``, next to the
    checkpoint; later starts go on where the stream stopped and ignore the
    argument.
    """
    since = first_start(spark, f"{folder}/start", start)
    history = f"{folder}/history"
    if not exists(spark, f"{history}/_SUCCESS"):
        before = read_topic(spark, topic).where(F.col("timestamp") < F.lit(since))
        write_table(_added_up(_parts(before, live=False)), history)
    live = read_topic_stream(spark, topic, "latest", max_files_per_trigger, since=since)
    stats = _added_up(stream_parquet(spark, history, PARTS).unionByName(_parts(live, live=True)))
    mean = F.when(F.col("timed") > 0, F.col("total").cast("double") / F.col("timed"))
    writer = (stats.select("api", "history_requests", "live_requests", mean.alias("avg"), "min", "max")
              .writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
              .foreachBatch(publisher(out, "api")))
    return with_trigger(writer, available_now, interval).start()


def history_live_handover(spark: SparkSession, tables_dir: str,
                          start: dt.datetime = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Stats per endpoint of the ingest topic, whose records before ``start`` count as its history."""
    run = config.run_folder(spark, "history_live_handover")
    topic = Topic("access-log", "files", table_path(tables_dir, "ingest_records"))
    out = Topic("api_stats", "files", f"{run}/topic")
    await_all([handover_query(spark, topic, out, run, start, available_now=True)], True)
    return compact(read_changelog(spark, out), HANDOVER_STATS)


# DuckDB statement for the final result (see plans.sqltext).
HISTORY_LIVE_HANDOVER_SQL = PARSED + """
SELECT api, count(*) FILTER (WHERE arrival < TIMESTAMP '2026-03-22') AS history_requests,
  count(*) FILTER (WHERE arrival >= TIMESTAMP '2026-03-22') AS live_requests,
  avg(duration) AS avg, min(duration) AS min, max(duration) AS max
FROM parsed GROUP BY api"""
