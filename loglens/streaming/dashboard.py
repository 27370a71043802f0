"""The live dashboard: from the ingest topic to the stored view of both panels.

One application publishes the running endpoint and country results to their
topics; another reads both topics back as one stream, sets invalid messages
aside and keeps the view. The view is a table with one row per endpoint and
country. Each update writes its next version, and every run, also of a new
application, starts from the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens import config
from loglens.operators import feed
from loglens.operators.ranking import number_rows
from loglens.plans.inputs import geo_lookup
from loglens.plans.sqltext import PLACED
from loglens.sources.tables import publish_table, published_or, read_table, table_path, write_table
from loglens.sources.topics import Topic, make_folder, read_topic_stream, read_topics_stream
from loglens.streaming.runner import await_all, with_trigger
from loglens.streaming.stats import run_fanout

_VALUES = ["avg", "min", "max", "count"]
_ORDER = ["timestamp", "partition", "offset"]
_LAST = "struct<timestamp: timestamp, partition: int, offset: bigint>"
VIEW_COLUMNS = ["panel", "key", "position", *_VALUES]


def first_view(current: DataFrame) -> DataFrame:
    """The stored endpoint table as a view that no message has updated yet."""
    return current.select(F.lit("endpoint").alias("panel"), F.col("endpoint").alias("key"), "position", "avg", "min", "max",
                          F.lit(None).cast("long").alias("count"), F.lit(None).cast(_LAST).alias("last"))


def apply_messages(view: DataFrame, updates: DataFrame) -> DataFrame:
    """The view after the valid messages of a feed, in whatever order they arrive.

    A row remembers the message it shows and changes only for a later one.
    Endpoints keep their position; new ones follow in the order of their first
    message. Nothing is deleted, and applying messages again changes nothing.
    """
    panel = F.when(F.col("kind") == "api_update", "endpoint").otherwise("country")
    order = F.struct(*_ORDER)
    latest = (updates.where("kind <> 'rejected'").groupBy(panel.alias("panel"), F.coalesce("endpoint", "country").alias("key"))
              .agg(F.max_by(F.struct(*_VALUES), order).alias("new"), F.max(order).alias("at"), F.min(order).alias("first")))
    both = view.join(latest, ["panel", "key"], "full")
    newer = F.col("at").isNotNull() & (F.col("last").isNull() | (F.col("at") > F.col("last")))
    merged = both.select("panel", "key", "position", "first",
                         *[F.when(newer, F.col(f"new.{v}")).otherwise(F.col(v)).alias(v) for v in _VALUES],
                         F.when(newer, F.col("at")).otherwise(F.col("last")).alias("last"))
    added = merged.where("panel = 'endpoint' AND position IS NULL")
    top = view.select(F.coalesce(F.max("position"), F.lit(0))).first()[0]
    numbered = number_rows(added.drop("position"), [F.col("first"), F.col("key")], start=top + 1)
    kept = merged.where("panel <> 'endpoint' OR position IS NOT NULL")
    return kept.unionByName(numbered).select(*VIEW_COLUMNS, "last")


def view_query(messages: DataFrame, first: DataFrame, view_path: str, quarantine_path: str, checkpoint: str,
               available_now: bool = False, interval: str | None = None):
    """Keep the view at ``view_path`` current with the result messages; ``first`` is the view before any update.

    Invalid messages go to ``quarantine_path`` with their value and a reason.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        shaped = feed.dashboard_feed(batch)
        write_table(shaped.where("kind = 'rejected'").select("topic", "partition", "offset", "value", "reason"),
                    f"{quarantine_path}/batch={batch_id}")
        publish_table(apply_messages(published_or(batch.sparkSession, view_path, first), shaped), view_path)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, available_now, interval).start()


def update_dashboard(ingest: DataFrame, lookup: DataFrame, lookup_rows: int, current: DataFrame, folder: str) -> DataFrame:
    """Bring the dashboard in ``folder`` up to date with the ingest topic and return its view.

    ``folder`` keeps the result topics, checkpoints, quarantine and view from
    run to run; ``current`` is used by the first run alone. A run without new
    records changes nothing.
    """
    spark = ingest.sparkSession
    topics = [Topic(name, "files", f"{folder}/{name}") for name in (feed.API_TOPIC, feed.COUNTRY_TOPIC)]
    for topic in topics:
        make_folder(spark, topic.path)
    run_fanout(ingest, lookup, lookup_rows, *topics, f"{folder}/checkpoints", available_now=True)
    query = view_query(read_topics_stream(spark, topics), first_view(current), f"{folder}/view", f"{folder}/quarantine",
                       f"{folder}/checkpoints/view", available_now=True)
    await_all([query], True)
    return published_or(spark, f"{folder}/view", first_view(current)).select(*VIEW_COLUMNS)


def live_dashboard_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The dashboard's view after all ingest records; a given ``folder`` carries it on from its last run."""
    ingest = read_topic_stream(spark, Topic("access-log", "files", table_path(tables_dir, "ingest_records")))
    return update_dashboard(ingest, *geo_lookup(spark, tables_dir), read_table(spark, tables_dir, "current_view"),
                            folder or config.run_folder(spark, "live_dashboard"))


# DuckDB statement for the final result (see plans.sqltext). Positions of new endpoints are left open, as they follow the
# order of publication; they are checked on their own.
LIVE_DASHBOARD_ROWS_SQL = PLACED + """, stats AS (
  SELECT api, CAST(printf('%.2f', avg(duration)) AS DOUBLE) AS avg, min(duration) AS min, max(duration) AS max
  FROM placed WHERE api IS NOT NULL AND duration IS NOT NULL GROUP BY api)
SELECT 'endpoint' AS panel, coalesce(s.api, v.endpoint) AS key, v.position,
  CASE WHEN s.api IS NULL THEN v.avg ELSE s.avg END AS avg, CASE WHEN s.api IS NULL THEN v.min ELSE s.min END AS min,
  CASE WHEN s.api IS NULL THEN v.max ELSE s.max END AS max, CAST(NULL AS BIGINT) AS count
FROM stats s FULL JOIN current_view v ON s.api = v.endpoint
UNION ALL SELECT 'country', upper(country), NULL, NULL, NULL, NULL, count(*) FROM placed GROUP BY upper(country)"""
