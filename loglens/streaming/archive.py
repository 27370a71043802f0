"""Raw archive of the ingest topic, relay to a second topic, and the tap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from loglens import config
from loglens.functions.envelope import utf8_text
from loglens.functions.timeparts import utc_date
from loglens.plans.sqltext import decoded_text
from loglens.schemas import TOPIC_RECORD
from loglens.sources.tables import table_path
from loglens.sources.topics import Topic, read_topic_stream, write_topic_batch
from loglens.streaming.runner import await_all, with_trigger


def archive_rows(records: DataFrame) -> DataFrame:
    """Each record's value as text (invalid UTF-8 becomes U+FFFD) and its
    UTC ingest date; nothing is parsed, trimmed or dropped."""
    return records.select(utf8_text(F.col("value")).alias("log"), utc_date(F.col("timestamp")).alias("ingest_date"))


def archive_query(ingest: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                  interval: str | None = None):
    """Append the archive to a Parquet table partitioned by ingest date.

    The file sink commits each batch in its metadata log together with the
    checkpointed offsets, so a restart or rerun never archives a record twice.
    """
    writer = (archive_rows(ingest).writeStream.format("parquet").outputMode("append")
              .partitionBy("ingest_date").option("path", path).option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now, interval).start()


def relay_query(ingest: DataFrame, target: Topic, checkpoint: str, available_now: bool = False,
                interval: str | None = None):
    """Copy key and value unchanged to ``target``; order within a partition is kept."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("key", "value", F.lit(target.name).alias("topic"), "partition", "offset")
        if target.transport != "kafka":
            rows = rows.repartition("partition").sortWithinPartitions("partition", "offset")
        write_topic_batch(rows, target, batch_id)
    writer = ingest.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, available_now, interval).start()


def tap_query(stream: DataFrame, main: Topic, side_path: str, sample_size: int, checkpoint: str,
              available_now: bool = False, interval: str | None = None):
    """Pass every record through to ``main`` unchanged; per batch, write the
    record count and value bytes, observed while they pass, and at most ``sample_size`` records, to
    side tables under ``side_path``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        passing = Observation()
        write_topic_batch(batch.observe(passing, F.count(F.lit(1)).alias("records"),
                                        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("value_bytes")),
                          main, batch_id)
        counts = (batch_id, passing.get["records"], passing.get["value_bytes"])
        (batch.sparkSession.createDataFrame([counts], "batch_id bigint, records bigint, value_bytes bigint")
         .write.mode("overwrite").parquet(f"{side_path}/counts/batch={batch_id}"))
        batch.limit(sample_size).write.mode("overwrite").parquet(f"{side_path}/sample/batch={batch_id}")
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, available_now, interval).start()


def _ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, Topic("access-log", "files", table_path(tables_dir, "ingest_records")))


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = config.run_folder(spark, "raw_archive")
    q = archive_query(_ingest_stream(spark, tables_dir), f"{run}/archive", f"{run}/checkpoint", True)
    await_all([q], True)
    return spark.read.parquet(f"{run}/archive").select("log", "ingest_date")


def topic_relay(spark: SparkSession, tables_dir: str, target: str = "access-log-relay") -> DataFrame:
    run = config.run_folder(spark, "topic_relay")
    out = Topic(target, "files", f"{run}/topic")
    q = relay_query(_ingest_stream(spark, tables_dir), out, f"{run}/checkpoint", True)
    await_all([q], True)
    return spark.read.parquet(out.path).select("key", "value")


def stream_tap(spark: SparkSession, tables_dir: str, sample_size: int = 10) -> DataFrame:
    run = config.run_folder(spark, "stream_tap")
    main = Topic("access-log-tapped", "files", f"{run}/main")
    q = tap_query(_ingest_stream(spark, tables_dir), main, f"{run}/side", sample_size, f"{run}/checkpoint", True)
    await_all([q], True)
    cols = [f.name for f in TOPIC_RECORD.fields]
    return spark.read.schema(TOPIC_RECORD).parquet(main.path).select(*cols)


# DuckDB statements for the final results (see plans.sqltext).
RAW_ARCHIVE_SQL = f"""
SELECT {decoded_text()} AS log, CAST(timezone('UTC', "timestamp") AS DATE) AS ingest_date FROM ingest_records"""

TOPIC_RELAY_SQL = """SELECT key, value FROM ingest_records"""

STREAM_TAP_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM ingest_records"""
