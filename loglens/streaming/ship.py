"""Shipping finished log files to the ingest topic as JSON envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loglens import config
from loglens.functions.envelope import MAX_EVENT_BYTES
from loglens.schemas import LOG_LINE
from loglens.sources.tables import table_path
from loglens.sources.topics import Topic, stream_parquet, write_topic_batch
from loglens.streaming.runner import await_all, with_trigger


def host_from_path(path: Column) -> Column:
    """The host folder of /logs/<host>/..., or NULL."""
    return F.nullif(F.regexp_extract(path, r"/logs/([^/]+)/", 1), F.lit(""))


def envelope_json(line: Column, path: Column) -> Column:
    """The shipper envelope: the line under ``message`` plus file metadata."""
    return F.to_json(F.struct(
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("@timestamp"),
        line.alias("message"),
        F.struct(host_from_path(path).alias("name")).alias("host"),
        F.struct(F.struct(path.alias("path")).alias("file")).alias("log"),
        F.struct(F.lit("log").alias("type")).alias("input")))


def ship_query(lines: DataFrame, topic: Topic, side_path: str, checkpoint: str, available_now: bool = False,
               interval: str | None = None, compression: str = "gzip"):
    """Wrap lines in envelopes, drop and count oversized ones, publish the
    rest without a key. Kafka assigns partitions round-robin for NULL keys;
    the files transport spreads records evenly over ``repartition``."""
    env = lines.select("source_file", "line", envelope_json(F.col("line"), F.col("source_file")).alias("value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sized = batch.withColumn("_bytes", F.octet_length("value"))
        kept = sized.where(F.col("_bytes") <= MAX_EVENT_BYTES)
        (sized.agg(F.lit(batch_id).cast("bigint").alias("batch_id"),
                   F.count(F.when(F.col("_bytes") > MAX_EVENT_BYTES, 1)).alias("dropped"),
                   F.count(F.lit(1)).alias("lines"))
         .write.mode("overwrite").parquet(f"{side_path}/batch={batch_id}"))
        records = kept.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                              F.lit(topic.name).alias("topic"))
        if topic.transport != "kafka":
            records = records.repartition(max(1, batch.sparkSession.sparkContext.defaultParallelism))
        write_topic_batch(records, topic, batch_id, compression)

    writer = env.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, available_now, interval).start()


def log_ship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ship the stored log lines and read the topic back: source_file, message, value."""
    run = config.run_folder(spark, "log_ship")
    topic = Topic("access-log", "files", f"{run}/topic")
    lines = stream_parquet(spark, table_path(tables_dir, "access_lines"), LOG_LINE)
    q = ship_query(lines, topic, f"{run}/dropped", f"{run}/checkpoint", True)
    await_all([q], True)
    shipped = spark.read.parquet(topic.path).select(F.col("value").cast("string").alias("value"))
    doc = F.from_json("value", "message string, log struct<file: struct<path: string>>")
    return shipped.select(doc.alias("d"), "value").select(
        F.col("d.log.file.path").alias("source_file"), F.col("d.message").alias("message"), "value")
