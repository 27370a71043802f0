"""Publishing running aggregates as keyed changelog messages, and reading the
changelog back as the current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from loglens.sources.topics import Topic, read_topic, write_topic_batch

CHANGELOG_SCHEMA = "key binary, value binary, topic string"
# Timestamps in messages keep microseconds and an explicit UTC offset.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


# Partitions of a result topic in files, and the most messages that a batch adds to one of them.
_PARTITIONS = 12
_BATCH_OFFSETS = 1 << 33


def _as_stored(messages: DataFrame, batch_id: int) -> DataFrame:
    """Messages in the layout in which a broker returns them: keys stay in their partition, where offsets only rise."""
    placed = messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(_PARTITIONS)).cast("int"))
    place = F.monotonically_increasing_id() % _BATCH_OFFSETS
    return placed.repartition("partition").select(
        "key", "value", "topic", "partition", (F.lit(batch_id).cast("long") * _BATCH_OFFSETS + place).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def publisher(topic: Topic, key_col: str, compression: str | None = None):
    """``foreachBatch`` function writing each changed row as one message.

    The message value is the row as JSON without NULL fields, the key is the
    group key, and its field ``seq`` is the micro-batch id, which orders
    messages of one key whatever the transport and partitioning of the topic.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        cols = [c for c in batch.columns]
        records = batch.select(
            F.col(key_col).cast("binary").alias("key"),
            F.to_json(F.struct(*cols, F.lit(batch_id).cast("bigint").alias("seq")), JSON_OPTIONS).cast("binary").alias("value"),
            F.lit(topic.name).alias("topic"))
        write_topic_batch(records if topic.transport == "kafka" else _as_stored(records, batch_id), topic, batch_id, compression)
    return publish


def read_changelog(spark: SparkSession, topic: Topic) -> DataFrame:
    """All published messages of a changelog topic, with their ``seq``."""
    messages = (read_topic(spark, topic) if topic.transport == "kafka"
                else spark.read.schema(CHANGELOG_SCHEMA).parquet(topic.path))
    return with_sequence(messages)


def with_sequence(messages: DataFrame) -> DataFrame:
    """Add the batch number that each message carries as ``seq``."""
    return messages.withColumn("seq", F.get_json_object(F.col("value").cast("string"), "$.seq").cast("bigint"))


def compact(changelog: DataFrame, schema: T.StructType) -> DataFrame:
    """The last message per key (by ``seq``), decoded with ``schema``."""
    last = changelog.groupBy("key").agg(F.max_by("value", "seq").alias("value"))
    return last.select(F.from_json(F.col("value").cast("string"), schema, JSON_OPTIONS).alias("r")).select("r.*")
