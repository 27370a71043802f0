"""Removing redelivered envelopes from the ingest stream.

Every delivery is logged by its fingerprint, in a folder per hour of the
record's own time. A micro-batch looks up its fingerprints in the hours around
its records, and writes only the values that are not there. What is remembered
follows the records' times, not the clock: a topic partition that lags behind,
or a replay of old records, finds the deliveries of its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens import config
from loglens.operators.delivery import envelope_id
from loglens.sources.tables import exists, table_path, write_table
from loglens.sources.topics import Topic, read_topic_stream
from loglens.streaming.runner import await_all, with_trigger

_ID = ["id_m", "id_x"]
_ORDER = ["timestamp", "partition", "offset"]


def _identified(records: DataFrame) -> DataFrame:
    fp = envelope_id(F.col("value"))
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))
    return records.where(F.col("value").isNotNull()).select(
        fp.getField("m").alias("id_m"), fp.getField("x").alias("id_x"), hour.alias("hour"), "partition", "offset", "timestamp", "value")


def dedup_query(ingest: DataFrame, path: str, checkpoint: str, available_now: bool = False, interval: str | None = None):
    """Write each envelope's value once, to ``path``/values, and log every delivery in ``path``/deliveries.

    A redelivery within an hour of an earlier one is always recognised; a
    later one may be written again, and :func:`deduplicated` merges it. A
    batch that is repeated after a failure overwrites its own folders and
    looks only at earlier batches, so a restart writes nothing twice.
    """
    deliveries = f"{path}/deliveries"

    def publish(batch: DataFrame, batch_id: int) -> None:
        found = _identified(batch)
        write_table(found.drop("value"), f"{deliveries}/batch={batch_id}", ["hour"])
        new = found.groupBy(*_ID).agg(F.min_by("value", F.struct(*_ORDER)).alias("value"))
        if batch_id and exists(batch.sparkSession, deliveries):
            log = batch.sparkSession.read.parquet(deliveries)
            # One number per hour that the batch holds; they select the folders to read.
            hours = {row["hour"] + near for row in log.where(F.col("batch") == batch_id).select("hour").distinct().collect()
                     for near in (-1, 0, 1)}
            earlier = log.where((F.col("batch") < batch_id) & F.col("hour").isin(sorted(hours)))
            new = new.join(earlier.select(*_ID), _ID, "left_anti")
        write_table(new, f"{path}/values/batch={batch_id}")

    writer = ingest.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, available_now, interval).start()


def deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """One row per envelope: its value, first delivery and number of deliveries."""
    deliveries = (spark.read.parquet(f"{path}/deliveries").groupBy(*_ID)
                  .agg(F.min(F.struct(*_ORDER)).alias("f"), F.count(F.lit(1)).alias("deliveries")))
    values = spark.read.parquet(f"{path}/values").select(*_ID, "value").dropDuplicates(_ID)
    return deliveries.join(values, _ID).select("f.partition", "f.offset", "f.timestamp", "value", "deliveries")


def ingest_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = config.run_folder(spark, "ingest_dedup")
    ingest = read_topic_stream(spark, Topic("access-log", "files", table_path(tables_dir, "ingest_records")))
    await_all([dedup_query(ingest, run, f"{run}/checkpoint", True)], True)
    return deduplicated(spark, run)


# DuckDB statement for the final result (see plans.sqltext).
INGEST_DEDUP_STREAM_SQL = """
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
  arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
  timezone('UTC', min("timestamp")) AS "timestamp", value, count(*) AS deliveries
FROM ingest_records WHERE value IS NOT NULL GROUP BY value"""
