"""Ingest health: quarantine, parse quality, delivery delay and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loglens.functions import envelope as env, fence
from loglens.functions.grammar import failed_part, with_access_fields
from loglens.functions.timeparts import seconds_between, utc_date

LATE_SECONDS = 300


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Each ingest record with its first failing check (NULL when it passes).

    Order: oversize, bad_utf8, invalid_json, no_message, unparsable_line.
    Returns partition, offset, arrival (the record time), value,
    ``value_bytes``, ``message``, the typed access fields and ``reason``.
    """
    text = env.utf8_text(F.col("value"))
    nbytes = F.octet_length(F.col("value")).cast("bigint")
    e = env.envelope(text)
    base = records.select("partition", "offset", F.col("timestamp").alias("arrival"), "value",
                          nbytes.alias("value_bytes"), env.is_utf8(F.col("value")).alias("_utf8"),
                          e.alias("_envelope"))
    base = fence(base, ["_envelope"]).select("*", F.col("_envelope.message").alias("message"))
    parsed = with_access_fields(base, "message", keep_line=True)
    reason = (F.when(F.col("value_bytes") > env.MAX_EVENT_BYTES, F.lit("oversize"))
              .when(F.col("value").isNull() | ~F.col("_utf8"), F.lit("bad_utf8"))
              .when(F.col("_envelope").isNull(), F.lit("invalid_json"))
              .when(F.col("message").isNull(), F.lit("no_message"))
              .when(~F.coalesce(F.col("is_valid"), F.lit(False)), F.lit("unparsable_line")))
    return parsed.withColumn("reason", reason).drop("_utf8", "_envelope")


def ingest_quarantine(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("arrival").alias("timestamp"), "reason", "value_bytes")


def parse_quality_report(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("host", "ingest_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("message").isNull(), 1)).alias("bad_envelope"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("unparsable"),
        F.count(F.when(F.col("is_valid") & (F.col("api") == ""), 1)).alias("no_endpoint"))


def parse_failure_reasons(parsed: DataFrame) -> DataFrame:
    """Unusable records per host and the first part of the line grammar that fails, with the least of their messages."""
    part = F.when(F.col("message").isNull(), F.lit("envelope")).otherwise(failed_part(F.col("message")))
    failed = fence(parsed.where(~F.col("is_valid")).select("host", "arrival", "message", part.alias("failed_part")), ["failed_part"])
    return failed.groupBy("host", "failed_part").agg(
        F.count(F.lit(1)).alias("records"), F.min("arrival").alias("first_seen"), F.max("arrival").alias("last_seen"),
        F.min("message").alias("example"))


def delivery_delay_stats(timed: DataFrame) -> DataFrame:
    """How long after its own time each line reached the topic, per host."""
    delay = seconds_between(F.col("arrival"), F.col("line_time"))
    return (timed.where(F.col("is_valid") & F.col("line_time").isNotNull())
            .withColumn("_delay", delay)
            .groupBy("host").agg(F.count(F.lit(1)).alias("records"),
                                 F.count(F.when(F.col("_delay") > LATE_SECONDS, 1)).alias("late"),
                                 F.max("_delay").alias("max_delay_s"), F.avg("_delay").alias("avg_delay_s")))


def envelope_id(value):
    """A 192-bit fingerprint of the value bytes (MD5 and xxHash64).

    Grouping deliveries by the fingerprint shuffles 24 bytes per record
    instead of the whole envelope; a false match between two different
    envelopes has a probability far below one in 10^20 at 10^12 records.
    """
    return F.struct(F.unhex(F.md5(value)).alias("m"), F.xxhash64(value).alias("x"))


def envelopes(records: DataFrame, decoded_cols: list[str], time_col: str = "timestamp") -> DataFrame:
    """One row per distinct non-NULL value: first delivery and delivery count.

    ``decoded_cols`` are columns computed from the value (so equal for all
    deliveries) or describing the delivery; they are taken from the first
    delivery by (timestamp, partition, offset).
    """
    first = F.min_by(F.struct(*[F.col(c) for c in decoded_cols]),
                     F.struct(time_col, "partition", "offset"))
    return (records.where(F.col("value").isNotNull())
            .groupBy(envelope_id(F.col("value")).alias("_id"))
            .agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
            .select("first.*", "deliveries"))


def redelivery_report(records: DataFrame) -> DataFrame:
    e = env.envelope(env.utf8_text(F.col("value")))
    base = records.select("value", "timestamp", "partition", "offset",
                          e.getField("host").getField("name").alias("host"),
                          utc_date(F.col("timestamp")).alias("ingest_date"))
    per = envelopes(base, ["host", "ingest_date"])
    return per.groupBy("host", "ingest_date").agg(
        F.count(F.lit(1)).alias("envelopes"), F.sum("deliveries").alias("deliveries"),
        F.count(F.when(F.col("deliveries") >= 2, 1)).alias("redelivered"))
