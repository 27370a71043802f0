"""From raw topic records and log lines to typed access records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loglens.functions import envelope as env
from loglens.functions.grammar import line_time, with_access_fields
from loglens.functions.timeparts import utc_date

ACCESS_COLUMNS = ["ip", "timestamp", "request", "status", "size", "referrer", "user_agent",
                  "duration", "api", "is_valid"]


def decode_envelopes(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode each record's value as UTF-8 and read its JSON envelope.

    Adds ``message``, ``host`` (host.name text), ``tags``, ``arrival`` (the
    record's own timestamp) and ``ingest_date`` (its UTC date). The envelope is
    parsed once; Catalyst prunes the fields a caller does not use.
    """
    e = env.envelope(env.utf8_text(F.col("value")))
    return records.select(
        *[F.col(c) for c in keep],
        F.col("timestamp").alias("arrival"),
        utc_date(F.col("timestamp")).alias("ingest_date"),
        e.getField("message").alias("message"),
        e.getField("host").getField("name").alias("host"),
        e.getField("tags").alias("tags"),
    )


def parse_records(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed access records, one per topic record, repeats included.

    Columns: ``keep`` + arrival, ingest_date, message, host, tags, the eight
    access fields, ``api`` and ``is_valid``. A record whose envelope or line
    is unusable keeps its row with NULL fields and ``is_valid`` false.
    """
    out = with_access_fields(decode_envelopes(records, keep), "message", keep_line=True)
    return out.withColumn("is_valid", F.coalesce(F.col("is_valid"), F.lit(False)))


def parse_lines(lines: DataFrame, line_col: str = "line", keep_line: bool = True) -> DataFrame:
    """Typed access records from plain log lines (no envelope)."""
    out = with_access_fields(lines, line_col, keep_line=keep_line)
    return out.withColumn("is_valid", F.coalesce(F.col("is_valid"), F.lit(False)))


def access_log_parse(records: DataFrame) -> DataFrame:
    """The typed-record table: partition, offset and the parsed fields."""
    return parse_records(records).select("partition", "offset", *ACCESS_COLUMNS)


def with_line_time(parsed: DataFrame, name: str = "line_time") -> DataFrame:
    """Add the line's own time (UTC), NULL when its text does not read so."""
    return parsed.withColumn(name, line_time(F.col("timestamp")))
