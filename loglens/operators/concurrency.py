"""How many requests are in flight at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from loglens import config

# From this duration on (in milliseconds) a request outlasts every time that can be written down, and never ends.
_ENDLESS = 9_000_000_000_000_000
_RANGE_US = 60_000_000


def peak_concurrency(requests: DataFrame, key: str = "cluster") -> DataFrame:
    """The greatest number of requests in flight per ``key``, and the first instant with that number.

    Each request counts from ``line_time`` until ``duration`` milliseconds
    later, both included. Starts and ends are first added up per instant, then
    inside ranges of a minute; what is in flight at the start of a range comes
    from the sums of the ranges before it. So one busy cluster is spread over
    as many tasks as it has minutes.
    """
    start = F.unix_micros("line_time")
    end = F.when(F.col("duration") < _ENDLESS, start + F.least("duration", F.lit(_ENDLESS)) * 1000 + 1)
    event = lambda at, starts, change: F.struct(at.alias("at"), F.lit(starts).alias("starts"), F.lit(change).alias("change"))
    events = requests.where(F.col("line_time").isNotNull() & F.col("duration").isNotNull()).select(
        F.col(key), F.inline(F.array(event(start, 1, 1), event(end, 0, -1)))).where("at IS NOT NULL")
    span = F.floor(F.col("at") / F.lit(_RANGE_US)).alias("span")
    config.checkpoint_root(requests.sparkSession)
    changes = events.groupBy(key, span, "at").agg(F.sum("starts").alias("starts"), F.sum("change").alias("change")).checkpoint()
    earlier = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (changes.groupBy(key, "span").agg(F.sum("change").alias("change"))
               .select(F.col(key).alias("_key"), F.col("span").alias("_span"), F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")))
    until = Window.partitionBy(key, "span").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.join(carried, F.col(key).eqNullSafe(F.col("_key")) & (F.col("span") == F.col("_span"))).select(
        key, "starts", (F.col("before") + F.sum("change").over(until)).alias("in_flight"), "at")
    top = F.max(F.struct("in_flight", (-F.col("at")).alias("back")))
    return running.groupBy(key).agg(F.sum("starts").alias("requests"), top.alias("top")).select(
        key, "requests", F.col("top.in_flight").alias("peak"), F.timestamp_micros(-F.col("top.back")).alias("peak_at"))
