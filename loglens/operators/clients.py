"""Client-address analyses: top clients, distinct counts, heavy hitters,
sessions and behaviour clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from loglens import config
from loglens.operators.endpoint_stats import endpoint_template, top_by

SESSION_GAP_SECONDS = 30 * 60


def client_counts(parsed: DataFrame) -> DataFrame:
    """Requests per distinct ip among valid records."""
    return parsed.where("is_valid").groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))


def busiest_clients(counts: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` addresses by requests (ties by ip) with their share."""
    total = counts.select(F.sum("requests")).scalar()
    ranked = top_by(counts, n, [F.col("requests").desc(), F.col("ip").asc()])
    return ranked.withColumn("share", F.col("requests") * F.lit(100.0) / total)


def client_top_endpoints(parsed: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most requested endpoints of every client address, with their share of its requests.

    Records are reduced to one row per address and endpoint before anything is
    ranked, and each task ranks its own rows before they are shuffled.
    """
    counts = parsed.where("is_valid").groupBy("ip", "api").agg(F.count(F.lit(1)).alias("requests"))
    best = Window.partitionBy("ip").orderBy(F.desc("requests"), "api")
    top = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    totals = counts.groupBy("ip").agg(F.sum("requests").alias("client_requests"))
    return top.join(totals, "ip").select("ip", "rank", "api", "requests", "client_requests",
                                         (F.col("requests") * F.lit(100.0) / F.col("client_requests")).alias("share"))


def distinct_clients_by(counts_with_country: DataFrame) -> DataFrame:
    """Distinct addresses and requests per country, from per-ip counts."""
    return counts_with_country.groupBy("country").agg(
        F.count(F.lit(1)).alias("clients"), F.sum("requests").alias("requests"))


def daily_client_sketches(parsed: DataFrame, lg_k: int = 12) -> DataFrame:
    """A mergeable HyperLogLog sketch of client addresses per (api, day)."""
    return (parsed.where("is_valid").groupBy("api", "ingest_date")
            .agg(F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("ip", lg_k).alias("sketch")))


def distinct_clients_approx(daily: DataFrame) -> DataFrame:
    """Union the daily sketches per endpoint and estimate distinct clients.

    Small sets are held exactly by the sketch (coupon list); larger ones
    have a relative standard error of about 1.6% at lg_k = 12.
    """
    out = daily.groupBy("api").agg(F.sum("requests").alias("requests"),
                                   F.hll_union_agg("sketch", True).alias("sketch"))
    est = F.round(F.hll_sketch_estimate("sketch")).cast("bigint")
    return out.select("api", "requests", F.least(est, F.col("requests")).alias("clients_est"))


def heavy_hitters(parsed: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Addresses with at least ``support`` of valid requests, in one pass.

    A frequent-items sketch overcounts an address by at most 3.5 requests in
    its map size, and the map is larger than the number of items it tracks.
    Eight items per 1 / ``error`` keep that below half the allowed error, so
    every address at or above ``support`` is returned and none below
    ``support - error``. The sketch's size is fixed, whatever the input.
    """
    tracked, reported = math.ceil(8 / error), math.ceil(1 / (support - error))
    found = parsed.where("is_valid").agg(
        F.expr(f"approx_top_k(ip, {reported}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("n") * F.lit(support))
            .select("t.item", F.col("t.count").alias("requests_est")).withColumnRenamed("item", "ip"))


def client_sessions(timed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per client by line time; a gap over ``gap_seconds`` splits.

    Skew-safe without a window over raw rows. Line times are cut into
    buckets of ``gap_seconds``: no gap inside a bucket can exceed the limit,
    so each (ip, bucket) is one piece of a session, found by a plain
    aggregate that combines map-side (a client with a third of all rows is
    spread over its buckets). Pieces are then chained per ip in time order,
    a window over at most one row per client and bucket; distinct endpoints
    are counted from (piece, api) pairs joined to their session, never from
    a per-session set.
    """
    gap_us = gap_seconds * 1_000_000
    ev = (timed.where(F.col("is_valid") & F.col("line_time").isNotNull())
          .select("ip", "api", F.unix_micros("line_time").alias("us"))
          .withColumn("bucket", F.floor(F.col("us") / F.lit(gap_us))))
    # One stored aggregate of the rows feeds both the pieces and the
    # (piece, api) pairs, so the records are read once.
    config.checkpoint_root(timed.sparkSession)
    per_api = ev.groupBy("ip", "bucket", "api").agg(
        F.min("us").alias("a_start"), F.max("us").alias("a_end"), F.count(F.lit(1)).alias("n")).checkpoint()
    pieces = per_api.groupBy("ip", "bucket").agg(
        F.min("a_start").alias("p_start"), F.max("a_end").alias("p_end"), F.sum("n").alias("requests"))
    wp = Window.partitionBy("ip").orderBy("p_start")
    prev_end = F.lag("p_end").over(wp)
    new = F.coalesce(((F.col("p_start") - prev_end) > gap_us).cast("int"), F.lit(1))
    sessions = (pieces.withColumn("_new", new)
                .withColumn("_sid", F.sum("_new").over(wp.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("session_start_us", F.min("p_start").over(Window.partitionBy("ip", "_sid"))))
    stats = sessions.groupBy("ip", "session_start_us").agg(
        F.max("p_end").alias("session_end_us"), F.sum("requests").alias("requests"))
    apis = (per_api.select("ip", "bucket", "api")
            .join(sessions.select("ip", "bucket", "session_start_us"), ["ip", "bucket"])
            .select("ip", "session_start_us", "api").distinct()
            .groupBy("ip", "session_start_us").agg(F.count(F.lit(1)).alias("endpoints")))
    out = stats.join(apis, ["ip", "session_start_us"])
    return out.select("ip", F.timestamp_micros("session_start_us").alias("session_start"),
                      F.timestamp_micros("session_end_us").alias("session_end"),
                      F.col("requests").cast("bigint").alias("requests"), "endpoints")


def endpoint_transitions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Which endpoint template follows which within a visit; NULL stands before its start and after its end.

    ``requests`` has one row per request, with ``ip``, ``api``, ``line_time``
    and the record's ``arrival, partition, offset``, which order requests of
    the same second. Times are cut into buckets of ``gap_seconds``. Inside a
    bucket each request belongs to the visit of the one before it; only the
    first and last request of each bucket are looked at across buckets. No
    window holds more of a client than one bucket of rows, or one row per
    bucket.
    """
    gap_us = gap_seconds * 1_000_000
    config.checkpoint_root(requests.sparkSession)
    # Shuffled before templates are added, which repeat most of ``api``.
    rows = (requests.where(F.col("is_valid") & (F.col("api") != "") & F.col("line_time").isNotNull())
            .select("ip", F.unix_micros("line_time").alias("us"), "arrival", "partition", "offset", "api")
            .withColumn("bucket", F.floor(F.col("us") / F.lit(gap_us))).repartition("ip", "bucket")
            .withColumn("template", endpoint_template(F.col("api"))))
    within = Window.partitionBy("ip", "bucket").orderBy("us", "arrival", "partition", "offset", "api")
    before, after = F.lag("template").over(within), F.lead("template").over(within)
    start = F.first(F.struct("us", "template")).over(within.rowsBetween(Window.unboundedPreceding, 0))
    # The last request of each bucket stands for it, and knows the first one if that is another.
    placed = rows.select("ip", "us", "template", after.alias("next"),
                         F.when(after.isNull() & before.isNotNull(), start).alias("start")).checkpoint()
    step = lambda start, end: F.struct(start.alias("from_template"), end.alias("to_template"))
    inside = placed.where("next IS NOT NULL").select(step(F.col("template"), F.col("next")).alias("step"))
    along = Window.partitionBy("ip").orderBy("us")
    start_us = F.coalesce("start.us", "us")
    pieces = placed.where("next IS NULL").select("start", "us", "template", F.lag("us").over(along).alias("us_before"),
                                                 F.lag("template").over(along).alias("before"), F.lead(start_us).over(along).alias("us_after"))
    entered = F.when(start_us - F.col("us_before") <= gap_us, F.col("before"))
    goes_on = F.coalesce(F.col("us_after") - F.col("us") <= gap_us, F.lit(False))
    left = F.when(~goes_on, step(F.col("template"), F.lit(None).cast("string")))
    across = pieces.select(F.explode(F.array(step(entered, F.coalesce("start.template", "template")), left)).alias("step"))
    counts = (inside.unionByName(across.where("step IS NOT NULL"))
              .groupBy("step.from_template", "step.to_template").agg(F.count(F.lit(1)).alias("transitions")))
    total = F.sum("transitions").over(Window.partitionBy("from_template"))
    return counts.withColumn("share", F.col("transitions") * F.lit(100.0) / total)
