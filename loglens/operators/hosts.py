"""Shipping-host metadata joined onto ingest records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from loglens import config
from loglens.functions.envelope import forwarded

HOST_DETAIL = ["host_os", "os_version"]
HOST_PLACEMENT = ["cloud_provider", "cloud_region", "cluster", "container_runtime"]


def host_table(hosts: DataFrame) -> tuple[DataFrame, int]:
    """One row per host (repeated rows are identical), with its row count."""
    table = hosts.dropDuplicates(["host"])
    return table, table.count()


def add_host_metadata(records: DataFrame, hosts: DataFrame, host_rows: int) -> DataFrame:
    """Left-join host metadata on the exact host text.

    Host details (OS) are left out for forwarded events, whose host field
    names the relay rather than the origin; placement metadata is kept.
    The host table is broadcast when its checked row count allows.
    """
    side = hosts.select(F.col("host").alias("_h_host"), *HOST_DETAIL, *HOST_PLACEMENT)
    if host_rows <= config.BROADCAST_ROW_LIMIT:
        side = F.broadcast(side)
    joined = records.join(side, records["host"] == side["_h_host"], "left").drop("_h_host")
    fwd = forwarded(F.col("tags"))
    out = joined.withColumn("forwarded", fwd)
    for c in HOST_DETAIL:
        out = out.withColumn(c, F.when(~F.col("forwarded"), F.col(c)))
    return out


def host_enrich(decoded: DataFrame, hosts: DataFrame, host_rows: int) -> DataFrame:
    return add_host_metadata(decoded, hosts, host_rows).select(
        "partition", "offset", "host", "forwarded", *HOST_DETAIL, *HOST_PLACEMENT)


def host_latency_stats(parsed_with_hosts: DataFrame) -> DataFrame:
    return parsed_with_hosts.groupBy("cloud_region", "host").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("is_valid"), 1)).alias("valid"),
        F.avg("duration").alias("avg"), F.min("duration").alias("min"), F.max("duration").alias("max"))


def shipper_silence(decoded: DataFrame, hosts: DataFrame, longest_seconds: int = 3600) -> DataFrame:
    """Spans of more than ``longest_seconds`` in which a host sent nothing, and listed hosts that never did.

    Times are cut into buckets of that length: a gap that is too long never
    lies inside one, so the first and last record of each bucket decide.
    """
    limit_us = longest_seconds * 1_000_000
    us = F.unix_micros("arrival")
    config.checkpoint_root(decoded.sparkSession)
    seen = decoded.groupBy("host", F.floor(us / F.lit(limit_us)).alias("bucket")).agg(
        F.min(us).alias("first"), F.max(us).alias("last")).checkpoint()
    newest = seen.select(F.max("last")).scalar()
    along = Window.partitionBy("host").orderBy("bucket")
    gaps = (seen.where("host IS NOT NULL").select("host", F.col("last").alias("since"), F.lead("first").over(along).alias("until"))
            .withColumn("silent_us", F.coalesce("until", newest) - F.col("since")).where(F.col("silent_us") > limit_us))
    listed = hosts.select("host").distinct().withColumn("listed", F.lit(True))
    never = listed.join(seen.select("host"), "host", "left_anti").select(
        "host", "listed", *[F.lit(None).cast("long").alias(c) for c in ("since", "until", "silent_us")])
    found = gaps.join(listed, "host", "left").withColumn("listed", F.coalesce("listed", F.lit(False))).unionByName(never)
    return found.select("host", "listed", F.timestamp_micros("since").alias("silent_from"), F.timestamp_micros("until").alias("silent_to"),
                        (F.col("silent_us") / F.lit(1e6)).alias("silent_s"))


def compare_hosts(requests: DataFrame) -> DataFrame:
    """Each host's response times and server errors beside what its endpoint templates have over all hosts.

    ``requests`` holds host, template, duration and status. A host that only
    serves slow endpoints is no slower than its peers: it is measured against
    the mean of the same templates. Requests are first reduced to a row per
    host and template.
    """
    failed = F.count(F.when(F.col("status").between(500, 599), 1))
    mix = requests.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("duration").cast("double")).alias("ms"), failed.alias("failed"))
    everywhere = Window.partitionBy("template")
    share = F.col("n") / F.sum("n").over(everywhere)
    expected = mix.withColumns({"expected_ms": share * F.sum("ms").over(everywhere),
                                "expected_failed": share * F.sum("failed").over(everywhere)})
    per_host = expected.groupBy("host").agg(
        F.sum("n").alias("requests"), (F.sum("ms") / F.sum("n")).alias("avg"), (F.sum("expected_ms") / F.sum("n")).alias("expected_avg"),
        F.sum("failed").alias("errors"), F.sum("expected_failed").alias("expected_errors"))
    return per_host.select("host", "requests", "avg", "expected_avg", F.try_divide("avg", "expected_avg").alias("slowness"),
                           "errors", "expected_errors", F.try_divide("errors", "expected_errors").alias("error_ratio"))
