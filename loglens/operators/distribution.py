"""Response-time distributions: exact and approximate percentiles, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from loglens import config
from loglens.sources.tables import reread

# Percentiles reported, as exact fractions (numerator, denominator, column).
PERCENTILES = [(1, 2, "p50"), (9, 10, "p90"), (99, 100, "p99")]


def exact_percentiles(parsed: DataFrame) -> DataFrame:
    """Nearest-rank percentiles per endpoint over non-NULL durations.

    The value for q is the least duration d with at least ceil(q * n)
    durations <= d. Records first collapse to (api, duration, count), NULL
    durations included so that endpoints without any duration keep a row;
    the window that accumulates counts then sees each distinct duration
    once, so a hot endpoint costs its number of distinct durations, not its
    rows.
    """
    counts = parsed.groupBy("api", "duration").agg(F.count(F.lit(1)).alias("c"))
    real = F.when(F.col("duration").isNotNull(), F.col("c")).otherwise(F.lit(0))
    w = Window.partitionBy("api").orderBy("duration")
    cum = (counts.withColumn("cum", F.sum(real).over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("n", F.sum(real).over(Window.partitionBy("api"))))
    aggs = [F.first("n").cast("bigint").alias("n")]
    for num, den, name in PERCENTILES:
        need = F.floor((F.col("n") * num + (den - 1)) / den)  # ceil(q * n) in integers
        aggs.append(F.min(F.when(F.col("duration").isNotNull() & (F.col("cum") >= need),
                                 F.col("duration"))).alias(name))
    return cum.groupBy("api").agg(*aggs)


def approx_percentiles(parsed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Percentiles from a mergeable quantile sketch in one aggregation pass.

    Rank error is at most n / accuracy (0.1% by default); each value is a
    duration of the group. ``n`` is counted exactly.
    """
    qs = F.array(*[F.lit(num / den) for num, den, _ in PERCENTILES])
    out = parsed.groupBy("api").agg(
        F.count("duration").alias("n"),
        F.percentile_approx("duration", qs, accuracy).alias("_p"))
    return out.select("api", "n", *[F.col("_p").getItem(i).alias(name)
                                    for i, (_, _, name) in enumerate(PERCENTILES)])


def slow_requests(parsed: DataFrame) -> DataFrame:
    """Records slower than their endpoint's exact p99.

    The p99 table (one row per endpoint) is stored first, so Spark knows its
    size in bytes: a small one is broadcast and the records are filtered
    where they are read; a larger one is joined with a shuffle on the
    endpoint, where AQE splits the hot endpoints' partitions.
    """
    base = parsed.where(F.col("is_valid") & F.col("duration").isNotNull())
    p99 = exact_percentiles(base.select("api", "duration")).where(F.col("p99").isNotNull()).select(
        F.col("api").alias("_api"), "p99")
    side = reread(p99, config.run_folder(parsed.sparkSession, "p99"))
    joined = base.join(side, base["api"].eqNullSafe(side["_api"]))
    return (joined.where(F.col("duration") > F.col("p99"))
            .select("partition", "offset", "api", "ip", "duration", "p99"))
