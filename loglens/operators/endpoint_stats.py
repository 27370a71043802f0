"""Aggregates over typed access records, keyed by endpoint, country or time.

All of them are hash aggregates with a partial (map-side) step, so a hot
key such as a health-check endpoint is combined inside each task before
the shuffle. Totals for shares come from a scalar subquery over the grouped
result, not from a window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from loglens.functions.timeparts import utc_hour

def _duration_stats() -> list:
    return [F.avg("duration").alias("avg"), F.min("duration").alias("min"), F.max("duration").alias("max")]


def latency_stats(parsed: DataFrame, keys: list[str] | str = "api", with_requests: bool = False
                  ) -> DataFrame:
    """Mean, least and greatest duration per key; NULL keys are groups."""
    keys = [keys] if isinstance(keys, str) else keys
    aggs = ([F.count(F.lit(1)).alias("requests")] if with_requests else []) + _duration_stats()
    return parsed.groupBy(*keys).agg(*aggs)


def api_stats(parsed: DataFrame) -> DataFrame:
    """Endpoint stats over every record, unparsable ones forming the NULL group."""
    return latency_stats(parsed.select("api", "duration"), "api")


def request_counts(with_country: DataFrame, key: str = "country",
                   name: str = "number_of_requests") -> DataFrame:
    """Rows per key."""
    return with_country.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def with_share(grouped: DataFrame, count_col: str, name: str = "share") -> DataFrame:
    """Add 100 * count / (sum of counts) using a scalar subquery for the total."""
    total = grouped.select(F.sum(count_col)).scalar()
    return grouped.withColumn(name, F.try_divide(F.col(count_col) * F.lit(100.0), total))


def endpoint_call_share(parsed: DataFrame) -> DataFrame:
    calls = (parsed.where(F.col("is_valid") & (F.col("api") != ""))
             .groupBy("api").agg(F.count(F.lit(1)).alias("calls")))
    return with_share(calls, "calls")


def endpoint_status_counts(parsed: DataFrame) -> DataFrame:
    s = F.col("status")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    out = (parsed.where("is_valid").groupBy("api").agg(
        F.count(F.lit(1)).alias("requests"),
        n(s.between(200, 299)).alias("s2xx"), n(s.between(300, 399)).alias("s3xx"),
        n(s.between(400, 499)).alias("s4xx"), n(s.between(500, 599)).alias("s5xx"),
        n(~s.between(200, 599) | s.isNull()).alias("other")))
    return out.withColumn("error_share", F.col("s5xx") / F.col("requests"))


def bytes_by_endpoint(parsed: DataFrame) -> DataFrame:
    """Responses and bytes per endpoint; a total beyond 64 bits is NULL."""
    return parsed.where("is_valid").groupBy("api").agg(
        F.count(F.lit(1)).alias("requests"), F.try_sum("size").alias("total_bytes"),
        F.avg("size").alias("avg_bytes"))


def hourly_traffic(timed: DataFrame) -> DataFrame:
    """Requests, mean and greatest duration per (line-time hour, endpoint)."""
    return (timed.where(F.col("is_valid") & F.col("line_time").isNotNull())
            .groupBy(utc_hour(F.col("line_time")).alias("hour"), "api")
            .agg(F.count(F.lit(1)).alias("requests"), F.avg("duration").alias("avg"),
                 F.max("duration").alias("max")))


def top_by(df: DataFrame, n: int, order: list, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n and a merge of at
    most n rows per partition, so ranking never sorts the whole input.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def slowest_endpoints(parsed: DataFrame, n: int = 10) -> DataFrame:
    stats = latency_stats(parsed.select("api", "duration"), "api", with_requests=True)
    ranked = top_by(stats.where(F.col("api").isNotNull() & F.col("avg").isNotNull()), n,
                    [F.col("avg").desc(), F.col("api").asc()])
    return ranked.select("rank", "api", "requests", "avg", "min", "max")


def endpoint_template(api):
    """Query string cut; all-digit path segments become '{id}'."""
    path = F.split(api, r"\?", 2).getItem(0)
    return F.regexp_replace(path, r"(?:(?<=/)|\A)[0-9]+(?=/|\z)", "{id}")


def endpoint_template_stats(parsed: DataFrame) -> DataFrame:
    """Stats per endpoint template; endpoints are counted exactly.

    Records are first reduced to (template, api) so the distinct count is a
    second, much smaller aggregation rather than a set per template.
    """
    base = (parsed.where(F.col("is_valid") & (F.col("api") != ""))
            .withColumn("template", endpoint_template(F.col("api"))))
    per_api = base.groupBy("template", "api").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("duration").cast("double")).alias("_sum"),
        F.count("duration").alias("_n"), F.min("duration").alias("min"), F.max("duration").alias("max"))
    return per_api.groupBy("template").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("endpoints"),
        (F.sum("_sum") / F.sum("_n")).alias("avg"), F.min("min").alias("min"), F.max("max").alias("max"))


def latency_histogram(parsed: DataFrame) -> DataFrame:
    """Power-of-two duration buckets per endpoint: b = floor(log2(d + 1)).

    The bucket is the length of d + 1 in binary, less one, so values near
    large powers of two land correctly.
    """
    d = F.col("duration")
    top = F.lit(9223372036854775807)
    bucket = F.when(d == top, F.lit(63)).otherwise(F.length(F.bin(d + 1)) - 1).cast("int")
    base = parsed.where(F.col("is_valid") & d.isNotNull())
    out = base.groupBy("api", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("requests"))
    lower = F.when(F.col("bucket") == 63, top).otherwise(F.expr("shiftleft(1L, bucket)") - 1)
    upper = F.when(F.col("bucket") < 63, lower * 2)
    return out.select("api", "bucket", lower.alias("lower"), upper.alias("upper"), "requests")


def new_endpoints_daily(parsed: DataFrame) -> DataFrame:
    """Active and first-seen endpoints per ingest day.

    Records reduce once to (day, api, count); each api's first day is a
    window over its days, so the records are read once.
    """
    pairs = (parsed.where("is_valid").groupBy("ingest_date", "api")
             .agg(F.count(F.lit(1)).alias("n")))
    first = F.min("ingest_date").over(Window.partitionBy("api"))
    return (pairs.withColumn("first", first).groupBy("ingest_date")
            .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("active"),
                 F.count(F.when(F.col("first") == F.col("ingest_date"), 1)).alias("new")))


def daily_changelog(parsed: DataFrame, key: str, kind: str) -> DataFrame:
    """All-time values per key as of each ingest day the key was touched.

    Records first reduce to one row per (day, key) with sum, count, least
    and greatest; a running window per key then accumulates those day rows.
    Only the per-day partials cross the window, never raw records.
    """
    if kind == "latency":
        daily = parsed.groupBy("ingest_date", key).agg(
            F.sum(F.col("duration").cast("double")).alias("_s"), F.count("duration").alias("_n"),
            F.min("duration").alias("_mn"), F.max("duration").alias("_mx"))
        w = Window.partitionBy(key).orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, 0)
        n = F.sum("_n").over(w)
        return daily.select(
            "ingest_date", key,
            F.when(n > 0, F.sum("_s").over(w) / n).alias("avg"),
            F.min("_mn").over(w).alias("min"), F.max("_mx").over(w).alias("max"))
    daily = parsed.groupBy("ingest_date", key).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("ingest_date", key, F.sum("_c").over(w).alias("number_of_requests"))


def endpoint_error_spikes(timed: DataFrame, min_errors: int = 2, z_limit: float = 3.0) -> DataFrame:
    """Minutes in which an endpoint's server errors jump far above its norm.

    Records reduce to (api, minute of the line time) counts; each endpoint's
    mean and population deviation of server errors per active minute come
    from a window over those rows.
    A minute is a spike when it has at least ``min_errors`` server errors and
    more than mean + ``z_limit`` deviations.
    """
    minute = F.timestamp_micros(F.floor(F.unix_micros("line_time") / F.lit(60_000_000)) * F.lit(60_000_000))
    per_minute = (timed.where(F.col("is_valid") & F.col("line_time").isNotNull())
                  .groupBy("api", minute.alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.count(F.when(F.col("status").between(500, 599), 1)).alias("s5xx")))
    own = Window.partitionBy("api")
    joined = per_minute.withColumns({"mean_s5xx": F.avg("s5xx").over(own), "std_s5xx": F.stddev_pop("s5xx").over(own)})
    spike = (F.col("s5xx") >= min_errors) & (F.col("s5xx") > F.col("mean_s5xx") + F.lit(z_limit) * F.col("std_s5xx"))
    return joined.where(spike).select("api", "window_start", "requests", "s5xx", "mean_s5xx", "std_s5xx")
