"""Batch jobs over the ingest topic's records: endpoint, country, client and
time statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens import config
from loglens.operators import (caching, clients, concurrency, daily_report, distribution, endpoint_stats as es, geo, hosts as hz,
                               models)
from loglens.operators.records import access_log_parse as _access_log_parse
from loglens.plans import inputs
from loglens.plans.sqltext import ONCE as _ONCE, PARSED as _PARSED, PLACED as _PLACED, TEMPLATE as _TEMPLATE
from loglens.sources.tables import reread, write_table


def access_log_parse(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed access records, one per ingest record, written as a table (a new run folder without ``output``)."""
    return reread(_access_log_parse(inputs.ingest(spark, tables_dir)), output or config.run_folder(spark, "access_log"))


def api_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, least and greatest response time per endpoint over all records."""
    return es.api_stats(inputs.parsed(spark, tables_dir))


def _with_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookup, rows = inputs.geo_lookup(spark, tables_dir)
    return geo.add_country(inputs.parsed(spark, tables_dir), lookup, rows)


def country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per client country; unparsable records count as 'Unknown'."""
    return es.request_counts(_with_country(spark, tables_dir).select("country"))


def geo_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's ip and country; one row out per row in."""
    return _with_country(spark, tables_dir).select("partition", "offset", "ip", "country")


def host_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with its shipping host's metadata."""
    from loglens.operators.records import decode_envelopes
    table, rows = inputs.hosts(spark, tables_dir)
    return hz.host_enrich(decode_envelopes(inputs.ingest(spark, tables_dir)), table, rows)


def host_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, rows = inputs.hosts(spark, tables_dir)
    return hz.host_latency_stats(hz.add_host_metadata(inputs.parsed(spark, tables_dir), table, rows))


def daily_api_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return es.daily_changelog(inputs.parsed(spark, tables_dir), "api", "latency")


def daily_country_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return es.daily_changelog(_with_country(spark, tables_dir), "country", "count")


def endpoint_call_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return es.endpoint_call_share(inputs.parsed(spark, tables_dir))


def endpoint_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return es.endpoint_status_counts(inputs.parsed(spark, tables_dir))


def bytes_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return es.bytes_by_endpoint(inputs.parsed(spark, tables_dir))


def endpoint_country_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return es.latency_stats(_with_country(spark, tables_dir), ["api", "country"], with_requests=True)


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return es.hourly_traffic(inputs.parsed(spark, tables_dir, timed=True))


def slowest_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return es.slowest_endpoints(inputs.parsed(spark, tables_dir))


def busiest_clients(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Top clients; only the top ``n`` addresses are looked up in the ranges."""
    top = clients.busiest_clients(clients.client_counts(inputs.parsed(spark, tables_dir)), n)
    lookup, rows = inputs.geo_lookup(spark, tables_dir)
    return geo.add_country(top, lookup, rows).select("rank", "ip", "requests", "country", "share")


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.exact_percentiles(inputs.parsed(spark, tables_dir).select("api", "duration"))


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.approx_percentiles(inputs.parsed(spark, tables_dir))


def slow_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.slow_requests(inputs.parsed(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return es.latency_histogram(inputs.parsed(spark, tables_dir))


def endpoint_template_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return es.endpoint_template_stats(inputs.parsed(spark, tables_dir))


def new_endpoints_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return es.new_endpoints_daily(inputs.parsed(spark, tables_dir))


def distinct_clients_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct addresses per country: per-ip counts first, one lookup per address."""
    counts = clients.client_counts(inputs.parsed(spark, tables_dir))
    lookup, rows = inputs.geo_lookup(spark, tables_dir)
    return clients.distinct_clients_by(geo.add_country(counts, lookup, rows))


def distinct_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clients.distinct_clients_approx(clients.daily_client_sketches(inputs.parsed(spark, tables_dir)))


def heavy_hitter_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clients.heavy_hitters(inputs.parsed(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clients.client_sessions(inputs.parsed(spark, tables_dir, timed=True))


def country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loglens.operators.reports import country_share as share
    return share(country_stats(spark, tables_dir))


TRAINING_END = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)


def latency_anomalies(spark: SparkSession, tables_dir: str, train_until: dt.datetime = TRAINING_END,
                      model_output: str | None = None) -> DataFrame:
    """Baseline per endpoint from lines before ``train_until``; later lines scored."""
    timed = models.anomaly_input(inputs.parsed(spark, tables_dir, timed=True))
    baseline = models.latency_baseline(timed, train_until)
    baseline = reread(baseline, model_output or config.run_folder(spark, "latency_baseline"))
    return models.score_anomalies(timed, baseline, train_until)


def traffic_forecast(spark: SparkSession, tables_dir: str, alpha: float = 0.3) -> DataFrame:
    """Next-day requests per endpoint template by exponential smoothing."""
    timed = inputs.parsed(spark, tables_dir, timed=True)
    base = timed.where(F.col("is_valid") & (F.col("api") != "")).withColumn(
        "template", es.endpoint_template(F.col("api")))
    daily = reread(models.daily_counts(base, "template"), config.run_folder(spark, "daily_counts"))
    return models.forecast_next_day(daily, "template", alpha)


def client_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Behaviour clusters of client addresses.

    The per-client features are checkpointed first: scaling, the k-means
    rounds and the final assignment then read one stored row per client
    instead of parsing the records again.
    """
    config.checkpoint_root(spark)
    features = models.client_features(inputs.parsed(spark, tables_dir)).checkpoint(eager=True)
    return models.client_clusters(features, k=k)


# DuckDB statements stating what the jobs above return, over views named
# after the stored tables; the test suite compares each job with its SQL.

ACCESS_LOG_PARSE_SQL = _PARSED + """
SELECT "partition", "offset", ip, "timestamp", request, status, size, referrer, user_agent, duration, api, is_valid
FROM parsed"""

API_STATS_SQL = _PARSED + """
SELECT api, avg(duration) AS avg, min(duration) AS min, max(duration) AS max FROM parsed GROUP BY api"""

COUNTRY_STATS_SQL = _PLACED + """
SELECT country, count(*) AS number_of_requests FROM placed GROUP BY country"""

GEO_ENRICH_SQL = _PLACED + """
SELECT "partition", "offset", ip, country FROM placed"""

HOST_ENRICH_SQL = _PARSED + """, h AS (SELECT DISTINCT * FROM hosts), e AS (
  SELECT "partition", "offset", host,
    coalesce(CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN
               CASE WHEN json_type(text, '$.tags') = 'ARRAY' THEN
                 len(list_filter(json_extract_string(text, '$.tags[*]'), lambda x: contains(x, 'forwarded'))) > 0
               END END, false) AS forwarded
  FROM parsed)
SELECT e."partition", e."offset", e.host, e.forwarded,
  CASE WHEN NOT e.forwarded THEN h.host_os END AS host_os,
  CASE WHEN NOT e.forwarded THEN h.os_version END AS os_version,
  h.cloud_provider, h.cloud_region, h.cluster, h.container_runtime
FROM e LEFT JOIN h ON e.host = h.host"""

HOST_LATENCY_STATS_SQL = _PARSED + """, h AS (SELECT DISTINCT * FROM hosts)
SELECT h.cloud_region, p.host, count(*) AS requests, count(*) FILTER (WHERE p.is_valid) AS valid,
  avg(p.duration) AS avg, min(p.duration) AS min, max(p.duration) AS max
FROM parsed p LEFT JOIN h ON p.host = h.host GROUP BY h.cloud_region, p.host"""

ENDPOINT_CALL_SHARE_SQL = _PARSED + """, c AS (
  SELECT api, count(*) AS calls FROM parsed WHERE is_valid AND api <> '' GROUP BY api)
SELECT api, calls, 100.0 * calls / sum(calls) OVER () AS share FROM c"""

ENDPOINT_STATUS_COUNTS_SQL = _PARSED + """
SELECT api, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS s2xx,
  count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS s3xx,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS s4xx,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS s5xx,
  count(*) FILTER (WHERE NOT status BETWEEN 200 AND 599) AS other,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_share
FROM parsed WHERE is_valid GROUP BY api"""

BYTES_BY_ENDPOINT_SQL = _PARSED + """
SELECT api, count(*) AS requests, CAST(sum(size) AS BIGINT) AS total_bytes, avg(size) AS avg_bytes
FROM parsed WHERE is_valid GROUP BY api"""

ENDPOINT_COUNTRY_LATENCY_SQL = _PLACED + """
SELECT api, country, count(*) AS requests, avg(duration) AS avg, min(duration) AS min, max(duration) AS max
FROM placed GROUP BY api, country"""

HOURLY_TRAFFIC_SQL = _PARSED + """
SELECT date_trunc('hour', line_time) AS hour, api, count(*) AS requests,
  avg(duration) AS avg, max(duration) AS max
FROM timed WHERE is_valid AND line_time IS NOT NULL GROUP BY ALL"""

SLOWEST_ENDPOINTS_SQL = _PARSED + """, s AS (
  SELECT api, count(*) AS requests, avg(duration) AS avg, min(duration) AS min, max(duration) AS max
  FROM parsed GROUP BY api), r AS (
  SELECT CAST(row_number() OVER (ORDER BY avg DESC, api ASC) AS INTEGER) AS rank, *
  FROM s WHERE api IS NOT NULL AND avg IS NOT NULL)
SELECT rank, api, requests, avg, min, max FROM r WHERE rank <= 10"""

BUSIEST_CLIENTS_SQL = _PLACED + """, c AS (
  SELECT ip, country, count(*) AS requests FROM placed WHERE is_valid GROUP BY ip, country), r AS (
  SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip ASC) AS INTEGER) AS rank, ip, requests, country,
    100.0 * requests / sum(requests) OVER () AS share FROM c)
SELECT * FROM r WHERE rank <= 20"""

LATENCY_PERCENTILES_SQL = _PARSED + """, g AS (SELECT DISTINCT api FROM parsed), d AS (
  SELECT api, duration, count(*) AS c FROM parsed WHERE duration IS NOT NULL GROUP BY api, duration), cum AS (
  SELECT api, duration, sum(c) OVER (PARTITION BY api ORDER BY duration) AS cum, sum(c) OVER (PARTITION BY api) AS n
  FROM d), p AS (
  SELECT api, any_value(n) AS n,
    min(duration) FILTER (WHERE cum >= (n * 1 + 1) // 2) AS p50,
    min(duration) FILTER (WHERE cum >= (n * 9 + 9) // 10) AS p90,
    min(duration) FILTER (WHERE cum >= (n * 99 + 99) // 100) AS p99
  FROM cum GROUP BY api)
SELECT g.api, coalesce(p.n, 0) AS n, p.p50, p.p90, p.p99 FROM g LEFT JOIN p ON g.api IS NOT DISTINCT FROM p.api"""

DISTINCT_CLIENTS_PER_COUNTRY_SQL = _PLACED + """
SELECT country, count(DISTINCT ip) AS clients, count(*) AS requests FROM placed WHERE is_valid GROUP BY country"""

DAILY_API_CHANGELOG_SQL = _PARSED + """, d AS (
  SELECT ingest_date, api, sum(duration) AS s, count(duration) AS n, min(duration) AS mn, max(duration) AS mx
  FROM parsed GROUP BY ingest_date, api)
SELECT ingest_date, api,
  sum(s) OVER w / nullif(sum(n) OVER w, 0) AS avg, min(mn) OVER w AS min, max(mx) OVER w AS max
FROM d WINDOW w AS (PARTITION BY api ORDER BY ingest_date)"""

DAILY_COUNTRY_CHANGELOG_SQL = _PLACED + """, d AS (
  SELECT ingest_date, country, count(*) AS c FROM placed GROUP BY ingest_date, country)
SELECT ingest_date, country, sum(c) OVER (PARTITION BY country ORDER BY ingest_date) AS number_of_requests FROM d"""

LATENCY_HISTOGRAM_SQL = _PARSED + """, b AS (
  SELECT api, length(bin(duration + 1)) - 1 AS bucket FROM parsed WHERE is_valid AND duration IS NOT NULL)
SELECT api, CAST(bucket AS INTEGER) AS bucket, CAST(2 ** bucket - 1 AS BIGINT) AS lower,
  CAST(2 ** (bucket + 1) - 2 AS BIGINT) AS upper, count(*) AS requests
FROM b GROUP BY api, bucket"""

COUNTRY_SHARE_SQL = _PLACED + """, c AS (SELECT country, count(*) AS requests FROM placed GROUP BY country)
SELECT country, requests, 100.0 * requests / sum(requests) OVER () AS share FROM c"""

NEW_ENDPOINTS_DAILY_SQL = _PARSED + """, v AS (SELECT * FROM parsed WHERE is_valid),
first AS (SELECT api, min(ingest_date) AS d FROM v GROUP BY api)
SELECT v.ingest_date, count(*) AS records, count(DISTINCT v.api) AS active,
  (SELECT count(*) FROM first WHERE first.d = v.ingest_date) AS new
FROM v GROUP BY v.ingest_date"""

ENDPOINT_TEMPLATE_STATS_SQL = _PARSED + """, t AS (
  SELECT regexp_replace(regexp_replace(split_part(api, '?', 1), '^[0-9]+(/|$)', '{id}\\1'),
                        '/[0-9]+(/|$)', '/{id}\\1', 'g') AS t0, api, duration
  FROM parsed WHERE is_valid AND api <> '')
SELECT regexp_replace(t0, '/[0-9]+(/|$)', '/{id}\\1', 'g') AS template, count(*) AS requests,
  count(DISTINCT api) AS endpoints, avg(duration) AS avg, min(duration) AS min, max(duration) AS max
FROM t GROUP BY 1"""

CLIENT_SESSIONS_SQL = _PARSED + """, e AS (
  SELECT ip, api, line_time, epoch_us(line_time) AS us FROM timed WHERE is_valid AND line_time IS NOT NULL
), g AS (
  SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY ip ORDER BY us) <= 1800000000 THEN 0 ELSE 1 END AS starts FROM e
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT ip, min(line_time) AS session_start, max(line_time) AS session_end, count(*) AS requests,
  count(DISTINCT api) AS endpoints
FROM s GROUP BY ip, sid"""

SLOW_REQUESTS_SQL = _PARSED + """, v AS (SELECT * FROM parsed WHERE is_valid AND duration IS NOT NULL),
d AS (SELECT api, duration, count(*) AS c FROM v GROUP BY api, duration),
cum AS (SELECT api, duration, sum(c) OVER (PARTITION BY api ORDER BY duration) AS cum,
               sum(c) OVER (PARTITION BY api) AS n FROM d),
p AS (SELECT api, min(duration) FILTER (WHERE cum >= (n * 99 + 99) // 100) AS p99 FROM cum GROUP BY api)
SELECT v."partition", v."offset", v.api, v.ip, v.duration, p.p99
FROM v JOIN p ON v.api IS NOT DISTINCT FROM p.api WHERE v.duration > p.p99"""

LATENCY_ANOMALIES_SQL = _PARSED + """, v AS (
  SELECT api, ln(1 + duration) AS x, line_time < TIMESTAMP '2026-03-22 00:00:00' AS train
  FROM timed WHERE is_valid AND duration IS NOT NULL AND line_time IS NOT NULL AND api <> ''
), m AS (
  SELECT api, count(*) AS trained, avg(x) AS m, stddev_pop(x) AS s FROM v WHERE train GROUP BY api
  HAVING count(*) >= 30 AND stddev_pop(x) > 0)
SELECT m.api, m.m, m.s, m.trained, count(v.x) AS scored, count(*) FILTER (WHERE (v.x - m.m) / m.s > 3) AS anomalies
FROM m LEFT JOIN v ON v.api = m.api AND NOT v.train GROUP BY m.api, m.m, m.s, m.trained"""


def endpoint_error_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint minutes with server errors far above the endpoint's norm."""
    return es.endpoint_error_spikes(inputs.parsed(spark, tables_dir, timed=True))


ENDPOINT_ERROR_SPIKES_SQL = _PARSED + """, m AS (
  SELECT api, date_trunc('minute', line_time) AS window_start, count(*) AS requests,
    count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS s5xx
  FROM timed WHERE is_valid AND line_time IS NOT NULL GROUP BY ALL
), n AS (SELECT api, avg(s5xx) AS mean_s5xx, stddev_pop(s5xx) AS std_s5xx FROM m GROUP BY api)
SELECT m.api, m.window_start, m.requests, m.s5xx, n.mean_s5xx, n.std_s5xx
FROM m JOIN n ON m.api IS NOT DISTINCT FROM n.api
WHERE m.s5xx >= 2 AND m.s5xx > n.mean_s5xx + 3 * n.std_s5xx"""


def client_top_endpoints(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """What every client address requests most."""
    return clients.client_top_endpoints(inputs.parsed(spark, tables_dir), n)


CLIENT_TOP_ENDPOINTS_SQL = _PARSED + """, c AS (SELECT ip, api, count(*) AS requests FROM parsed WHERE is_valid GROUP BY ip, api), r AS (
  SELECT ip, CAST(row_number() OVER (PARTITION BY ip ORDER BY requests DESC, api) AS INTEGER) AS rank, api, requests,
    CAST(sum(requests) OVER (PARTITION BY ip) AS BIGINT) AS client_requests FROM c)
SELECT *, 100.0 * requests / client_requests AS share FROM r WHERE rank <= 5"""


def endpoint_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which endpoint follows which within a visit, each envelope counted once."""
    columns = ["ip", "api", "is_valid", "arrival", "partition", "offset"]
    return clients.endpoint_transitions(inputs.once(spark, tables_dir, columns))


ENDPOINT_TRANSITIONS_SQL = _ONCE + f""", r AS (
  SELECT ip, {_TEMPLATE} AS template, epoch_us(line_time) AS us, (line_time, arrival, "partition", "offset", api) AS place
  FROM once WHERE is_valid AND api <> '' AND line_time IS NOT NULL
), n AS (
  SELECT template, us, lag(template) OVER w AS before, us - lag(us) OVER w <= 1800000000 AS goes_on,
    lead(us) OVER w - us <= 1800000000 AS followed
  FROM r WINDOW w AS (PARTITION BY ip ORDER BY place)
), t AS (
  SELECT CASE WHEN goes_on THEN before END AS from_template, template AS to_template FROM n
  UNION ALL SELECT template, NULL FROM n WHERE followed IS NOT TRUE
), c AS (SELECT from_template, to_template, count(*) AS transitions FROM t GROUP BY ALL)
SELECT *, 100.0 * transitions / sum(transitions) OVER (PARTITION BY from_template) AS share FROM c"""


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests in flight at once per server cluster, each envelope counted once."""
    requests = inputs.once(spark, tables_dir, ["host", "tags", "duration", "is_valid"]).where("is_valid")
    return concurrency.peak_concurrency(hz.add_host_metadata(requests, *inputs.hosts(spark, tables_dir)))


PEAK_CONCURRENCY_SQL = _ONCE + """, q AS (
  SELECT h.cluster, epoch_us(line_time) AS since, CAST(epoch_us(line_time) AS HUGEINT) + CAST(duration AS HUGEINT) * 1000 AS until
  FROM once o LEFT JOIN (SELECT DISTINCT host, cluster FROM hosts) h ON o.host = h.host
  WHERE is_valid AND duration IS NOT NULL AND line_time IS NOT NULL
), n AS (
  SELECT a.cluster, a.since, count(*) AS in_flight
  FROM (SELECT DISTINCT cluster, since FROM q) a JOIN q b
    ON a.cluster IS NOT DISTINCT FROM b.cluster AND b.since <= a.since AND b.until >= a.since
  GROUP BY a.cluster, a.since
), p AS (SELECT cluster, max((in_flight, -since)) AS top FROM n GROUP BY cluster)
SELECT p.cluster, (SELECT count(*) FROM q WHERE q.cluster IS NOT DISTINCT FROM p.cluster) AS requests, top[1] AS peak,
  make_timestamp(-top[2]) AS peak_at
FROM p"""


def cache_savings(spark: SparkSession, tables_dir: str, seconds: int = 300) -> DataFrame:
    """What keeping successful GET responses for ``seconds`` would save, each envelope counted once."""
    requests = inputs.once(spark, tables_dir, ["api", "status", "duration", "is_valid"])
    return caching.cache_savings(requests.where(F.col("is_valid") & (F.col("status") == 200) & F.col("api").startswith("GET ")), seconds)


CACHE_SAVINGS_SQL = _ONCE.replace("WITH", "WITH RECURSIVE", 1) + f""", moments AS (
  SELECT api, line_time AS since, count(*) AS n, sum(coalesce(duration, 0)) AS ms, max(coalesce(duration, 0)) AS slowest
  FROM once WHERE is_valid AND line_time IS NOT NULL AND status = 200 AND starts_with(api, 'GET ') GROUP BY ALL
), steps AS (
  SELECT api, since, min(since) OVER (PARTITION BY api ORDER BY since
    RANGE BETWEEN INTERVAL 301 SECONDS FOLLOWING AND UNBOUNDED FOLLOWING) AS following
  FROM moments
), stored AS (
  SELECT api, min(since) AS since FROM moments GROUP BY api
  UNION ALL SELECT steps.api, steps.following FROM stored JOIN steps ON stored.api = steps.api AND stored.since = steps.since
  WHERE following IS NOT NULL
), counted AS (
  SELECT m.api, m.n, CASE WHEN s.since IS NULL THEN n ELSE n - 1 END AS hits, CASE WHEN s.since IS NULL THEN ms ELSE ms - slowest END AS saved
  FROM moments m LEFT JOIN stored s ON m.api = s.api AND m.since = s.since)
SELECT {_TEMPLATE} AS template, sum(n) AS requests, sum(hits) AS hits, 100.0 * sum(hits) / sum(n) AS hit_share, sum(saved) AS saved_ms
FROM counted GROUP BY 1"""


def unhealthy_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipping hosts measured against their peers on the same endpoint templates."""
    requests = inputs.parsed(spark, tables_dir).where(F.col("is_valid") & (F.col("api") != "") & F.col("duration").isNotNull())
    return hz.compare_hosts(requests.select("host", "status", "duration", es.endpoint_template(F.col("api")).alias("template")))


UNHEALTHY_HOSTS_SQL = _PARSED + f""", r AS (
  SELECT host, duration, (status BETWEEN 500 AND 599)::INT AS failed, {_TEMPLATE} AS template
  FROM parsed WHERE is_valid AND api <> '' AND duration IS NOT NULL
), t AS (SELECT template, avg(duration) AS ms, avg(failed) AS failing FROM r GROUP BY template), h AS (
  SELECT host, count(*) AS requests, avg(duration) AS avg, avg(ms) AS expected_avg, sum(failed) AS errors, sum(failing) AS expected_errors
  FROM r JOIN t USING (template) GROUP BY host)
SELECT host, requests, avg, expected_avg, avg / nullif(expected_avg, 0), errors, expected_errors, errors / nullif(expected_errors, 0)
FROM h"""


def daily_report_restatement(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The daily endpoint report after one run per ingest date, kept at ``output`` (a new run folder when unset).

    Records are parsed in one pass over the topic and stored by ingest date;
    each run then reads its own date. A date often lies in one piece of the
    topic's files, which a single task would have to parse.
    """
    path = output or config.run_folder(spark, "daily_report")
    timed = inputs.parsed(spark, tables_dir, timed=True).select("api", "line_time", "duration", "is_valid", "ingest_date")
    records, typed = config.run_folder(spark, "timed_records"), timed.schema
    write_table(timed, records, ["ingest_date"])
    stored = spark.read.schema(typed).parquet(records)
    # One value per day of the topic.
    for (day,) in sorted(stored.select("ingest_date").distinct().collect()):
        daily_report.add_run(stored, day, path)
    return daily_report.report(spark, path)


DAILY_REPORT_RESTATEMENT_SQL = _PARSED + f""", r AS (
  SELECT CAST(line_time AS DATE) AS line_date, {_TEMPLATE} AS template, duration, ingest_date
  FROM timed WHERE is_valid AND line_time IS NOT NULL
), f AS (SELECT *, min(ingest_date) OVER (PARTITION BY line_date, template) AS first_run FROM r)
SELECT line_date, template, count(*) AS requests, avg(duration) AS avg, min(duration) AS min, max(duration) AS max,
  first_run, count(*) FILTER (WHERE ingest_date = first_run) AS first_requests, max(ingest_date) AS last_run
FROM f GROUP BY line_date, template, first_run"""
