"""Client analyses against brute force on built rows, and sketch guarantees."""

import collections
import datetime as dt
import math
import os

from pyspark.sql import functions as F

from loglens.operators import clients, distribution
from loglens.operators.records import parse_records, with_line_time

T0 = dt.datetime(2026, 3, 1, 0, 50, 0)


def _timed(spark, rows):
    return spark.createDataFrame(
        [(ip, api, T0 + dt.timedelta(seconds=s), True) for ip, api, s in rows],
        "ip string, api string, line_time timestamp, is_valid boolean")


def _brute_sessions(rows):
    by = collections.defaultdict(list)
    for ip, api, s in rows:
        by[ip].append((s, api))
    out = []
    for ip, evs in by.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > 1800:
                out.append((ip, cur))
                cur = [e]
            else:
                cur.append(e)
        out.append((ip, cur))
    return sorted((ip, T0 + dt.timedelta(seconds=c[0][0]), T0 + dt.timedelta(seconds=c[-1][0]), len(c),
                   len({a for _, a in c})) for ip, c in out)


def test_sessions_match_brute_force(spark):
    # A hot client that stays active across many hours, gaps of exactly and just over 30 minutes,
    # repeated times and a client with one request.
    rows = [("hot", "GET /h", s) for s in range(0, 6 * 3600, 600)] + [("hot", "GET /x", 6 * 3600 + 1801)]
    rows += [("a", "GET /1", 0), ("a", "GET /2", 1800), ("a", "GET /1", 3601), ("a", "GET /1", 3601)]
    rows += [("b", "GET /1", 100), ("c", "GET /3", 3500), ("c", "GET /4", 3700), ("c", "GET /3", 9000)]
    got = sorted(tuple(r) for r in clients.client_sessions(_timed(spark, rows)).collect())
    assert got == _brute_sessions(rows)


def _valid_ips(spark, sf01):
    return parse_records(spark.read.parquet(os.path.join(sf01, "ingest_records.parquet")))


def test_heavy_hitters_bounds(spark, sf01):
    parsed = _valid_ips(spark, sf01)
    counts = collections.Counter(r.ip for r in parsed.where("is_valid").select("ip").collect())
    n = sum(counts.values())
    got = {r.ip: r.requests_est for r in clients.heavy_hitters(parsed.repartition(7)).collect()}
    for ip, c in counts.items():
        if c >= 0.01 * n:
            assert ip in got
        if ip in got:
            assert c >= 0.009 * n
            assert abs(got[ip] - c) <= 0.001 * n


def test_distinct_clients_approx_bounds(spark, sf01):
    parsed = _valid_ips(spark, sf01)
    exact = {r.api: (r.c, r.n) for r in parsed.where("is_valid").groupBy("api")
             .agg(F.countDistinct("ip").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    got = clients.distinct_clients_approx(clients.daily_client_sketches(parsed)).collect()
    assert len(got) == len(exact)
    for r in got:
        c, n = exact[r.api]
        assert r.requests == n and r.clients_est <= n
        assert r.clients_est == c if c < 100 else abs(r.clients_est - c) <= 0.1 * c


def test_approx_percentiles_rank_bounds(spark, sf01):
    parsed = _valid_ips(spark, sf01)
    durations = collections.defaultdict(list)
    for r in parsed.where("duration IS NOT NULL").select("api", "duration").collect():
        durations[r.api].append(r.duration)
    for r in distribution.approx_percentiles(parsed).collect():
        ds = sorted(durations.get(r.api, []))
        n = len(ds)
        assert r.n == n
        if n == 0:
            assert r.p50 is None
            continue
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            assert v in ds
            assert sum(d < v for d in ds) <= target - 1 + 0.01 * n
            assert sum(d <= v for d in ds) >= target - 0.01 * n


def test_exact_percentiles_nearest_rank(spark):
    rows = [("a", d) for d in [5, 1, 3, 3, 9, 7, 2, 8, 4, 6]] + [("b", None), (None, 4)]
    df = spark.createDataFrame(rows, "api string, duration long")
    got = {r.api: (r.n, r.p50, r.p90, r.p99) for r in distribution.exact_percentiles(df).collect()}
    assert got == {"a": (10, 4, 8, 9), "b": (0, None, None, None), None: (1, 4, 4, 4)}


def test_line_time_parsing(spark):
    texts = ["01/Mar/2026:08:27:29 +0000", "01/mar/2026:08:27:29 +0000", "01/Mar/2026:08:27:29 -0530",
             "1/Mar/2026:08:27:29 +0000", "31/Feb/2026:08:27:29 +0000", "01/Mar/2026:08:27:29"]
    df = with_line_time(spark.createDataFrame([(t,) for t in texts], "timestamp string"))
    got = [r.line_time for r in df.collect()]
    assert got == [dt.datetime(2026, 3, 1, 8, 27, 29), None, dt.datetime(2026, 3, 1, 13, 57, 29), None, None, None]


def test_error_spikes_match_brute_force(spark):
    import statistics

    from loglens.operators.endpoint_stats import endpoint_error_spikes

    # Made-up minutes: a quiet endpoint with one burst of server errors.
    rows = []
    for m in range(40):
        rows.append(("GET /a", m, 200))
        if m == 17:
            rows += [("GET /a", m, 500)] * 4
        if m % 10 == 0:
            rows.append(("GET /a", m, 503))
    rows += [("GET /b", m, 500) for m in range(10)]
    df = spark.createDataFrame([(a, T0 + dt.timedelta(minutes=m, seconds=5), s, True) for a, m, s in rows],
                               "api string, line_time timestamp, status int, is_valid boolean")
    per = collections.Counter((a, m) for a, m, s in rows if 500 <= s <= 599)
    minutes = {(a, m) for a, m, _ in rows}
    want = []
    for api in {"GET /a", "GET /b"}:
        xs = [per[(a, m)] for a, m in minutes if a == api]
        mean, std = statistics.fmean(xs), statistics.pstdev(xs)
        want += [(api, m) for a, m in minutes if a == api and per[(a, m)] >= 2 and per[(a, m)] > mean + 3 * std]
    got = [(r.api, int((r.window_start - T0.replace(second=0)).total_seconds() // 60))
           for r in endpoint_error_spikes(df).collect()]
    assert sorted(got) == sorted(want) == [("GET /a", 17)]
