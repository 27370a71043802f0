"""Concurrency, transitions, silence and pseudonyms, against brute force on built rows."""

import datetime as dt
import hashlib
import hmac
import random
from collections import Counter

from pyspark.sql import functions as F

from loglens.functions.pseudonym import pseudonym
from loglens.operators import clients, concurrency, hosts
from loglens.plans import export, traffic
from loglens.sources.tables import read_table

BASE = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def test_peak_equals_brute_force(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["busy"] * 6 + ["calm", None]), BASE + dt.timedelta(seconds=draw.randrange(400)),
             draw.choice([0, 0, 1, 999, 1000, 60_000, 10**7])) for _ in range(400)]
    # Requests at both ends of the 64-bit range, which never end, and rows that do not count.
    rows += [("calm", BASE, 2**63 - 1), ("calm", BASE + dt.timedelta(days=900), 0), ("calm", None, 5), ("none", BASE, None)]
    df = spark.createDataFrame(rows, "cluster string, line_time timestamp, duration long")
    want = set()
    for cluster in {r[0] for r in rows} - {"none"}:
        own = [(at, ms) for c, at, ms in rows if c == cluster and at is not None and ms is not None]
        flying = {at: sum(s <= at and (at - s) <= dt.timedelta(milliseconds=min(ms, 10**14)) for s, ms in own) for at, _ in own}
        peak = max(flying.values())
        want.add((cluster, len(own), peak, min(at for at, n in flying.items() if n == peak).replace(tzinfo=None)))
    got = concurrency.peak_concurrency(df).select("cluster", "requests", "peak", F.col("peak_at").cast("string")).collect()
    assert {tuple(r) for r in got} == {(c, n, p, str(at)) for c, n, p, at in want}


def test_transitions_equal_brute_force(spark):
    draw = random.Random(2)
    # One client sends half of all rows; many share a second; gaps of exactly half an hour occur.
    rows = [(draw.choice(["hot", "a", "b"]) if draw.random() < .5 else "hot", f"GET /{draw.choice('xyz')}/{draw.randrange(3)}",
             BASE + dt.timedelta(minutes=draw.choice([1, 10, 30]) * draw.randrange(60)), i % 3, i) for i in range(300)]
    df = spark.createDataFrame([(*r, BASE, True) for r in rows],
                               "ip string, api string, line_time timestamp, partition int, offset long, arrival timestamp, is_valid boolean")
    want = Counter()
    for ip in ("hot", "a", "b"):
        before = None
        for row in sorted((r for r in rows if r[0] == ip), key=lambda r: (r[2], r[3], r[4])):
            template = row[1].rsplit("/", 1)[0] + "/{id}"
            if before and row[2] - before[0] <= dt.timedelta(minutes=30):
                want[before[1], template] += 1
            else:
                want[None, template] += 1
                if before:
                    want[before[1], None] += 1
            before = row[2], template
        want[before[1], None] += 1
    got = {(r.from_template, r.to_template): (r.transitions, r.share) for r in clients.endpoint_transitions(df).collect()}
    assert {step: n for step, (n, _) in got.items()} == want
    for (start, _), (n, share) in got.items():
        assert abs(share - 100 * n / sum(m for (s, _), m in want.items() if s == start)) < 1e-9


def test_transitions_of_odd_rows(spark):
    at = lambda minutes: BASE + dt.timedelta(minutes=minutes)
    # Client, endpoint, time, offset and whether the line is valid: equal seconds, repeats, nulls and rows that do not count.
    rows = [("a", "/x", at(1), 1, True), ("a", "/y", at(1), 2, True), ("a", "/z", at(31), None, True), ("a", "/z", at(31), None, True),
            (None, "/x", at(5), 3, True), (None, "/y", at(36), 4, True), ("b", "/x", at(0), 5, True),
            ("b", "", at(1), 6, True), ("b", None, at(1), 7, True), ("b", "/y", None, 8, True), ("b", "/y", at(1), 9, False), ("b", "/y", at(1), 9, None)]
    df = spark.createDataFrame([(*r, 0, None) for r in rows],
                               "ip string, api string, line_time timestamp, offset long, is_valid boolean, partition int, arrival timestamp")
    found = clients.endpoint_transitions(df)
    assert {(r.from_template, r.to_template): r.transitions for r in found.collect()} == {
        (None, "/x"): 3, ("/x", "/y"): 1, ("/y", "/z"): 1, ("/z", "/z"): 1, ("/z", None): 1, ("/x", None): 2, (None, "/y"): 1, ("/y", None): 1}
    assert clients.endpoint_transitions(df.where("false")).collect() == []
    # Once requests are stored in order, only the ends of buckets, the counts and the shares are shuffled.
    assert found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[2].count("Exchange hashpartitioning") == 3


def test_as_many_transitions_into_a_template_as_out_of_it(spark, sf01):
    steps = traffic.endpoint_transitions(spark, sf01).collect()
    into, out = Counter(), Counter()
    for r in steps:
        into[r.to_template] += r.transitions
        out[r.from_template] += r.transitions
    assert into == out and len(into) > 10


def test_exactly_one_hour_is_no_silence(spark):
    at = lambda *minutes: [BASE + dt.timedelta(minutes=m) for m in minutes]
    seen = {"steady": at(0, 60, 120, 180), "gap": at(0, 61, 61, 180), "stopped": at(5, 30), None: at(190), "unlisted": at(0, 1, 190)}
    decoded = spark.createDataFrame([(h, t) for h, times in seen.items() for t in times], "host string, arrival timestamp")
    listed = spark.createDataFrame([("steady",), ("gap",), ("gap",), ("stopped",), ("never",)], "host string")
    got = {(r.host, r.listed, r.silent_s, r.silent_to is None) for r in hosts.shipper_silence(decoded, listed).collect()}
    assert got == {("gap", True, 3660.0, False), ("gap", True, 7140.0, False), ("stopped", True, 9600.0, True),
                   ("never", True, None, True), ("unlisted", False, 11340.0, False)}


def test_pseudonyms_are_keyed_hashes(spark):
    texts = ["10.0.0.1", "10.0.0.10", "", "été", None]
    for secret in (b"made-up secret", b"made-up and longer than a block of the hash " * 3):
        got = spark.createDataFrame([(t,) for t in texts], "t string").select(pseudonym(F.col("t"), secret)).collect()
        assert [r[0] for r in got] == [t if t is None else hmac.new(secret, t.encode(), hashlib.sha256).hexdigest() for t in texts]


def test_export_counts_the_same_clients(spark, sf001, tmp_path):
    secret = b"made-up secret"
    shared = export.pseudonymised_export(spark, sf001, secret, str(tmp_path / "export"))
    per_country = shared.groupBy("country").agg(F.countDistinct("client").alias("clients"), F.count(F.lit(1)).alias("requests"))
    assert {tuple(r) for r in per_country.collect()} == {tuple(r) for r in traffic.distinct_clients_per_country(spark, sf001).collect()}
    addresses = {r.ip for r in traffic.access_log_parse(spark, sf001).select("ip").distinct().collect()} - {None}
    text = "\n".join(str(r) for r in shared.collect()) + "".join(p.read_bytes().decode("latin-1") for p in tmp_path.rglob("*.parquet"))
    assert secret.decode() not in text and not any(ip in text for ip in addresses if len(ip) > 8)
    assert read_table(spark, sf001, "ingest_records").count() > shared.count()
