"""Tables replaced part by part, and the jobs that keep such tables."""

import datetime as dt
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.operators import caching, daily_report, delivery, erasure, hosts
from loglens.plans import traffic
from loglens.schemas import TOPIC_RECORD
from loglens.sources import parts
from loglens.sources.parts import read_parts, replace_parts, unused_folders

DAY = dt.date(2026, 3, 5)
BASE = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
TABLE = "name string, day date"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parts_are_replaced_alone(spark, tmp_path):
    path, other, third = str(tmp_path), DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)
    assert read_parts(spark, path, TABLE).count() == 0
    replace_parts(spark.createDataFrame([("a", DAY), ("b", other), ("c", third)], TABLE), path, "day")
    assert unused_folders(spark, path) == []
    # The new rows are computed from the table; the part of ``third`` goes, that of ``other`` stays.
    replace_parts(read_parts(spark, path, TABLE).where(F.col("day") == F.lit(DAY)).withColumn("name", F.lit("A")), path, "day", [DAY, third])
    assert _rows(read_parts(spark, path, TABLE)) == [("A", DAY), ("b", other)]
    assert {f.rsplit("/", 1)[1] for f in unused_folders(spark, path)} == {f"day={DAY}", f"day={third}"}
    replace_parts(read_parts(spark, path, TABLE).where("false"), path, "day", [DAY, other])
    assert read_parts(spark, path, TABLE).count() == 0


def test_a_run_that_stops_halfway_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    replace_parts(spark.createDataFrame([("a", DAY)], TABLE), path, "day")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(parts, "publish_table", stop)
        with pytest.raises(RuntimeError):
            replace_parts(spark.createDataFrame([("b", DAY)], TABLE), path, "day")
    assert _rows(read_parts(spark, path, TABLE)) == [("a", DAY)]


def test_erasure_equals_brute_force(spark, tmp_path):
    # Invented addresses and lines.
    addresses = ["10.1.2.3", "2001:DB8::1", "Host-7.example", "::9", "x.", "1.1.1.1.1.1.1.1.1.5", "é", "--", None, "a[b]\\E+c"]
    texts = ["10.1.2.3:80", "10.1.2.34", "110.1.2.3", "10.1.2.3.4", "é", "2001:db8::1 - -", "2001:db8::12", "HOST-7.EXAMPLE", "host-7xexample",
             "a ::9", "a::9", "1::9", "x.", "x.y", "x..", "1.1.1.1.1.1.1.1.1.5", "1.1.1.1.1.1.1.1.1.6", "", "A[b]\\e+C", "via 9.9.9.9, 10.1.2.3", None]
    logs = [t for text in texts if text is not None for t in (text, json.dumps({"message": text, "note": "10.1.2.3"}))] + [None, '{"note": "10.1.2.3"}']
    days = [DAY + dt.timedelta(days=i % 3) for i in range(len(logs))]
    rows = [*zip(logs, days), *zip(logs[:5], days), ("kept", DAY + dt.timedelta(days=9))]
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)

    def mentions(log):
        try:
            text = json.loads(log).get("message", log)
        except ValueError:
            text = log
        return any(re.search(f"(?<![0-9a-z]){re.escape(lower(a))}(?![0-9a-z])", lower(text)) for a in addresses if a and re.search("[0-9A-Za-z]", a))

    path = str(tmp_path)
    replace_parts(spark.createDataFrame(rows, erasure.ARCHIVE), path, "ingest_date")
    listed = spark.createDataFrame([(a,) for a in addresses], "ip string")
    erased = {r.ingest_date: r.erased for r in erasure.erase_clients(spark, path, listed).collect()}
    kept = [r for r in rows if r[0] is None or not mentions(r[0])]
    assert Counter(map(tuple, read_parts(spark, path, erasure.ARCHIVE).collect())) == Counter(kept)
    assert sum(erased.values()) == len(rows) - len(kept) > 10
    # Nothing is left to erase, and dates without such records were not written again.
    assert erasure.erase_clients(spark, path, listed).count() == 0
    assert not any("2026-03-14" in f for f in unused_folders(spark, path))


def test_erasure_counts_every_record_once_and_shuffles_no_logs(spark, tmp_path, monkeypatch):
    # Invented addresses and lines.
    both, other = "10.1.2.3 via 10.9.9.9, 10.1.2.3", DAY + dt.timedelta(days=1)
    kept = [("10.1.2.34", DAY), ("10.1.2.34", DAY), (None, DAY), (None, other), ("10.9.9.9", None)]
    rows = [(both, DAY), (both, DAY), ("10.9.9.9", DAY), (both, other), *kept]
    path, plans = str(tmp_path), []
    replace_parts(spark.createDataFrame(rows, erasure.ARCHIVE), path, "ingest_date")

    def watched(left, *rest):
        plans.append(left._jdf.queryExecution().executedPlan().toString())
        replace_parts(left, *rest)

    monkeypatch.setattr(erasure, "replace_parts", watched)
    listed = spark.createDataFrame([("10.1.2.3",), ("10.9.9.9",), ("10.9.9.9",), (None,)], "ip string")
    found = erasure.mentioning(read_parts(spark, path, erasure.ARCHIVE).where("ingest_date IS NOT NULL"), listed)
    assert _rows(found.select("ingest_date", "records")) == [(DAY, 1), (DAY, 2), (other, 1)]
    assert _rows(erasure.erase_clients(spark, path, listed)) == [(DAY, 3), (other, 1)]
    assert Counter(map(tuple, read_parts(spark, path, erasure.ARCHIVE).collect())) == Counter(kept)
    # Few fingerprints go to every task, and the logs stay where they are read.
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_addresses_are_looked_up_by_their_own_marks(spark):
    # Invented addresses and lines.
    texts = ["10.1.2.3 - -", "10 1 2 3", "10.1/2.3", "via [2001:DB8::1]:80", "2001 db8 1", "aéb", "aèb", None]
    archive = spark.createDataFrame([(t and json.dumps({"message": t}), DAY) for t in texts], erasure.ARCHIVE)
    for addresses, gap, mentioned in ((["10.1.2.3", "2001:db8::1"], r"[\x2e\x3a]++", [0, 3]), (["aéb"], r"[\x80-\x{10ffff}]++", [5]), (["b"], erasure._GAP, [5, 6])):
        listed = spark.createDataFrame([(a,) for a in addresses], "ip string")
        assert erasure._gap_of(erasure.address_keys(listed)) == gap
        found = erasure.mentioning(archive, listed)
        # Each envelope is parsed once.
        assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
        want = archive.where(F.get_json_object("log", "$.message").isin([texts[i] for i in mentioned]))
        assert _rows(found.select("id.x")) == _rows(want.select(delivery.envelope_id(F.col("log")).alias("id")).select("id.x"))


def test_daily_runs_share_one_parse_of_the_topic(spark, tmp_path, monkeypatch):
    line = '10.0.0.1 - - [%s/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "agent" %d'
    rows = [(None, json.dumps({"message": line % (day, ms)}).encode(), "t", 0, i, BASE + dt.timedelta(days=late), 0)
            for i, (day, ms, late) in enumerate([("05", 4, 0), ("05", 8, 1), ("06", 1, 1), ("07", 2, 2)])]
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(f"{tmp_path}/ingest_records.parquet")
    add_run, runs = daily_report.add_run, []

    def watched(timed, run, path):
        assert "from_json" not in timed._jdf.queryExecution().optimizedPlan().toString()
        runs.append(run)
        add_run(timed, run, path)

    monkeypatch.setattr(daily_report, "add_run", watched)
    got = _rows(traffic.daily_report_restatement(spark, str(tmp_path)).select("line_date", "requests", "avg", "first_run", "first_requests", "last_run"))
    day = [DAY + dt.timedelta(days=i) for i in range(3)]
    assert runs == day
    assert got == [(day[0], 2, 6, day[0], 1, day[1]), (day[1], 1, 1, day[1], 1, day[1]), (day[2], 1, 2, day[2], 1, day[2])]


def test_daily_report_with_repeated_runs(spark, tmp_path):
    draw = random.Random(3)
    rows = [(f"GET /{draw.choice('ab')}/{draw.randrange(5)}", BASE + dt.timedelta(hours=draw.randrange(72)), draw.choice([None, 1, 7]),
             DAY + dt.timedelta(days=draw.randrange(3)), True) for _ in range(200)] + [("", BASE, None, DAY, True), ("x", None, 1, DAY, True), ("x", BASE, 1, DAY, False)]
    timed = spark.createDataFrame(rows, "api string, line_time timestamp, duration long, ingest_date date, is_valid boolean")
    path = str(tmp_path)
    for i in (0, 1, 0, 2, 1):
        daily_report.add_run(timed, DAY + dt.timedelta(days=i), path)
    groups = {}
    for api, at, ms, day, valid in rows:
        if valid and at:
            groups.setdefault((at.date(), re.sub("[0-9]", "{id}", api)), []).append((day, ms))
    want = {}
    for group, found in groups.items():
        ms = [m for _, m in found if m is not None]
        first = min(d for d, _ in found)
        want[group] = (len(found), round(sum(ms) / len(ms), 9) if ms else None, min(ms, default=None), max(ms, default=None), first,
                       sum(d == first for d, _ in found), max(d for d, _ in found))
    got = {(r.line_date, r.template): (r.requests, r.avg and round(r.avg, 9), r.min, r.max, r.first_run, r.first_requests, r.last_run)
           for r in daily_report.report(spark, path).collect()}
    assert got == want


def test_cache_equals_simulation(spark):
    draw = random.Random(4)
    rows = [("GET /hot" if draw.random() < .6 else f"GET /{draw.randrange(4)}?q={draw.randrange(3)}",
             BASE + dt.timedelta(seconds=draw.choice([1, 60, 300]) * draw.randrange(100)), draw.choice([None, 0, 5, 2**62])) for _ in range(600)]
    want, held = {}, {}
    for api, at, ms in sorted(rows, key=lambda r: (r[0], r[1], -1 if r[2] is None else -r[2] - 2)):
        total = want.setdefault(re.sub("[0-9]", "{id}", api.split("?")[0]), [0, 0, 0])
        total[0] += 1
        if api in held and at - held[api] <= dt.timedelta(seconds=300):
            total[1] += 1
            total[2] += ms or 0
        else:
            held[api] = at
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = caching.cache_savings(spark.createDataFrame(rows, "api string, line_time timestamp, duration long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.template: (r.requests, r.hits) for r in got} == {t: (n, hits) for t, (n, hits, _) in want.items()}
    for r in got:
        assert r.saved_ms == pytest.approx(want[r.template][2]) and r.hit_share == pytest.approx(100 * r.hits / r.requests)


def test_hosts_are_measured_against_their_peers(spark):
    rows = [("a", "t", 10, 200), ("b", "t", 30, 500), (None, "alone", 7, 503), ("zero", "z", 0, 200), ("a", "u", 100, 200)]
    got = {r.host: r for r in hosts.compare_hosts(spark.createDataFrame(rows, "host string, template string, duration long, status int")).collect()}
    assert (got["a"].avg, got["a"].expected_avg, got["a"].expected_errors, got["a"].error_ratio) == (55, 60, .5, 0)
    assert (got["b"].slowness, got["b"].error_ratio) == (1.5, 2)
    assert (got[None].slowness, got[None].error_ratio) == (1, 1)
    assert (got["zero"].slowness, got["zero"].error_ratio) == (None, None)


def test_failed_part_of_lines(spark):
    good = '10.0.0.1 - - [05/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "agent" 12'
    lines = {"ip": "", "identity": good.replace("- -", "- ann"), "time": good.replace("[", ""), "request": good.replace('"GET', "GET").replace('"-" "agent"', ""),
             "status": good.replace(" 200", " 20"), "size": good.replace(" 5 ", " - "), "referrer": good.replace('"-"', "-").replace('"agent"', "agent"),
             "user_agent": good.replace('"agent"', "agent"), "duration": good.replace(" 12", " x"), "end": good + " ", "envelope": None}
    rows = [("h", BASE, line, False) for line in lines.values()] + [("h", BASE, good, True), ("h", BASE, good + ".5", False)]
    found = delivery.parse_failure_reasons(spark.createDataFrame(rows, "host string, arrival timestamp, message string, is_valid boolean"))
    assert {r.failed_part: r.records for r in found.collect()} == {part: 2 if part == "end" else 1 for part in lines}
