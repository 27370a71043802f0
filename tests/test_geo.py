"""Range validation, compilation and lookup against a brute-force model."""

import random

from pyspark.sql import functions as F

from loglens.sources.tables import read_published
from loglens.operators import geo

# Made-up registry rows: overlaps with and without a country conflict,
# inverted and out-of-range bounds, bad codes and a repeated row.
RANGES = [
    (100, 199, "US", "a"), (150, 249, " us ", "b"), (200, 299, "FR", "a"), (400, 499, "DE", "a"),
    (500, 599, "DE", "b"), (700, 650, "GB", "a"), (-5, 10, "JP", "a"), (4294967290, 4294967300, "BR", "a"),
    (800, 899, None, "a"), (900, 999, "X1", "a"), (1000, 1099, "ES", "a"), (1000, 1099, "ES", "a"),
    (65530, 65545, "IT", "a"), (131072, 262143, "CA", "b"), (200000, 200010, "CA", "a"),
]


def _code(c):
    if c is None:
        return None
    c = c.strip().upper()
    return c if len(c) == 2 and c.isascii() and c.isalpha() else None


def _country(n):
    found = {_code(c) for lo, hi, c, _ in RANGES if lo <= hi and _code(c) and lo <= n <= hi}
    return found.pop() if len(found) == 1 else "Unknown"


def _frame(spark):
    return spark.createDataFrame(RANGES, "ip_from long, ip_to long, country string, source string")


def _ip(n):
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


def test_compile_matches_brute_force(spark):
    compiled = [tuple(r) for r in geo.compile_ranges(_frame(spark)).collect()]
    assert compiled == sorted(compiled)
    for a, b in zip(compiled, compiled[1:]):
        assert a[1] < b[0]
        assert not (a[1] + 1 == b[0] and a[2] == b[2])
    points = {p for lo, hi, _, _ in RANGES for p in (lo - 1, lo, hi, hi + 1) if 0 <= p < 2 ** 32}
    points |= {0, 2 ** 32 - 1, 150, 175, 250, 65535, 65536, 200005}
    for n in points:
        hit = [c for lo, hi, c in compiled if lo <= n <= hi]
        assert (hit[0] if hit else "Unknown") == _country(n), n


def test_lookup_keeps_rows_and_matches(spark):
    random.seed(3)
    nums = [random.choice([100, 150, 199, 200, 250, 450, 1050, 65533, 65540, 200005, 150000, 5, 4294967295])
            for _ in range(300)]
    ips = [_ip(n) for n in nums] + ["2001:db8::1", None, "host.example", "10.0.0.256", "1.2.3", "01.002.0.100"]
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "i int, ip string")
    lookup, rows = geo.materialize_lookup(_frame(spark), report=False)
    out = {r.i: r.country for r in geo.add_country(df, lookup, rows).collect()}
    assert len(out) == len(ips)
    for i, n in enumerate(nums):
        assert out[i] == _country(n)
    assert [out[len(nums) + k] for k in range(5)] == ["Unknown"] * 5
    assert out[len(nums) + 5] == _country(1 * 2 ** 24 + 2 * 2 ** 16 + 100)


def test_shuffled_lookup_equals_broadcast(spark, monkeypatch):
    df = spark.createDataFrame([(_ip(n),) for n in (150, 250, 450, 1050)], "ip string")
    lookup, rows = geo.materialize_lookup(_frame(spark), report=False)
    fast = sorted(r.country for r in geo.add_country(df, lookup, rows).collect())
    monkeypatch.setattr("loglens.config.BROADCAST_ROW_LIMIT", 0)
    joined = geo.add_country(df, lookup, rows)
    assert "BroadcastNestedLoopJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.country for r in joined.collect()) == fast


def test_validate_reasons(spark):
    got = sorted((r.ip_from, r.ip_to, r.reason) for r in geo.validate_ranges(_frame(spark)).collect())
    assert got == sorted([
        (150, 249, "overlap"), (200, 299, "overlap"),
        (700, 650, "inverted"), (-5, 10, "out_of_range"), (4294967290, 4294967300, "out_of_range"),
        (800, 899, "bad_country"), (900, 999, "bad_country"), (1000, 1099, "duplicate"),
    ])


def test_validate_report_counts(spark):
    counts = geo.report_ranges(_frame(spark), fail_on_overlap=False)
    assert counts == {"overlap": 2, "inverted": 1, "out_of_range": 2, "bad_country": 2, "duplicate": 1}
    df = _frame(spark).where(F.col("country") != "FR")
    try:
        geo.report_ranges(df.union(_frame(spark).where("country = 'FR'")))
        raise AssertionError("overlap not reported")
    except ValueError:
        pass


def test_resolver_sees_each_pending_address_once(spark, sf001, tmp_path):
    from loglens.plans import geo as geo_jobs

    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def resolver(ips):
        # Made-up answers: every third address resolves, the rest fail.
        import os as _os
        import uuid as _uuid
        with open(_os.path.join(str(calls_dir), _uuid.uuid4().hex), "w") as fh:
            fh.write("\n".join(ips))
        return ips.map(lambda ip: "ZZ" if hash(ip) % 3 == 0 else None)

    out = geo_jobs.geo_resolve(spark, sf001, resolver_fn=resolver, cache_output=str(tmp_path / "cache"))
    pending = {r.ip for r in out.where("needs_lookup").collect()}
    sent = [line for f in calls_dir.iterdir() for line in f.read_text().splitlines() if line]
    assert sorted(sent) == sorted(pending)
    cache = read_published(spark, str(tmp_path / "cache"))
    earlier = spark.read.parquet(f"{sf001}/ip_cache.parquet")
    assert earlier.exceptAll(cache).isEmpty()
    stored = cache.exceptAll(earlier).collect()
    assert stored and {r.ip for r in stored} <= pending and all(r.country == "ZZ" and r.resolved_at for r in stored)
    again = geo_jobs.geo_resolve(spark, sf001, cache_output=str(tmp_path / "cache"))
    assert {r.ip for r in again.where("needs_lookup").collect()} == pending - {r.ip for r in stored}
