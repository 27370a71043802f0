"""Line grammar, envelopes and endpoint derivation on hand-built lines."""

import pytest
from pyspark.sql import functions as F

from loglens.operators.endpoint_stats import api_stats
from loglens.operators.records import parse_lines, parse_records

BASE = '10.0.0.1 - - [10/Jan/2024:13:55:36 +0000] "GET /api/users HTTP/1.1" 200 512 "-" "curl/8" 100'

# (line, expected api, expected duration); None api means the line is rejected.
CASES = [
    (BASE, "GET /api/users", 100),
    (BASE.replace("10.0.0.1", "10.1.0.1").replace(" 100", " 201"), "GET /api/users", 201),
    (BASE.replace("GET /api/users HTTP/1.1", "DELETE /api/users HTTP/1.0").replace(" 100", " 007"),
     "DELETE /api/users", 7),
    (BASE.replace("/api/users", "/api/users?page=2"), "GET /api/users?page=2", 100),
    (BASE.replace("HTTP/1.1", "HTTP/2"), "", 100),
    (BASE.replace("GET /api/users HTTP/1.1", "-").replace(" 100", " 0"), "", 0),
    (BASE.replace("10.0.0.1", "2001:db8::1").replace(" 200 ", " 500 "), "GET /api/users", 100),
    (BASE.replace('"curl/8"', '"a \\"b\\" c"'), "GET /api/users", 100),
    (BASE.replace(" 512 ", " 3000000000 "), "GET /api/users", 100),
    (BASE.replace("- -", "- alice"), None, None),
    (BASE.replace(" 512 ", " - "), None, None),
    (BASE[: -len(" 100")], None, None),
    (BASE.replace(" 100", " 1.5"), None, None),
    (BASE + " ", None, None),
    (BASE.replace(" 200 ", " 20 "), None, None),
    ("", None, None),
    (BASE + "\n", "GET /api/users", 100),
    (BASE + "\r", None, None),
    (BASE.replace("curl/8", "curl 8"), "GET /api/users", 100),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, line) for i, (line, _, _) in enumerate(CASES)]
    return parse_lines(spark.createDataFrame(rows, "i int, line string")).orderBy("i").collect()


def test_parser_edge_cases(parsed):
    for row, (line, api, duration) in zip(parsed, CASES):
        assert row.api == api, line
        assert row.duration == duration, line
        assert row.is_valid == (api is not None), line
        if api is None:
            assert all(row[f] is None for f in ("ip", "timestamp", "request", "status", "size", "referrer",
                                                 "user_agent", "duration"))


def test_fields_are_typed(parsed):
    first = parsed[0]
    assert (first.ip, first.timestamp, first.request, first.status, first.size, first.referrer,
            first.user_agent) == ("10.0.0.1", "10/Jan/2024:13:55:36 +0000", "GET /api/users HTTP/1.1", 200,
                                  512, "-", "curl/8")
    assert parsed[7].user_agent == 'a \\"b\\" c'
    assert parsed[8].size == 3000000000


def test_numbers_beyond_64_bits_are_null(spark):
    line = BASE.replace(" 512 ", " 99999999999999999999 ").replace(" 100", " 000000000000000000000042")
    row = parse_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert row.is_valid and row.size is None and row.duration == 42


def test_endpoint_stats_over_edge_cases(spark):
    rows = [(line,) for line, _, _ in CASES]
    got = {r.api: (r.avg, r.min, r.max)
           for r in api_stats(parse_lines(spark.createDataFrame(rows, "line string"))).collect()}
    assert got == {"GET /api/users": (801 / 7, 100, 201), "DELETE /api/users": (7.0, 7, 7),
                   "GET /api/users?page=2": (100.0, 100, 100), "": (50.0, 0, 100), None: (None, None, None)}


def test_envelopes(spark):
    values = [b'{"message":5}', b'{"message":{"a":1}}', b'{"message":null}', b"{}", b"nope", None,
              ('{"message":"' + BASE.replace('"', '\\"') + '","host":{"name":"web-1"},"tags":["x-forwarded"]}').encode(),
              b'{"message":"\xff\xfe' + BASE.replace('"', '\\"').encode() + b'"}']
    rows = [(v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestampType int").withColumn("key", F.lit(None).cast("binary"))
    out = parse_records(df).orderBy("offset").collect()
    assert [r.message for r in out[:6]] == ["5", '{"a":1}', None, None, None, None]
    assert not any(r.is_valid for r in out[:6])
    assert out[6].is_valid and out[6].api == "GET /api/users" and out[6].host == "web-1"
    # Invalid UTF-8 bytes become U+FFFD; the line still matches and the ip keeps them.
    assert out[7].is_valid and out[7].ip == "��10.0.0.1"
