"""Streaming jobs: batch equals stream, whatever the batches and restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from loglens.operators import endpoint_stats as es
from loglens.operators.records import parse_records
from loglens.schemas import ENDPOINT_STATS, TOPIC_RECORD
from loglens.streaming import  stats, windows
from loglens.streaming.changelog import compact, with_sequence


@pytest.fixture(scope="module")
def topic_parts(sf001, tmp_path_factory):
    """The ingest records as three files of consecutive rows, to be added one run at a time."""
    table = pq.read_table(os.path.join(sf001, "ingest_records.parquet"))
    folder = tmp_path_factory.mktemp("parts")
    n = table.num_rows
    cuts = [0, n // 5, n // 2, n]
    paths = []
    for i in range(3):
        p = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), p)
        paths.append(p)
    return paths


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert abs(u - v) <= 1e-9 * max(1, abs(v))
            else:
                assert u == v


def test_registered_stream_jobs_end(spark, sf001):
    api = _rows(stats.api_stats_stream(spark, sf001))
    batch = _rows(es.api_stats(parse_records(spark.read.parquet(os.path.join(sf001, "ingest_records.parquet")))))
    _close(api, batch)
    fan = stats.stats_fanout(spark, sf001).collect()
    assert {r.result for r in fan} == {"api", "country"}
    assert len([r for r in fan if r.result == "api"]) == len(api)


def _records(spark, rows):
    """Topic records from (value, partition, offset, time) tuples."""
    return spark.createDataFrame([(None, v.encode(), "t", p, o, dt.datetime.fromisoformat(f"2026-03-05T{at}:00+00:00"), 0)
                                  for v, p, o, at in rows], TOPIC_RECORD)


def test_changelog_in_the_broker_layout(spark):
    """Messages as a broker returns them, without any column that only files have."""
    messages = [("GET /", '{"api":"GET /","avg":1.5,"min":1,"max":2,"seq":9}', 0), ("GET /", '{"api":"GET /","avg":4.0,"min":1,"max":9,"seq":10}', 1),
                (None, '{"avg":7.0,"min":7,"max":7,"seq":3}', 2)]
    log = spark.createDataFrame([(k.encode() if k else None, v.encode(), "api_stats", p, 5, dt.datetime(2026, 3, 5), 0)
                                 for k, v, p in messages], TOPIC_RECORD)
    got = {r.api: (r.avg, r.min, r.max) for r in compact(with_sequence(log), ENDPOINT_STATS).collect()}
    assert got == {"GET /": (4.0, 1, 9), None: (7.0, 7, 7)}
