"""Strict input, whole numbers beyond double precision, and plans that read their input once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.functions.envelope import envelope
from loglens.operators import delivery, endpoint_stats as es, hosts
from loglens.plans import files, traffic
from loglens.sources.logfiles import read_log_files
from loglens.sources.tables import publish_table, read_published

LONG = 9_223_372_036_854_775_000


@pytest.mark.parametrize("text,message", [
    ('{"message":"x"}', "x"), (' {"message":"x"}\n', "x"), ('{"message":1.50}', "1.5"), ('{"message":null}', None),
    ('{"message":"x","message":"y"}', "y"), ("{}", None)])
def test_envelopes_are_json_objects(spark, text, message):
    row = spark.createDataFrame([(text,)], "t string").select(envelope(F.col("t")).alias("e")).first()
    assert row.e is not None and row.e.message == message


def test_lines_keep_their_carriage_returns(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b"one\r\nx\ry\r\n\nlast")
    got = [r.line for r in read_log_files(spark, str(tmp_path / "a.log")).collect()]
    assert got == ["one\r", "x\ry\r", "", "last"]


def test_averages_of_huge_durations(spark):
    rows = [("GET /a/1", LONG, True, dt.date(2026, 3, 1)), ("GET /a/1", LONG, True, dt.date(2026, 3, 1))]
    df = spark.createDataFrame(rows, "api string, duration long, is_valid boolean, ingest_date date")
    assert es.endpoint_template_stats(df).first().avg == pytest.approx(LONG)
    assert es.daily_changelog(df, "api", "latency").first().avg == pytest.approx(LONG)


def test_histogram_buckets(spark):
    values = [0, 1, 2, 3, 6, 7, 2**40 - 2, 2**40 - 1, 2**63 - 1]
    df = spark.createDataFrame([("a", v, True) for v in values], "api string, duration long, is_valid boolean")
    got = sorted((r.bucket, r.lower, r.upper, r.requests) for r in es.latency_histogram(df).collect())
    assert got == [(0, 0, 0, 1), (1, 1, 2, 2), (2, 3, 6, 2), (3, 7, 14, 1), (39, 2**39 - 1, 2**40 - 2, 1),
                   (40, 2**40 - 1, 2**41 - 2, 1), (63, 2**63 - 1, None, 1)]


def test_redeliveries_count_for_the_first_host_and_day(spark):
    value = lambda host, text: f'{{"message":"{text}","host":{{"name":"{host}"}}}}'.encode()
    at = lambda day, hour: dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    rows = [(value("h", "x"), at(1, 23), 0, 1), (value("h", "x"), at(2, 1), 0, 2), (value("h", "y"), at(1, 5), 1, 1),
            (value("g", "x"), at(2, 5), 1, 2), (None, at(2, 6), 1, 3)]
    df = spark.createDataFrame(rows, "value binary, timestamp timestamp, partition int, offset long")
    got = {(r.host, r.ingest_date.day): (r.envelopes, r.deliveries, r.redelivered) for r in delivery.redelivery_report(df).collect()}
    assert got == {("h", 1): (2, 3, 1), ("g", 2): (1, 1, 0)}


def test_host_details_are_hidden_for_forwarded_events(spark):
    table = spark.createDataFrame([("h", "linux", "6", "c", "eu", "k", "runc")] * 2,
                                  "host string, host_os string, os_version string, cloud_provider string, cloud_region string, "
                                  "cluster string, container_runtime string")
    events = spark.createDataFrame([(0, 1, "h", None), (0, 2, "h", ["forwarded"]), (0, 3, "H", None), (0, 4, None, [None])],
                                   "partition int, offset long, host string, tags array<string>")
    got = {r.offset: (r.forwarded, r.host_os, r.cloud_region) for r in hosts.host_enrich(events, *hosts.host_table(table)).collect()}
    assert got == {1: (False, "linux", "eu"), 2: (True, None, "eu"), 3: (False, None, None), 4: (False, None, None)}


def test_forecast_flags_few_templates_of_stored_traffic(spark, sf01):
    found = traffic.traffic_forecast(spark, sf01)
    assert found.where("drop").count() <= 0.02 * found.count()


@pytest.mark.parametrize("job,table", [
    (traffic.new_endpoints_daily, "ingest_records"), (traffic.endpoint_error_spikes, "ingest_records"),
    (traffic.heavy_hitter_clients_approx, "ingest_records"), (files.log_file_audit, "access_lines"),
    (traffic.api_stats, "ingest_records")])
def test_jobs_read_their_input_once_and_without_an_extra_shuffle(spark, sf001, job, table):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1 and "Repartition" not in plan and "Python" not in plan


def test_a_crashed_write_does_not_block_the_next(spark, tmp_path):
    path = tmp_path / "table"
    publish_table(spark.range(1), str(path))
    (path / "version=2").mkdir()
    publish_table(spark.range(3), str(path))
    assert read_published(spark, str(path)).count() == 3
