"""Forecasts on held-out days and anomaly scores against brute force."""

import datetime as dt
import math
import statistics

from pyspark.sql import functions as F

D0 = dt.date(2026, 3, 1)


def _daily(spark, series):
    rows = [(k, D0 + dt.timedelta(days=i), c) for k, cs in series.items() for i, c in enumerate(cs) if c]
    return spark.createDataFrame(rows, "template string, day date, requests long")


def test_clusters_assign_every_client(spark, sf001):
    from loglens.plans import traffic
    out = traffic.client_clusters(spark, sf001, k=4)
    valid_ips = traffic.access_log_parse(spark, sf001).where("is_valid").select("ip").distinct().count()
    assert out.count() == valid_ips
    assert out.where(F.col("cluster").isNull()).count() == 0
