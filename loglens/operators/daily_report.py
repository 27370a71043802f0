"""A stored report per line date and endpoint template, restated as late lines arrive.

The stored rows are shares: what one ingest date contributed to one template
of one line date. The report sums them up, so a run can be repeated at any
time, also after later ones, by replacing its own shares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.functions.timeparts import utc_date
from loglens.operators.endpoint_stats import endpoint_template
from loglens.sources.parts import read_parts, replace_parts

SHARES = "template string, line_date date, requests bigint, timed bigint, total double, min bigint, max bigint, run date"


def shares(timed: DataFrame) -> DataFrame:
    """The shares of parsed records, by their ingest date."""
    valid = timed.where(F.col("is_valid") & F.col("line_time").isNotNull())
    return valid.groupBy(endpoint_template(F.col("api")).alias("template"), F.col("ingest_date").alias("run"),
                         utc_date(F.col("line_time")).alias("line_date")).agg(
        F.count(F.lit(1)).alias("requests"), F.count("duration").alias("timed"), F.sum(F.col("duration").cast("double")).alias("total"),
        F.min("duration").alias("min"), F.max("duration").alias("max"))


def add_run(timed: DataFrame, run: dt.date, path: str) -> None:
    """Bring the report at ``path`` up to date with the records of ingest date ``run``.

    Only the shares of this run are written, whatever line dates they belong
    to; no other run's shares are read or changed.
    """
    replace_parts(shares(timed.where(F.col("ingest_date") == F.lit(run))), path, "run", [run])


def report(spark: SparkSession, path: str) -> DataFrame:
    """The report at ``path``: totals, and how much of them the first run already knew."""
    return read_parts(spark, path, SHARES).groupBy("line_date", "template").agg(
        F.sum("requests").alias("requests"), F.try_divide(F.sum("total"), F.sum("timed")).alias("avg"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.min("run").alias("first_run"),
        F.min_by("requests", "run").alias("first_requests"), F.max("run").alias("last_run"))
