"""Batch jobs over the IP range table and address resolution."""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens import config
from loglens.operators import clients, geo, resolver
from loglens.plans import inputs
from loglens.plans.sqltext import PLACED
from loglens.sources.tables import published_or, publish_table, read_table, reread


def geo_ranges_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.validate_ranges(read_table(spark, tables_dir, "geo_ranges"))


def geo_ranges_compile(spark: SparkSession, tables_dir: str, output: str | None = None,
                       fail_on_overlap: bool = False) -> DataFrame:
    """Disjoint intervals with one country each, sorted by ``ip_from``.

    Conflicting ranges are reported first; with ``fail_on_overlap`` they stop
    the load. The compiled table is written for lookups.
    """
    ranges = read_table(spark, tables_dir, "geo_ranges")
    geo.report_ranges(ranges, fail_on_overlap=fail_on_overlap)
    out = geo.compile_ranges(ranges)
    return reread(out, output or config.run_folder(spark, "geo_compiled")).orderBy("ip_from")


def geo_resolve(spark: SparkSession, tables_dir: str,
                resolver_fn: Callable[[pd.Series], pd.Series] | None = None,
                cache_output: str | None = None) -> DataFrame:
    """Addresses the ranges cannot place, with earlier resolver answers.

    With ``resolver_fn``, each address still needing a lookup is sent to it
    once, and its non-failure answers join the cache at ``cache_output`` as a
    new version of that table.
    The returned table is the state before those new answers.
    """
    lookup, rows = inputs.geo_lookup(spark, tables_dir)
    addresses = (inputs.parsed(spark, tables_dir).where(F.col("ip").isNotNull())
                 .groupBy("ip").count())
    placed = geo.add_country(addresses, lookup, rows)
    cache = published_or(spark, cache_output, read_table(spark, tables_dir, "ip_cache"))
    out = resolver.unplaced_addresses(placed, cache)
    if resolver_fn is not None and cache_output:
        answers = resolver.resolve(out.where("needs_lookup"), resolver_fn)
        publish_table(cache.select("ip", "country", "resolved_at").unionByName(answers), cache_output)
    return out


# DuckDB statements stating what the jobs above return (see plans.sqltext).

_CODE = "upper(trim(country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"

GEO_RANGES_VALIDATE_SQL = rf"""
WITH c AS (
  SELECT ip_from, ip_to, country, source,
    CASE WHEN regexp_matches({_CODE}, '\A[A-Z]{{2}}\z') THEN {_CODE} END AS code,
    row_number() OVER (PARTITION BY ip_from, ip_to, country, source) AS rn
  FROM geo_ranges
), r AS (
  SELECT *, CASE WHEN ip_from > ip_to THEN 'inverted'
                 WHEN ip_from < 0 OR ip_to > 4294967295 THEN 'out_of_range'
                 WHEN code IS NULL THEN 'bad_country'
                 WHEN rn > 1 THEN 'duplicate' END AS early
  FROM c
), passed AS (SELECT * FROM r WHERE early IS NULL)
SELECT ip_from, ip_to, country, source, coalesce(early, 'overlap') AS reason FROM r
WHERE early IS NOT NULL OR EXISTS (
  SELECT 1 FROM passed o WHERE o.code <> r.code AND o.ip_from <= r.ip_to AND o.ip_to >= r.ip_from)"""

GEO_RANGES_COMPILE_SQL = rf"""
WITH usable AS (
  SELECT DISTINCT greatest(ip_from, 0) AS lo, least(ip_to, 4294967295) AS hi, {_CODE} AS code
  FROM geo_ranges
  WHERE ip_from <= ip_to AND regexp_matches({_CODE}, '\A[A-Z]{{2}}\z')
    AND greatest(ip_from, 0) <= least(ip_to, 4294967295)
), pts AS (SELECT lo AS p FROM usable UNION SELECT hi + 1 FROM usable
), seg AS (SELECT p AS lo, lead(p) OVER (ORDER BY p) - 1 AS hi FROM pts
), cov AS (
  SELECT s.lo, s.hi, count(DISTINCT u.code) AS n, min(u.code) AS code
  FROM seg s JOIN usable u ON s.lo BETWEEN u.lo AND u.hi WHERE s.hi IS NOT NULL GROUP BY s.lo, s.hi
), sole AS (
  SELECT *, lag(hi) OVER (ORDER BY lo) AS prev_hi, lag(code) OVER (ORDER BY lo) AS prev_code FROM cov WHERE n = 1
), runs AS (
  SELECT *, sum(CASE WHEN lo = prev_hi + 1 AND code = prev_code THEN 0 ELSE 1 END)
              OVER (ORDER BY lo ROWS UNBOUNDED PRECEDING) AS r FROM sole)
SELECT min(lo) AS ip_from, max(hi) AS ip_to, any_value(code) AS country FROM runs GROUP BY r"""

GEO_RESOLVE_SQL = PLACED + """, unplaced AS (
  SELECT DISTINCT ip FROM placed WHERE ip IS NOT NULL AND country = 'Unknown'
), answers AS (
  SELECT ip, arg_max(country, (resolved_at, country)) AS country FROM ip_cache
  WHERE country IS NOT NULL AND country <> 'Unknown' GROUP BY ip)
SELECT u.ip, a.country, a.country IS NULL AS needs_lookup FROM unplaced u LEFT JOIN answers a ON u.ip = a.ip"""


def geo_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much traffic the ranges and the resolver's cache can place, to size the resolver's backlog."""
    addresses = geo.add_country(clients.client_counts(inputs.parsed(spark, tables_dir)), *inputs.geo_lookup(spark, tables_dir))
    return geo.coverage(addresses, resolver.cache_answers(read_table(spark, tables_dir, "ip_cache")))


GEO_COVERAGE_REPORT_SQL = PLACED + """, a AS (
  SELECT ip, count(*) AS requests, CASE WHEN any_value(country) <> 'Unknown' THEN 'ranges'
    WHEN ip IN (SELECT ip FROM ip_cache WHERE country <> 'Unknown') THEN 'cache' ELSE 'none' END AS source
  FROM placed WHERE is_valid GROUP BY ip
), r AS (
  SELECT s.source, CAST(coalesce(sum(requests), 0) AS BIGINT) AS requests, count(ip) AS addresses
  FROM (VALUES ('ranges'), ('cache'), ('none')) s(source) LEFT JOIN a USING (source) GROUP BY s.source)
SELECT *, 100.0 * requests / nullif(sum(requests) OVER (), 0), 100.0 * addresses / nullif(sum(addresses) OVER (), 0) FROM r"""
