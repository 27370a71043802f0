"""Client country from an IPv4 range table.

The range table is compiled once into disjoint intervals, each with exactly
one country: per-country coverage is merged, then a sweep over the interval
end points finds where exactly one country applies. Points claimed by two
countries, or by none, resolve to 'Unknown'.

Lookups are an equi-join on the /16 block of the address with a ``between``
residual. Each compiled interval is split at /16 boundaries, so the lookup
table has at most (intervals + 65,536) rows: its size is bounded by the
address space, not by the log volume, and it is broadcast after a row count
check. Beyond the limit the join is shuffled on the block, and AQE splits
skewed blocks.

All sweeps run in windows partitioned by country or by /16 block, never in
a single task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window, functions as F

from loglens import config
from loglens.functions.netaddr import MAX_IPV4, block16, ipv4_number
from loglens.operators.endpoint_stats import with_share

log = logging.getLogger(__name__)

UNKNOWN = "Unknown"
_WS_EDGES = r'\A[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z'
_BLOCK = 65536


def country_code(country):
    """Upper-cased, trimmed two-letter code, or NULL when not A-Z letters."""
    c = F.upper(F.regexp_replace(country, _WS_EDGES, ""))
    return F.when(c.rlike(r'\A[A-Z]{2}\z'), c)


def usable_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges with ip_from <= ip_to and a valid code, clipped to IPv4 space."""
    code = country_code(F.col("country"))
    lo = F.greatest(F.col("ip_from"), F.lit(0))
    hi = F.least(F.col("ip_to"), F.lit(MAX_IPV4))
    return (ranges.where((F.col("ip_from") <= F.col("ip_to")) & code.isNotNull())
            .select(lo.alias("ip_from"), hi.alias("ip_to"), code.alias("country"))
            .where(F.col("ip_from") <= F.col("ip_to")))


def _merge_touching(df: DataFrame, key: str, lo: str = "ip_from", hi: str = "ip_to") -> DataFrame:
    """Merge overlapping or touching intervals within each ``key``."""
    w = Window.partitionBy(key).orderBy(lo, hi)
    reach = F.max(hi).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = (reach.isNull() | (F.col(lo) > reach + 1)).cast("int")
    return (df.withColumn("_run", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(key, "_run").agg(F.min(lo).alias(lo), F.max(hi).alias(hi))
            .drop("_run"))


def split_by_block(df: DataFrame, lo: str = "ip_from", hi: str = "ip_to") -> DataFrame:
    """Split each interval at /16 boundaries; adds ``block``."""
    blocks = F.sequence(block16(F.col(lo)), block16(F.col(hi)))
    out = df.withColumn("block", F.explode(blocks))
    start = F.col("block") * _BLOCK
    return (out.withColumn(lo, F.greatest(F.col(lo), start))
            .withColumn(hi, F.least(F.col(hi), start + (_BLOCK - 1))))


def _code_number(code):
    return F.ascii(F.substring(code, 1, 1)) * 256 + F.ascii(F.substring(code, 2, 1))


def _code_text(n):
    return F.concat(F.expr(f"chr({n} div 256)"), F.expr(f"chr({n} % 256)"))


def sweep(ranges: DataFrame) -> DataFrame:
    """Elementary segments of the address space by number of countries.

    Input: ``ip_from, ip_to, country`` (clean codes, clipped bounds).
    Output: ``block, ip_from, ip_to, countries, country``; ``country`` is set
    where exactly one country covers the segment.
    """
    coverage = _merge_touching(ranges, "country")
    pieces = split_by_block(coverage).withColumn("_code", _code_number(F.col("country")))
    events = (pieces.select("block", F.col("ip_from").alias("pos"), F.lit(1).alias("d"),
                            F.col("_code").alias("dc"))
              .unionByName(pieces.select("block", (F.col("ip_to") + 1).alias("pos"), F.lit(-1).alias("d"),
                                         (-F.col("_code")).alias("dc")))
              .groupBy("block", "pos").agg(F.sum("d").alias("d"), F.sum("dc").alias("dc")))
    w = Window.partitionBy("block").orderBy("pos")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    segs = (events.withColumn("countries", F.sum("d").over(running))
            .withColumn("codes", F.sum("dc").over(running))
            .withColumn("next_pos", F.lead("pos").over(w))
            .where(F.col("next_pos").isNotNull() & (F.col("countries") > 0)))
    return segs.select(
        "block", F.col("pos").alias("ip_from"), (F.col("next_pos") - 1).alias("ip_to"), "countries",
        F.when(F.col("countries") == 1, _code_text("codes")).alias("country"))


def compile_ranges(ranges: DataFrame) -> DataFrame:
    """Minimal sorted list of disjoint intervals, each with one country."""
    sole = sweep(usable_ranges(ranges)).where(F.col("countries") == 1).select("ip_from", "ip_to", "country")
    return _merge_touching(sole, "country").select("ip_from", "ip_to", "country").orderBy("ip_from")


def lookup_table(compiled: DataFrame) -> DataFrame:
    """Compiled intervals split by /16 block, ready for the block equi-join."""
    return split_by_block(compiled.select("ip_from", "ip_to", "country")).select(
        F.col("block").alias("_g_block"), F.col("ip_from").alias("_g_lo"),
        F.col("ip_to").alias("_g_hi"), F.col("country").alias("_g_country"))


def materialize_lookup(ranges: DataFrame, report: bool = True, fail_on_overlap: bool = True) -> tuple[DataFrame, int]:
    """Compile, split and checkpoint the lookup; returns it with its row count.

    The checkpoint cuts the lineage back to the range table, so the count
    that guards the broadcast and the joins that use it read the same
    stored rows.
    """
    if report:
        report_ranges(ranges, fail_on_overlap)
    compiled = compile_ranges(ranges)
    table = lookup_table(compiled)
    config.checkpoint_root(table.sparkSession)
    table = table.checkpoint(eager=True)
    return table, table.count()


def report_ranges(ranges: DataFrame, fail_on_overlap: bool = True) -> dict[str, int]:
    """Count unusable and conflicting ranges by reason; log them.

    Ranges of different countries that overlap stop the load, unless
    ``fail_on_overlap`` is false; then nobody owns the addresses they share.
    """
    counts = {r["reason"]: r["n"] for r in
              validate_ranges(ranges).groupBy("reason").agg(F.count("*").alias("n")).collect()}
    if counts:
        log.warning("geo ranges: %s", ", ".join(f"{k}={v}" for k, v in sorted(counts.items())))
    if fail_on_overlap and counts.get("overlap"):
        raise ValueError(f"{counts['overlap']} overlapping geo ranges with different countries")
    return counts


def add_country(df: DataFrame, lookup: DataFrame, lookup_rows: int, ip_col: str = "ip",
                out_col: str = "country") -> DataFrame:
    """Left-join the country of ``ip_col``; one row out per row in."""
    num = ipv4_number(F.col(ip_col))
    probe = df.withColumn("_g_ip", num).withColumn("_g_b", block16(F.col("_g_ip")))
    side = F.broadcast(lookup) if lookup_rows <= config.BROADCAST_ROW_LIMIT else lookup
    cond = ((probe["_g_b"] == side["_g_block"]) & (probe["_g_ip"] >= side["_g_lo"])
            & (probe["_g_ip"] <= side["_g_hi"]))
    joined = probe.join(side, cond, "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_g_country"), F.lit(UNKNOWN)))
            .drop("_g_ip", "_g_b", "_g_block", "_g_lo", "_g_hi", "_g_country"))


def coverage(addresses: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests and addresses placed by the ranges, by a cached answer, or not at all; always three rows.

    ``addresses`` has ``ip, requests, country``, one row per address;
    ``answers`` the cached ``ip, country``.
    """
    cached = answers.select("ip", F.lit(True).alias("_cached"))
    source = F.when(F.col("country") != UNKNOWN, "ranges").when(F.col("_cached"), "cache").otherwise("none")
    found = addresses.join(cached, "ip", "left").groupBy(source.alias("source")).agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("addresses"))
    every = addresses.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ("ranges", "cache", "none")))).alias("source"))
    found = every.join(found, "source", "left").fillna(0, ["requests", "addresses"])
    return with_share(with_share(found, "requests", "request_share"), "addresses", "address_share")


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """Every unusable or conflicting range with the first failing check.

    Checks, in order: inverted, out_of_range, bad_country, duplicate (all
    but one of identical rows), overlap (shares an address with a row of a
    different country that passed the earlier checks).
    """
    cols = ["ip_from", "ip_to", "country", "source"]
    code = country_code(F.col("country"))
    first = (F.when(F.col("ip_from") > F.col("ip_to"), F.lit("inverted"))
             .when((F.col("ip_from") < 0) | (F.col("ip_to") > MAX_IPV4), F.lit("out_of_range"))
             .when(code.isNull(), F.lit("bad_country")))
    w = Window.partitionBy(*cols).orderBy(*cols)
    checked = (ranges.select(*cols).withColumn("_code", code).withColumn("reason", first)
               .withColumn("reason", F.when(F.col("reason").isNull() & (F.row_number().over(w) > 1),
                                            F.lit("duplicate")).otherwise(F.col("reason"))))
    passed = checked.where(F.col("reason").isNull())
    conflicts = (sweep(passed.select("ip_from", "ip_to", F.col("_code").alias("country")))
                 .where(F.col("countries") > 1)
                 .select(F.col("block").alias("_c_block"), F.col("ip_from").alias("_c_lo"),
                         F.col("ip_to").alias("_c_hi")))
    pieces = split_by_block(passed.select(*cols, F.col("ip_from").alias("_lo"), F.col("ip_to").alias("_hi")),
                            "_lo", "_hi")
    hit = (pieces.join(conflicts, (pieces["block"] == conflicts["_c_block"])
                       & (pieces["_lo"] <= conflicts["_c_hi"]) & (pieces["_hi"] >= conflicts["_c_lo"]))
           .select(*cols).distinct().withColumn("_overlap", F.lit(True)))
    marked = checked.join(hit, cols, "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_overlap"), F.lit("overlap"))
        .otherwise(F.col("reason")))
    return marked.where(F.col("reason").isNotNull()).select(*cols, "reason")
