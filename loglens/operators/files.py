"""Finished log files: audit before loading, and the backfill results."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loglens.functions.grammar import line_time

ROTATED_SUFFIX = ".log.1"


def log_file_audit(parsed_lines: DataFrame) -> DataFrame:
    """Per file: lines, valid, empty, repeated lines, time range, rotated copies.

    Lines reduce once to one row per line fingerprint of a file and its
    rotated copy together, with the figures of both; each file's figures and
    the number of lines that its copy shares with it follow from those rows.
    """
    t = line_time(F.col("timestamp"))
    rotated = F.col("source_file").endswith(ROTATED_SUFFIX)
    original = F.when(rotated, F.expr("substring(source_file, 1, length(source_file) - 2)")).otherwise(F.col("source_file"))

    def figures(own):
        valid = own & F.col("is_valid")
        return F.struct(F.count(F.when(own, 1)).alias("n"), F.count(F.when(valid, 1)).alias("valid"),
                        F.count(F.when(own & (F.col("line") == ""), 1)).alias("empty"),
                        F.min(F.when(valid, F.col("t"))).alias("first_time"), F.max(F.when(valid, F.col("t"))).alias("last_time"))

    both = (parsed_lines.select(original.alias("original"), rotated.alias("rotated"), "line", "is_valid", t.alias("t"))
            .groupBy("original", F.unhex(F.md5("line")).alias("m"), F.xxhash64("line").alias("x"))
            .agg(figures(~F.col("rotated")).alias("a"), figures(F.col("rotated")).alias("b")))
    copied = F.when(F.col("a.n") > 0, F.col("b.n")).otherwise(0)
    rows = both.select("original", F.explode(F.array(
        F.struct(F.lit(False).alias("rotated_copy"), F.col("a").alias("f"), F.lit(0).cast("bigint").alias("copied")),
        F.struct(F.lit(True).alias("rotated_copy"), F.col("b").alias("f"), copied.cast("bigint").alias("copied")))).alias("r"))
    name = F.when(F.col("r.rotated_copy"), F.concat("original", F.lit(".1"))).otherwise(F.col("original"))
    return (rows.where("r.f.n > 0").groupBy(name.alias("source_file"), F.col("r.rotated_copy").alias("rotated_copy"))
            .agg(F.sum("r.f.n").alias("lines"), F.sum("r.f.valid").alias("valid"), F.sum("r.f.empty").alias("empty"),
                 (F.sum("r.f.n") - F.count(F.lit(1))).alias("repeated"), F.min("r.f.first_time").alias("first_time"),
                 F.max("r.f.last_time").alias("last_time"), F.sum("r.copied").alias("copied"))
            .select("source_file", "lines", "valid", "empty", "repeated", "first_time", "last_time", "rotated_copy", "copied"))


def combined_results(endpoint_stats: DataFrame, country_counts: DataFrame) -> DataFrame:
    """Endpoint and country results in one table keyed by (result, key)."""
    api = endpoint_stats.select(F.lit("api").alias("result"), F.col("api").alias("key"), "avg", "min", "max",
                                F.lit(None).cast("bigint").alias("requests"))
    country = country_counts.select(F.lit("country").alias("result"), F.col("country").alias("key"),
                                    F.lit(None).cast("double").alias("avg"), F.lit(None).cast("bigint").alias("min"),
                                    F.lit(None).cast("bigint").alias("max"),
                                    F.col("number_of_requests").alias("requests"))
    return api.unionByName(country)
