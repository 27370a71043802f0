"""Addresses the range table cannot place, and an outside resolver's cache."""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from loglens.operators.geo import UNKNOWN


def ip_cache_compact(cache: DataFrame) -> DataFrame:
    """The latest answer per address; on a tie a country beats NULL, then the
    greatest country wins. NULL and 'Unknown' answers are kept."""
    order = F.struct("resolved_at", F.col("country").isNotNull(), "country")
    best = F.max_by(F.struct("country", "resolved_at"), order)
    return cache.groupBy("ip").agg(best.alias("b")).select("ip", "b.country", "b.resolved_at")


def cache_answers(cache: DataFrame) -> DataFrame:
    """Usable answers: the latest real country per address (ties: greatest)."""
    ok = cache.where(F.col("country").isNotNull() & (F.col("country") != UNKNOWN))
    return ok.groupBy("ip").agg(F.max_by("country", F.struct("resolved_at", "country")).alias("country"))


def unplaced_addresses(addresses_with_country: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct addresses placed as 'Unknown', with any cached answer."""
    unplaced = addresses_with_country.where(F.col("country") == UNKNOWN).select("ip").distinct()
    out = unplaced.join(cache_answers(cache), "ip", "left")
    return out.select("ip", "country", F.col("country").isNull().alias("needs_lookup"))


def resolve(pending: DataFrame, resolver: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """Ask ``resolver`` for each pending address exactly once.

    ``pending`` must hold distinct addresses; ``resolver`` maps a pandas
    Series of addresses to a Series of country codes (NULL or 'Unknown' for a
    failure). Calls are batched per Arrow batch inside the tasks. Returns
    ``ip, country, resolved_at`` for non-failure answers only.
    """
    def run(batches):
        for pdf in batches:
            answers = pd.Series(resolver(pdf["ip"]), index=pdf.index)
            out = pd.DataFrame({"ip": pdf["ip"], "country": answers.astype(object)})
            yield out[out["country"].notna() & (out["country"] != UNKNOWN)]
    answered = pending.select("ip").mapInPandas(run, "ip string, country string")
    return answered.withColumn("resolved_at", F.current_timestamp())
