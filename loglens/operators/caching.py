"""What a short-lived cache of responses would save."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from loglens.operators.endpoint_stats import endpoint_template


def cache_savings(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """Hits and saved response time per endpoint template, if each endpoint's response were kept for ``seconds``.

    ``requests`` holds api, line_time and duration. A response is stored when
    none is held or the held one is older than ``seconds``; a hit does not
    prolong it. Of requests at the same time the slowest comes first.

    Whether a response is stored depends on the one before, so an endpoint's
    times are walked through in order. Requests are first added up per
    endpoint and time; lines are timed in seconds, so however busy an endpoint
    is, its walk has at most 86,400 steps a day, and a task holds one batch
    of them.
    """
    lasting = seconds * 1_000_000

    def mark_stored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_api, expires = None, 0
        for batch in batches:
            apis, times = batch["api"].to_numpy(), batch["at"].to_numpy()
            stored = np.zeros(len(batch), bool)
            starts = np.flatnonzero(np.r_[True, apis[1:] != apis[:-1]]) if len(batch) else []
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                step = start
                if apis[start] == held_api:
                    step += np.searchsorted(times[start:end], expires, side="right")
                while step < end:
                    stored[step], expires = True, times[step] + lasting
                    step += np.searchsorted(times[step:end], expires, side="right")
                held_api = apis[start]
            yield batch.assign(stored=stored)

    exact = F.coalesce("duration", F.lit(0)).cast("decimal(20,0)")
    moments = requests.where("line_time IS NOT NULL").groupBy("api", F.unix_micros("line_time").alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact).cast("double").alias("all_ms"),
        (F.sum(exact) - F.max(exact)).cast("double").alias("rest_ms"))
    walked = moments.repartition("api").sortWithinPartitions("api", "at").mapInPandas(
        mark_stored, "api string, at long, n long, all_ms double, rest_ms double, stored boolean")
    hits = F.sum(F.col("n") - F.col("stored").cast("int"))
    return walked.groupBy(endpoint_template(F.col("api")).alias("template")).agg(
        F.sum("n").alias("requests"), hits.alias("hits"), (100 * hits / F.sum("n")).alias("hit_share"),
        F.sum(F.when(F.col("stored"), F.col("rest_ms")).otherwise(F.col("all_ms"))).alias("saved_ms"))
