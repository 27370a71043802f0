"""Shared steps: run tables, document blocks and group-wise Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import BROADCAST_ROW_LIMIT, run_folder

# Bytes that a task hands to Python at once. A batch is held several times over, by Spark, Arrow and pandas.
BATCH_BYTES = 1 << 22
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside pass rows to Python in batches of about ``BATCH_BYTES``, unless the session sets its own limit."""
    if spark.conf.get(_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)


def stored(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new run folder on shared storage and read it back.

    Cuts the lineage: a lost executor never forces the steps before to run
    again, and generated row numbers stay as they were first written. Python
    steps get their rows in small batches.
    """
    path = run_folder(df.sparkSession, job)
    with small_batches(df.sparkSession):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame) -> DataFrame:
    """A stored table of a few numbers per row, sent to every task when its counted rows are few enough.

    Beyond the limit Spark chooses the join, and shuffles both sides.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROW_LIMIT else table


def block_count(docs: DataFrame, column: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` of text the documents fill."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(total / block_bytes), min(partitions, math.ceil(total / 100_000)), 1)


def complete_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``key`` so that no key is cut in two.

    Only the rows of the last key are held back between batches, so memory
    follows the batch size and the largest key.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[key].iloc[-1]
        if held and batch[key].iloc[0] == last and held[-1][key].iloc[-1] == last:
            held.append(batch)
            continue
        cut = int((batch[key].to_numpy() != last).nonzero()[0][-1]) + 1 if batch[key].iloc[0] != last else 0
        ready = [*held, batch.iloc[:cut]]
        ready = pd.concat(ready, ignore_index=True) if len(ready) > 1 else ready[0]
        if len(ready):
            yield ready
        held = [batch.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)
