"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are reduced
to one row per digest, sort-merge anti-joined with the index, and the digests
not yet known are appended; the index side is never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.tables import stored


def open_index(spark: SparkSession, name: str, path: str, buckets: int = 256) -> str:
    """Declare the digest index ``name`` kept at ``path``, creating it when new.

    The bucket count belongs to the stored files: reopen an index with the
    count it was created with.
    """
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, group_size BIGINT) "
              f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
              f"LOCATION '{location}'")
    return name


def folded_digest(text) -> F.Column:
    """SHA-256 of a text in UTF-8 after lower-casing A-Z only; null counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(folded.cast("binary"), 256))


def deduplicate(docs: DataFrame, index: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Mark which documents are new to ``index`` and add them to it.

    Returns one row per document: ``doc_id``, ``keep_id`` (the document that
    stands for its text), ``group_size`` (equal texts in this batch), ``kept``
    and ``digest``. Of equal new texts the largest id stays; a text that the
    index knows keeps the id stored there and all its new copies go. Rows that
    repeat id and text are told apart, so exactly one of them stays. A null id
    ranks below every other. An empty table gives an empty result. Other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.col(id_column).cast("long").alias("doc_id"), folded_digest(F.col(text_column)).alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "digests")
    best = F.max(F.struct("doc_id", "row"))
    groups = rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    known = spark.table(index).select("digest", F.col("keep_id").alias("known_id"), F.lit(True).alias("known"))
    # The decision is stored before the index grows, so later reads cannot see the batch as its own past.
    groups = stored(groups.join(known.hint("merge"), "digest", "left"), "digest-groups")
    fresh = groups.where("known IS NULL").select("digest", F.col("best.doc_id").alias("keep_id"), "group_size")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    fresh.repartition(buckets, "digest").write.insertInto(index)
    keep_id = F.when(F.col("known"), F.col("known_id")).otherwise(F.col("best.doc_id"))
    return (rows.join(groups, "digest")
            .select("doc_id", keep_id.alias("keep_id"), "group_size",
                    (F.col("known").isNull() & (F.col("row") == F.col("best.row"))).alias("kept"), "digest"))
