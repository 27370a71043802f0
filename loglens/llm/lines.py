"""Removing repeated passages of lines: overlapping windows of three lines.

Every run of three consecutive lines is hashed. Where the same window stands
in several places of the corpus, the first place keeps it and the lines of
the later ones go; overlapping windows merge into one removed passage. A
document of fewer lines is one window as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import stored

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop every line covered by a three-line window that occurs earlier in the corpus.

    "Earlier" is by document id, then by place in the text; windows are judged
    on the input. Lines end at a line feed and are compared without white
    space at their ends. A window of blank lines never counts. A document of
    fewer than three lines is a window of its own and equals only documents of
    the same lines. Empty and null texts come back unchanged. Of documents that repeat an id, the one read first comes first; null ids come
    first. Returns the columns of ``docs`` with the text cleaned, followed by
    ``n_lines`` and ``n_removed`` (long), which replace columns of those names.
    """
    columns = docs.columns
    numbered = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"),
                                  F.monotonically_increasing_id().alias("row")), "lines")
    text = F.col("doc").getField(text_column)
    lines = F.split(text, "\n", -1)
    trimmed = F.transform(lines, lambda line: F.regexp_replace(line, r"^\s+|\s+$", ""))
    windows = (numbered.where(text.isNotNull())
               .select(F.col("doc").getField(id_column).alias("id"), "row", trimmed.alias("lines"))
               .select("id", "row", F.posexplode(F.transform(
                   F.sequence(F.lit(1), F.greatest(F.size("lines") - (WINDOW - 1), F.lit(1))),
                   lambda i: F.slice("lines", i, F.lit(WINDOW)))).alias("at", "window"))
               .where(F.array_join("window", "") != "")
               .select("id", "row", "at", F.xxhash64("window").alias("h1"), F.xxhash64(F.lit(1), "window").alias("h2")))
    windows = stored(windows, "line-windows")
    place = F.struct("id", "row", "at")
    first = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    later = windows.join(first, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    covered = (later.groupBy("row").agg(F.collect_set("at").alias("starts"))
               .select("row", F.array_distinct(F.flatten(F.transform(
                   "starts", lambda at: F.sequence(at, at + (WINDOW - 1))))).alias("covered")))
    marked = numbered.join(covered, "row", "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered"))
    cleaned = F.when(F.col("covered").isNull(), text).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    fields = [(cleaned if c == text_column else F.col("doc").getField(c)).alias(c)
              for c in columns if c not in ("n_lines", "n_removed")]
    return marked.select(*fields, F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                         F.when(F.col("covered").isNull(), 0).otherwise(F.least(F.size("covered"), F.size(lines))).cast("long").alias("n_removed"))
