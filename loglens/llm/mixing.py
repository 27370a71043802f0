"""Mixing document sources to target weights by Poisson replication.

A source whose share of the text is below its target is repeated, one above
it is thinned. Every document draws its number of copies from a Poisson
distribution whose mean is the repetition rate of its source, by inverting
the distribution function at a number hashed from the seed and the document,
so a rerun or a retried task draws the same copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import stored

# Largest mean inverted in one draw; a larger rate is the sum of several draws.
MEAN_PER_DRAW = 16.0
# Counts covered by the distribution table of one draw: beyond them less than 1e-20 of a draw with mean 16 is left.
LARGEST_COUNT = 80


def source_sizes(docs: DataFrame, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Bytes of text per source, with one more for each document, as ``mix_source`` and ``size``."""
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + 1
    return (docs.groupBy(F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("mix_source"))
            .agg(F.sum(size).cast("double").alias("size")))


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Target weights that lift small sources: each source's share raised to ``exponent``."""
    return sizes.select("mix_source", F.pow("size", F.lit(exponent)).alias("weight"))


def _distribution(mean):
    """P(count <= k) for k = 0, 1, ... of a Poisson distribution, as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("total"), F.array(F.exp(-mean)).alias("all"))

    def add(state, k):
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), (state["total"] + p).alias("total"),
                        F.concat(state["all"], F.array(state["total"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_COUNT)), start, add, lambda state: state["all"])


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 17, id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Replicate documents so that the sources' shares of text match ``weights``, in random order.

    ``weights`` has ``mix_source`` and a non-negative ``weight`` per source;
    they need not sum to one. The total amount of text stays the same on
    average. A source without a weight, or with weight 0, contributes nothing.
    A null source counts as the empty one; a null text as an empty one. Rows
    that repeat id and text draw the same number of copies. The result has the
    columns of ``docs``; an empty table gives an empty result.
    """
    columns = docs.columns
    sizes = source_sizes(docs, source_column, text_column)
    targets = sizes.join(weights.where("weight > 0"), "mix_source")
    totals = sizes.agg(F.sum("size").alias("text")).crossJoin(targets.agg(F.sum("weight").alias("weights")))
    rate = F.col("weight") / F.col("weights") * F.col("text") / F.col("size")
    draws = F.ceil(rate / MEAN_PER_DRAW)
    # Stored, so that Spark knows the table's size when it plans the join: small ones are broadcast, others shuffled.
    rates = stored(targets.crossJoin(totals).select("mix_source", draws.alias("draws"), (rate / draws).alias("mean"))
                   .select("mix_source", "draws", _distribution(F.col("mean")).alias("below")), "source-rates")

    def uniform(*parts):
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) * F.lit(2.0 ** -53)

    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    keyed = docs.select(row.alias("row"), key.alias("key"),
                        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("mix_source"))
    drawn = (keyed.join(rates, "mix_source")
             .select("row", "key", "below", F.explode(F.sequence(F.lit(1).cast("long"), F.col("draws"))).alias("draw"))
             .withColumn("u", uniform("key", "draw"))
             .withColumn("count", F.size(F.filter("below", lambda p: p <= F.col("u"))))
             .where("count > 0"))
    copies = drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"), "key", "draw")
    place = F.xxhash64(F.lit(seed + 1), "key", "draw", "copy")
    shuffled = copies.select("row", place.alias("place")).repartition("place").sortWithinPartitions("place")
    return shuffled.select("row.*")
