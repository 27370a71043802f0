"""Near-duplicate documents by HyperMinHash.

A document is its set of word shingles. The set is dealt into buckets, and of
each bucket's smallest hash only the count of leading zeros and a few
mantissa bits are stored. Documents that agree on all registers of a band are
candidates. Candidates whose Jaccard similarity, estimated from the registers
and corrected for chance collisions, may reach the threshold are compared on
their full sets.

Groups of any size are cut into shards, and a task compares one pair of
shards and returns which rows hang together, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.rolling import mix64, word_hashes
from loglens.llm.tables import complete_groups, small_side, stored

BANDS, BAND_REGISTERS = 32, 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# Chance that registers of unrelated sets agree: about 0.17 of one mantissa step.
_COLLISION = 0.17 / (1 << MANTISSA_BITS)
# Standard deviations by which an estimate may fall short of the threshold.
_MARGIN = 5.0
SHARD = 400
# Odd factor that gives each word of a shingle its place.
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_PLACES = mix64(np.arange(1, BAND_REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_SALTS = mix64(np.arange(100, BANDS + 100, dtype=np.uint64))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run, one without words none.

    Words end at spaces and ASCII control white space; A-Z count as a-z.
    """
    tokens, _ = word_hashes(np.frombuffer(text.encode(), np.uint8))
    if not len(tokens):
        return tokens
    run = min(words, len(tokens))
    total = tokens[:len(tokens) - run + 1] + np.uint64(run)
    for i in range(1, run):
        total *= _FACTOR
        total += tokens[i:len(tokens) - run + 1 + i]
    # On the few hundred hashes of a text, sorting takes a fraction of the time of np.unique, which builds a hash table first.
    hashes = np.sort(mix64(total))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def registers(hashes: np.ndarray) -> np.ndarray:
    """The compressed sketch of a set: 0 for an empty bucket, else leading zeros and mantissa of its least hash."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, (hashes % np.uint64(REGISTERS)).astype(np.int64), mix64(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
    mantissa, exponent = np.frexp((least >> np.uint64(11)).astype(float))
    packed = ((53 - exponent) << MANTISSA_BITS) + ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64) + 1
    return np.where(least == np.iinfo(np.uint64).max, 0, packed).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key per band that holds a non-empty register."""
    parts = sketch.reshape(BANDS, BAND_REGISTERS).astype(np.uint64)
    total = mix64((parts * _PLACES).sum(axis=1) + _BAND_SALTS)
    return total[parts.any(axis=1)].view(np.int64)


def may_be_similar(sketches: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of ``sketches`` (rows) may reach ``similarity`` by the collision-corrected estimate."""
    links = np.empty((len(sketches), len(sketches)), bool)
    filled = sketches > 0
    for i, row in enumerate(sketches):
        seen = filled | filled[i]
        union = np.maximum(seen.sum(axis=1), 1)
        estimate = (((sketches == row) & seen).sum(axis=1) / union - _COLLISION) / (1 - _COLLISION)
        links[i] = estimate >= similarity - _MARGIN * np.sqrt(similarity * (1 - similarity) / union)
    return links


def are_similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets share at least ``percent`` hundredths of their union, exactly."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.diff(column, prepend=-1) != 0) - 1
    common = np.zeros((len(sets), len(sets)), np.int64)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:b], column[a:b] - low] = 1
        common += (table @ table.T).astype(np.int64)
    return common * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])


def star_edges(rows: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join every row to the smallest one that it reaches through ``links``."""
    first = np.full(len(rows), -1)
    order = np.argsort(rows, kind="stable")
    for start in order:
        if first[start] >= 0:
            continue
        reached = np.zeros(len(rows), bool)
        reached[start] = True
        front = np.array([start])
        while len(front):
            fresh = links[front].any(axis=0) & ~reached
            reached |= fresh
            front = np.flatnonzero(fresh)
        first[reached] = start
    other = first != np.arange(len(rows))
    return rows[other], rows[first[other]]


def _compared(tasks: DataFrame, column: str, links) -> DataFrame:
    """Edges (``a``, ``b``) between the rows of each task that ``links`` joins, found on the values of ``column``."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in complete_groups(batches, "task"):
            task, rows, values = groups["task"].to_numpy(), groups["row"].to_numpy(), groups[column].to_numpy()
            cuts = np.flatnonzero(np.diff(task)) + 1
            left, right = [], []
            for low, high in zip(np.r_[0, cuts], np.r_[cuts, len(task)]):
                if high - low > 1:
                    a, b = star_edges(rows[low:high], links(values[low:high]))
                    left.append(a)
                    right.append(b)
            if left:
                yield pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})

    return (tasks.select("task", "row", column).repartition("task").sortWithinPartitions("task")
            .mapInPandas(compare, "a long, b long"))


def _linked(members: DataFrame, values: DataFrame, column: str, links) -> DataFrame:
    """Edges that join all rows of a group which hang together through ``links`` between their values.

    ``members`` (``row``, ``group``) may name a row in several groups, ``values``
    has its ``column`` once. Shards of a group are compared on their own first,
    each with three rows that all of them share; that joins most of a large
    group. What is still apart from its largest part is then compared with all
    of the group, so values are copied by the number of such rows and not by
    the size of the group.
    """
    def every(count: str):
        return F.sequence(F.lit(0), F.col(count) - 1)

    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("shards"), F.array(
        F.min("row"), F.max("row"), F.min_by("row", F.xxhash64("row"))).alias("guides"))
    dealt = members.join(sizes, "group").withColumn("shard", F.pmod(F.xxhash64("row", F.lit(3)), F.col("shards")).cast("int"))
    at = F.when(F.array_contains("guides", F.col("row")), every("shards")).otherwise(F.array("shard"))
    alone = dealt.select("row", "group", F.explode(at).alias("at")).select("row", F.xxhash64("group", "at").alias("task"))
    found = stored(_compared(alone.join(values, "row"), column, links), "shard-links")
    large = stored(dealt.where("shards > 1").select("row", "group", "shards", "shard"), "large-groups")
    if large.isEmpty():
        return found

    parts = connected_components(found).withColumnRenamed("node", "row")
    large = stored(large.join(parts, "row", "left").withColumn("component", F.coalesce("component", "row")), "shard-parts")
    main = (large.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                  (F.sum("n") - F.max("n")).alias("apart")).where("apart > 0")
            .select("group", "main", F.ceil(F.col("apart") / SHARD).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("row", F.lit(4)), F.col("chunks")).cast("int")
    own = F.transform(every("chunks"), lambda c: F.struct(F.col("shard").alias("shard"), c.alias("chunk")))
    others = F.transform(every("shards"), lambda i: F.struct(i.alias("shard"), F.col("chunk").alias("chunk")))
    left = (large.join(main, "group").withColumn("chunk", chunk)
            .select("row", "group", F.explode(F.when(F.col("component") == F.col("main"), own).otherwise(
                F.array_union(own, others))).alias("at"))
            .select("row", F.xxhash64("group", "at.shard", "at.chunk").alias("task")))
    return found.unionByName(_compared(left.join(values, "row"), column, links))


def near_copy_groups(numbered: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are connected by similarities of ``percent`` hundredths or more.

    ``numbered`` has ``row`` (unique long), ``doc_id`` and ``text`` and is read
    more than once, so it should be a stored table. Returns one row per
    document: ``row``, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``stays``, true for exactly one document of
    each group, the one of the smallest id, or of the smallest row among equal
    ids. A text without words, or null, is alone in its group. Null ids rank
    below all others. An empty table gives an empty result.
    """
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, text in zip(batch["row"], batch["text"]):
                hashes = shingles(text, words)
                if len(hashes):
                    kept = registers(hashes)
                    whole = mix64(np.array([np.bitwise_xor.reduce(hashes), np.add.reduce(mix64(hashes))], np.uint64)).view(np.int64)
                    found.append((row, len(hashes), whole[0], whole[1], kept.tobytes(), band_keys(kept)))
                else:
                    found.append((row, 0, row, 0, b"", np.empty(0, np.int64)))
            yield pd.DataFrame(found, columns=["row", "n_shingles", "h1", "h2", "sketch", "bands"])

    texts = numbered.select("row", F.coalesce("text", F.lit("")).alias("text"))
    sketches = stored(texts.mapInPandas(sketch, "row long, n_shingles long, h1 long, h2 long, sketch binary, bands array<long>"), "sketches")
    # Equal sets are one class; only its first row is compared with others.
    alike = ["n_shingles", "h1", "h2"]
    classes = stored(sketches.groupBy(*alike).agg(F.min("row").alias("class")), "classes")
    firsts = sketches.join(classes, alike).where("row = class AND n_shingles > 0")
    banded = stored(firsts.select("row", F.explode("bands").alias("band")), "bands")
    groups = (banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("row")).alias("who")).where("n > 1")
              # Copies meet in many bands; the same members are compared once.
              .groupBy("n", "who").agg(F.min("band").alias("band")).select("band"))
    candidates = stored(banded.join(groups, "band").select("row", F.col("band").alias("group")), "candidates")
    near = _linked(candidates, sketches.select("row", "sketch"), "sketch", lambda values: may_be_similar(
        np.frombuffer(b"".join(values), np.uint16).reshape(len(values), REGISTERS), percent / 100))
    clusters = connected_components(near).select(F.col("node").alias("row"), F.col("component").alias("group"))

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "group": batch["group"],
                                "hashes": [shingles(text, words).tobytes() for text in batch["text"]]})

    sets = stored(texts.join(small_side(stored(clusters, "clusters")), "row").mapInPandas(full_sets, "row long, group long, hashes binary"), "sets")
    confirmed = _linked(sets.select("row", "group"), sets.select("row", "hashes"), "hashes", lambda values: are_similar(
        [np.frombuffer(value, np.uint64) for value in values], percent))
    linked = connected_components(confirmed).select(F.col("node").alias("class"), F.col("component"))
    labels = classes.join(linked, "class", "left").select(*alike, F.coalesce("component", "class").alias("component"))
    placed = stored(sketches.select("row", *alike).join(labels, alike).join(numbered.select("row", "doc_id"), "row")
                    .select("row", "doc_id", "n_shingles", "component"), "placed")
    heads = placed.groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("head"), F.min("doc_id").alias("component_id"))
    return placed.join(heads, "component").select("row", "doc_id", "n_shingles", "component_id",
                                                  (F.col("row") == F.col("head.row")).alias("stays"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Keep one document of every group of near copies; the columns of ``docs`` stay as they are."""
    columns = docs.columns
    numbered = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"),
                                  F.monotonically_increasing_id().alias("row")), "numbered")
    groups = near_copy_groups(numbered.select("row", F.col("doc").getField(id_column).alias("doc_id"),
                                              F.col("doc").getField(text_column).alias("text")), words, percent)
    dropped = stored(groups.where("NOT stays").select("row"), "dropped")
    return numbered.join(dropped, "row", "left_anti").select("doc.*")
