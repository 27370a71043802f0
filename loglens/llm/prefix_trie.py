"""How many turns conversations share: a trie of their common beginnings.

A node is a beginning that some conversation has, named by a digest of its
turns. Conversations, in the order of their ids, are dealt to shards of about
equal size. Each shard gives every digest in it a slot by a minimal perfect
hash, scatters its counts into flat arrays and adds them up towards the root,
deepest turns first. Nodes that several shards know are summed afterwards, so a
first turn that all conversations share is as cheap as any other. A
conversation longer than a shard continues in the next one; what its later
pieces add to the turns before is handed back to the piece that ends there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.tables import stored

# Keeps the nodes of a piece that continues an earlier shard apart from those of whole conversations.
_CONTINUED = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SHA256 = hashlib.sha256().hexdigest()
_TABLE = ("pid int, slot int, parent int, depth long, x long, y long, up_x long, up_y long, length long, n_convs long, "
          "conv_id long, ends string, goes_on long")


class PerfectHash:
    """Maps distinct 64-bit keys to the slots 0, 1, ... without gaps or collisions.

    Keys that are alone in their bucket take the next free slot there; the
    others are dealt again, on the next level, with another multiplier.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.size = [], 0
        while len(keys):
            buckets = self._buckets(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(buckets, minlength=2 * len(keys)) == 1
            self.levels.append((len(alone), np.where(alone, self.size + np.cumsum(alone) - 1, -1)))
            self.size += int(alone.sum())
            keys = keys[~alone[buckets]]

    @staticmethod
    def _buckets(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * level * 0x94D049BB133111EB & (1 << 64) - 1)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not among the first ones gets any slot or -1."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, slots) in enumerate(self.levels):
            found[left] = slots[self._buckets(keys[left], level, size)]
            left = left[found[left] < 0]
        return found


def node_slots(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A slot for each different digest (x, y); slots are checked, and keys mixed anew should two digests share one."""
    for factor in range(1, 1 << 62, 2):
        keys = x + y * np.uint64(factor)
        slots = (table := PerfectHash(np.unique(keys))).slots(keys)
        held_x, held_y = np.empty(table.size, np.uint64), np.empty(table.size, np.uint64)
        held_x[slots], held_y[slots] = x, y
        if (held_x[slots] == x).all() and (held_y[slots] == y).all():
            return slots
    raise AssertionError("unreachable")


def add_to_parents(values: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> None:
    """Add each node's ``values`` (node, value) to its parent's, deepest nodes first."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        inner = level[parent[level] >= 0]
        np.add.at(values, parent[inner], values[inner])


def _node_table(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard, with the conversations in it that pass through them or end there."""
    rows = rows.sort_values(["conv_id", "depth"], ignore_index=True)
    conv, depth = rows["conv_id"].to_numpy(), rows["depth"].to_numpy()
    first = np.r_[True, conv[1:] != conv[:-1]]
    start = np.flatnonzero(first)[np.cumsum(first) - 1]
    digests, before = [], []
    for own, carried in (("x", "x_in"), ("y", "y_in")):
        own, carried = rows[own].to_numpy().view(np.uint64), rows[carried].to_numpy().view(np.uint64)
        running = np.bitwise_xor.accumulate(own)
        digests.append(running ^ running[start] ^ own[start] ^ carried)
        before.append(digests[-1] ^ own)
    continued = (start == 0) & (depth[0] > 0)
    slots = node_slots(np.where(continued, digests[0] ^ _CONTINUED, digests[0]), digests[1])
    size = int(slots.max()) + 1
    at = np.empty(size, np.int64)
    at[slots[::-1]] = np.arange(len(slots))[::-1]
    parent = np.where(first[at], -1, slots[at - 1])
    last = np.flatnonzero(np.r_[first[1:], True])
    counts = np.bincount(slots[last], minlength=size)[:, None]
    add_to_parents(counts, parent, depth[at])
    more = rows["more"].to_numpy(bool)[last]
    on, over = last[more], last[~more]
    ends = pd.Series(conv[over].astype(str), dtype=object).groupby(slots[over]).agg(",".join)
    return pd.DataFrame({
        "pid": rows["pid"].iloc[0], "slot": np.arange(size), "parent": parent, "depth": depth[at],
        "x": digests[0][at].view(np.int64), "y": digests[1][at].view(np.int64), "up_x": before[0][at].view(np.int64),
        "up_y": before[1][at].view(np.int64), "length": rows["length"].to_numpy()[at], "n_convs": counts[:, 0],
        "conv_id": conv[at], "goes_on": pd.Series(conv[on], slots[on], "Int64").reindex(np.arange(size)), "ends": ends.reindex(np.arange(size)).astype(object).where(lambda s: s.notna(), None)})


def _subtree_sums(table: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
    """Sums over the subtrees of one shard's nodes; ``own`` holds what single nodes add."""
    table = table.sort_values("slot", ignore_index=True)
    sums = np.zeros((len(table), 2), np.int64)
    np.add.at(sums, own["slot"].to_numpy(np.int64), own[["leaves", "saved"]].to_numpy(np.int64))
    add_to_parents(sums, table["parent"].to_numpy(), table["depth"].to_numpy())
    kept = sums.any(axis=1)
    return pd.DataFrame({"x": table["x"][kept], "y": table["y"][kept], "n_leaves": sums[kept, 0], "saved": sums[kept, 1]})


def _numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the rows of each conversation within a sorted partition from 0."""
    pid, last, seen = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if len(batch):
            conv = batch["conv_id"].to_numpy()
            first = np.r_[conv[0] != last, conv[1:] != conv[:-1]]
            place = np.arange(len(conv))
            start = np.maximum.accumulate(np.where(first, place, -seen))
            last, seen = conv[-1], int(place[-1] - start[-1] + 1)
            yield batch.assign(pid=pid, place=place - start)


def _end_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the joined ids of each node, whose parts follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for x, y, ends in zip(batch["x"], batch["y"], batch["ends"]):
            if node != (x, y):
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x, y), hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pd.DataFrame(done, columns=["x", "y", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["x", "y", "ends_sha256"])


def _shards(turns: DataFrame, conversations: DataFrame | None, shard_turns: int) -> tuple[DataFrame, DataFrame]:
    """All turns, and a row for the beginning of each conversation, dealt to shards; and the conversations cut by that."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"),
        F.substring(role, 1, 100).alias("role"), F.substring(text, 1, 100).alias("start"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("length"))
    rows = stored(rows, "turns")
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")))
    begun = ids.distinct().select("conv_id", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("a"),
                                  F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("length"))
    order = ["conv_id", "kind", "turn", "role", "start", "a", "b"]
    count = rows.count()
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(count // shard_turns, min(tasks, count // 1000)) + 1
    dealt = (rows.unionByName(begun, allowMissingColumns=True).repartitionByRange(shards, *order)
             .sortWithinPartitions(*order).select("conv_id", "a", "b", "length")
             .mapInPandas(_numbered, "conv_id long, a long, b long, length long, pid int, place long"))
    dealt = stored(dealt, "turn-shards")
    # Only the last conversation of a shard can go on in the next, so there are fewer cuts than shards.
    pieces = Window.partitionBy("conv_id").orderBy("pid")
    earlier = pieces.rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("conv_id", "pid").agg(F.count(F.lit(1)).alias("n"))
    cuts = stored(sizes.select("conv_id", "pid", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                               F.lead("pid").over(pieces).isNotNull().alias("more")).where("before > 0 OR more"), "cuts")
    depth = F.col("place") + F.coalesce("before", F.lit(0))
    digest = lambda lane: F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64(lane, "depth"))
    placed = lambda df, how: (df.join(cuts, ["conv_id", "pid"], how).withColumn("depth", depth)
                              .withColumns({"x": digest("a"), "y": digest("b")}).drop("a", "b", "place", "before"))
    carried = placed(dealt, "inner").groupBy("conv_id", "pid").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    carried = stored(carried.select("conv_id", "pid", F.bit_xor("x").over(earlier).alias("x_in"),
                                    F.bit_xor("y").over(earlier).alias("y_in")), "carried")
    members = placed(dealt, "left").join(carried, ["conv_id", "pid"], "left").fillna(0, ["x_in", "y_in"]).fillna(False, ["more"])
    return members, cuts


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 100_000) -> DataFrame:
    """One row per different beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read.
    Turns are ordered by ``turn``, null first; rows of the same turn follow by
    role and text (their first 100 characters, then a digest), and repeated
    rows count each time. A null role or text is empty, rows without
    ``conv_id`` are left out. ``conversations`` may name further ``conv_id``
    that have no turns. Without any conversation there are no rows.

    Returns ``conv_id`` (the smallest one with this beginning), ``depth``
    (turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (longest beginnings below or here), ``saved_tokens`` (characters that need
    not be processed again when each shared turn below or here is cached) and
    ``ends_sha256`` (of the ids that end here, in order).
    """
    members, cuts = _shards(turns, conversations, shard_turns)
    table = stored(members.groupBy("pid").applyInPandas(_node_table, _TABLE), "node-table")
    held_by = F.min(F.struct("conv_id", "pid", "slot", "depth", "length", "up_x", "up_y")).alias("held")
    nodes = table.groupBy("x", "y").agg(F.sum("n_convs").alias("n_convs"), held_by).select("x", "y", "n_convs", "held.*")
    nodes = stored(nodes, "nodes")
    inner = nodes.where("depth > 0").groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y"))
    nodes = stored(nodes.join(inner.agg(F.count(F.lit(1)).alias("n_children")), ["x", "y"], "left").fillna(0, ["n_children"]),
                   "nodes")
    own = nodes.select("pid", "slot", "conv_id", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("length")).alias("saved"))
    # What the later pieces of a cut conversation add belongs to the turns before, too.
    sums = own.groupBy("conv_id", "pid").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("pid")).rowsBetween(Window.unboundedPreceding, -1)
    handed = cuts.join(sums, ["conv_id", "pid"], "left").select(
        F.col("conv_id").alias("goes_on"), "pid", F.sum("leaves").over(later).alias("leaves"), F.sum("saved").over(later).alias("saved"))
    handed = table.where("goes_on IS NOT NULL").select("pid", "slot", "goes_on").join(handed, ["pid", "goes_on"]).fillna(0)
    own = own.select("pid", "slot", "leaves", "saved").unionByName(handed.drop("goes_on"))
    below = (table.select("pid", "slot", "parent", "depth", "x", "y").groupBy("pid").cogroup(own.groupBy("pid"))
             .applyInPandas(_subtree_sums, "x long, y long, n_leaves long, saved long"))
    below = below.groupBy("x", "y").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = (table.where("ends IS NOT NULL").select("x", "y", "pid", "conv_id", "ends").repartition("x", "y")
            .sortWithinPartitions("x", "y", "pid", "conv_id").mapInPandas(_end_hashes, "x long, y long, ends_sha256 string"))
    parents = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"),
                           F.lit(True).alias("below"))
    return (nodes.withColumn("below", F.when(F.col("depth") > 0, True)).join(parents, ["up_x", "up_y", "below"], "left")
            .join(below, ["x", "y"]).join(ends, ["x", "y"], "left").fillna(_EMPTY_SHA256, ["ends_sha256"])
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
