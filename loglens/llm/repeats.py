"""Removing long repeated strings: merged Burrows-Wheeler transforms of text shards.

Every stretch of text that could hold a repeated string is sent to the task
of its anchor, so equal strings always meet. The anchor is the text around the
least short hash inside the strings, as much of it as all strings of the
stretch hold; what follows or precedes a common passage keeps its places apart.
There the stretches form shards. Each shard has its Burrows-Wheeler
transform; the transforms are merged by refining their interleaving round by
round, one symbol deeper each time, without sorting the suffixes again. The
round in which two neighbours part is their common prefix, and intervals that
are still together at the full length are the repeated strings.

A symbol is a block of bytes a quarter of the wanted length, so four rounds
decide whether strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.rolling import RangeHasher
from loglens.llm.tables import block_count, complete_groups

ROUNDS = 4
# Bytes of the hashed strings from which anchors are chosen, and the number of ranges for their place inside a string.
_GRAM = 24
_RANGES = 4
# Bytes of text handled at once. Longer texts are read in parts that overlap, so no string is lost.
_PART = 1 << 17
_PLACE = np.uint64((1 << 20) - 1)
# Bytes of stretches merged together, and the number of shards they form.
_MERGED = 800_000
_SHARDS = 8


class Stretches:
    """The parts of a text in which all strings of ``length`` bytes have the same anchor.

    ``start`` and ``end`` bound the places where such strings begin, ``anchor``
    is the anchor's hash and ``content`` the hash of the whole part.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int):
        self.hasher = RangeHasher(data)
        span = length - _GRAM + 1
        order = self.hasher.windows(_GRAM)
        order &= ~_PLACE
        order |= np.arange(len(order), dtype=np.uint64)
        rows = -(-len(order) // span)
        padded = np.full(rows * span, np.iinfo(np.uint64).max, np.uint64)
        padded[:len(order)] = order
        table = padded.reshape(rows, span)
        ahead = np.minimum.accumulate(table, axis=1).ravel()
        behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(data) - length + 1
        chosen = (np.minimum(behind[:count], ahead[span - 1:span - 1 + count]) & _PLACE).astype(np.int64)
        # Strings that would run over the end of a text are none.
        for end in ends[:-1]:
            chosen[max(end - length + 1, 0):end] = -1
        # Strings whose least hash lies in the same range of places share all but a quarter of their bytes.
        bounds = np.arange(_RANGES + 1) * span // _RANGES
        part = np.searchsorted(bounds, chosen - np.arange(count), side="right") - 1
        edges = np.flatnonzero(np.diff(np.where(chosen < 0, -1, chosen * _RANGES + part), prepend=-1, append=-1))
        inside = chosen[edges[:-1]] >= 0
        self.start, self.end = edges[:-1][inside], edges[1:][inside]
        place, part = chosen[self.start], part[self.start]
        self.anchor = self.hasher.ranges(place - bounds[part], place - bounds[part + 1] + 1 + length).view(np.int64)
        self.content = self.hasher.ranges(self.start, self.end + length - 1).view(np.int64)

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Anchor and content of every stretch, without the arrays behind them."""
        return self.anchor, self.content


def joined(texts: list[bytes], length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts joined to parts of about ``_PART`` bytes that hold each string of ``length`` bytes once.

    Yields the number of the first text, the offset in it, the bytes and the
    ends of the texts in them. Parts without such a string are left out.
    """
    held, first, size = [], 0, 0
    for i, text in enumerate([*texts, b"\0" * _PART]):
        if held and size + len(text) > _PART:
            if size >= length:
                whole, ends = np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(t) for t in held])
                for at in range(0, size - length + 1, _PART) if len(held) == 1 else (0,):
                    part = whole[at:at + _PART + length - 1] if len(held) == 1 else whole
                    yield first, at, part, ends
            held, size = [], 0
        if not held:
            first = i
        held.append(text)
        size += len(text)


class Shard:
    """Suffixes of several strings in sorted order, with the symbol before each of them."""

    def __init__(self, places: np.ndarray, before: np.ndarray):
        self.places, self.before = places, before


def _by_symbol(symbols: np.ndarray) -> np.ndarray:
    """The stable order of small numbers, by two passes over 16 bits each."""
    order = np.argsort((symbols & 0xFFFF).astype(np.uint16), kind="stable")
    return order[np.argsort((symbols >> 16).astype(np.uint16)[order], kind="stable")]


def transform(places: np.ndarray, before: np.ndarray, previous: np.ndarray, rounds: int) -> Shard:
    """The Burrows-Wheeler transform of one shard, its suffixes sorted by their first ``rounds`` symbols.

    ``before`` holds the symbol in front of every suffix, ``previous`` the
    position of the suffix that starts with it.
    """
    order = np.arange(len(places))
    for _ in range(rounds):
        order = previous[order][_by_symbol(before[order])]
    return Shard(places[order], before[order])


def merge(shards: list[Shard], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms: the suffixes in common order, and the common prefix of each with the one before it.

    The interleaving starts as one shard after another. Each round reads the
    transforms in the present interleaving and deals them out by symbol, which
    sorts one symbol deeper. Prefixes are in symbols and at most ``rounds``.
    """
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s.places) for s in shards])
    before = np.concatenate([s.before for s in shards])
    group = np.zeros(len(source), np.int64)
    common = np.full(len(source), rounds)
    for depth in range(rounds):
        symbols = np.empty_like(before)
        symbols[np.argsort(source, kind="stable")] = before
        order = _by_symbol(symbols)
        source, symbols, group = source[order], symbols[order], group[order]
        parted = np.ones(len(source), bool)
        parted[1:] = (symbols[1:] != symbols[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(parted)
        common[parted & (common == rounds)] = depth
    places = np.empty(len(source), np.int64)
    places[np.argsort(source, kind="stable")] = np.concatenate([s.places for s in shards])
    return places, common


def repeated_starts(strings: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string, where in it begin strings of ``length`` bytes that occur more than once in all of them.

    ``copies`` says how often each string itself occurs.
    """
    step = length // ROUNDS
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(strings), np.uint8)
    hashes = np.concatenate([RangeHasher(data[low:low + _PART + step - 1]).windows(step)
                             for low in range(0, len(data) - step + 1, _PART)] + [np.zeros(step - 1, np.uint64)])
    offset = np.arange(len(data)) - np.repeat(ends - sizes, sizes)
    left = np.repeat(sizes, sizes) - offset
    whole = left >= step
    # Symbol 0 ends a string; suffixes shorter than a symbol begin with it.
    symbol = np.zeros(len(data), np.int64)
    symbol[whole] = np.unique(hashes[whole], return_inverse=True)[1] + 1
    # Each string is a ring: what comes before its first bytes are its last ones.
    place = np.arange(len(data))
    previous = np.where(offset >= step, place, place + np.repeat(sizes, sizes)) - step
    before = symbol[previous]
    cuts = np.unique(np.searchsorted(ends, np.linspace(0, ends[-1], _SHARDS + 1)[1:-1]))
    bounds = np.unique(np.r_[0, ends[cuts], ends[-1]])
    shards = [transform(place[a:b], before[a:b], previous[a:b] - a, ROUNDS) for a, b in zip(bounds[:-1], bounds[1:])]
    places, common = merge(shards, ROUNDS)
    interval = np.cumsum(common < ROUNDS) - 1
    owner = np.repeat(np.arange(len(strings)), sizes)
    full = left[places] >= length
    weight = np.bincount(interval[full], weights=copies[owner[places[full]]], minlength=interval[-1] + 1)
    hit = places[full & (weight[interval] > 1)]
    hit.sort()
    return np.split(offset[hit], np.searchsorted(hit, ends)[:-1])


def remove_repeats(docs: DataFrame, length: int = 400, hot: int = 1000, block_bytes: int = 8_000_000,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    Texts are compared as UTF-8 bytes, never across documents; a string that
    repeats within one document counts, and strings are judged on the input.
    ``length`` must be a multiple of four. Returns one row per document:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept``, the remaining bytes, which may cut a character in two. Null,
    empty and shorter texts lose nothing; rows that repeat id and text count as
    occurrences of each other. An empty table gives an empty result.

    Copies of a stretch within a block of documents are sent once. Anchors that
    still stand in more than ``hot`` stretches would be too much for one task: their strings are counted one by one by fingerprint instead, with
    partial counts per block of documents.
    """
    if length % ROUNDS or length <= 2 * _GRAM:
        raise ValueError("length must be a multiple of four and more than 48")
    blocks = block_count(docs, text_column, block_bytes)
    text = F.coalesce(F.col(text_column), F.lit(""))
    placed = docs.select(F.col(id_column).cast("string").alias("doc_id"), text.alias("text"),
                         F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)).alias("block"))

    def anchors(group: pd.DataFrame) -> pd.DataFrame:
        """How often each anchor occurs in a block, and in how many different stretches."""
        cuts = [Stretches(data, ends, length).found() for _, _, data, ends in joined(_encoded(group), length)]
        nothing = np.empty(0, np.int64)
        _, first, copies = np.unique(np.concatenate([nothing, *[content for _, content in cuts]]), return_index=True, return_counts=True)
        anchor, place = np.unique(np.concatenate([nothing, *[anchor for anchor, _ in cuts]])[first], return_inverse=True)
        return pd.DataFrame({"block": group["block"].iloc[0], "anchor": anchor, "kinds": np.bincount(place, minlength=len(anchor)),
                             "n": np.bincount(place, weights=copies, minlength=len(anchor)).astype(np.int64)})

    everywhere = Window.partitionBy("anchor")
    shared = (placed.groupBy("block").applyInPandas(anchors, "block long, anchor long, kinds long, n long")
              .withColumns({"n": F.sum("n").over(everywhere), "kinds": F.sum("kinds").over(everywhere)})
              .where("n > 1").drop("n"))

    def stretches(texts: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        """Distinct stretches with a shared anchor; for hot anchors distinct strings, as fingerprints."""
        found: dict[tuple[int, int], list] = {}
        singles = [np.empty((3, 0), np.int64)]
        known = np.sort(wanted["anchor"].to_numpy())
        many = np.sort(wanted["anchor"].to_numpy()[wanted["kinds"].to_numpy() > hot])
        for _, _, data, ends in joined(_encoded(texts), length) if len(known) else ():
            cut = Stretches(data, ends, length)
            for i in np.flatnonzero(_among(cut.anchor, known) & ~_among(cut.anchor, many)):
                key = cut.anchor[i], cut.content[i]
                if key in found:
                    found[key][0] += 1
                else:
                    found[key] = [1, data[cut.start[i]:cut.end[i] + length - 1].tobytes()]
            singles.append(_fingerprints(cut, _among(cut.anchor, many), length))
        anchor, mark, _ = np.concatenate(singles, axis=1)
        mark, first, n = np.unique(mark, return_index=True, return_counts=True)
        keys = np.array(list(found), np.int64).reshape(-1, 2)
        return pd.DataFrame({"block": texts["block"].iloc[0] if len(texts) else 0,
                             "anchor": np.r_[keys[:, 0], anchor[first]], "content": np.r_[keys[:, 1], mark],
                             "n": np.r_[np.array([v[0] for v in found.values()], np.int64), n],
                             "bytes": [v[1] for v in found.values()] + [None] * len(mark)})

    cut = (placed.groupBy("block").cogroup(shared.groupBy("block"))
           .applyInPandas(stretches, "block long, anchor long, content long, n long, bytes binary"))

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Repeated strings of each stretch, by merging; of the fingerprints, those that occur twice."""
        for groups in complete_groups(batches, "task"):
            counted = groups[groups["bytes"].isna()]
            twice = counted.groupby("content")["n"].transform("sum") > 1
            yield counted.loc[twice, columns[:3]].assign(starts=None)
            groups = groups[groups["bytes"].notna()]
            filled = groups["bytes"].str.len().cumsum().to_numpy() // _MERGED
            # A new bunch may only begin with a new anchor.
            first = np.diff(groups["anchor"].to_numpy(), prepend=0) != 0
            for _, group in groups.groupby(np.maximum.accumulate(np.where(first, filled, 0))):
                texts = group.groupby(["anchor", "content"], sort=False).agg(n=("n", "sum"), bytes=("bytes", "first")).reset_index()
                found = repeated_starts(texts["bytes"].tolist(), texts["n"].to_numpy(), length)
                texts["starts"] = [starts.astype("<u4").tobytes() for starts in found]
                out = group[columns[:3]].merge(texts[columns[1:]], on=columns[1:3])
                yield out[out["starts"].str.len() > 0]

    columns = ["block", "anchor", "content", "starts"]
    repeated = (cut.withColumn("task", F.when(F.col("bytes").isNull(), F.col("content")).otherwise(F.col("anchor")))
                .repartition("task").sortWithinPartitions("task", "anchor")
                .mapInPandas(decide, "block long, anchor long, content long, starts binary"))

    def removed(texts: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        starts = {(a, c): np.frombuffer(s, "<u4") for a, c, s in
                  zip(repeats["anchor"], repeats["content"], repeats["starts"]) if s is not None}
        known = np.unique(np.array([a for a, _ in starts], np.int64))
        counted = repeats[repeats["starts"].isna()]
        many, marks = np.unique(counted["anchor"].to_numpy()), np.sort(counted["content"].to_numpy())
        data = _encoded(texts)
        bounds = np.r_[0, np.cumsum([len(value) for value in data])].astype(np.int64)
        change = np.zeros(bounds[-1] + 1, np.int32)
        for first, at, part, ends in joined(data, length) if len(repeats) else ():
            cut = Stretches(part, ends, length)
            begins = [cut.start[i] + starts.get((cut.anchor[i], cut.content[i]), nothing)
                      for i in np.flatnonzero(_among(cut.anchor, known))]
            _, mark, place = _fingerprints(cut, _among(cut.anchor, many), length)
            begins = np.concatenate([*begins, place[_among(mark, marks)]]).astype(np.int64) + at + bounds[first]
            change[begins] += 1
            change[begins + length] -= 1
        gone = np.cumsum(change, dtype=np.int32)[:-1] > 0
        rows = []
        for doc_id, value, low, high in zip(texts["doc_id"], data, bounds, bounds[1:]):
            own = gone[low:high]
            spans = np.count_nonzero(own[1:] & ~own[:-1]) + int(own[:1].sum())
            rows.append((doc_id, len(value), int(own.sum()), spans, np.frombuffer(value, np.uint8)[~own].tobytes()))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    nothing = np.empty(0, np.int64)
    return (placed.groupBy("block").cogroup(repeated.groupBy("block"))
            .applyInPandas(removed, "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def _encoded(group: pd.DataFrame) -> list[bytes]:
    return [text.encode() for text in group["text"]]


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _fingerprints(cut: Stretches, chosen: np.ndarray, length: int) -> np.ndarray:
    """Anchor, fingerprint and place of every string of ``length`` bytes in the chosen stretches."""
    index = np.flatnonzero(chosen)
    sizes = cut.end[index] - cut.start[index]
    place = np.arange(int(sizes.sum())) + np.repeat(cut.start[index] - np.cumsum(sizes) + sizes, sizes)
    return np.stack([np.repeat(cut.anchor[index], sizes), cut.hasher.ranges(place, place + length).view(np.int64), place])
