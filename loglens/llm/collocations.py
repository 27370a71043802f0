"""Phrases whose words keep together, mined relationally (SETM).

The corpus becomes a stored relation of occurrences, sorted by place: first of
words, then of phrases of two words, and so on. Joining a relation with itself
at the next place gives the occurrences one word longer; they are counted over
the whole corpus, and only those of frequent phrases are extended again.

Occurrences stay with the block of text they come from. Between two lengths
only one row per block and different phrase travels, so a phrase that fills a
third of the corpus is no heavier than any other.

Most pairs of frequent words are rare. Before pairs become rows, each block
adds its counts to numbered slots, where different phrases may meet. A phrase
in a slot that stays below the threshold is rare for certain and goes at once;
all others are counted exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.rolling import mix64
from loglens.llm.tables import small_side, stored

UNKNOWN = "und"
# Bytes of text whose occurrences form one block of the relation, and the most that one task holds back.
_BLOCK = 1 << 22
_HELD = 4 * _BLOCK
# A block is named by its task (21 bits) and number (12 bits), a phrase in it by 30 more bits.
_BLOCKS_A_TASK = 12
_NUMBERS = 30
# Slots lie in parts that are added up apart. They grow with the corpus up to 32 MB of bits; beyond that more phrases
# share a slot and fewer rare ones go early.
_PARTS = 256
_MOST_SLOTS = 1 << 28
_WORDS_A_SLOT = 8
# Parts of a language's phrases that are ranked on their own first.
_SHARES = 64
# Every mark that ends a piece becomes a full stop, a tab becomes a space.
_MARKS = bytes.maketrans(b".,;:!?\n\v\f\r\t", b".......... ")

# Two kinds of rows: the occurrences of a block (distances between sorted places, numbers), and one row per different
# phrase in it (code, n, and what it is made of).
_RELATION = "block long, steps binary, numbers binary, code long, lang string, word binary, left long, right long, n long"
_COLUMNS = [column.split()[0] for column in _RELATION.split(", ")]
# A block's joined occurrences, what each different phrase in them is made of, and its counts for each part of the slots.
_JOINED = "block long, steps binary, numbers binary, left binary, right binary, counts array<binary>"


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed; their bytes of equal weight stand together, so that the upper ones take no room."""
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), 1)


def _unpacked(packed: bytes, kind: type = np.int32) -> np.ndarray:
    weights = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(weights.T).view(kind).ravel()


def _relation(block: int, places: np.ndarray, numbers: np.ndarray, phrases: dict) -> pd.DataFrame:
    """The rows of one block; ``numbers`` says which of its phrases stands at each of the sorted places."""
    counts = np.bincount(numbers)
    rows = pd.DataFrame({"block": block, "code": (block << _NUMBERS) + np.arange(len(counts)), **phrases, "n": counts})
    occurrences = pd.DataFrame({"block": [block], "steps": [_packed(np.diff(places, prepend=0).astype(np.int32))],
                                "numbers": [_packed(numbers.astype(np.int32))]})
    whole = pd.concat([occurrences, rows.astype({name: "Int64" for name in rows if name not in ("lang", "word")})])
    return whole.reindex(columns=_COLUMNS).astype({"lang": object, "word": object})


def _words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted word occurrences of texts in one language after the other."""
    block = TaskContext.get().partitionId() << _BLOCKS_A_TASK
    last = block + (1 << _BLOCKS_A_TASK)
    held, sizes = defaultdict(list), defaultdict(int)

    def relation(lang: str) -> Iterator[pd.DataFrame]:
        nonlocal block
        # A full stop between texts keeps phrases from running over their ends.
        tokens = b".".join(held.pop(lang)).lower().translate(_MARKS).replace(b".", b" . ").split()
        del sizes[lang]
        numbers, words = pd.factorize(np.array(tokens, object))
        stop = np.flatnonzero(words == b".")
        if len(stop):
            # Stops have no row, but keep their places: phrases of two pieces are never neighbours.
            places = np.flatnonzero(numbers != stop[0])
            numbers = numbers[places]
            numbers -= numbers > stop[0]
            words = np.delete(words, stop[0])
        else:
            places = np.arange(len(numbers))
        if len(words):
            if block == last:
                raise ValueError("a task holds more text than its blocks can be numbered for; read smaller partitions")
            yield _relation(block, places, numbers, {"lang": lang, "word": words})
            block += 1

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held[lang].append(text)
            sizes[lang] += len(text)
            if sizes[lang] >= _BLOCK:
                yield from relation(lang)
            elif sum(sizes.values()) >= _HELD:
                yield from relation(max(sizes, key=sizes.get))
    for lang in list(held):
        yield from relation(lang)


def _slots(left: np.ndarray, right: np.ndarray, slots: int) -> np.ndarray:
    return (mix64(mix64(left.astype(np.uint64)) + right.astype(np.uint64)) & np.uint64(slots - 1)).astype(np.int64)


def _longer(slots: int):
    """Keep a block's occurrences of frequent phrases and merge-join them with those at the next place."""
    def join(occurrences: pd.DataFrame, frequent: pd.DataFrame) -> pd.DataFrame:
        places = np.cumsum(_unpacked(occurrences["steps"].iloc[0]))
        numbers = _unpacked(occurrences["numbers"].iloc[0])
        size = int(numbers.max()) + 1
        phrase = np.full(size, -1, np.int64)
        phrase[frequent["number"].to_numpy(np.int64)] = frequent["phrase"].to_numpy(np.int64)
        known = phrase[numbers] >= 0
        places, numbers = places[known], numbers[known].astype(np.int64)
        first = np.flatnonzero(places[1:] == places[:-1] + 1)
        if not len(first):
            return pd.DataFrame(columns=[column.split()[0] for column in _JOINED.split(", ")])
        joined, pairs = pd.factorize(numbers[first] * size + numbers[first + 1])
        left, right = phrase[pairs // size], phrase[pairs % size]
        slot = _slots(left, right, slots)
        order = np.argsort(slot)
        slot, counts = slot[order].astype(np.int32), np.bincount(joined)[order].astype(np.int32)
        width = slots // _PARTS
        cuts = np.searchsorted(slot, np.arange(_PARTS + 1) * width)
        return pd.DataFrame({
            "block": occurrences["block"], "steps": [_packed(np.diff(places[first], prepend=0).astype(np.int32))],
            "numbers": [_packed(joined.astype(np.int32))], "left": [_packed(left)], "right": [_packed(right)],
            # Distances between the sorted slots of a part, then their counts.
            "counts": [[_packed(np.concatenate([np.diff(slot[a:b], prepend=np.int32(part * width)), counts[a:b]])) if a < b else b""
                        for part, (a, b) in enumerate(zip(cuts, cuts[1:]))]]})

    return join


def _full_slots(joined: DataFrame, slots: int, least: int) -> np.ndarray:
    """One bit per slot: whether the phrases in it have ``least`` occurrences together."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for part, packed in zip(batch["part"], batch["packed"]):
                if part not in sums:
                    sums[part] = np.zeros(slots // _PARTS, np.int64)
                steps, counts = _unpacked(packed).reshape(2, -1)
                np.add.at(sums[part], np.cumsum(steps), counts)
        if sums:
            yield pd.DataFrame({"part": list(sums), "full": [np.packbits(n >= least).tobytes() for n in sums.values()]})

    counts = joined.select(F.posexplode("counts").alias("part", "packed")).where(F.octet_length("packed") > 0)
    full = np.zeros((_PARTS, slots // _PARTS // 8), np.uint8)
    for part, bits in counts.repartition("part").mapInPandas(add_up, "part int, full binary").collect():
        full[part] = np.frombuffer(bits, np.uint8)
    return full.ravel()


def _maybe_frequent(full, slots: int):
    """The rows of joined blocks, without phrases whose slots are not full."""
    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, steps, numbers, left, right in batch.itertuples(index=False):
                left, right = _unpacked(left, np.int64), _unpacked(right, np.int64)
                slot = _slots(left, right, slots)
                stay = (full.value[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)
                numbers = _unpacked(numbers)
                here = stay[numbers]
                if here.any():
                    yield _relation(block, np.cumsum(_unpacked(steps))[here], (np.cumsum(stay) - 1)[numbers[here]],
                                    {"left": left[stay], "right": right[stay]})

    return prune


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, list[DataFrame]]:
    """Word totals per language, and the frequent phrases of 1, 2, ... ``longest`` words.

    Words have ``phrase`` (their id), ``a`` (occurrences), ``lang`` and
    ``word``; longer phrases ``phrase``, ``a``, and ``left`` and ``right``,
    the ids of the phrases without their last and without their first word.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    relation = stored(texts.mapInPandas(_words, _RELATION), "occurrences", "zstd")
    totals = relation.where("n IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    words = totals.agg(F.sum("n")).first()[0] or 0
    slots = min(max(1 << (words // _WORDS_A_SLOT).bit_length(), 1 << 16), _MOST_SLOTS)
    found = []
    for size in range(1, longest + 1):
        made_of = ["lang", "word"] if size == 1 else ["left", "right"]
        phrases = relation.where("n IS NOT NULL")
        counts = phrases.groupBy(*made_of).agg(F.sum("n").alias("a")).where(F.col("a") >= least)
        # Stored, so that the ids stay and the table's size is known.
        found.append(stored(counts.withColumn("phrase", F.monotonically_increasing_id()), "frequent"))
        if size < longest:
            frequent = phrases.select("code", *made_of).join(small_side(found[-1]).drop("a"), made_of).select(
                F.shiftright("code", _NUMBERS).alias("block"), (F.col("code") % (1 << _NUMBERS)).alias("number"), "phrase")
            occurrences = relation.where("steps IS NOT NULL").select("block", "steps", "numbers")
            joined = stored(occurrences.groupBy("block").cogroup(frequent.groupBy("block"))
                            .applyInPandas(_longer(slots), _JOINED), "joined", "zstd")
            full = docs.sparkSession.sparkContext.broadcast(_full_slots(joined, slots, least))
            relation = stored(joined.drop("counts").mapInPandas(_maybe_frequent(full, slots), _RELATION), "occurrences", "zstd")
    return totals, found


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words occur together most beyond chance.

    ``docs`` needs ``text`` and ``lang``; other columns are not read. ASCII
    letters are lower-cased; pieces end at ``.,;:!?`` and line ends, words at
    spaces and tabs. Candidates are phrases of two to ``longest`` words with
    ``a`` >= ``least`` occurrences inside pieces. Each cut in two parts that
    occur ``l`` and ``r`` times scores ``1000 * a * n / (l * r)``, rounded
    down, where ``n`` counts the language's words; the lowest cut counts.
    Candidates that occur only inside a longer one are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for the first ``top``
    phrases of each language. A null text is empty, a null language is
    ``und``, repeated rows count each time, and a table without frequent
    phrases gives no rows.
    """
    totals, (words, *longer) = frequent_phrases(docs, least, longest)
    # Occurrences of the first 1, 2, ... words of a phrase, and of its last 1, 2, ... words.
    known = words.select("phrase", "lang", F.col("word").cast("string").alias("words"), F.col("word").cast("string").alias("last"),
                         F.array("a").alias("heads"), F.array("a").alias("tails"))
    candidates = []
    for i, level in enumerate(longer):
        left = known.select(F.col("phrase").alias("left"), "lang", "words", "heads")
        right = known.select(F.col("phrase").alias("right"), "last", "tails")
        known = stored(level.join(left, "left").join(right, "right").select(
            "phrase", "lang", "a", F.concat_ws(" ", "words", "last").alias("words"), "last",
            F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails")), "phrases")
        alone = known
        if i + 1 < len(longer):
            # A phrase is never rarer than a longer one around it, so one more word on either side decides.
            around = longer[i + 1].select(F.explode(F.array("left", "right")).alias("phrase"), "a")
            alone = known.join(around, ["phrase", "a"], "left_anti")
        candidates.append(alone)
    union = candidates[0]
    for more in candidates[1:]:
        union = union.unionByName(more)
    exact = lambda column: column.cast("decimal(17,0)")
    cut = lambda k: F.struct(F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact(F.col("a")) * exact(F.col("n")),
                                             exact(F.element_at("heads", k)) * exact(F.element_at("tails", F.size("heads") - k)))
                             .alias("score"), k.alias("k"), F.element_at("heads", k).alias("l"),
                             F.element_at("tails", F.size("heads") - k).alias("r"))
    scored = (union.join(totals, "lang")
              .withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), F.size("heads") - 1), cut)))
              .select("lang", F.col("words").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each share of a language's phrases is cut to its first ones, so that no task ranks all of a large language.
    shares = (scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(_SHARES)))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top))
    return (shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
