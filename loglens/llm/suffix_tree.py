"""Scoring text with a probabilistic suffix tree.

The tree predicts the next byte from the longest context it knows. Contexts
of up to ``DEPTH`` bytes become states when they occur often enough to tell
and when their next-byte distribution diverges from that of the next shorter
context. Distributions are smoothed with those of shorter contexts, so every
text has a probability. The tree grows with the corpus: it is never held in
one place, but cut by the last bytes of its contexts, and each block of texts
gets the scores of the runs of bytes it has. A unigram score over words is
computed beside it as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.rolling import mix64, word_hashes
from loglens.llm.tables import block_count, stored

DEPTH = 5
# Contexts of so many bytes are few at any size: they are always states, and every task knows them.
SHORT = 2
# Closes every text; this byte never occurs in UTF-8.
_END = 255
_BYTE = np.uint64(8)
# A context seen once tells little about what follows. The number does not depend on the size of the corpus.
LEAST_COUNT = 2
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_PART = 1 << 20


def _last(runs: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of each run."""
    return runs & np.uint64((1 << 8 * length) - 1)


def byte_runs(texts: list[str], length: int = DEPTH + 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``length`` bytes up to each byte of each text and its closing byte, as one number, and where each text begins.

    A-Z count as a-z; before a text stand zeros.
    """
    encoded = [text.encode() for text in texts]
    before = b"\0" * (length - 1)
    data = _FOLD[np.frombuffer(b"".join(before + text + b"\xff" for text in encoded), np.uint8)]
    runs = np.zeros(len(data) - length + 1, np.uint64)
    for i in range(length):
        runs <<= _BYTE
        runs |= data[i:i + len(runs)]
    sizes = np.array([len(text) + 1 for text in encoded])
    starts = np.cumsum(sizes) - sizes
    # Runs that reach back into the text before are none of this one.
    own = np.ones(len(runs), bool)
    for i in range(1, length):
        own[(starts + np.arange(len(texts)) * (length - 1))[1:] - i] = False
    return runs[own], starts


def _chunks(texts: Iterator[str]) -> Iterator[list[str]]:
    """Lists of texts of about ``_PART`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text) + 1
        if size >= _PART:
            yield held
            held, size = [], 0
    if held:
        yield held


def _summed(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their totals, merged as they come: memory follows the distinct keys."""
    held, size = [(np.empty(0, np.uint64), np.empty(0, np.int64))], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > _PART // 2:
            held, size = [_merged(held)], 0
    return _merged(held)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, totals = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, totals = keys[order], totals[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(totals, first) if len(first) else totals


def count_runs(texts: Iterator[str], length: int = DEPTH + 1) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``length`` bytes of all texts, in order, and how often each occurs."""
    return _summed(np.unique(byte_runs(chunk, length)[0], return_counts=True) for chunk in _chunks(texts))


def count_short_runs(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The same for runs of ``SHORT`` + 1 bytes of column ``text``; there are at most 256 ** 3, far fewer in UTF-8."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, n = count_runs((text for batch in batches for text in batch["text"]), SHORT + 1)
        yield pd.DataFrame({"run": runs.astype(np.int64), "n": n})

    found = texts.mapInPandas(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas().sort_values("run")
    return found["run"].to_numpy(np.uint64), found["n"].to_numpy(np.int64)


def _after(runs: np.ndarray, n: np.ndarray, shorter: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """What the ``depth`` bytes before the last one of each run tell about it.

    ``shorter`` holds the last byte's probability after one byte less. Returns
    for each run that probability, how often the context occurs, the
    Kullback-Leibler divergence of its distribution from the shorter one's, and
    the context's number.
    """
    pairs, first, place = np.unique(_last(runs, depth + 1), return_index=True, return_inverse=True)
    own, before = np.bincount(place, weights=n, minlength=len(pairs)), shorter[first]
    contexts, of = np.unique(pairs >> _BYTE, return_inverse=True)
    total = np.bincount(of, weights=own, minlength=len(contexts))
    kinds = np.bincount(of, weights=own > 0, minlength=len(contexts))
    chance = np.where(total[of] > 0, (own + kinds[of] * before) / np.maximum(total + kinds, 1)[of], before)
    share = own / np.maximum(total, 1)[of]
    apart = np.bincount(of, weights=share * np.log(np.where(own > 0, share / before, 1)), minlength=len(contexts))
    context = of[place]
    return chance[place], total[context], apart[context], context


def run_scores(runs: np.ndarray, n: np.ndarray, short: tuple[np.ndarray, np.ndarray], least_count: int = LEAST_COUNT,
               least_divergence: float = 0.01) -> np.ndarray:
    """log10 of the probability of each run's last byte after the bytes before it.

    ``runs`` are distinct and hold every run learned from that ends in the same
    ``SHORT`` + 1 bytes before the last one; ``n`` says how often, and may be 0.
    ``short`` comes from :func:`count_short_runs`. A longer context is a state
    if it occurs ``least_count`` times and has a divergence of
    ``least_divergence`` from the next shorter one, or a longer state ends in it.
    """
    known = np.concatenate([short[0], _last(runs, SHORT + 1)])
    times = np.concatenate([short[1], np.zeros(len(runs), np.int64)])
    chance = np.full(len(known), 1 / 256)
    for depth in range(SHORT + 1):
        chance = _after(known, times, chance, depth)[0]
    chance = chance[len(short[0]):]
    levels = [(chance, None, None, None)]
    for depth in range(SHORT + 1, DEPTH + 1):
        levels.append(_after(runs, n, levels[-1][0], depth))
    best, state = chance, np.zeros(len(runs), bool)
    for longer, total, apart, context in reversed(levels[1:]):
        best = np.where(state, best, longer)
        ends_state = np.bincount(context, weights=state)[context] > 0 if len(runs) else state
        state = (total >= least_count) & ((apart >= least_divergence) | ends_state)
    return np.log10(np.where(state, best, chance))


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and how many each text has. A-Z count as a-z."""
    encoded = [text.encode() for text in texts]
    words, starts = word_hashes(np.frombuffer(b"\n".join(encoded), np.uint8))
    ends = np.cumsum([len(text) + 1 for text in encoded])
    return words, np.diff(np.searchsorted(starts, ends), prepend=0)


def score_documents(docs: DataFrame, learn_from, least_count: int = LEAST_COUNT, least_divergence: float = 0.01,
                    block_bytes: int = 12_000_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document with a suffix tree and a word unigram model, both learned from some of the documents.

    ``learn_from`` is a condition that chooses the documents to learn from; a
    null counts as false. Tokens are words in lower case (A-Z only) and one end
    per document. Returns one row per document: ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens seen while learning), ``train_tokens``,
    ``base_score`` (sum of log10 of the additively smoothed token shares, 0.1
    per token kind and one unseen kind) and ``score`` (log10 of the tree's
    probability of the text). Null and empty texts are the end alone. Rows with
    repeated or null ids are scored each on its own. When nothing is left to
    learn from, every token is unknown and every byte equally likely.
    """
    blocks = block_count(docs, text_column, block_bytes)
    ranges = -(-blocks // 4)
    placed = docs.select(F.col(id_column).cast("string").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                         F.coalesce(learn_from, F.lit(False)).alias("learned"),
                         F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)).alias("block"))
    short = docs.sparkSession.sparkContext.broadcast(count_short_runs(placed.where("learned").select("text")))

    def cut(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An order that brings keys of the same hash range together, and where each range begins and ends."""
        part = (mix64(keys) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        return order, np.searchsorted(part[order], np.arange(ranges + 1, dtype=np.uint64))

    def tree_range(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Runs whose contexts end alike are judged together.
        return cut(_last(runs >> _BYTE, SHORT + 1))

    def vocabulary(group: pd.DataFrame) -> pd.DataFrame:
        """The distinct words and runs of a block and how often they occur in texts to learn from, cut by hash range."""
        learned = group["learned"].to_numpy(bool)
        taught, others = group["text"][learned], group["text"][~learned]
        none = lambda counted: (counted[0], counted[1] * 0)
        count_words = lambda texts: _summed(np.unique(_tokens(chunk)[0], return_counts=True) for chunk in _chunks(texts))
        words, n = _summed([count_words(taught), none(count_words(others))])
        n = n.astype("<i8")
        cuts = np.searchsorted(words >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64) * np.uint64(1 << 32) // np.uint64(ranges))
        runs, times = _summed([count_runs(taught), none(count_runs(others))])
        order, bounds = tree_range(runs)
        runs, times = runs[order], times[order].astype("<u4")
        filled = np.flatnonzero(np.diff(cuts) + np.diff(bounds))
        return pd.DataFrame({"block": group["block"].iloc[0], "range": filled,
                             "words": [words[cuts[i]:cuts[i + 1]].tobytes() for i in filled],
                             "n": [n[cuts[i]:cuts[i + 1]].tobytes() for i in filled],
                             "runs": [runs[bounds[i]:bounds[i + 1]].tobytes() for i in filled],
                             "times": [times[bounds[i]:bounds[i + 1]].tobytes() for i in filled]})

    def totals(group: pd.DataFrame) -> pd.DataFrame:
        """Corpus counts of the words and scores of the runs of one hash range, given back to each block that has them."""
        words = [np.frombuffer(value, np.uint64) for value in group["words"]]
        known, place = np.unique(np.concatenate(words), return_inverse=True)
        n = np.bincount(place, weights=np.concatenate([np.frombuffer(value, "<i8") for value in group["n"]]),
                        minlength=len(known)).astype("<i8")
        back = np.split(n[place], np.cumsum([len(w) for w in words])[:-1])
        first = np.arange(len(group)) == 0
        runs = [np.frombuffer(value, np.uint64) for value in group["runs"]]
        distinct, place = np.unique(np.concatenate(runs), return_inverse=True)
        times = np.bincount(place, weights=np.concatenate([np.frombuffer(value, "<u4") for value in group["times"]]),
                            minlength=len(distinct))
        chances = run_scores(distinct, times, short.value, least_count, least_divergence).astype("<f4")[place]
        chances = np.split(chances, np.cumsum([len(r) for r in runs])[:-1])
        return pd.DataFrame({"block": group["block"], "range": group["range"], "words": group["words"],
                             "n": [value.tobytes() for value in back], "scores": [value.tobytes() for value in chances],
                             "tokens": first * n.sum(), "kinds": first * np.count_nonzero(n)})

    counted = (placed.groupBy("block").applyInPandas(vocabulary, "block long, range long, words binary, n binary, runs binary, times binary")
               .groupBy("range").applyInPandas(totals, "block long, range long, words binary, n binary, scores binary, tokens long, kinds long"))
    counted = stored(counted, "block-counts")
    ends = docs.where(F.coalesce(learn_from, F.lit(False))).count()
    known = counted.agg(F.sum("tokens"), F.sum("kinds")).first()
    tokens, kinds = (known[0] or 0) + ends, (known[1] or 0) + (ends > 0)
    share = np.log10(tokens + 0.1 * (kinds + 1))

    def score(texts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        words = np.frombuffer(b"".join(counts["words"]), np.uint64)
        order = np.argsort(words)
        words, n = words[order], np.frombuffer(b"".join(counts["n"]), "<i8")[order]
        value = np.log10(n + 0.1)
        # The runs' scores come in the order in which the runs were sent.
        runs = count_runs(texts["text"])[0]
        chances = np.empty(len(runs), np.float32)
        chances[tree_range(runs)[0]] = np.frombuffer(b"".join(counts.sort_values("range")["scores"]), "<f4")
        rows = []
        for chunk in _chunks(texts["text"]):
            tokens_, sizes = _tokens(chunk)
            place = np.searchsorted(words, tokens_)
            owner = np.repeat(np.arange(len(chunk)), sizes)
            found, starts = byte_runs(chunk)
            distinct, at = np.unique(found, return_inverse=True)
            tree_score = np.add.reduceat(chances[np.searchsorted(runs, distinct)][at], starts, dtype=np.float64)
            rows.append(np.stack([sizes + 1, np.bincount(owner, weights=n[place] > 0, minlength=len(chunk)) + (ends > 0),
                                  np.bincount(owner, weights=value[place], minlength=len(chunk)) + np.log10(ends + 0.1)
                                  - share * (sizes + 1), tree_score]))
        n_tokens, n_known, base, tree_score = np.concatenate(rows, axis=1) if rows else np.empty((4, 0))
        return pd.DataFrame({"doc_id": texts["doc_id"], "learned": texts["learned"], "n_tokens": n_tokens.astype(np.int64),
                             "n_known": n_known.astype(np.int64), "base_score": base, "score": tree_score})

    scored = (placed.groupBy("block").cogroup(counted.select("block", "range", "words", "n", "scores").groupBy("block"))
              .applyInPandas(score, "doc_id string, learned boolean, n_tokens long, n_known long, base_score double, score double"))
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), "learned", "n_tokens", "n_known",
                         F.lit(int(tokens)).cast("long").alias("train_tokens"), "base_score", "score")
