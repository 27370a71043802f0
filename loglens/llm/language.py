"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads text as bytes in both directions, gives every position a
probability per language and averages them over the document. It is trained
in numpy by backpropagation through time on a bounded sample of labelled
text. Texts are read in segments of ``SEGMENT`` bytes with a fresh state, so
memory does not depend on their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 64
HIDDEN = 8
# Bytes of text whose probabilities are held at once.
_PORTION = 2_000_000
# Segments labelled together: large enough for numpy, small enough for the processor's cache.
_BATCH = 2048
UNKNOWN = "und"


class ByteGru:
    """Two gated recurrent layers, one per direction, and a softmax over languages at every position."""

    def __init__(self, languages: list[str], seed: int = 5):
        draw = np.random.default_rng(seed)
        self.languages = languages
        small = lambda *shape: (draw.normal(size=shape) * 0.3).astype(np.float32)
        self.weights = {}
        for side in "fb":
            # Columns: update gate, reset gate, candidate state.
            self.weights |= {f"in_{side}": small(3 * HIDDEN, 256), f"state_{side}": small(3 * HIDDEN, HIDDEN),
                             f"out_{side}": small(len(languages), HIDDEN)}
        self.weights["bias"] = np.zeros((len(languages), 1), np.float32)

    def _run(self, side: str, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States (time, hidden, batch) of one direction over ``data`` (time, batch)."""
        table, recurrent = self.weights[f"in_{side}"], self.weights[f"state_{side}"]
        two = 2 * HIDDEN
        state = np.zeros((HIDDEN, data.shape[1]), np.float32)
        states, steps = np.empty((len(data), *state.shape), np.float32), []
        for t in range(len(data)) if side == "f" else range(len(data) - 1, -1, -1):
            carried = recurrent @ state
            given = np.take(table, data[t], axis=1)
            gates = given[:two]
            gates += carried[:two]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate = carried[two:] * gates[HIDDEN:]
            candidate += given[two:]
            np.tanh(candidate, out=candidate)
            if keep:
                steps.append((t, state, gates, candidate, carried[two:]))
            state = state - candidate
            state *= gates[:HIDDEN]
            state += candidate
            states[t] = state
        return states, steps

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities (time, language, batch) of every position of ``data`` (time, batch)."""
        w = self.weights
        scores = w["out_f"] @ self._run("f", data)[0]
        scores += w["out_b"] @ self._run("b", data)[0]
        scores += w["bias"]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions and its gradient, by backpropagation through time."""
        w, grads = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        runs = {side: self._run(side, data, keep=True) for side in "fb"}
        scores = w["out_f"] @ runs["f"][0] + w["out_b"] @ runs["b"][0] + w["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        delta = np.exp(scores)
        delta /= delta.sum(axis=1, keepdims=True)
        column = np.arange(data.shape[1])
        loss = float(-np.log(delta[:, target, column] + 1e-9).mean())
        delta[:, target, column] -= 1
        delta /= data.size
        grads["bias"] = delta.sum(axis=(0, 2))[:, None]
        for side in "fb":
            states, steps = runs[side]
            grads[f"out_{side}"] = np.einsum("tlb,thb->lh", delta, states, optimize=True)
            arriving = np.einsum("lh,tlb->thb", w[f"out_{side}"], delta, optimize=True)
            recurrent, later = w[f"state_{side}"], 0
            for t, before, gates, candidate, carried in reversed(steps):
                d_state = arriving[t] + later
                update, reset = gates[:HIDDEN], gates[HIDDEN:]
                d_candidate = d_state * (1 - update) * (1 - candidate ** 2)
                # A gate is 0.5 * tanh(x) + 0.5, whose slope is 2 g (1 - g).
                d_update = d_state * (before - candidate) * 2 * update * (1 - update)
                d_reset = d_candidate * carried * 2 * reset * (1 - reset)
                d_given = np.concatenate([d_update, d_reset, d_candidate])
                d_carried = np.concatenate([d_update, d_reset, d_candidate * reset])
                grads[f"state_{side}"] += d_carried @ before.T
                np.add.at(grads[f"in_{side}"].T, data[t], d_given.T)
                later = d_state * update + recurrent.T @ d_carried
        return loss, grads

    def fit(self, data: np.ndarray, target: np.ndarray, steps: int = 500, batch: int = 192, rate: float = 0.02,
            seed: int = 5) -> ByteGru:
        """Train on segments ``data`` (time, n) labelled with language numbers ``target``, by Adam."""
        draw = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = draw.integers(0, data.shape[1], batch)
            _, grads = self.gradients(data[:, chosen], target[chosen])
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, grad in grads.items():
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad ** 2 - second[name])
                self.weights[name] -= (now * (first[name] / (1 - 0.9 ** step))
                                       / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into segments (time, n), the last one filled up with spaces, and the number of each text's segments."""
    counts = np.array([-(-len(text) // SEGMENT) for text in texts], np.int64)
    filled = b"".join(text.ljust(count * SEGMENT) for text, count in zip(texts, counts))
    return np.frombuffer(filled, np.uint8).reshape(-1, SEGMENT).T, counts


def pooled(model: ByteGru, texts: list[bytes]) -> np.ndarray:
    """Language probabilities (text, language): the mean over all positions of each text."""
    data, counts = segments(texts)
    sums = np.empty((data.shape[1], len(model.languages)))
    lengths = np.array([len(text) for text in texts])
    ends = np.cumsum(counts)
    held = np.full(data.shape[1], SEGMENT)
    held[ends[counts > 0] - 1] = (lengths - (counts - 1) * SEGMENT)[counts > 0]
    for at in range(0, data.shape[1], _BATCH):
        part = slice(at, at + _BATCH)
        found = model.label(np.ascontiguousarray(data[:, part]))
        short = held[part] < SEGMENT
        found[:, :, short] *= (np.arange(SEGMENT)[:, None] < held[part][short])[:, None, :]
        sums[part] = found.sum(axis=0).T
    totals = np.zeros((len(texts), sums.shape[1]))
    np.add.at(totals, np.repeat(np.arange(len(texts)), counts), sums)
    return totals / np.maximum(lengths, 1)[:, None]


def _quota(sizes: list[int], total: int) -> int:
    """The most texts a language may give so that all together give about ``total``."""
    for i, size in enumerate(sorted(sizes)):
        share = max(total // (len(sizes) - i), 1)
        if size > share:
            return share
        total -= size
    return max(sizes) + total


def train(labelled: DataFrame, sample_texts: int = 6000, id_column: str = "doc_id", text_column: str = "text",
          language_column: str = "lang", seed: int = 5) -> ByteGru | None:
    """Fit the network to about ``sample_texts`` labelled texts, two pieces of 64 characters from each.

    Every language of the table is learned: frequent ones give equally many
    texts, rare ones all they have, and each at least one. The texts and the pieces are chosen by a hash, so the same table gives the
    same network. Rows without text or language are not used; without any
    labelled text there is nothing to learn, and the result is ``None``.
    """
    place = F.xxhash64(F.lit(seed), id_column, text_column)
    piece = lambda salt: F.substring(F.col(text_column), (F.pmod(F.xxhash64(F.lit(salt), place), F.greatest(
        F.length(text_column) - SEGMENT, F.lit(1))) + 1).cast("int"), F.lit(SEGMENT))
    usable = (labelled.where(F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
              .select(F.col(language_column).alias("lang"), piece(1).alias("a"), piece(2).alias("b"), place.alias("place")))
    found = usable.groupBy("lang").agg(F.approx_count_distinct("place").alias("n"), F.min("place").alias("first")).collect()
    languages = sorted(row["lang"] for row in found)
    if not languages:
        return None
    quota = _quota([row["n"] for row in found], sample_texts)
    # Places are spread evenly over all 64-bit numbers: twice the quota lies below this bound, and the first place always.
    bounds = [(row["lang"], max(row["first"], min((1 << 64) * (2 * quota + 50) // row["n"], (1 << 64) - 1) - (1 << 63)))
              for row in found]
    bounds = F.broadcast(labelled.sparkSession.createDataFrame(bounds, "lang string, bound long"))
    near = usable.join(bounds, "lang").where("place <= bound").dropDuplicates(["lang", "place"]).drop("bound").collect()
    rows, taken = [], Counter()
    for row in sorted(near, key=lambda row: (row["place"], row["lang"])):
        taken[row["lang"]] += 1
        if taken[row["lang"]] <= quota:
            rows.append(row)
    texts = [row[side].encode()[:SEGMENT].ljust(SEGMENT) for row in rows for side in "ab"]
    number = {language: i for i, language in enumerate(languages)}
    target = np.repeat([number[row["lang"]] for row in rows], 2)
    return ByteGru(languages, seed).fit(segments(texts)[0], target, seed=seed)


def _portions(texts: pd.Series) -> Iterator[list[bytes]]:
    """Texts in portions of about ``_PORTION`` bytes."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= _PORTION:
            yield held
            held, size = [], 0
    if held:
        yield held


def identify_language(docs: DataFrame, model: ByteGru | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document, from its whole text alone.

    The score is the mean probability of the predicted language over all
    positions. A null text or one without a letter gets ``und`` and score 0, and
    so does every text when ``model`` is ``None``.
    The columns of ``docs`` are kept, but those of these two names are
    replaced; an empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*columns, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = [], []
            for texts in _portions(batch):
                found = pooled(model, texts)
                best = found.argmax(axis=1)
                names += [model.languages[i] for i in best]
                scores += found[np.arange(len(texts)), best].clip(0, 1).tolist()
            yield pd.DataFrame({"lang": names, "score": scores})

    guess = F.pandas_udf(predict, "lang string, score double")
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return (docs.select(*columns, F.struct(has_letter.alias("ok"), guess(text_column).alias("guess")).alias("_found"))
            .select(*columns, F.when(F.col("_found.ok"), F.col("_found.guess.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("_found.ok"), F.col("_found.guess.score")).otherwise(0.0).alias("score")))
