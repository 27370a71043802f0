"""Text quality by a generalised additive model with pairwise interactions.

A document is described by a few dozen numbers: how often one kind of character
follows another, how long and how varied its words and lines are. Each number
is cut into bins, and the model is one table of scores per number plus one per
chosen pair of numbers. Shallow trees, fitted in turn to what the others leave
unexplained, fill the tables; scoring a document is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of bytes: 0 small letters and all bytes beyond ASCII, 1 capitals, 2 digits, 3 sentence marks, 4 other signs,
# 5 spaces, 6 line ends.
_KIND = np.zeros(256, np.uint8)
_KIND[:128] = [6 if c in "\n\r\v\f" else 5 if c in " \t" else 3 if c in ".,;:!?'\"-" else 2 if c.isdigit() else
               1 if c.isupper() else 0 if c.islower() else 4 for c in map(chr, range(128))]
_KINDS = 7
FEATURES = _KINDS ** 2 + 7


def describe(text: bytes) -> np.ndarray:
    """The numbers that describe a whole text; all 0 for an empty one."""
    if not text:
        return np.zeros(FEATURES)
    data = np.frombuffer(text, np.uint8)
    kind = _KIND[data]
    follows = np.bincount(kind[:-1] * np.uint8(_KINDS) + kind[1:], minlength=_KINDS ** 2) / len(data)
    share = np.bincount(data) / len(data)
    share = share[share > 0]
    words, lines = text.split(), text.split(b"\n")
    return np.concatenate([follows, [
        np.log1p(len(data)), -(share * np.log(share)).sum(), len(data) / (len(words) + 1),
        len(set(words)) / (len(words) + 1), sum(map(eq, words, words[1:])) / (len(words) + 1), len(data) / len(lines), len(set(lines)) / len(lines)]])


def _best_cut(grad: np.ndarray, weight: np.ndarray, least: float, smooth: float) -> tuple[float, int]:
    """The gain and the place of the best cut of a row of bins in two; no gain where a side would weigh too little."""
    g, w = np.cumsum(grad), np.cumsum(weight)
    left_g, left_w, right_g, right_w = g[:-1], w[:-1], g[-1] - g[:-1], w[-1] - w[:-1]
    gain = left_g ** 2 / (left_w + smooth) + right_g ** 2 / (right_w + smooth) - g[-1] ** 2 / (w[-1] + smooth)
    gain = np.where((left_w >= least) & (right_w >= least), gain, 0.0)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


class AdditiveModel:
    """Score tables over binned numbers, boosted feature by feature and then pair by pair."""

    def __init__(self, bins: int = 32, pair_bins: int = 8, pairs: int = 6, rounds: int = 60, rate: float = 0.15,
                 least: float = 2.0, smooth: float = 2.0):
        self.bins, self.pair_bins, self.pairs, self.rounds = bins, pair_bins, pairs, rounds
        self.rate, self.least, self.smooth = rate, least, smooth
        self.base, self.edges, self.tables, self.pair_tables = 0.0, [], np.zeros((0, bins)), {}

    def _binned(self, data: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, data.T)], 1)

    def _coarse(self, binned: np.ndarray) -> np.ndarray:
        """Bins for pairs: neighbouring bins together, so that each feature has at most ``pair_bins``."""
        return binned * self.pair_bins // self.bins

    def _tree(self, grad: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The steps of a tree of up to four leaves over one feature's bins."""
        out, parts = np.zeros(len(grad)), [(0, len(grad))]
        for _ in range(2):
            halves = []
            for start, end in parts:
                gain, cut = _best_cut(grad[start:end], weight[start:end], self.least, self.smooth)
                halves += [(start, start + cut), (start + cut, end)] if gain > 0 else [(start, end)]
            parts = halves
        if len(parts) > 1:
            for start, end in parts:
                out[start:end] = grad[start:end].sum() / (weight[start:end].sum() + self.smooth)
        return out

    def _pair_tree(self, grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        """The gain and the steps of a tree that cuts one feature and then, on each side, the other."""
        best, out = 0.0, np.zeros_like(grad)
        for flip in (False, True):
            g, w = (grad.T, weight.T) if flip else (grad, weight)
            for cut in range(1, len(g)):
                sides = [(slice(0, cut), *_best_cut(g[:cut].sum(0), w[:cut].sum(0), self.least, self.smooth)),
                         (slice(cut, None), *_best_cut(g[cut:].sum(0), w[cut:].sum(0), self.least, self.smooth))]
                gain = sum(side[1] for side in sides)
                if gain > best:
                    best, steps = gain, np.zeros_like(g)
                    for rows, found, at in sides:
                        for part in ((slice(0, at), slice(at, None)) if found > 0 else (slice(None),)):
                            steps[rows, part] = g[rows, part].sum() / (w[rows, part].sum() + self.smooth)
                    out = steps.T if flip else steps
        return best, out

    def fit(self, data: np.ndarray, label: np.ndarray) -> AdditiveModel:
        """Learn from rows of numbers and their labels (0 or 1). Without rows every score is 0.5."""
        share = (label.sum() + 1) / (len(label) + 2)
        self.base = float(np.log(share / (1 - share)))
        if not len(label) or label.min() == label.max():
            return self
        ranks = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, ranks)) for column in data.T]
        binned = self._binned(data)
        self.tables = np.zeros((data.shape[1], self.bins))
        total = np.full(len(label), self.base)

        def left_over() -> tuple[np.ndarray, np.ndarray]:
            expected = 1 / (1 + np.exp(-total))
            return label - expected, expected * (1 - expected)

        for _ in range(self.rounds):
            for i, column in enumerate(binned.T):
                grad, weight = left_over()
                step = self.rate * self._tree(np.bincount(column, grad, self.bins), np.bincount(column, weight, self.bins))
                self.tables[i] += step
                total += step[column]
        # Interactions are looked for among the features that matter most on their own.
        strong = np.argsort([-np.abs(table[column]).mean() for table, column in zip(self.tables, binned.T)])[:12]
        coarse, size = self._coarse(binned), self.pair_bins
        grids = {pair: coarse[:, pair[0]] * size + coarse[:, pair[1]] for pair in combinations(sorted(strong.tolist()), 2)}

        def tree(grid: np.ndarray) -> tuple[float, np.ndarray]:
            return self._pair_tree(*(np.bincount(grid, part, size * size).reshape(size, size) for part in left_over()))

        gains = {pair: tree(grid)[0] for pair, grid in grids.items()}
        self.pair_tables = {pair: np.zeros((size, size)) for pair in sorted(gains, key=lambda p: (-gains[p], p))[:self.pairs]}
        for _ in range(self.rounds // 3):
            for pair, table in self.pair_tables.items():
                step = self.rate * tree(grids[pair])[1]
                table += step
                total += step.ravel()[grids[pair]]
        return self

    def score(self, data: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(data), self.base)
        if len(data) and self.edges:
            binned = self._binned(data)
            total += self.tables[np.arange(binned.shape[1]), binned].sum(1)
            coarse = self._coarse(binned)
            for (i, j), table in self.pair_tables.items():
                total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _described(texts: pd.Series) -> np.ndarray:
    return np.array([describe(text or b"") for text in texts]).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text_column: str = "text",
          sample_texts: int = 20_000) -> AdditiveModel:
    """Learn ``label`` (0 or 1) of ``labels`` from the texts of ``docs`` with the same ``key``.

    About ``sample_texts`` labelled rows are used, chosen by a hash of the key,
    or all if there are fewer. Null labels and labels without a document are
    not used; a null text counts as empty.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    count = max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("_key"), F.lit(count)) < sample_texts)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["_key"], "label": batch["_label"], "numbers": list(_described(batch["text"]))})

    # The chosen labels number about ``sample_texts``, whatever the size of the tables.
    sample = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(
        F.col("_key").cast("string").alias("_key"), "_label", F.col(text_column).cast("binary").alias("text"))
    found = sample.mapInPandas(rows, "key string, label int, numbers array<double>").toPandas().sort_values("key", kind="stable")
    data = np.array(found["numbers"].tolist(), float).reshape(-1, FEATURES)
    return AdditiveModel().fit(data, found["label"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The model's probability (0 to 1) that a whole text has label 1; a null text counts as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_described(texts)))

    return scored(text.cast("binary"))
