"""Finding credentials in text: fixed patterns, then character Markov models.

Two first-order models over characters are trained from labelled samples: one
of secret values, one of ordinary words and identifiers. A long token that no
pattern caught is reported when the first model explains it better than the
second by a given log-likelihood ratio.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "markov")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LEAST_VALUE, LEAST_ACCESS = 6, 20
# Tokens long enough to be told apart by their characters alone.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

# One state per character that occurs in keys, and one for everything else.
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_STATES = len(_ALPHABET) + 1
_STATE_OF = np.zeros(256, np.uint16)
_STATE_OF[[ord(c) for c in _ALPHABET]] = np.arange(1, _STATES)


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the value) of every pattern match, in order."""
    spans = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    spans += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(spans)


def transitions(text: str) -> np.ndarray:
    """How often each state follows each other state; everything outside the alphabet is one state."""
    states = _STATE_OF[np.frombuffer(f" {text} ".encode("latin-1", "replace"), np.uint8)]
    return np.bincount(states[:-1] * _STATES + states[1:], minlength=_STATES * _STATES)


class MarkovPair:
    """Log-likelihood ratio of a token under the models of secrets and of ordinary words."""

    def __init__(self, secret: np.ndarray, ordinary: np.ndarray):
        def logs(counts: np.ndarray) -> np.ndarray:
            table = counts.reshape(_STATES, _STATES) + 0.5
            return np.log(table / table.sum(axis=1, keepdims=True))

        self._ratio = (logs(secret) - logs(ordinary)).ravel()

    @classmethod
    def from_samples(cls, secrets: Iterable[str], ordinary: Iterable[str]) -> MarkovPair:
        return cls(transitions(" ".join(secrets)), transitions(" ".join(ordinary)))

    def score(self, token: str) -> float:
        states = _STATE_OF[np.frombuffer(token.encode("latin-1", "replace"), np.uint8)]
        return float(self._ratio[states[:-1] * _STATES + states[1:]].sum())


def train(docs: DataFrame, text_column: str = "text") -> MarkovPair:
    """Train both models on all documents.

    The samples are labelled by the patterns: the values they match are
    secrets, all other text is ordinary. Each task counts transitions and
    sends one fixed-size table, whatever the size of its input.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = np.zeros((2, _STATES * _STATES), np.int64)
        for batch in batches:
            for text in batch["text"]:
                everything, values = transitions(text), np.zeros(_STATES * _STATES, np.int64)
                for _, _, end, start in pattern_spans(text):
                    values += transitions(text[start:end])
                tables[0] += values
                tables[1] += np.maximum(everything - values, 0)
        label, pair = tables.nonzero()
        yield pd.DataFrame({"label": label, "pair": pair, "n": tables[label, pair]})

    counts = (docs.select(F.col(text_column).alias("text")).where("text IS NOT NULL")
              .mapInPandas(count, "label int, pair int, n long").groupBy("label", "pair").agg(F.sum("n").alias("n")))
    tables = np.zeros((2, _STATES * _STATES))
    for row in counts.collect():  # at most two tables of _STATES squared counts
        tables[row["label"], row["pair"]] = row["n"]
    return MarkovPair(*tables)


def find_secrets(docs: DataFrame, models: MarkovPair, least_ratio: float = 12.0, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Every span of every document that looks like a credential.

    Returns one row per document: ``doc_id`` and ``found``, an array of
    (kind, start, end) in code points, end exclusive, ordered by start and then
    by the order of ``KINDS``. ``assign``, ``access`` and ``hex`` come from the
    patterns; ``markov`` marks further tokens of 16 characters or more whose
    log-likelihood ratio is at least ``least_ratio`` and that overlap no pattern
    match. Null and empty texts, and an empty table, give no spans. Rows with
    repeated or null ids are scanned each on its own. Other columns are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                spans = pattern_spans(text)
                base, at = len(spans), 0
                reach = np.maximum.accumulate([s[2] for s in spans]) if spans else ()
                for match in CANDIDATE.finditer(text):
                    while at < base and reach[at] <= match.start():
                        at += 1
                    if (at == base or spans[at][0] >= match.end()) and models.score(match.group()) >= least_ratio:
                        spans.append((match.start(), 3, match.end(), match.start()))
                found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end, _ in sorted(spans)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": found})

    return (docs.select(F.col(id_column).cast("string").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInPandas(scan, "doc_id string, found array<struct<kind:string,start:int,end:int>>")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "found"))
