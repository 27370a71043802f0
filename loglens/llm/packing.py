"""Packing documents into training sequences by power-of-two decomposition.

Each document's token ids are cut into pieces whose lengths are powers of
two, longest first. A piece is a sequence of its own: no sequence crosses a
document, none needs padding, and sequences of equal length form the buckets
from which batches are drawn.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space too long for that pattern's matcher, up to what it splits off as one token: all but the last character before other text.
_WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_GAP = re.compile(rf"{_WHITE}{{100000,}}(?={_WHITE}|\Z)")
END_ID = 0
# Output rows per Arrow batch; each holds at most one sequence.
_ROWS = 2_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Tokenizer:
    """Token ids of whole texts; where a special token is spelled out, its id stands for it."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        self._ranks, self._special, self._gap = ranks, special or {}, None
        self._text = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._spelled = re.compile("|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) or r"(?!)")

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for token in self._spelled.finditer(text):
            ids += [*self._ordinary(text[at:token.start()]), self._special[token.group()]]
            at = token.end()
        return ids + self._ordinary(text[at:])

    def _ordinary(self, text: str) -> list[int]:
        ids, at = [], 0
        for gap in _LONG_GAP.finditer(text):
            # So much white space is rare; most tasks never need its encoder.
            self._gap = self._gap or tiktoken.Encoding("gap", pat_str=r"\s+", mergeable_ranks=self._ranks, special_tokens={})
            ids += self._text.encode_ordinary(text[at:gap.start()]) + self._gap.encode_ordinary(gap.group())
            at = gap.end()
        return ids + self._text.encode_ordinary(text[at:])


def power_pieces(length: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the pieces of ``length`` tokens: full ones of ``limit``, then its binary digits."""
    whole, rest = divmod(length, limit)
    sizes = np.array([limit] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1], np.int64)
    return np.cumsum(sizes) - sizes, sizes


def pack(docs: DataFrame, vocabulary: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text",
         special: dict[str, int] | None = None) -> DataFrame:
    """Cut every document into sequences of power-of-two length up to ``limit`` tokens.

    ``vocabulary`` is the path of a rank file; it is read once by the caller's
    process. ``special`` names the special tokens that texts may spell out, by
    default none. A document is its token ids and a closing id 0; a null or empty
    text is that id alone. Returns one row per sequence: ``doc_id``, ``start``
    (tokens of the document before it), ``length`` (the bucket it belongs to),
    ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens`` and a
    unique ``sequence_id``. Documents with repeated or null ids are packed each
    on its own. Other columns of ``docs`` are ignored.
    """
    if limit < 1 or limit & (limit - 1):
        raise ValueError("limit must be a power of two")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(ranks.value, special)
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*tokenizer.encode(text), END_ID], "<u4")
                for start, size in zip(*power_pieces(len(ids), limit)):
                    rows.append((doc_id, start, size, ids[start:start + size].tobytes(), len(ids)))
                    if len(rows) >= _ROWS:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens"]
    pieces = (docs.select(F.col(id_column).cast("string").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
              .mapInPandas(cut, "doc_id string, start long, length long, ids binary, doc_tokens long"))
    return pieces.select(F.col("doc_id").cast("long").alias("doc_id"), "start", "length", "ids", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"))
