"""Stable pseudonyms: HMAC-SHA256 from built-in functions."""

import hashlib

from pyspark.sql import Column, functions as F

_BLOCK = 64  # bytes that SHA-256 takes in at once


def pseudonym(text: Column, secret: bytes) -> Column:
    """The HMAC-SHA256 of the text under ``secret``, in hexadecimal; NULL for NULL.

    Equal texts have equal pseudonyms under one secret. Without the secret they
    can't be computed from known texts.
    """
    key = (secret if len(secret) <= _BLOCK else hashlib.sha256(secret).digest()).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
