"""Removing every record that mentions given client addresses from the raw archive.

An address is mentioned where the text contains it with no ASCII letter or
digit directly before or after it, in either case. It may be any text: an IPv4
or IPv6 address, or a host name. Texts and addresses are therefore compared by
their words (runs of ASCII letters and digits): an address can only stand where
its first words stand, so these are looked up with an equality join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loglens import config
from loglens.functions.envelope import envelope
from loglens.operators.delivery import envelope_id
from loglens.sources.parts import read_parts, replace_parts
from loglens.sources.tables import reread

ARCHIVE = "log string, ingest_date date"

# Addresses are looked up by at most this many words; an IPv6 address has eight at most.
KEY_WORDS = 8

# Looked-up addresses are sent to every task up to this many bytes, and shuffled with the texts beyond it.
BROADCAST_BYTES = 100_000_000

_WORD = "[0-9a-z]++"
_GAP = "[^0-9a-z]++"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _words_pattern(words: int, gap: str) -> str:
    return _WORD + f"(?:{gap}{_WORD}){{{words - 1}}}"


def _gap_of(keys: DataFrame) -> str:
    """What stands between the words of these keys: the ASCII characters found there, and any others if there are some.

    Addresses have few of them, mostly dots and colons, so that hardly any
    other part of a line is a sequence of words that needs looking up.
    """
    # One character stands for all beyond ASCII.
    between = F.regexp_replace(F.regexp_replace("key", "[0-9a-z]", ""), r"[^\x00-\x7f]", "\x80")
    found = sorted({row[0] for row in keys.select(F.explode(F.split(between, ""))).distinct().collect()} - {""})
    return "[" + "".join(r"\x80-\x{10ffff}" if c == "\x80" else f"\\x{ord(c):02x}" for c in found) + "]++" if found else _GAP


def address_keys(addresses: DataFrame) -> DataFrame:
    """Distinct addresses in lower case with their first words and the number of these.

    Addresses without an ASCII letter or digit are left out.
    """
    named = addresses.select(_lower(F.col("ip")).alias("address")).where(F.col("address").rlike("[0-9a-z]")).distinct()
    count = F.least(F.size(F.regexp_extract_all("address", F.lit(f"({_WORD})"))), F.lit(KEY_WORDS))
    first = F.regexp_extract("address", f"{_WORD}(?:{_GAP}{_WORD}){{0,{KEY_WORDS - 1}}}", 0)
    return named.select("address", first.alias("key"), count.alias("words"))


def mentioning(archive: DataFrame, addresses: DataFrame) -> DataFrame:
    """Ingest date and fingerprint of every different log that mentions an address, and its number of ``records``."""
    keys = address_keys(addresses)
    config.checkpoint_root(archive.sparkSession)
    keys = keys.checkpoint()
    lengths = sorted(row["words"] for row in keys.select("words").distinct().collect())
    gap = _gap_of(keys)
    text = _lower(F.coalesce(envelope(F.col("log")).getField("message"), F.col("log")))
    # A filter on the text would parse each envelope twice; a NULL text has no words anyway.
    texts = archive.select("ingest_date", envelope_id(F.col("log")).alias("id"), text.alias("text"))
    # Without width, so that sequences of words may overlap.
    at_word = lambda n: F.regexp_extract_all("text", F.lit(f"(?<![0-9a-z])(?=({_words_pattern(n, gap)}))"))
    found = F.array_distinct(F.flatten(F.array(*[at_word(n) for n in lengths]))) if lengths else F.array().cast("array<string>")
    places = texts.select("ingest_date", "id", "text", F.explode(found).alias("key"))
    size = keys.select(F.coalesce(F.sum(F.octet_length("address") + F.octet_length("key") + 32), F.lit(0))).first()[0]
    side = F.broadcast(keys) if size <= BROADCAST_BYTES else keys
    literal = F.regexp_replace("address", "([^0-9a-z])", r"\\$1")
    whole = (F.col("address") == F.col("key")) | F.rlike("text", F.concat(F.lit("(?<![0-9a-z])"), literal, F.lit("(?![0-9a-z])")))
    # A record meets each address at most once, so every address it mentions counts all records of the same log.
    per_address = places.join(side, "key").where(whole).groupBy("ingest_date", "id", "address").agg(F.count(F.lit(1)).alias("records"))
    return per_address.groupBy("ingest_date", "id").agg(F.max("records").alias("records"))


def erase_clients(spark: SparkSession, path: str, addresses: DataFrame) -> DataFrame:
    """Erase the addresses (column ``ip``) from the archive at ``path``; returns ``erased`` records per ingest date.

    Only ingest dates that hold such records are written again, and all of
    them change at once. The replaced files, which still hold the erased
    records, are listed by :func:`loglens.sources.parts.unused_folders`; the
    erasure is complete once they are deleted.
    """
    # Records without a date are in no part that could be replaced.
    archive = read_parts(spark, path, ARCHIVE).where("ingest_date IS NOT NULL")
    # Stored, so that Spark knows its size: only when it is too large to send to every task are the logs shuffled.
    gone = reread(mentioning(archive, addresses), config.run_folder(spark, "erased_ids"))
    counts = gone.groupBy("ingest_date").agg(F.sum("records").alias("erased")).checkpoint()
    # One value per ingest date.
    touched = [row[0] for row in counts.select("ingest_date").collect()]
    if touched:
        marked = archive.where(F.col("ingest_date").isin(touched)).withColumn("id", envelope_id(F.col("log")))
        replace_parts(marked.join(gone, ["ingest_date", "id"], "left_anti").select("log", "ingest_date"), path, "ingest_date", touched)
    return counts
