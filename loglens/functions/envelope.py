"""Decoding of topic values: bytes to text, and the shipper's JSON envelope."""

from pyspark.sql import Column, functions as F

from loglens.schemas import ENVELOPE_FIELDS

# Largest envelope the shipper publishes, in bytes.
MAX_EVENT_BYTES = 1_000_000


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(value.cast("string"))


def json_object(text: Column, fields: str) -> Column:
    """The text parsed once as a struct of ``fields``; NULL unless it is exactly one JSON object.

    Of a repeated key the last value counts. Single quotes, ``NaN`` and text
    after the object are errors.
    """
    # Spark's parser stops where a value ends. Here the text and a mark made from its hash are the two elements of an
    # array; whatever else the text holds, the mark is then not the second and last element.
    mark = F.xxhash64(text)
    both = F.concat(F.lit("["), text, F.lit(',{"_end":'), mark.cast("string"), F.lit("}]"))
    values = F.from_json(both, f"array<struct<{fields}, _end: bigint>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = F.filter(F.array(values), lambda v: (F.size(v) == 2) & (F.get(v, 1).getField("_end") == mark))
    return F.get(F.get(whole, 0), 0)


def envelope(text: Column) -> Column:
    """Parse an envelope once into ``message``, ``host.name`` and ``tags``.

    ``message`` keeps strings as they are and renders other JSON values as
    JSON text. NULL for a text that is not one JSON object.
    """
    return json_object(text, ENVELOPE_FIELDS)


def forwarded(tags: Column) -> Column:
    """True when a tag contains ``forwarded``; false for absent tags."""
    return F.coalesce(F.exists(tags, lambda t: F.coalesce(t.contains("forwarded"), F.lit(False))),
                      F.lit(False))
