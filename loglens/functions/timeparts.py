"""Time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column, functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000
_MINUTE_US = 60_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def _truncate(ts: Column, unit_us: int) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(unit_us)) * F.lit(unit_us))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return _truncate(ts, _HOUR_US)


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double (negative when earlier is later)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
