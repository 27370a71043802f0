"""IPv4 address text to its unsigned 32-bit number."""

from pyspark.sql import Column, functions as F

IPV4_PATTERN = r'\A([0-9]{1,3})[.]([0-9]{1,3})[.]([0-9]{1,3})[.]([0-9]{1,3})\z'
MAX_IPV4 = 4294967295


def ipv4_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for dotted-quad text with parts 0-255, else NULL."""
    split = F.split(ip, "\\.")
    parts = [split.getItem(i).try_cast("bigint") for i in range(4)]
    ok = ip.rlike(IPV4_PATTERN)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, value)


def block16(number: Column) -> Column:
    """The /16 block an address number falls in, used as an equi-join key."""
    return F.shiftright(number, 16)
