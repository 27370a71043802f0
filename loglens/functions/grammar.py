"""The access-log line grammar and what is derived from it.

The grammar is the combined log format plus a trailing duration in
milliseconds, anchored at both ends of the line:

    <ip> - - [<time>] "<request>" <status> <size> "<referrer>" "<agent>" <duration>

Character classes are spelled out so Java's and RE2's regex engines agree:
white space is only ASCII space, tab, LF, VT, FF and CR; digits are ASCII;
quoted fields and the time accept anything but LF, match lazily and may
contain quotes. One trailing LF is accepted.
"""

from pyspark.sql import Column, functions as F

from loglens.functions import fence

# The strict line pattern by its parts, in order, with eight capture groups.
LINE_PARTS = {
    "ip": r"([^ \t\n\x0B\f\r]+) ",
    "identity": "- - ",
    "time": r"\[([^\n]*?)\] ",
    "request": r'"([^\n]*?)" ',
    "status": "([0-9]{3}) ",
    "size": "([0-9]+) ",
    "referrer": r'"([^\n]*?)" ',
    "user_agent": r'"([^\n]*?)" ',
    "duration": "([0-9]+)",
    "end": r"\n?\z",
}
LINE_PATTERN = r"\A" + "".join(LINE_PARTS.values())

# A request ending in a protocol of the form HTTP/<digit>.<digit>.
ENDPOINT_PATTERN = r'\A([^\n]*) HTTP/[0-9][.][0-9]\z'

# Line time text: dd/Mon/yyyy:HH:mm:ss and a numeric zone; month names are
# matched case-sensitively, as written by web servers.
LINE_TIME_PATTERN = (r'\A[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}'
                     r':[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z')

# No captured group can hold an LF, so LF separates the groups after one
# regex pass, and the leading LF marks a line that matched.
_GROUPS = "\n" + "\n".join(f"${i}" for i in range(1, 9))


def mark_groups(line: Column) -> Column:
    """One regex pass: LF + the eight groups joined by LF if the line matches.

    A line that does not match is returned unchanged. Only a non-match can
    start with LF (the ip group cannot), which tells the two apart without a
    second regex evaluation; see :func:`groups_of`.
    """
    return F.regexp_replace(line, LINE_PATTERN, _GROUPS)


def groups_of(marked: Column, line: Column) -> Column:
    """The array of the eight groups from :func:`mark_groups`, or NULL."""
    matched = marked.startswith("\n") & ~line.startswith("\n")
    return F.when(matched, F.split(marked, "\n"))


def split_line(line: Column) -> Column:
    """The eight groups of a line as an array, or NULL when it does not match."""
    return groups_of(mark_groups(line), line)


def failed_part(line: Column) -> Column:
    """The first of ``LINE_PARTS`` up to which no beginning of the line matches; NULL for a line that matches."""
    out, pattern = F.lit(None).cast("string"), LINE_PATTERN
    for name, part in reversed(LINE_PARTS.items()):
        out = F.when(~line.rlike(pattern), F.lit(name)).otherwise(out)
        pattern = pattern[:-len(part)]
    return out


def endpoint(request: Column) -> Column:
    """The request without its final ' HTTP/d.d'; '' when it has none."""
    return F.regexp_extract(request, ENDPOINT_PATTERN, 1)


def access_fields(parts: Column) -> dict[str, Column]:
    """Typed fields from :func:`split_line`; all NULL for an unmatched line.

    Numbers are base 10 and NULL beyond the 64-bit range.
    """
    def g(i: int) -> Column:
        return parts.getItem(i)

    return {
        "ip": g(1),
        "timestamp": g(2),
        "request": g(3),
        "status": g(4).try_cast("int"),
        "size": g(5).try_cast("bigint"),
        "referrer": g(6),
        "user_agent": g(7),
        "duration": g(8).try_cast("bigint"),
    }


def with_access_fields(df, line_col: str = "message", keep_line: bool = False):
    """Add the eight access fields, ``api`` and ``is_valid`` to ``df``.

    The regex runs once per row in its own projection; Catalyst does not
    duplicate it into the field expressions.
    """
    parts = "_parts"
    out = df.withColumn("_marked", mark_groups(F.col(line_col)))
    out = fence(out.withColumn(parts, groups_of(F.col("_marked"), F.col(line_col))).drop("_marked"), [parts])
    fields = access_fields(F.col(parts))
    cols = [c for c in df.columns if keep_line or c != line_col]
    out = out.select(*cols, *[v.alias(k) for k, v in fields.items()],
                     F.col(parts).isNotNull().alias("is_valid"))
    return out.withColumn("api", endpoint(F.col("request")))


def line_time(ts_text: Column) -> Column:
    """The line's own time in UTC, or NULL when the text does not read so."""
    return F.when(ts_text.rlike(LINE_TIME_PATTERN),
                  F.try_to_timestamp(ts_text, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
