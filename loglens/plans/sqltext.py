"""Shared SQL text for checking jobs with DuckDB, an independent engine.

The fragments restate the record semantics in plain SQL over views named
after the stored tables. Patterns use explicit character classes so RE2
(DuckDB) and Java (Spark) read them alike. Timestamps are returned as UTC
wall-clock values without a zone, as Spark returns them in a UTC session.
"""

from loglens.functions.grammar import ENDPOINT_PATTERN, LINE_PARTS, LINE_PATTERN, LINE_TIME_PATTERN


def _q(pattern: str) -> str:
    return pattern.replace("'", "''")


def decoded_text(col: str = "value") -> str:
    """Bytes as text. Invalid UTF-8 cannot be decoded by DuckDB; such rows
    fall back to the escaped text form with each high byte replaced by U+FFFD."""
    return rf"""coalesce(try(decode({col})),
    replace(replace(regexp_replace({col}::VARCHAR, '\\x[89A-F][0-9A-F]', '�', 'g'),
                    '\x22', '"'), '\x5C', '\'))"""


IS_OBJECT = "CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END"

_L = _q(LINE_PATTERN)


def line_fields(source: str, keep: str) -> str:
    """CTEs ``matched`` -> ``parsed`` -> ``timed`` over CTE ``source`` having a
    ``message`` column; ``keep`` lists the columns carried along."""
    return f""", matched AS (
  SELECT *, coalesce(regexp_matches(message, '{_L}'), false) AS is_valid FROM {source}
), parsed AS (
  SELECT {keep}, message, is_valid,
    CASE WHEN is_valid THEN regexp_extract(message, '{_L}', 1) END AS ip,
    CASE WHEN is_valid THEN regexp_extract(message, '{_L}', 2) END AS "timestamp",
    CASE WHEN is_valid THEN regexp_extract(message, '{_L}', 3) END AS request,
    CASE WHEN is_valid THEN CAST(regexp_extract(message, '{_L}', 4) AS INTEGER) END AS status,
    CASE WHEN is_valid THEN TRY_CAST(regexp_extract(message, '{_L}', 5) AS BIGINT) END AS size,
    CASE WHEN is_valid THEN regexp_extract(message, '{_L}', 6) END AS referrer,
    CASE WHEN is_valid THEN regexp_extract(message, '{_L}', 7) END AS user_agent,
    CASE WHEN is_valid THEN TRY_CAST(regexp_extract(message, '{_L}', 8) AS BIGINT) END AS duration,
    CASE WHEN is_valid THEN regexp_extract(regexp_extract(message, '{_L}', 3),
                                           '{_q(ENDPOINT_PATTERN)}', 1) END AS api
  FROM matched
), timed AS (
  SELECT *, CASE WHEN regexp_matches("timestamp", '{_q(LINE_TIME_PATTERN)}')
                 THEN timezone('UTC', try_strptime("timestamp", '%d/%b/%Y:%H:%M:%S %z')) END AS line_time
  FROM parsed
)"""


# One CTE chain ending in ``parsed`` and ``timed``: partition, offset,
# arrival, ingest_date, value, text, message, host, tags_forwarded, the eight
# access fields, api and is_valid (and line_time in ``timed``), one row per record.
PARSED = f"""
WITH decoded AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrival, value, {decoded_text()} AS text
  FROM ingest_records
), env AS (
  SELECT *, CAST(arrival AS DATE) AS ingest_date,
    CASE WHEN {IS_OBJECT} THEN json_extract_string(text, '$.message') END AS message,
    CASE WHEN {IS_OBJECT} THEN CASE WHEN json_type(text, '$.host') = 'OBJECT'
         THEN json_extract_string(text, '$.host.name') END END AS host
  FROM decoded
){line_fields("env", '"partition", "offset", arrival, ingest_date, value, text, host')}"""

# The first delivery of each envelope, as ``once``, with the columns of ``timed``.
ONCE = PARSED + """, once AS (
  SELECT DISTINCT ON (value) * FROM timed WHERE value IS NOT NULL ORDER BY value, arrival, "partition", "offset")"""

# An endpoint's template: no query string, numeric path segments replaced.
TEMPLATE = r"""regexp_replace(regexp_replace(regexp_replace(split_part(api, '?', 1), '^[0-9]+(/|$)', '{id}\1'),
  '/[0-9]+(/|$)', '/{id}\1', 'g'), '/[0-9]+(/|$)', '/{id}\1', 'g')"""

# The first part of the line grammar that a message without a match fails at.
FAILED_PART = "CASE WHEN message IS NULL THEN 'envelope' " + " ".join(
    rf"WHEN NOT regexp_matches(message, '\A{_q(''.join(list(LINE_PARTS.values())[:i + 1]))}') THEN '{name}'"
    for i, name in enumerate(LINE_PARTS)) + " END"

# The same chain over plain log lines: source_file and the parsed fields.
PARSED_LINES = f"""
WITH env AS (SELECT source_file, line, line AS message FROM access_lines)
{line_fields("env", "source_file, line")}"""


def _usable_and_lookup(parsed: str) -> str:
    return fr""", usable AS (
  SELECT DISTINCT ip_from, ip_to, upper(trim(country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS code
  FROM geo_ranges
  WHERE ip_from <= ip_to
    AND regexp_matches(upper(trim(country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '\A[A-Z]{{2}}\z')
), addr AS (
  SELECT ip, CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
           + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) AS n
  FROM (SELECT DISTINCT ip FROM {parsed}
        WHERE regexp_matches(ip, '\A([0-9]{{1,3}})[.]([0-9]{{1,3}})[.]([0-9]{{1,3}})[.]([0-9]{{1,3}})\z')) a
  WHERE CAST(split_part(ip, '.', 1) AS INT) <= 255 AND CAST(split_part(ip, '.', 2) AS INT) <= 255
    AND CAST(split_part(ip, '.', 3) AS INT) <= 255 AND CAST(split_part(ip, '.', 4) AS INT) <= 255
), ip_country AS (
  SELECT a.ip, CASE WHEN count(DISTINCT u.code) = 1 THEN min(u.code) ELSE 'Unknown' END AS country
  FROM addr a JOIN usable u ON a.n BETWEEN u.ip_from AND u.ip_to
  GROUP BY a.ip
), placed AS (
  SELECT p.*, coalesce(c.country, 'Unknown') AS country
  FROM timed p LEFT JOIN ip_country c ON p.ip = c.ip
)"""


# Usable ranges and the country of each parsed record, as ``placed``.
PLACED = PARSED + _usable_and_lookup("parsed")

# The same for plain log lines.
PLACED_LINES = PARSED_LINES + _usable_and_lookup("parsed")

# Result-topic messages with their text, ``is_object`` and the topic's key
# field when it is a JSON string (``group_key``).
KEYED_MESSAGES = f"""
WITH m AS (
  SELECT "partition", "offset", topic, timezone('UTC', "timestamp") AS ts, {decoded_text()} AS text
  FROM stats_messages
), keyed AS (
  SELECT *, {IS_OBJECT} AS is_object,
    CASE WHEN {IS_OBJECT} THEN
      CASE WHEN topic = 'api_stats' AND json_type(text, '$.api') = 'VARCHAR' THEN json_extract_string(text, '$.api')
           WHEN topic = 'country_stats' AND json_type(text, '$.country') = 'VARCHAR'
           THEN json_extract_string(text, '$.country') END END AS group_key
  FROM m
)"""
