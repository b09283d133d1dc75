"""Column functions for message shaping, lookups and index addressing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depwatch.functions.status import FAILURE_PREFIX
from depwatch.schemas import TRANSACTION_FIELDS

# The six ASCII whitespace characters: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\u000B\\f\\r]"


def as_text(binary: Column) -> Column:
    """Bytes as UTF-8 text; null stays null and invalid sequences become U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def request_url(address: Column, prefix: str) -> Column:
    """Lookup URL: the prefix followed by the address, unchanged and unescaped."""
    return F.concat(F.lit(prefix), address)


def strip_whitespace(body: Column) -> Column:
    """Remove every ASCII whitespace character, even inside JSON strings; null reads as empty text."""
    return F.regexp_replace(F.coalesce(body, F.lit("")), ASCII_WHITESPACE_CLASS, "")


def failure_payload(url: Column) -> Column:
    """The message that replaces a reply after every attempt failed (spaces kept, no status)."""
    return F.concat(F.lit('{"error": "' + FAILURE_PREFIX), url, F.lit('"}'))


def encode_transaction(parsed: Column) -> Column:
    """Compact JSON of the nine transaction fields in order, null fields omitted."""
    return F.to_json(F.struct(*[parsed[f].alias(f) for f in TRANSACTION_FIELDS]))


def document_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Stable document id ``<topic>+<partition>+<offset>``."""
    return F.concat_ws("+", topic, partition.cast("string"), offset.cast("string"))


def daily_index_name(topic: Column, ts: Column) -> Column:
    """Daily index ``<topic>-yyyy.MM.dd`` of the message time in UTC."""
    return F.concat(topic, F.lit("-"), F.date_format(utc_day(ts), "yyyy.MM.dd"))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def floor_time(ts: Column, minutes: int) -> Column:
    """Start of the fixed ``minutes``-long slot on the clock holding ``ts``."""
    width = minutes * 60 * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("long") * F.lit(width))


def route_index(topic: Column, known_topics: tuple[str, ...]) -> Column:
    """Index for a topic: the topic itself when it is one of the routed topics, otherwise null."""
    expr = None
    for name in known_topics:
        expr = (F.when(topic == F.lit(name), F.lit(name)) if expr is None
                else expr.when(topic == F.lit(name), F.lit(name)))
    return expr
