"""Parsing status replies under the fixed ten-field schema.

The reply text is parsed once into a ``VARIANT`` (``try_parse_json``) and each
known field is then type-checked and extracted with built-in variant
functions, so the whole step stays in the JVM and inside whole-stage codegen.

A record is *corrupt* when it cannot be read as a status reply: the text is
null or blank, is not JSON, is JSON but not an object, or a known field has
the wrong type (``incomingCoin`` must be a number, ``outgoingCoin`` text or a
number, every other known field text; JSON ``null`` is allowed everywhere).
Corrupt records have every field null and carry the first failing reason.
Unknown fields are ignored and field names are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depwatch.schemas import STATUS_FIELDS, TEXT_FIELDS

# Reasons a reply cannot be read, in the order they are checked.
QUARANTINE_REASONS = ("null_value", "empty", "not_json", "not_object", "bad_type")

# Text that a failed lookup carries in its error field, before the request URL.
FAILURE_PREFIX = "unable to obtain response from "

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


_BLANKS = " \t\n\r\f\u000b"
# Strict JSON: no single quotes, NaN/Infinity literals or leading zeros.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}


def _type_ok(field: str, type_name: Column) -> Column:
    absent = type_name.isNull() | (type_name == F.lit("VOID"))
    numeric = type_name.startswith("DECIMAL(") | type_name.isin(*_NUMERIC_TYPES)
    if field == "incomingCoin":
        return absent | numeric
    if field == "outgoingCoin":
        return absent | (type_name == F.lit("STRING")) | numeric
    return absent | (type_name == F.lit("STRING"))


def _decimal_text(value: Column) -> Column:
    """Shortest plain decimal text of a JSON number (0.50 gives "0.5", 3 gives "3")."""
    as_decimal = F.try_variant_get(value, "$", "decimal(38,18)")
    plain = F.regexp_replace(F.regexp_replace(as_decimal.cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.coalesce(plain, F.try_variant_get(value, "$", "string"))


def _field_value(field: str, value: Column, type_name: Column) -> Column:
    if field == "incomingCoin":
        return F.try_variant_get(value, "$", "double")
    if field == "outgoingCoin":
        return F.when(type_name == F.lit("STRING"), F.try_variant_get(value, "$", "string")).otherwise(
            _decimal_text(value))
    return F.try_variant_get(value, "$", "string")


def object_fields(text: Column, fields: tuple[str, ...]) -> Column:
    """Parse text as one JSON object keeping only ``fields`` (as VARIANT); null if it is anything else.

    A JSON reader stops after the first value, so an object followed by other
    text would pass.  The text is therefore read as the only element of an
    array.  Bind the result (``bind``) before reading it.
    """
    schema = "array<struct<" + ", ".join(f"{f}: variant" for f in fields) + ">>"
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, _JSON_OPTIONS)
    # The lambda names the parsed array, so it is parsed once for both uses.
    alone = F.filter(F.array(parsed), lambda found: (F.size(found) == 1) & F.rtrim(text, F.lit(_BLANKS)).endswith("}"))
    return F.get(F.get(alone, F.lit(0)), F.lit(0))


def status_json(text: Column) -> Column:
    """Parse reply text once into a struct of ten VARIANT fields; null if it is not one JSON object.

    Materialise it as a column of its own (``with_status``) or bind it in a
    generator (``counting_status``) before reading fields, so the parse is not
    repeated by every check.
    """
    return object_fields(text, tuple(STATUS_FIELDS))


def _types(j: Column) -> Column:
    """The JSON type of each known field, null where it is absent."""
    return F.struct(*[F.schema_of_variant(j[f]).alias(f) for f in STATUS_FIELDS])


def _all_types_ok(types: Column) -> Column:
    all_ok = None
    for f in STATUS_FIELDS:
        ok = _type_ok(f, types[f])
        all_ok = ok if all_ok is None else (all_ok & ok)
    return all_ok


def _is_json(text: Column) -> Column:
    """The text is one JSON value and nothing else."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()


def _reason(j: Column, types: Column, text: Column) -> Column:
    return (
        F.when(text.isNull(), F.lit("null_value"))
        .when(F.trim(text, F.lit(_BLANKS)) == F.lit(""), F.lit("empty"))
        .when(j.isNull(), F.when(_is_json(text), F.lit("not_object")).otherwise(F.lit("not_json")))
        .when(~_all_types_ok(types), F.lit("bad_type"))
    )


def _typed_status(df: DataFrame, j_col: str, text_col: str, into: str) -> DataFrame:
    """Add struct ``into`` (ten typed fields, ``corrupt``, ``reason``) from parsed column ``j_col``.

    The field type names and the reason are bound once per row: an expression
    inside a CASE branch is not shared by Spark's common subexpression
    elimination, so reading the reason in every field (or in a pushed-down
    filter) would repeat the type checks.  Binding also keeps the generated code
    in pieces small enough to be compiled well.
    """
    j, text = F.col(j_col), F.col(text_col)
    out = bind(df, _types(j), "_types")
    out = bind(out, _reason(j, F.col("_types"), text), "_reason")
    readable = F.col("_reason").isNull()
    fields = [F.when(readable, _field_value(f, j[f], F.col("_types")[f])).alias(f) for f in STATUS_FIELDS]
    out = out.withColumn(into, F.struct(*fields, (~readable).alias("corrupt"), F.col("_reason").alias("reason")))
    return out.drop("_types", "_reason")


def bind(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add column ``name`` computed once per row, where later filters cannot re-evaluate it.

    The value goes through a generator (``explode`` of a one-element array).
    Catalyst pushes filters down through projections by copying the projected
    expression into the predicate; a generator stops that, so an expensive
    parse read by several checks still runs once per row.

    The value is a column before the generator reads it, because Spark derives
    the size of a result from its columns' widths but not from what a generator
    adds.  A later projection would otherwise make a large table look small
    enough to be broadcast.
    """
    return df.withColumn("_value", value).select("*", F.explode(F.array("_value")).alias(name)).drop("_value")


def with_status(df: DataFrame, text_col: str, into: str = "s", keep_json: str | None = None) -> DataFrame:
    """Add struct column ``into`` with the parsed status of text column ``text_col``.

    ``keep_json`` keeps the raw per-field VARIANT struct under that name, for
    checks on fields of any JSON object whatever the other fields hold.
    """
    out = _typed_status(bind(df, status_json(F.col(text_col)), "_status_json"), "_status_json", text_col, into)
    if keep_json:
        return out.withColumnRenamed("_status_json", keep_json)
    return out.drop("_status_json")


def counting_status(df: DataFrame, text_col: str, into: str = "s") -> DataFrame:
    """Keep rows whose text is a readable status exactly ``complete``; add the parsed struct ``into``.

    The parse is bound once per row by a generator; a cheap test of the
    status runs first, then field types are checked on the survivors.
    """
    bound = bind(df, status_json(F.col(text_col)), "_status_json")
    j = F.col("_status_json")
    maybe = bound.where(j.isNotNull()
                        & (F.try_variant_get(j["status"], "$", "string") == F.lit("complete"))
                        & (F.schema_of_variant(j["status"]) == F.lit("STRING")))
    # An object is at hand, so only the field types can still make the record corrupt.
    typed = bind(maybe, _types(j), "_types").where(_all_types_ok(F.col("_types")))
    fields = [_field_value(f, j[f], F.col("_types")[f]).alias(f) for f in STATUS_FIELDS]
    return typed.withColumn(into, F.struct(*fields, F.lit(False).alias("corrupt"),
                                           F.lit(None).cast("string").alias("reason"))).drop("_types", "_status_json")


def is_counting(parsed: Column) -> Column:
    """A readable reply whose status is exactly ``complete`` (case matters)."""
    return (~parsed["corrupt"]) & (parsed["status"] == F.lit("complete"))


def is_failure_payload(parsed: Column) -> Column:
    """A failed-lookup payload: readable, no status, error starting with the failure text."""
    return (
        (~parsed["corrupt"])
        & parsed["status"].isNull()
        & parsed["error"].startswith(F.lit(FAILURE_PREFIX))
    )


__all__ = [
    "FAILURE_PREFIX",
    "QUARANTINE_REASONS",
    "TEXT_FIELDS",
    "is_counting",
    "is_failure_payload",
    "counting_status",
    "status_json",
    "bind",
    "with_object_fields",
    "with_status",
]


def with_object_fields(df: DataFrame, text_col: str, fields: tuple[str, ...], into: str = "j") -> DataFrame:
    """Add column ``into``: ``object_fields`` of ``text_col``, parsed once per row."""
    return bind(df, object_fields(F.col(text_col), fields), into)


def is_json_object(j: Column) -> Column:
    """The parsed value was a JSON object."""
    return j.isNotNull()


def string_field(j: Column, field: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(j[field]) == F.lit("STRING"), F.try_variant_get(j[field], "$", "string"))


def field_absent(j: Column, field: str) -> Column:
    """The object has no such field; a JSON null counts as present."""
    return F.schema_of_variant(j[field]).isNull()


def field_present(j: Column, field: str) -> Column:
    """The field is present with a non-null JSON value."""
    kind = F.schema_of_variant(j[field])
    return kind.isNotNull() & (kind != F.lit("VOID"))
