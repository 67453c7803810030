"""Column expressions for message values: decoding, JSON classification, payload fields and
event times. All of them are built-in Spark expressions, so they stay inside whole-stage codegen
and work unchanged on streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from feelstream.schemas import COMMENT_PAYLOAD_SCHEMA

# JSON reader options: strict JSON (no single quotes, no leading zeros, no NaN literals). Values
# that are not one JSON object (arrays, scalars, JSON null, broken text) are flagged in the
# corrupt-record field, so one parse both validates and extracts.
CORRUPT_FIELD = "_corrupt_value"
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
}

# Payload event time: y-M-d, optional H:m:s[.fraction] after a blank or 'T', optional zone.
_EVENT_TIME_RE = r"^\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{1,2}:\d{1,2}(?:\.\d{1,9})?(?:[Zz]|[+-]\d{2}:?\d{2})?)?\z"
_DATE_ONLY_RE = r"^(\d{4}-\d{1,2}-\d{1,2})\z"
_NO_ZONE_RE = r"^(\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}:\d{1,2}(?:\.\d{1,9})?)\z"


def decode_value(value: Column) -> Column:
    """Message bytes as UTF-8 text (invalid sequences become U+FFFD)."""
    return value.cast("string")


def json_variant(value_text: Column) -> Column:
    """The value as a VARIANT, or null when it is not one valid JSON document."""
    return F.try_parse_json(value_text)


def is_single_document(value_text: Column) -> Column:
    """True unless further text follows the first JSON value (the parsers stop there)."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), value_text, F.lit("]"))) == 1, F.lit(False))


def json_kind(value: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean', 'null' or 'invalid'; null for null bytes."""
    kind = F.schema_of_variant(json_variant(decode_value(value)))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(~F.is_valid_utf8(value), F.lit("invalid"))
        .when(kind.isNull() | ~is_single_document(decode_value(value)), F.lit("invalid"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


# A number as a field's value, with what precedes it since the last one: other signs and whole texts.
_NUMBER_VALUE_RE = r'\G((?:\A\s*+\{)?+(?:[^"{\[0-9-]|"(?:[^"\\]|\\.)*+")*+(?<=[:\s]))(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}])'
# Numbers that the JSON reader would write in another form.
_REWRITTEN_NUMBER_RE = r":\s*-?(?:0\s*[,}]|[0-9]+[.eE])"


def literal_numbers(value_text: Column) -> Column:
    """A JSON object whose numbers are texts, so that ``1e5`` or ``1.10`` keep their form.

    Only objects with such numbers change. Those inside a list or a nested object, and after the first of these, stay as they are.
    """
    quoted = F.regexp_replace(value_text, _NUMBER_VALUE_RE, '$1"$2"')
    return F.when(value_text.rlike(_REWRITTEN_NUMBER_RE), quoted).otherwise(value_text)


def payload_struct(value: Column, schema=COMMENT_PAYLOAD_SCHEMA) -> Column:
    """One strict JSON parse of the value: the payload fields plus the corrupt-record flag field.

    The struct is null for null, empty or blank values; the flag is set for anything that is not
    one JSON object."""
    with_flag = StructType(list(schema.fields) + [StructField(CORRUPT_FIELD, StringType())])
    return F.from_json(literal_numbers(decode_value(value)), with_flag, JSON_OPTIONS)


# An object that ends at the only closing brace of the text: nothing can follow it.
_PLAIN_OBJECT_RE = r"\A[ \t\r\n]*+\{[^}]*+\}[ \t\r\n]*+\z"


def object_flag(value: Column, parsed: Column) -> Column:
    """True when the bytes are valid UTF-8 holding exactly one JSON object (``parsed`` is the
    ``payload_struct`` of the same value)."""
    readable = F.is_valid_utf8(value) & parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull()
    text = decode_value(value)
    # Most values need no second reading to tell that nothing follows the object.
    single = F.when(text.rlike(_PLAIN_OBJECT_RE), F.lit(True)).otherwise(is_single_document(text))
    return F.coalesce(readable & single, F.lit(False))


def is_json_object(value: Column) -> Column:
    """True when the bytes are valid UTF-8 holding exactly one JSON object."""
    return object_flag(value, payload_struct(value))


def payload_fields(value: Column, schema=COMMENT_PAYLOAD_SCHEMA) -> Column:
    """The payload as a struct of text fields, taken by exact key; null unless it is an object.

    Strings keep their content with escapes resolved, numbers their literal, nested values their
    JSON text; missing keys give null and extra keys are ignored.
    """
    parsed = payload_struct(value, schema)
    return F.when(object_flag(value, parsed), parsed)


def parse_event_time(text: Column) -> Column:
    """Payload time as a UTC timestamp, whatever the session time zone; null when unreadable.

    Accepts y-M-d with an optional H:m:s time (optional fraction, after a blank or 'T') and an
    optional zone offset; impossible dates and any other layout give null. Text without a zone
    is read as UTC by appending one before the cast.
    """
    with_time = F.regexp_replace(text, _DATE_ONLY_RE, "$1 00:00:00")
    with_zone = F.regexp_replace(with_time, _NO_ZONE_RE, "$1Z")
    return F.when(text.rlike(_EVENT_TIME_RE), with_zone.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def format_event_time(ts: Column) -> Column:
    """Wire format of an event time: yyyy-MM-dd HH:mm:ss in UTC, fractions dropped.

    Built from the seconds since 1970, so the session time zone and its clock changes play no part.
    """
    seconds = F.unix_seconds(ts)
    of_day = F.pmod(seconds, F.lit(86_400))
    day = F.date_from_unix_date(((seconds - of_day) / 86_400).cast("int")).cast("string")
    clock = [F.lpad(part.cast("int").cast("string"), 2, "0") for part in (F.floor(of_day / 3600), F.floor(of_day / 60) % 60, of_day % 60)]
    return F.concat(day, F.lit(" "), F.concat_ws(":", *clock))


def encode_json(*cols: Column, names: list[str] | None = None) -> Column:
    """One JSON object per row, null fields written as JSON null (never left out)."""
    fields = [c.alias(n) for c, n in zip(cols, names)] if names else list(cols)
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
