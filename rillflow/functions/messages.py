"""Rules that turn raw JSON message bytes into typed columns.

A tolerant stream reader keeps every record whose value is a JSON object and
makes each declared field as good as it can; everything else is skipped.  The
rules here are plain column expressions, so Spark evaluates them inside the
JVM, per batch, without Python in the hot path:

* the value must be non-empty, valid UTF-8 and one JSON object;
* field names match case-sensitively and a repeated field keeps its last value;
* integer fields accept JSON integers exactly (also above 2^53), numbers with a
  fraction (truncated toward zero) and strings of an optional sign and digits
  with surrounding spaces; anything else, or a value outside 64 bits, is null;
* text fields keep JSON strings as they are (no trimming, case folding or
  Unicode normalisation) and give the compact JSON text of any other value;
* zoneless time fields accept ``yyyy-MM-dd HH:mm:ss`` with an optional
  fraction of 1 to 9 digits, naming a real calendar time, cut to milliseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard JSON only: Spark's reader would otherwise accept single quotes and
# NaN/Infinity.  Broken input lands in the corrupt-record column.
CORRUPT_FIELD = "_corrupt_record"
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_JSON_SPACE = " \t\n\r"
_DIGITS_TEXT = r"^[ \t\n\r\f]*[+-]?[0-9]+[ \t\n\r\f]*$"
_FRACTION_TEXT = r"^-?[0-9][0-9.eE+-]*$"
_ZONELESS_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?$"


def message_text(value: Column) -> Column:
    """The message as text, or null for a tombstone, an empty value or bad UTF-8."""
    return F.when(
        value.isNotNull() & (F.length(value) > 0) & F.is_valid_utf8(value),
        value.cast("string"),
    )


def parse_object(text: Column, fields: Sequence[tuple[str, str]]) -> Column:
    """Parse ``text`` as one JSON object with the declared ``(name, type)`` fields.

    Fields are read as ``string``; :func:`long_field` and :func:`string_field`
    give them their types.  The result struct carries the corrupt-record column
    that :func:`parsed_ok` inspects.
    """
    ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in fields)
    return F.from_json(text, f"{ddl}, `{CORRUPT_FIELD}` string", JSON_READ_OPTIONS)


def parsed_ok(text: Column, parsed: Column) -> Column:
    """True when ``text`` decoded to an object with nothing after it.

    Spark's reader stops after the first value, so ``{"a":1} x`` would pass.
    Where the only closing brace is the last character, nothing can follow it.
    Any other text is one JSON value exactly when, wrapped in brackets, it
    makes an array of length one; the cheap last-character test runs first.
    """
    trimmed = F.rtrim(text, F.lit(_JSON_SPACE))
    tail = F.substring(trimmed, -1, 1)
    only_brace = F.instr(trimmed, "}") == F.length(trimmed)
    single = only_brace | (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    return (
        text.isNotNull()
        & parsed.isNotNull()
        & parsed[CORRUPT_FIELD].isNull()
        & (tail == F.lit("}"))
        & single
    )


def reject_reason(value: Column, text: Column, parsed: Column) -> Column:
    """Why a record gives no row: tombstone, empty, unparsable or not_object.

    Null when the record decodes.  Only rejected records pay for the second,
    strict parse that tells valid non-object JSON from broken text.
    """
    valid_non_object = F.try_parse_json(text).isNotNull() | (
        F.startswith(F.ltrim(text, F.lit(_JSON_SPACE)), F.lit("[")) & F.json_array_length(text).isNotNull()
    )
    return (
        F.when(value.isNull(), F.lit("tombstone"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(parsed_ok(text, parsed), F.lit(None).cast("string"))
        .when(
            text.isNotNull()
            & parsed.isNotNull()
            & parsed[CORRUPT_FIELD].isNotNull()
            & valid_non_object
            & ~F.startswith(F.ltrim(text, F.lit(_JSON_SPACE)), F.lit("{")),
            F.lit("not_object"),
        )
        .otherwise(F.lit("unparsable"))
    )


_SURROGATE_ESCAPE = r"(?i)\\u(d[89ab][0-9a-f]{2})\\u(d[c-f][0-9a-f]{2})"


def _combine_surrogates(text: Column) -> Column:
    """Turn ``\\uD83E\\uDD8A`` escape pairs back into the character they encode.

    Spark's JSON writer escapes characters outside the Basic Multilingual
    Plane when it re-serialises a nested value; compact JSON text keeps them
    literal, like every other non-ASCII character.
    """
    pieces = F.split(text, _SURROGATE_ESCAPE, -1)
    escapes = F.regexp_extract_all(text, F.lit(_SURROGATE_ESCAPE), 0)
    chars = F.transform(
        escapes,
        lambda e: F.decode(F.unhex(F.concat(F.substring(e, 3, 4), F.substring(e, 9, 4))), "UTF-16BE"),
    )
    rebuilt = F.array_join(
        F.zip_with(pieces, chars, lambda p, c: F.concat(F.coalesce(p, F.lit("")), F.coalesce(c, F.lit("")))),
        "",
    )
    return F.when(text.rlike(_SURROGATE_ESCAPE), rebuilt).otherwise(text)


# Control characters without a short escape whose \u form holds a hex letter.
_CONTROL_ESCAPES_WITH_LETTERS = [0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F]


def _lowercase_control_escapes(text: Column) -> Column:
    """Write ``\\u001F`` as ``\\u001f``, the usual compact JSON spelling."""
    for code in _CONTROL_ESCAPES_WITH_LETTERS:
        upper = "\\u%04X" % code
        text = F.replace(text, F.lit(upper), F.lit(upper.lower()))
    return text


def _typed_field(message: Column, path: Sequence[str]) -> Column:
    """The field at ``path`` with its JSON type; null where it follows one that a variant can't hold."""
    ddl = "variant"
    for name in reversed(path[1:]):
        ddl = f"struct<`{name}`: {ddl}>"
    field = F.from_json(message, f"`{path[0]}` {ddl}")
    for name in path:
        field = field[name]
    return field


def string_field(text: Column, message: Column, *path: str) -> Column:
    """Text rule for a ``string`` field read by :func:`parse_object`.

    Strings arrive unescaped; nested objects and arrays arrive as compact
    JSON, which only needs its astral characters restored and its control
    character escapes in lower case.  A text that looks nested may be a string
    all the same; the field at ``path`` of the ``message`` then tells.
    """
    looks_nested = F.startswith(text, F.lit("{")) | F.startswith(text, F.lit("["))
    is_text = json_kind(_typed_field(message, path)) == "STRING"
    nested = F.when(looks_nested, ~F.coalesce(is_text, F.lit(False)))
    return F.when(nested, _lowercase_control_escapes(_combine_surrogates(text))).otherwise(text)


def json_kind(v: Column) -> Column:
    """JSON type of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def long_field(text: Column, message: Column, *path: str) -> Column:
    """64-bit integer rule for a ``string`` field read by :func:`parse_object` (see module docstring).

    Digits count whether they were a number or a string.  Only a number may
    have a fraction or an exponent; the field at ``path`` of the ``message``
    tells whether it is one.
    """
    number = _typed_field(message, path)
    truncated = F.when(json_kind(number) != "STRING", F.try_variant_get(number, "$", "bigint"))
    digits = F.trim(text, F.lit(" \t\n\r\f")).try_cast("bigint")
    return F.when(text.rlike(_DIGITS_TEXT), digits).when(text.rlike(_FRACTION_TEXT), truncated)


def zoneless_millis(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f{1,9}]`` as a zoneless time cut to milliseconds.

    Anything else gives null: ISO forms with ``T`` or ``Z``, numbers, and
    impossible dates such as 2026-02-30 or 0000-00-00.
    """
    # Once the shape matches, the parts sit at fixed positions.
    head = F.substring(text, 1, 19)
    millis = F.rpad(F.substring(text, 21, 3), 3, "0")
    stamp = F.concat(head, F.lit("."), millis).try_cast("timestamp_ntz")
    return F.when(text.rlike(_ZONELESS_TIME) & (F.substring(text, 1, 4) != "0000"), stamp)
