"""Column expressions over raw payload bytes: UTF-8 text, strict JSON documents and typed
access into them.

Everything here is a built-in Spark expression, so decoding runs inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters stripped from both ends of availability text:
# U+0009-000D, U+0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F,
# U+3000 (25 characters).
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Variant type names that hold a JSON number.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# A number of 38 digits or more, or with an exponent of three digits or after 16 digits.  VARIANT
# keeps such numbers as DOUBLE, which changes many of them.
EXTREME_NUMBER = r"(?:^|[\s:,\[-])(?:[0-9.]{38}|[0-9.]{16,}[eE]|[0-9.]+[eE][-+]?[0-9]{3})"


def byte_count(payload: Column) -> Column:
    """Number of payload bytes (not characters)."""
    return F.octet_length(payload)


def utf8_text(payload: Column) -> Column:
    """The payload as text, or NULL when its bytes are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def unicode_trim(text: Column) -> Column:
    """Strip leading and trailing Unicode White_Space, keeping inner text unchanged."""
    return F.btrim(text, F.lit(UNICODE_WHITESPACE))


# Root path of the document inside its parse wrapper (see ``strict_json_wrapped``).
WRAPPED = "$[0]"


def strict_json_wrapped(text: Column) -> Column:
    """Parse text holding exactly one JSON value (RFC 8259) into a one-element VARIANT array
    ``[document]``, else NULL.

    Spark's parser stops after the first complete value and ignores what follows, so the text
    is parsed inside an array wrapper ``[text]`` and must give exactly one element (blank text
    gives none).  The wrapper can still be closed early by a stray ']' in the text
    (``V] junk``); only texts containing ']' are therefore parsed a second time inside an
    object wrapper ``{"v":text}``, which such a ']' cannot close.  No trailing text completes
    both wrappers.  The document is kept inside the wrapper, at path ``$[0]``, so it is never
    copied out; a JSON ``null`` stays a non-NULL value.
    """
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    second = F.try_variant_get(as_array, "$[1]", "variant")
    blank = F.btrim(text, F.lit(" \t\r\n")) == ""
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return (
        F.when(as_array.isNull() | blank | second.isNotNull(), F.lit(None))
        .when(text.contains("]") & as_member.isNull(), F.lit(None))
        .otherwise(as_array)
    )


def strict_json(text: Column) -> Column:
    """The document of ``strict_json_wrapped`` as a VARIANT of its own, else NULL."""
    return F.try_variant_get(strict_json_wrapped(text), WRAPPED, "variant")


def top_level_string(doc: Column, key: str) -> Column:
    """The string value of a top-level object key, NULL when missing or not a string."""
    value = F.try_variant_get(doc, "$." + key, "variant")
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def switch_flag(doc: Column, root: str = "$") -> Column:
    """True only when the top-level 'state' is the string "ON"; false otherwise, never NULL.
    ``root`` is the document's path (``WRAPPED`` for a wrapped document)."""
    return F.try_variant_get(doc, root + ".state", "string").eqNullSafe("ON")


def explicit_switch_state(doc: Column, root: str = "$") -> Column:
    """'ON' or 'OFF' when the top-level 'state' is exactly that string, else NULL.  Only a JSON
    string can read as the text 'ON' or 'OFF' (objects read as JSON, booleans as true/false)."""
    s = F.try_variant_get(doc, root + ".state", "string")
    return F.when(s.isin("ON", "OFF"), s)


def object_members(doc: Column, root: str = "$") -> Column:
    """The top-level members of an object document as MAP<STRING, VARIANT>; NULL for arrays and
    scalars.  A repeated key already holds its last value after parsing."""
    return F.try_variant_get(doc, root, "map<string,variant>")


def json_kind(value: Column) -> Column:
    """The JSON kind of a variant: string, number, boolean, null, object or array."""
    t = F.schema_of_variant(value)
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.rlike(NUMBER_TYPES), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def number_value(value: Column) -> Column:
    """A JSON number as DOUBLE; NULL for every other kind (booleans and numeric strings too)."""
    return F.when(
        F.schema_of_variant(value).rlike(NUMBER_TYPES), F.try_variant_get(value, "$", "double")
    )


def canonical_json(doc: Column) -> Column:
    """Compact JSON text of a document with object keys in sorted order, so two documents are
    equal as JSON values exactly when their canonical texts are equal."""
    return F.to_json(doc)


def exact_text(text: Column) -> Column:
    """The text of a JSON document as sent if it may hold a number that VARIANT changes, else NULL."""
    return F.when(text.rlike(EXTREME_NUMBER), F.btrim(text, F.lit(" \t\r\n")))


def unwrap_json(wrapped_text: Column) -> Column:
    """The document's own text from the canonical text of ``[document]`` (a column, so the
    serialisation is not repeated)."""
    return F.substring(wrapped_text, F.lit(2), F.length(wrapped_text) - 2)
