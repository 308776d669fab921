"""Parse schemaless JSON as VARIANT, which distinguishes ``7`` from ``"7"`` and null from missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "end of document"

# JSON representations of falsy values.
_FALSY = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# VARIANT parses 12.0 as a decimal and renders it as 12, but renders the double 12.0e0 as 12.0. This regex
# matches up to the next such number outside a string, provided a double would render it without an exponent.
_ZERO_FRACTION = r"\.0++(?=[\s,\]}])"
_UP_TO_ZERO_FRACTION = rf'\G(?:[^".]++|"(?:[^"\\]++|\\.)*+"|(?!(?<!\d{{8}}){_ZERO_FRACTION})\.)*+{_ZERO_FRACTION}'

# Strict JSON, without the length limits of Spark's faster parser.
_UNLIMITED_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def parse_document(text: Column, any_length: bool = False) -> Column:
    """Parse JSON text for :func:`is_complete` and :func:`extract`.

    Spark stops parsing after the first value, so ``404 Not Found`` would be accepted as a number. The
    text is therefore wrapped in an array ending in a sentinel, which is only reached for valid JSON.
    Strings over 20 million characters and numbers over 1,000 digits require ``any_length``.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    wrapped = F.regexp_replace(wrapped, _UP_TO_ZERO_FRACTION, "$0e0")
    return (
        F.from_json(wrapped, "variant", _UNLIMITED_PARSER_OPTIONS)
        if any_length
        else F.try_parse_json(wrapped)
    )


def is_complete(document: Column | str) -> Column:
    """Return whether the parsed text was exactly one JSON value with no trailing content."""
    return F.try_variant_get(document, "$[1]", "string") == _END_SENTINEL


def extract(document: Column | str, path: str, schema: str) -> Column:
    """Extract the value at ``path`` (empty, or like ``.data``); null if it cannot be cast to ``schema``."""
    return F.try_variant_get(document, f"$[0]{path}", schema)


def as_object(element: Column, schema: str) -> Column:
    """Cast an array element to a struct or map. A string containing a JSON object is parsed as that object."""
    nested_document = parse_document(element.try_cast("string"))
    return F.coalesce(
        F.try_variant_get(element, "$", schema),
        F.when(is_complete(nested_document), extract(nested_document, "", schema)),
    )


def as_id(value: Column) -> Column:
    """Cast a JSON integer to bigint; null for any other value, such as ``"7"`` or ``7.5``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_boolean(value: Column) -> Column:
    """Cast a JSON boolean to boolean; null for any other value."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_text(value: Column) -> Column:
    """Return strings unchanged, null for null, and compact JSON for all other values."""
    text = value.try_cast("string")
    # A large number ending in .0 is still parsed as a decimal and loses that suffix. A true integer would be a BIGINT.
    needs_decimal_point = F.schema_of_variant(value).rlike(
        r"^DECIMAL\((?:\d|1[0-8]),0\)"
    )
    return F.when(needs_decimal_point, F.concat(text, F.lit(".0"))).otherwise(text)


def coalesce_variant(value: Column, fallback: Column) -> Column:
    """Return ``value``, or ``fallback`` if it is missing or JSON null."""
    return F.coalesce(F.when(~F.is_variant_null(value), value), fallback)


def is_string(value: Column | str) -> Column:
    return F.schema_of_variant(value) == "STRING"


def is_container(value: Column) -> Column:
    """Return whether a value is a JSON array or object."""
    return F.schema_of_variant(value).rlike("^(?:ARRAY|OBJECT)")


def is_truthy(value: Column) -> Column:
    """Return false for missing, null, false, zero and empty values, and true otherwise. Never returns null."""
    return F.coalesce(~F.to_json(value).isin(*_FALSY), F.lit(False))


def as_flag(value: Column) -> Column:
    """Return whether a scalar is truthy; null for null, an array or an object."""
    return F.when(
        ~F.schema_of_variant(value).rlike("^(?:VOID|ARRAY|OBJECT)"), is_truthy(value)
    )


def is_valid_id(identifier: Column | str) -> Column:
    """Return whether an id is set. The service sends null or 0 for a missing id."""
    return F.coalesce(identifier, F.lit(0)) != 0


def valid_id_or_null(identifier: Column | str) -> Column:
    return F.nullif(identifier, F.lit(0))
