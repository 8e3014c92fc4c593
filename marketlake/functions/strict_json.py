"""Strict JSON parsing on top of `from_json`.

By default, `from_json` accepts single quotes and NaN, ignores trailing content after the first
value, and coerces any value to a string if the schema asks for one. Parser options fix the first
problem. For the second, the text is parsed as the first element of an array whose second element
is a sentinel, the text's own hash: the sentinel keeps its position only if the text is exactly one
value. For the third, fields whose type matters are read as variants and extracted with `as_string`
or `as_number`.

`from_json` also rounds the numbers in any fragment that it returns as text. To preserve them, they
are wrapped in strings tagged with the sentinel while an array is split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_WHITE_SPACE = " \t\r\n"

# Patterns for a JSON string, a JSON number, and an integer that any parser preserves exactly.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SHORT_INTEGER = r"(?!-0)-?[0-9]{1,18}+(?![0-9.eE])"

# Both patterns resume at the end of the previous match, so they can skip digits inside strings.
_UP_TO_LOSSY_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|{_SHORT_INTEGER})*+)({_NUMBER})(?!\s*+:)'
)
_UP_TO_LONG_DIGIT_RUN = rf'\G((?:[^"0-9]++|{_STRING}|[0-9]{{1,18}}+(?![0-9]))*+)[0-9]++'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value as non-variant parsing does.

    Spark has only a session setting for this. Without it, a duplicate corrupts the rest of its row.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column | str, schema: str) -> Column:
    """Parse the fields in the schema. A type mismatch nulls only the affected field."""
    return F.from_json(text, schema, STRICT_OPTIONS)


def is_json(text: Column) -> Column:
    """Check whether the whole text is exactly one JSON value; false for null."""
    sentinel = _hash_sentinel(text)
    values = parse(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "array<string>"
    )
    return F.slice(values, 2, 2).eqNullSafe(F.array(sentinel))


def as_string(value: Column) -> Column:
    """Extract a JSON string from a variant; null for any other type."""
    # String is the only JSON type that can be cast to binary.
    return value.try_cast("binary").cast("string")


def as_number(value: Column) -> Column:
    """Extract a JSON number from a variant as a double; null for any other type."""
    # Casting via the JSON text prevents `true` and `"1"` from being coerced to 1.
    return F.when(~F.is_variant_null(value), F.to_json(value).try_cast("double"))


def as_integer(value: Column) -> Column:
    """Extract a 32-bit integer with no decimal point or exponent from a variant; otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_integers(value: Column) -> Column:
    """Convert a variant array to 32-bit integers; non-integer or out-of-range elements are null."""
    return F.transform(value.try_cast("array<variant>"), as_integer)


def parse_for_types(text: Column) -> Column:
    """Parse JSON as a variant, replacing very long digit runs with 1 so integers are `BIGINT`."""
    shortened = F.regexp_replace(text, _UP_TO_LONG_DIGIT_RUN, r"$1\1")
    return F.try_parse_json(F.when(text.rlike("[0-9]{19}"), shortened).otherwise(text))


def list_elements(text: Column, field: str) -> Column:
    """Return the JSON text of each element of a top-level array, or of the array in `field`.

    Key order and number formatting are preserved; whitespace between tokens is removed. Returns
    null if the text is not strict JSON or contains no such array.
    """

    def split(sentinel: Column) -> Column:
        prefix = F.concat(F.lit('"<'), sentinel, F.lit("<"))
        suffix = F.concat(F.lit(">"), sentinel, F.lit('>"'))
        replacement = F.concat(F.lit("$1"), prefix, F.lit("$2"), suffix)
        wrapped = F.regexp_replace(text, F.lit(_UP_TO_LOSSY_NUMBER), replacement)
        elements = _evaluate_once(
            wrapped, lambda escaped: _quoted_elements(escaped, field)
        )
        return F.transform(
            elements, lambda element: F.replace(F.replace(element, prefix), suffix)
        )

    return _evaluate_once(_hash_sentinel(text), split)


def _quoted_elements(text: Column, field: str) -> Column:
    def restore_quotes(elements: Column) -> Column:
        # String elements are returned unquoted. To detect them, parse a copy with a space after
        # every quote: only strings then start with a space. Arrays of only objects skip this parse.
        padded = _split_list(F.replace(text, F.lit('"'), F.lit('" ')), f" {field}")
        only_objects = F.forall(elements, lambda element: element.startswith("{"))
        is_ambiguous = text.contains('"{') | text.contains('"\\u007')
        return F.when(only_objects & ~is_ambiguous, elements).when(
            elements.isNotNull(), F.zip_with(elements, padded, _element_text)
        )

    return _evaluate_once(_split_list(text, field), restore_quotes)


def _split_list(text: Column, field: str) -> Column:
    sentinel = _hash_sentinel(text)
    array_json = F.concat(F.lit("["), text, F.lit(",["), sentinel, F.lit("]]"))
    object_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{field}":['), sentinel, F.lit("]}]")
    )
    arrays = F.when(
        F.ltrim(text, F.lit(_JSON_WHITE_SPACE)).startswith("["),
        parse(array_json, "array<array<string>>"),
    ).otherwise(parse(object_json, f"array<struct<`{field}`: array<string>>>")[field])
    return _evaluate_once(
        arrays,
        lambda pair: F.when(
            F.slice(pair, 2, 2) == F.array(F.array(sentinel)), F.get(pair, 0)
        ),
    )


def _element_text(element: Column, padded: Column) -> Column:
    quoted = F.btrim(F.to_json(F.array(element)), F.lit("[]"))
    return F.when(padded.startswith(" "), quoted).otherwise(
        F.coalesce(element, F.lit("null"))
    )


def _hash_sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda variable, so that `func` can reuse its result."""
    return F.get(F.transform(F.array(value), func), 0)
