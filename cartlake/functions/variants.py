"""Parse JSON whose field types vary between rows.

Each requested field is parsed as a VARIANT, since with a fixed schema one mismatched element would null out a
whole array. All other fields are skipped. Paths are JSON paths within a VARIANT, such as ``$.price``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    try_variant_get,
    when,
)

from cartlake.functions.base import ColumnOrName, as_column, bind, expression

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Matches numeric fields that parsing would alter: -0, fractions, exponents and very long numbers. A quote after a
# word character can only close a string, and the colon makes that a key, so text inside strings never matches.
_LOSSY_NUMBER_PATTERN = (
    rf'"(?<=\w")\s*+:\s*+(?=-0|-?\d++[.eE]|-?\d{{19}})({_NUMBER})(?=\s*+[,}}])'
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_of_document_9f4c1e7b"


@expression
def quote_numbers(text: ColumnOrName) -> Column:
    """Quote numeric JSON fields such as ``1.50`` and ``-0`` so that parsing preserves their original format.

    Only affects fields whose key ends in a letter, a digit or an underscore.
    """
    return regexp_replace(text, _LOSSY_NUMBER_PATTERN, '":"$1"')


def _parse_object(text: ColumnOrName, data_type: str) -> Column:
    # Spark ignores trailing content after the first value. Wrapping in an array forces it to parse up to the sentinel.
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":0}}]'))
    parsed = from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS)
    return bind(
        parsed,
        lambda values: when(get(values, 1)[_END_SENTINEL].isNotNull(), get(values, 0)),
    )


@expression
def parse_fields(text: ColumnOrName, *names: str, keep_digits: bool = False) -> Column:
    """Parse the named top-level fields into a struct of VARIANTs; null unless the text is exactly one JSON object.

    VARIANT drops trailing zeros. With ``keep_digits``, the few rows whose fields may contain a fraction or
    ``-0`` are reparsed after applying ``quote_numbers``.
    """
    data_type = f"struct<{', '.join(f'`{name}`: variant' for name in names)}, {_END_SENTINEL}: int>"

    def preserve_number_format(fields: Column) -> Column:
        types = concat_ws(",", *(schema_of_variant(fields[name]) for name in names))
        reparsed = _parse_object(quote_numbers(text), data_type)
        needs_reparse = types.rlike("DECIMAL|DOUBLE|VARIANT") | as_column(text).rlike(
            r"-0[\s,}]"
        )
        return when(needs_reparse, reparsed).otherwise(fields)

    parsed = _parse_object(text, data_type)
    return bind(parsed, preserve_number_format) if keep_digits else parsed


@expression
def parse_members(text: ColumnOrName, value_type: str = "variant") -> Column:
    """Parse all top-level fields into a map; null unless the text is exactly one JSON object."""
    return _parse_object(text, f"map<string,{value_type}>")


@expression
def may_have_key(text: ColumnOrName, *keys: str) -> Column:
    """Cheaply prefilter JSON for any of the ASCII ``keys`` before parsing. Has no false negatives."""
    text = as_column(text)
    condition = text.rlike(r"\\u00[0-7]")
    for key in keys:
        condition = text.rlike(rf'\Q"{key}"\E') | condition
    return condition


@expression
def is_object(value: ColumnOrName, path: str = "$") -> Column:
    return try_variant_get(value, path, "struct<>").isNotNull()


@expression
def is_array(value: ColumnOrName, path: str = "$") -> Column:
    return try_variant_get(value, path, "array<struct<>>").isNotNull()


@expression
def is_nested(value: ColumnOrName, path: str = "$") -> Column:
    return is_object(value, path) | is_array(value, path)


@expression
def json_type(value: ColumnOrName) -> Column:
    """Return ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``; null for a missing value."""
    variant_schema = schema_of_variant(value)
    return (
        when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(is_variant_null(value), "null")
        .when(isnotnull(value), "number")
    )


@expression
def json_scalar(value: ColumnOrName, path: str = "$") -> Column:
    """Extract a string, number or boolean as a string. Return null for missing, null and nested values."""
    return when(~is_nested(value, path), try_variant_get(value, path, "string"))


@expression
def json_id(value: ColumnOrName, path: str = "$") -> Column:
    """Like ``json_scalar``, but format whole numbers as plain digits regardless of their original notation."""
    number = try_variant_get(value, path, "decimal(38,9)")
    is_integral = (
        schema_of_variant(try_variant_get(value, path, "variant")) == "DOUBLE"
    ) & (number % 1 == 0)
    return when(is_integral, number.cast("decimal(38,0)").cast("string")).otherwise(
        json_scalar(value, path)
    )


@expression
def json_elements(value: ColumnOrName) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


@expression
def json_keys(value: ColumnOrName) -> Column:
    """Return the keys of a JSON object, or null for any other type."""
    return map_keys(try_variant_get(value, "$", "map<string,struct<>>"))


@expression
def elements_or_object(value: ColumnOrName) -> Column:
    """Return an array's elements, or wrap an object in a single-element array; null for scalars."""
    return when(is_object(value), array(value)).otherwise(json_elements(value))
