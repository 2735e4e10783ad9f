"""Safe string casts that return null on invalid input.

Spark's casts are more permissive than these formats (``1d``, ``NaN``, a bare year), so each is guarded by a
regex. Surrounding whitespace is allowed. Results do not depend on ANSI mode or the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lower,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    translate,
    when,
)

from cartlake.functions.base import ColumnOrName, as_column, expression
from cartlake.functions.text import trim

_INTEGER = "[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = f"{_DECIMAL}(?:[eE]{_INTEGER})?"
_ISO_8601 = r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def _cast_if_matches(
    text: ColumnOrName, pattern: str, data_type: str, suffix: str = ""
) -> Column:
    """Cast the substring matching ``pattern``, allowing only a trailing ``suffix`` and surrounding whitespace."""
    full_pattern = rf"(?U)^\s*+({pattern}){suffix}\s*+\z"
    # Without the rlike guard, non-matches would be cast as '', and each failed cast throws a costly internal exception.
    return when(
        as_column(text).rlike(full_pattern),
        regexp_extract(text, full_pattern, 1).try_cast(data_type),
    )


@expression
def to_long(text: ColumnOrName) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer. Decimals such as ``7.0`` return null."""
    return _cast_if_matches(text, _INTEGER, "long")


@expression
def id_number(text: ColumnOrName) -> Column:
    """Parse an integer ID, allowing a trailing ``.0`` left by a floating-point conversion."""
    return _cast_if_matches(text, _INTEGER, "long", suffix=r"(?:\.0++)?")


@expression
def to_double(text: ColumnOrName) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double."""
    return _cast_if_matches(text, _NUMBER, "double")


@expression
def to_rounded_long(text: ColumnOrName) -> Column:
    """Parse a decimal number as a long, rounding half away from zero."""
    # Check the magnitude first, since a decimal cast would expand a huge exponent digit by digit.
    magnitude = F.abs(to_double(text))
    rounded = when(magnitude < 0.1, 0).when(
        magnitude < 1e19, _cast_if_matches(text, _NUMBER, "decimal(19,0)")
    )
    has_exponent = as_column(text).contains("e") | as_column(text).contains("E")
    return (
        when(has_exponent, rounded)
        .otherwise(_cast_if_matches(text, _DECIMAL, "decimal(19,0)"))
        .try_cast("long")
    )


def from_epoch(seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp, or null outside years 1 to 9999 (e.g. epoch milliseconds)."""
    return when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND), timestamp_seconds(seconds)
    )


@expression
def epoch_time(text: ColumnOrName) -> Column:
    """Parse decimal epoch seconds as a timestamp, rounded to the nearest second."""
    return from_epoch(to_rounded_long(text))


@expression
def iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    trimmed = trim(text)
    with_time = regexp_replace(translate(trimmed, " ,", "T."), r"^.{10}\z", "$0T00:00")
    with_seconds = regexp_replace(with_time, r"^.{16}(?!:)", "$0:00")
    with_zone = regexp_replace(with_seconds, r"T[\d:.]+\z", "$0Z")
    return when(trimmed.rlike(_ISO_8601), with_zone.try_cast("timestamp_ltz"))


@expression
def says_true(text: ColumnOrName) -> Column:
    """Return true for ``true`` (case-insensitive), false for any other string and null for null."""
    return lower(trim(text)) == "true"


def to_boolean(text: ColumnOrName) -> Column:
    """Parse exactly ``true`` or ``false`` (case-insensitive), returning null for anything else."""
    lowered = lower(text)
    return when(lowered.isin("true", "false"), lowered == "true")


_CASTS = {
    "integer": to_long,
    "float": to_double,
    "rounded_integer": to_rounded_long,
    "epoch": epoch_time,
    "timestamp": iso_time,
    "boolean": says_true,
}


def safe_cast(text: ColumnOrName, cast_type: str) -> Column:
    """Apply the cast named by ``cast_type``: integer, float, rounded_integer, epoch, timestamp or boolean."""
    if cast_type not in _CASTS:
        raise ValueError(
            f"unknown cast {cast_type!r}; expected one of {sorted(_CASTS)}"
        )
    return _CASTS[cast_type](text)
