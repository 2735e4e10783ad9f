"""Column functions for cleaning raw strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from cartlake.functions.base import ColumnOrName, as_column, expression

# Placeholders that the tracker and the address database use for missing values.
NULL_PLACEHOLDERS = ("", "-")


@expression
def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in trim removes only U+0020."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


@expression
def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


@expression
def placeholder_to_null(text: ColumnOrName) -> Column:
    """Replace values that exactly match a placeholder with null."""
    return when(~as_column(text).isin(*NULL_PLACEHOLDERS), as_column(text))


@expression
def clean_string(text: ColumnOrName) -> Column:
    """Trim the string, returning null if the result is a placeholder."""
    is_missing = as_column(text).rlike(
        rf"(?U)^\s*+(?:{'|'.join(NULL_PLACEHOLDERS)})\s*+\z"
    )
    return when(~is_missing, trim(text))


@expression
def normalize_id(text: ColumnOrName) -> Column:
    """Strip the trailing ``.0`` left on an ID by a floating-point conversion."""
    return regexp_replace(text, r"\.0+\z", "")


@expression
def trimmed_id(text: ColumnOrName) -> Column:
    return normalize_id(trim(text))


@expression
def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of an HTTP(S) URL, or null for any other value.

    Uses a regex because ``parse_url`` fails on the illegal characters found in tracked URLs.
    """
    return lower(empty_to_null(regexp_extract(url, r"^https?://([^/:?#]+)", 1)))
