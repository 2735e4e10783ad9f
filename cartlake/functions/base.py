"""Helpers for writing column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def sql_literal(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def expression(build: Callable) -> Callable:
    """Memoize an expression builder. Calls with ``Column`` arguments bypass the cache.

    Every step of building a ``Column`` is a call into the JVM. For the staging models this takes about
    a second, an overhead that every report and micro-batch would otherwise incur.
    """
    cached_build = lru_cache(maxsize=256)(build)

    @wraps(build)
    def wrapper(*args, **kwargs):
        if any(isinstance(value, Column) for value in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cached_build(*args, **kwargs)

    return wrapper


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]


@expression
def computed_once(value: ColumnOrName) -> Column:
    """Wrap ``value`` in a generator that acts as an optimization barrier.

    Predicate pushdown inlines a column's expression into every filter on it, which would parse the same
    document several times. Catalyst does not inline generator output.
    """
    return explode(array(value))
