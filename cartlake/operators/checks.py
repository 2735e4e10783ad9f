"""Data quality checks. Each ``check_*`` and ``reconcile_*`` returns its violations; an empty result means it passed."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from cartlake.operators.joins import lookup


class DataTestError(Exception):
    """Raised when a table fails a data quality check required for publishing."""


def assert_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataTestError`` with a few sample rows if there are any violations."""
    if sample_rows := violations.take(5):
        raise DataTestError(f"{message}: {[row.asDict() for row in sample_rows]}")


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*columns).agg(count("*").alias("row_count")).filter("row_count > 1")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values."""
    return check_unique_combination(df.filter(isnotnull(column)), [column])


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(isnull(column))


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return the non-null values that are not in the accepted list."""
    return (
        df.filter(~col(column).isin(*values))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def check_range(
    df: DataFrame, column: str, minimum: int, inclusive: bool = True
) -> DataFrame:
    """Return the rows whose non-null value is below ``minimum``, or equal to it when ``inclusive`` is false."""
    return df.filter(col(column) < minimum if inclusive else col(column) <= minimum)


def check_relationship(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in the parent."""
    distinct_keys = parent.select(
        col(parent_key).alias(foreign_key), lit(True).alias("_known")
    ).distinct()
    joined = lookup(child.filter(isnotnull(foreign_key)), distinct_keys, [foreign_key])
    return joined.filter("_known IS NULL").select(child.columns)


def check_domain_currency(order_lines: DataFrame) -> DataFrame:
    """Return the domains that have order lines without a currency."""
    return (
        order_lines.filter("currency_code IS NULL")
        .groupBy("store_domain")
        .agg(count("*").alias("line_count"))
    )


def _compute_totals(left: DataFrame, right: DataFrame, agg_expr: Column) -> DataFrame:
    return left.agg(agg_expr.alias("left_total")).withColumn(
        "right_total", right.agg(agg_expr).scalar()
    )


def reconcile_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return both row counts if they differ."""
    return _compute_totals(left, right, count("*")).filter("left_total != right_total")


def reconcile_sums(
    left: DataFrame, right: DataFrame, column: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return both sums of ``column`` if they differ by more than ``tolerance``. A null sum is treated as 0."""
    totals = _compute_totals(left, right, coalesce(F.sum(column), lit(0)))
    return totals.filter(F.abs(col("left_total") - col("right_total")) > tolerance)
