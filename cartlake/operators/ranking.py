"""Deduplication, ranking and row numbering that avoid shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, spark_partition_id

from cartlake.functions.base import ColumnOrName
from cartlake.session import materialize
from cartlake.sources.folders import input_files

SLICE_COLUMN = "_slice"


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark also applies the group limit before the shuffle, so a hot key shuffles only one row per input task.
    """
    ranked = df.withColumn(
        "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter("_rank = 1").drop("_rank")


def order_by_frequency(
    df: DataFrame, count_column: str, key: str, k: int | None = None
) -> DataFrame:
    """Sort by descending count and then by key, optionally limiting the result to ``k`` rows."""
    ordered = df.orderBy(desc(count_column), key)
    return ordered if k is None else ordered.limit(k)


def top_k(
    df: DataFrame, count_column: str, key: str, k: int, rank_column: str
) -> DataFrame:
    """Return the ``k`` most frequent keys with their rank. The limit is applied before the window."""
    rank = row_number().over(Window.orderBy(desc(count_column), key)).cast("long")
    return order_by_frequency(df, count_column, key, k).select(
        rank.alias(rank_column), key, count_column
    )


def split_into_sorted_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_slices: int | None = None
) -> DataFrame:
    """Range-partition rows on ``order_by`` into evenly sized slices, identified by ``SLICE_COLUMN``.

    Spark chooses the partition count unless ``num_slices`` is given. The result is materialized because
    Spark would otherwise resample the range boundaries on every use.
    """
    partitioned = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def partition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition the output of ``split_into_sorted_slices`` (one file per slice) for a window over ``SLICE_COLUMN``.

    Hash partitioning on the slice ID would give some tasks several slices and others none.
    """
    return df.repartitionById(max(len(input_files(df)), 1), SLICE_COLUMN)


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a ``row_number`` partitioned by ``within`` and sorted by ``order_by``, for groups of any size.

    A plain window would sort each group in a single task. Instead, each slice numbers its own rows, starting
    from a prepended offset row that holds the group's row count in the preceding slices.
    """
    sliced = split_into_sorted_slices(df, [*within, *order_by])
    offset_window = (
        Window.partitionBy(*within)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(SLICE_COLUMN, *within)
        .count()
        .select(
            SLICE_COLUMN, *within, F.sum("count").over(offset_window).alias("_step")
        )
    )
    cumulative_window = (
        Window.partitionBy(SLICE_COLUMN, *within)
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = sliced.selectExpr("*", "true AS _is_row", "1L AS _step").unionByName(
        offsets, allowMissingColumns=True
    )
    numbered = partition_by_slice(with_offsets).withColumn(
        output_column, F.sum("_step").over(cumulative_window)
    )
    return numbered.filter("_is_row").select(*df.columns, output_column)
