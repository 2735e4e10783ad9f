"""Skew-tolerant left joins for key, as-of and range lookups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    get,
    inline,
    last,
    lit,
    max_by,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.functions.base import bind, computed_once
from cartlake.operators.ranking import (
    SLICE_COLUMN,
    partition_by_slice,
    split_into_sorted_slices,
)
from cartlake.session import materialize, force_skew_join_optimization

_POINTS_PER_GROUP = 4_096


def lookup(df: DataFrame, table: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table that has one row per join key.

    There is no broadcast hint: Spark broadcasts the table if its runtime size allows, and otherwise
    shuffles both sides and splits skewed partitions. Skew join optimization requires both inputs to come
    directly from a shuffle, which Spark would skip for a table just grouped by the same keys. Wrapping
    the keys in ``computed_once`` hides that partitioning from the optimizer.
    """
    force_skew_join_optimization(df.sparkSession)
    lookup_df = table.withColumns({key: computed_once(key) for key in join_keys})
    return df.join(lookup_df, list(join_keys), "left")


def lookup_as_of(
    df: DataFrame, point_col: str, table: DataFrame, start_col: str, output_col: str
) -> DataFrame:
    """As-of join the ``table`` row with the greatest ``start_col <= point_col`` as the struct ``output_col``.

    The struct is null if no row matches. Both sides are unioned and sorted into evenly sized slices, so
    the cost depends only on the row count.
    """
    starts = table.select(
        col(start_col).alias("_at"),
        lit(False).alias("_is_point"),
        struct("*").alias(output_col),
    )
    points = df.withColumns({"_at": col(point_col), "_is_point": lit(True)})
    # Salt with a row hash to spread equal values, such as nulls, across slices.
    sort_keys = ["_at", "_is_point", xxhash64(*df.columns)]
    sliced_df = split_into_sorted_slices(
        points.unionByName(starts, allowMissingColumns=True), sort_keys
    )

    # Seed each slice's forward fill with the last lookup row from the preceding slices.
    # This unpartitioned window processes only one row per slice.
    preceding_window = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(max_by(output_col, f"{output_col}.{start_col}").alias(output_col))
        .select(
            SLICE_COLUMN,
            last(output_col, ignorenulls=True).over(preceding_window).alias(output_col),
        )
    )

    forward_fill_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy("_at", "_is_point")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partition_by_slice(sliced_df.unionByName(seed_rows, allowMissingColumns=True))
        .withColumn(
            output_col, last(output_col, ignorenulls=True).over(forward_fill_window)
        )
        .filter("_is_point")
        .select(*df.columns, output_col)
    )


def lookup_range(
    df: DataFrame,
    point_col: str,
    ranges: DataFrame,
    low: str,
    high: str,
    output_col: str,
) -> DataFrame:
    """Range join the ``ranges`` row with ``low <= point_col <= high`` as the struct ``output_col``, or null.

    The ranges must not overlap. A ``between`` join would compare every point with every range, and
    fixed-width bucketing handles very wide or densely packed ranges poorly. Instead, an as-of join
    matches each point to the last range that starts at or before it.
    """
    in_range = col(point_col) <= col(f"{output_col}.{high}")
    return lookup_as_of(df, point_col, ranges, low, output_col).withColumn(
        output_col, when(in_range, col(output_col))
    )


def _binary_search_floor(
    items: Column, target: Column, key: Callable[[Column], Column] = lambda item: item
) -> Column:
    """Binary search a sorted array for the last item whose key is at most ``target``; return null if there is none."""
    steps = expr(f"array({', '.join(str(2**power) for power in reversed(range(30)))})")

    def advance(index: Column, step: Column) -> Column:
        return when(key(get(items, index + step)) <= target, index + step).otherwise(
            index
        )

    return get(items, aggregate(steps, lit(-1), advance))


class RangeIndex:
    """An index of ranges with hexadecimal bounds, sorted into slices once for many small ``lookup`` calls.

    Only each slice's lower bound is kept in driver memory. A lookup reads only the slices its points fall into.
    """

    def __init__(
        self, ranges: DataFrame, low: str, high: str, ranges_per_slice: int = 4_096
    ):
        self._low, self._high = low, high
        sliced_df = split_into_sorted_slices(
            ranges, [low], 1 + ranges.count() // ranges_per_slice
        )
        sorted_ranges = sort_array(
            collect_list(struct(low, *(name for name in ranges.columns if name != low)))
        )
        slices = (
            sliced_df.groupBy(SLICE_COLUMN)
            .agg(F.min(low).alias("_first"), sorted_ranges.alias("_ranges"))
            .drop(SLICE_COLUMN)
        )
        self._slices = materialize(slices.orderBy("_first"))
        self._firsts = ",".join(
            sorted(row[0] for row in self._slices.select("_first").collect())
        )

    def lookup(self, df: DataFrame, point_col: str, output_col: str) -> DataFrame:
        """Join ``df`` to the indexed ranges, with the same semantics as ``lookup_range``."""

        def attach_range(row: Column) -> Column:
            floor_range = _binary_search_floor(
                col("_ranges"), row[point_col], lambda candidate: candidate[self._low]
            )
            return row.withField(
                output_col,
                bind(floor_range, lambda r: when(row[point_col] <= r[self._high], r)),
            )

        keyed_df = materialize(
            df.withColumn(
                "_first",
                _binary_search_floor(split(lit(self._firsts), ","), col(point_col)),
            )
        )
        slice_filter = col("_first").isin(
            [row[0] for row in keyed_df.select("_first").dropna().distinct().collect()]
        )
        # Each group is collected into one row, which cannot spill, so each task splits its points into small batches.
        # Sorting keeps a slice's points together and makes the batches deterministic across task retries.
        batch_id = expr(f"monotonically_increasing_id() DIV {_POINTS_PER_GROUP}")
        groups = (
            keyed_df.sortWithinPartitions("_first", *df.columns)
            .withColumn("_run", batch_id)
            .groupBy("_first", "_run")
        )
        batches = groups.agg(collect_list(struct(*df.columns)).alias("_rows"))
        return batches.join(self._slices.filter(slice_filter), "_first", "left").select(
            inline(transform("_rows", attach_range))
        )
