"""Deterministic hash-based sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cartlake.functions.base import ColumnOrName
from cartlake.session import materialize

_SAMPLE_HASH_RANGE = 2**63


def _sample_hash(key: ColumnOrName, seed: int) -> Column:
    """Hash the key and seed to a uniform value in ``[0, _SAMPLE_HASH_RANGE)``, independent of row order."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 1)


def sample_fraction(
    df: DataFrame, key: ColumnOrName, percent: float = 5, seed: int = 0
) -> DataFrame:
    """Sample each row with probability ``percent`` / 100. Rows with the same key are kept or dropped together."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    return df.filter(
        _sample_hash(key, seed) <= int(_SAMPLE_HASH_RANGE * percent / 100) - 1
    )


def sample_rows(
    df: DataFrame, key: str, sample_size: int, seed: int = 0, within: Sequence[str] = ()
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows from each ``within`` group. Smaller groups are returned in full.

    Selects the rows with the lowest hashes of the unique ``key``. To avoid sorting a whole group in a single
    task, a histogram of hash bit lengths first determines a threshold that keeps at least ``sample_size``
    rows, and at most about twice that many.
    """
    key_hash = _sample_hash(key, seed)
    hashed = df.withColumns(
        {
            "_group": struct(lit(0), *within),
            "_ticket": key_hash,
            "_bits": length(F.bin(key_hash)),
        }
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_bits")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    thresholds = materialize(
        hashed.groupBy("_group", "_bits")
        .count()
        .withColumn("_before", coalesce(F.sum("count").over(preceding_window), lit(0)))
        .filter(col("_before") < sample_size)
        .groupBy("_group")
        .agg(F.max("_bits").alias("_max_bits"))
    )
    return (
        hashed.join(thresholds, "_group")
        .filter("_bits <= _max_bits")
        .withColumn(
            "_rank",
            row_number().over(Window.partitionBy("_group").orderBy("_ticket", key)),
        )
        .filter(col("_rank") <= sample_size)
        .select(df.columns)
    )
