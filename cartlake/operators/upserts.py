"""Upsert rows into a table by key. Keys must be unique and non-null in both the source and the target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def _merge(
    target: DataFrame, source: DataFrame, key: str, update_columns: Sequence[str]
) -> DataFrame:
    target_rows = target.select(key, struct("*").alias("old"))
    source_rows = source.select(key, struct("*").alias("new"))

    def build_merge_expr(name: str) -> str:
        if name == key:
            return f"`{key}`"
        source_value = f"new.`{name}`" if name in source.columns else "NULL"
        return (
            f"if(new IS NULL, old.`{name}`, {source_value})"
            if name in update_columns
            else f"old.`{name}`"
        )

    return target_rows.join(source_rows, key, "full").selectExpr(
        *(f"{build_merge_expr(name)} AS `{name}`" for name in target.columns),
        "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS change",
    )


def upsert_replace(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows from ``source`` into ``target``, adding a ``change`` column: inserted, updated or kept."""
    return _merge(target, source, key, target.columns)


def upsert_columns(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Like ``upsert_replace``, but update only the columns in ``source``. Source nulls overwrite target values."""
    return _merge(target, source, key, source.columns)
