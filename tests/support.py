"""Test helpers for building small inputs and comparing results."""

import gzip
import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from cartlake.sources.schemas import SCHEMAS
from cartlake.sources.tables import create_local_dataframe


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC and arrays to tuples."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that both inputs have the same columns and rows, counting duplicates and ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            tuple(
                sorted((name, _normalize_value(value)) for name, value in row.items())
            )
            for row in (
                collect_records(dataset) if isinstance(dataset, DataFrame) else dataset
            )
        )
        for dataset in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries using the named table's schema; omitted columns are null."""
    rows, schema = list(rows), SCHEMAS[name]
    assert {column for row in rows for column in row} <= set(schema.names)
    return create_local_dataframe(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable
) -> dict:
    """Evaluate an expression on the string column ``value`` and map each input to its result."""
    input_df = create_local_dataframe(
        spark, [(value,) for value in values], "value string"
    ).repartition(1)
    return {
        row["value"]: row["result"]
        for row in collect_records(input_df.withColumn("result", expression))
    }


def write_gzip(path: Path, *lines: dict | str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "".join(
        (line if isinstance(line, str) else json.dumps(line)) + "\n" for line in lines
    )
    path.write_bytes(gzip.compress(text.encode()))


def read_gzip(path: Path) -> list[str]:
    return gzip.decompress(path.read_bytes()).decode().split("\n")[:-1]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Disable partition coalescing and automatic broadcast joins so small inputs shuffle like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "13",
}
