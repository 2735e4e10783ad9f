"""Register stored tables in Spark's catalog so that SQL clients can query them."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from cartlake.functions.base import sql_literal
from cartlake.sources.folders import Folder
from cartlake.sources.tables import StoredTable


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _location(table: StoredTable) -> str:
    folders = table.folders()
    if len(folders) != 1:
        raise ValueError(
            f"{table.path} must be replaced or compacted before it is published"
        )
    return Folder(table.spark, folders[0]).path


def create_database(spark: SparkSession, database: str, path: str) -> None:
    location = sql_literal(Folder(spark, path).path)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
    )


def publish_view(
    table: StoredTable, database: str, name: str, hide: Collection[str] = ()
) -> None:
    """Create or replace a view over the table's current files, excluding the columns in ``hide``."""
    columns = ", ".join(
        _quote_identifier(column)
        for column in table.schema().names
        if column not in hide
    )
    source = _quote_identifier("parquet", _location(table))
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database, name)} AS SELECT {columns} FROM {source}"
    )


def publish_table(table: StoredTable, database: str, name: str) -> None:
    """Create or replace an external table over the table's current files.

    Dropping an external table removes only its catalog entry. Dropping a managed table would delete its files,
    so this raises if a managed table with the same name exists.
    """
    spark = table.spark
    qualified_name = _quote_identifier(database, name)
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{qualified_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {qualified_name}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, table.partition_by))})"
        if table.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {qualified_name} ({table.schema().toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {sql_literal(_location(table))}"
    )
    if table.partition_by:
        spark.catalog.recoverPartitions(qualified_name)
