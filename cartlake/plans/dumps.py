"""Import JSON Lines dumps into document tables and reconcile the line counts."""

import logging
from collections.abc import Mapping
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from cartlake.operators.checks import DataTestError
from cartlake.session import run_concurrently
from cartlake.sources.dumps import read_dump
from cartlake.sources.schemas import text_schema
from cartlake.sources.tables import StoredTable, create_local_dataframe

log = logging.getLogger(__name__)

_STORED_SCHEMA = text_schema("collection_name", "doc_id", "status", "doc_json", "file")


def collection_table(spark: SparkSession, target: str, collection: str) -> StoredTable:
    """Return the table of a collection's imported lines, partitioned by status (loaded or rejected)."""
    return StoredTable(
        spark,
        f"{target}/collection-{quote(collection, safe='')}",
        partition_by=["status"],
    )


def _import_dump(
    spark: SparkSession, target: str, collection: str, path: str
) -> DataFrame:
    observation = Observation()
    is_skipped = col("status") == "skipped"
    lines = read_dump(spark, path, collection)
    lines = lines.observe(
        observation, count("*").alias("all"), count_if(is_skipped).alias("blank")
    )

    def verify_line_counts(stored: DataFrame) -> None:
        counts = {
            "loaded": 0,
            "rejected": 0,
            **dict(stored.groupBy("status").count().collect()),
        }
        log.info(
            "%s has %d lines: %d skipped, %s",
            collection,
            observation.get["all"],
            observation.get["blank"],
            counts,
        )
        if sum(counts.values()) + observation.get["blank"] != observation.get["all"]:
            raise DataTestError(
                f"the dump of {collection} has the lines {observation.get}, but {counts} were stored"
            )

    return collection_table(spark, target, collection).replace(
        lines.filter(~is_skipped), verify_line_counts
    )


def import_dumps(
    spark: SparkSession, dump_paths: Mapping[str, str], target: str
) -> DataFrame:
    """Overwrite each collection's table under ``target`` with its dump, and return all stored lines.

    Malformed lines are quarantined with their source file name; the rest of the file still loads.
    """
    tables = run_concurrently(
        spark,
        *(partial(_import_dump, spark, target, *dump) for dump in dump_paths.items()),
    )
    return reduce(
        DataFrame.unionByName, tables, create_local_dataframe(spark, [], _STORED_SCHEMA)
    )
