"""Readers for JSON Lines dumps of schemaless collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    lit,
    sha2,
    try_validate_utf8,
    when,
)

from cartlake.functions.base import computed_once
from cartlake.functions.documents import extract_document_identity


def read_dump(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """Read each line of a dump as ``doc_json``, with its ``collection_name``, ``doc_id``, ``status`` and ``file``.

    No schema is enforced. The status is ``loaded`` for exactly one UTF-8 JSON object, ``skipped`` for a blank
    line, and ``rejected`` otherwise. ``doc_id`` is null unless the document's ``_id`` is a string or an ObjectId.
    """
    identity = computed_once(extract_document_identity(try_validate_utf8("value")))
    status = (
        when(col("identity.is_object"), "loaded")
        .when(col("value").rlike(r"(?U)\S"), "rejected")
        .otherwise("skipped")
    )
    return (
        spark.read.text(path, lineSep="\n")
        .select(
            "value",
            col("_metadata.file_path").alias("file"),
            identity.alias("identity"),
        )
        .select(
            lit(collection).alias("collection_name"),
            "identity.doc_id",
            status.alias("status"),
            col("value").alias("doc_json"),
            "file",
        )
    )


def read_documents(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """Read the non-blank lines of a dump for export, as ``doc_id``, ``collection_name`` and ``doc_json``.

    An ``_id`` that is not a string or an ObjectId falls back to its JSON text. A line without an ``_id``
    is keyed by its hash so that it is not lost.
    """
    doc_id = coalesce(
        "doc_id", get_json_object("doc_json", "$._id"), sha2("doc_json", 256)
    )
    lines_df = read_dump(spark, path, collection).filter("status != 'skipped'")
    return lines_df.select(doc_id.alias("doc_id"), "collection_name", "doc_json")
