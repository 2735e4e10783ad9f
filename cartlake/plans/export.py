"""Export document collections to part files and load them into the raw tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_json

from cartlake.functions.documents import clean_json
from cartlake.operators import arrivals
from cartlake.operators import documents as document_operators
from cartlake.plans import demo
from cartlake.session import new_folder
from cartlake.sources.inputs import RAW_FOLDER, InputTables
from cartlake.sources.landing import list_uploads
from cartlake.sources.parts import DEFAULT_STEPS, PartExport
from cartlake.sources.raw_layer import RawLayer
from cartlake.sources.schemas import (
    COLLECTION_TABLES,
    EVENT_COLLECTION,
    RAW_KEYS,
    SCHEMAS,
)
from cartlake.sources.tables import create_local_dataframe

COLLECTIONS = tuple(COLLECTION_TABLES)
DOCUMENTS_PER_PART = 1_000_000
ROWS_PER_LOAD_FILE = 250_000


def archive_export(
    spark: SparkSession,
    target: str,
    collections: Sequence[str] = COLLECTIONS,
    part_size: int = DOCUMENTS_PER_PART,
) -> PartExport:
    """Configure an export of full documents with sanitized keys to ``raw/<collection>/``, ordered by id."""
    folders = {name: f"raw/{name}" for name in collections}
    return PartExport(
        spark,
        target,
        "documents",
        folders,
        clean_json("doc_json"),
        part_size,
        ordered=True,
    )


def load_file_export(
    spark: SparkSession,
    landing: str,
    run_id: str,
    exported_at: datetime,
    collections: Sequence[str] = COLLECTIONS,
    part_size: int = ROWS_PER_LOAD_FILE,
) -> PartExport:
    """Configure an export of flattened, all-string records to the raw tables' landing folders."""
    folders = {name: arrivals.ROUTES[COLLECTION_TABLES[name]] for name in collections}
    json_line = to_json(document_operators.build_raw_record(run_id, exported_at))
    return PartExport(
        spark, landing, run_id, folders, json_line, part_size, ordered=False
    )


def reconcile_export(export: PartExport, documents: DataFrame) -> DataFrame:
    """Compare the line count of each exported collection's part files with its source document count."""
    source_counts = documents.groupBy("collection_name").agg(
        count("*").alias("source_count")
    )
    counts = (
        export.manifest()
        .join(source_counts, "collection_name")
        .join(export.count_lines(), "collection_name", "left")
    )
    return counts.fillna(0, "line_count").selectExpr(
        "collection_name",
        "source_count",
        "line_count AS exported_count",
        "rejected_count",
        "first_id",
        "last_id",
        "if(line_count = source_count, 'OK', 'MISMATCH') AS status",
        "part_count",
    )


def reconcile_load(
    export: PartExport, documents: DataFrame, raw_layer: RawLayer, run_id: str
) -> DataFrame:
    """Compare the run's source, manifest and loaded row counts for each raw table."""
    source_counts = documents.groupBy("collection_name").agg(
        count("*").alias("source_count")
    )
    loaded_counts = (
        raw_layer.read(table)
        .filter(col("_run_id") == run_id)
        .selectExpr(
            f"'{collection}' AS collection_name",
            f"'{table}' AS target_table",
            "count(*) AS loaded_count",
            f"count(DISTINCT {RAW_KEYS[table]}) AS distinct_keys",
        )
        for collection, table in COLLECTION_TABLES.items()
    )
    return (
        reduce(DataFrame.unionByName, loaded_counts)
        .join(source_counts, "collection_name", "left")
        .join(export.manifest(), "collection_name", "left")
        .fillna(0, ["source_count", "exported_count"])
        .selectExpr(
            "target_table",
            "source_count",
            "exported_count",
            "loaded_count",
            "distinct_keys",
            "if(source_count = exported_count AND exported_count = loaded_count, 'OK', 'MISMATCH') AS status",
        )
    )


def export_and_load(
    documents: DataFrame,
    landing: str,
    warehouse: str,
    run_id: str,
    exported_at: datetime,
    collections: Sequence[str] = COLLECTIONS,
    part_size: int = ROWS_PER_LOAD_FILE,
    steps: int = DEFAULT_STEPS,
) -> tuple[PartExport, RawLayer]:
    """Export collections to the bucket at ``landing`` and load its new files.

    A restarted run resumes from its checkpoint, and adds nothing if it had already finished.
    """
    spark = documents.sparkSession
    export = load_file_export(
        spark, landing, run_id, exported_at, collections, part_size
    )
    export.run(documents, steps)
    raw_layer = RawLayer(spark, f"{warehouse}/{RAW_FOLDER}")
    raw_layer.load_uploads(
        list_uploads(spark, landing, bucket=landing.rstrip("/").rpartition("/")[2])
    )
    return export, raw_layer


def export_collections(
    spark: SparkSession,
    data_dir: str,
    collections: Sequence[str] = COLLECTIONS,
    target: str | None = None,
    part_size: int = DOCUMENTS_PER_PART,
    steps: int = DEFAULT_STEPS,
) -> DataFrame:
    """Export collections to gzip JSON Lines, or resume their export, and reconcile the counts."""
    documents = InputTables(spark, data_dir)["source_documents"]
    export = archive_export(
        spark, target or new_folder(spark, "export"), collections, part_size
    )
    export.run(documents, steps)
    return reconcile_export(export, documents)


def flatten_events_to_raw(
    spark: SparkSession,
    data_dir: str,
    run_id: str = demo.RUN_ID,
    exported_at: datetime = demo.RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Write the event documents as load files for the raw layer, and return the rows in those files."""
    export = load_file_export(
        spark,
        target or new_folder(spark, "landing"),
        run_id,
        exported_at,
        [EVENT_COLLECTION],
    )
    export.run(InputTables(spark, data_dir)["source_documents"])
    if part_pattern := export.part_pattern(EVENT_COLLECTION):
        return spark.read.json(part_pattern, SCHEMAS["raw_events"], mode="FAILFAST")
    return create_local_dataframe(spark, [], SCHEMAS["raw_events"])


def export_load_reconcile(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    warehouse: str | None = None,
    run_id: str = demo.RUN_ID,
    exported_at: datetime = demo.RUN_TIME,
) -> DataFrame:
    """Export all three collections and load them into the raw tables. Count mismatches are reported, not raised."""
    documents = InputTables(spark, data_dir)["source_documents"]
    landing = landing or new_folder(spark, "landing")
    warehouse = warehouse or new_folder(spark, "warehouse")
    export, raw_layer = export_and_load(
        documents, landing, warehouse, run_id, exported_at
    )
    return reconcile_load(export, documents, raw_layer, run_id)


def sanitize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize document keys for use as column names and convert database-specific values to strings."""
    return document_operators.sanitize_documents(
        InputTables(spark, data_dir)["source_documents"]
    )


def route_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target raw table and load id for each storage notification."""
    routed = arrivals.route_arrivals(InputTables(spark, data_dir)["file_notifications"])
    return routed.select("delivery_id", "target_table", "load_id")
