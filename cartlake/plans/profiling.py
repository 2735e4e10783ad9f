"""Data profiling jobs for the raw tables and document collections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from cartlake.operators import documents, payloads, profiling
from cartlake.operators.profiling import TypeRule, union_table_profiles
from cartlake.operators.sampling import sample_rows
from cartlake.plans.reporting import log_report
from cartlake.session import materialize, new_folder
from cartlake.sources.inputs import InputTables
from cartlake.sources.inventory import describe_table
from cartlake.sources.schemas import LINEAGE_COLUMNS, RAW_KEYS
from cartlake.sources.tables import StoredTable

RAW_TABLE_KEYS = {f"raw_{table}": key for table, key in RAW_KEYS.items()}

# Exclude export and crawl metadata columns, as well as the payload, which is profiled separately.
UNPROFILED_COLUMNS = {
    "raw_events": ("payload", *LINEAGE_COLUMNS),
    "raw_ip_locations": LINEAGE_COLUMNS,
    "raw_products": ("success", "http_status", "error", *LINEAGE_COLUMNS),
}

TYPE_RULES = {
    "raw_events": (
        TypeRule("time_stamp", "integer"),
        TypeRule("store_id", "integer"),
        TypeRule("product_id", "integer"),
        TypeRule("user_id_db", "integer", empty_passes=True),
        TypeRule("ip", "ip"),
        TypeRule("email_address", "email", empty_passes=True),
    ),
    "raw_ip_locations": (
        TypeRule("latitude", "float"),
        TypeRule("longitude", "float"),
        TypeRule("event_count", "integer", null_passes=False),
    ),
    "raw_products": (
        TypeRule("product_id", "integer", null_passes=False),
        TypeRule("price", "float"),
        TypeRule("crawled_at", "timestamp", null_passes=False),
    ),
}


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["raw_events"]


def raw_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw tables with their stored schemas, row counts and sizes."""
    tables = InputTables(spark, data_dir)
    return union_table_profiles(
        {name: describe_table(tables.as_stored(name)) for name in RAW_TABLE_KEYS}
    )


def raw_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw table's natural key for duplicates and nulls."""
    tables = InputTables(spark, data_dir)
    return union_table_profiles(
        {
            name: profiling.key_profile(tables[name], key)
            for name, key in RAW_TABLE_KEYS.items()
        }
    )


def raw_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that cannot be parsed as their expected type."""
    tables = InputTables(spark, data_dir)
    return union_table_profiles(
        {
            name: profiling.type_conformance(tables[name], rules)
            for name, rules in TYPE_RULES.items()
        }
    )


def profile_raw_layer(
    spark: SparkSession,
    data_dir: str,
    skip: Mapping[str, Sequence[str]] = UNPROFILED_COLUMNS,
    exact: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Write and return null, blank and distinct counts per column. ``skip`` maps tables to excluded columns."""
    tables = InputTables(spark, data_dir)
    profile = union_table_profiles(
        {
            name: profiling.profile_columns(tables[name], skip[name], exact)
            for name in skip
        }
    )
    # The profile has only one row per column, so write a single file, which also preserves the sort order.
    sorted_profile = profile.repartition(1).sortWithinPartitions(
        "table_name", desc("null_pct"), "column_name"
    )
    return StoredTable(spark, target or new_folder(spark, "raw_profile")).replace(
        sorted_profile
    )


def ip_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events whose IP address matches the raw location table, and those that resolve to a location."""
    tables = InputTables(spark, data_dir)
    return profiling.ip_join_coverage(tables["raw_events"], tables["raw_ip_locations"])


def product_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct IDs that match the raw product catalog, for each product ID field in the events."""
    tables = InputTables(spark, data_dir)
    return profiling.product_join_coverage(tables["raw_events"], tables["raw_products"])


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and time range per event type, and log the overall time range."""
    distribution = materialize(
        profiling.event_type_distribution(_read_raw_events(spark, data_dir))
    )
    log_report("events", profiling.event_time_range(distribution))
    return distribution


def export_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each export run to help detect duplicate deliveries, invalid timestamps or missing days."""
    return profiling.export_run_summary(_read_raw_events(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent raw categories, to identify those that need grouping."""
    return profiling.top_categories(InputTables(spark, data_dir)["raw_products"])


def payload_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON types observed in each mixed-type payload field."""
    return payloads.count_json_types(_read_raw_events(spark, data_dir))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each top-level payload key per event type."""
    return payloads.count_json_keys(_read_raw_events(spark, data_dir))


def estimate_payload_keys(
    spark: SparkSession, data_dir: str, percent: float = 5, seed: int = 0
) -> DataFrame:
    """Estimate payload key counts from a random sample of the events."""
    return payloads.estimate_json_key_counts(
        _read_raw_events(spark, data_dir), percent, seed
    )


def sample_documents(
    spark: SparkSession, data_dir: str, size: int = 20_000, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of ``size`` documents from each collection."""
    return sample_rows(
        InputTables(spark, data_dir)["source_documents"],
        "doc_id",
        size,
        seed,
        ["collection_name"],
    )


def profile_documents(
    spark: SparkSession,
    data_dir: str,
    collections: Sequence[str] | None = None,
    sample_size: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write and return the nested schema of the given collections (all by default), optionally from a sample."""
    source_docs = InputTables(spark, data_dir)["source_documents"]
    if collections is not None:
        source_docs = source_docs.filter(col("collection_name").isin(*collections))
    if sample_size is not None:
        source_docs = sample_rows(
            source_docs, "doc_id", sample_size, within=["collection_name"]
        )
    profile = documents.profile_documents(source_docs).orderBy(
        "collection_name", desc("present_count"), "path"
    )
    return StoredTable(spark, target or new_folder(spark, "document_profile")).replace(
        profile
    )
