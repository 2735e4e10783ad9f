"""Preparation and profiling of document dumps: tables of ``doc_id``, ``collection_name`` and ``doc_json``."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    map_concat,
    map_from_arrays,
    row_number,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartlake.functions.base import computed_once, sql_literal
from cartlake.functions.documents import (
    PATH_COUNTS,
    extract_clean_fields,
    clean_json_with_paths,
    count_paths,
)
from cartlake.functions.money import percent
from cartlake.operators.joins import lookup
from cartlake.operators.staging import PERSONAL_COLUMNS
from cartlake.session import materialize
from cartlake.sources.schemas import (
    COLLECTION_TABLES,
    EVENT_COLLECTION,
    LINEAGE_COLUMNS,
    RAW_COLUMNS,
)

_NAMED_EVENT_TYPES = 4


def sanitize_documents(documents: DataFrame) -> DataFrame:
    """Return each JSON object with its keys sanitized for use as column names, along with the key paths."""
    sanitized_df = documents.withColumn(
        "result", computed_once(clean_json_with_paths("doc_json"))
    )
    return sanitized_df.select("doc_id", "collection_name", "result.*").where(
        "clean_json IS NOT NULL"
    )


def build_raw_record(run_id: str, exported_at: datetime) -> Column:
    """Build a map of raw column names to string values for a ``COLLECTION_TABLES`` document, or null if malformed.

    Events use ``doc_id`` as their ID and keep the full document in ``payload``.
    """
    columns = {
        collection: [
            name
            for name in RAW_COLUMNS[table]
            if name not in ("event_id", *LINEAGE_COLUMNS)
        ]
        for collection, table in COLLECTION_TABLES.items()
    }
    fields = {
        key: [None if name == "payload" else name for name in names]
        for key, names in columns.items()
    }
    cases = " ".join(
        f"WHEN '{key}' THEN array({', '.join(map(sql_literal, names))})"
        for key, names in columns.items()
    )
    return map_concat(
        expr(
            f"if(collection_name = '{EVENT_COLLECTION}', map('event_id', doc_id), map())"
        ),
        map_from_arrays(
            expr(f"CASE collection_name {cases} END"),
            extract_clean_fields("collection_name", "doc_json", fields),
        ),
        map_from_arrays(
            lit(list(LINEAGE_COLUMNS)), lit([run_id, exported_at.isoformat()])
        ),
    )


def to_raw_layer(
    documents: DataFrame, collection: str, run_id: str, exported_at: datetime
) -> DataFrame:
    """Convert a collection's documents to rows of its raw table, dropping malformed documents."""
    records = documents.where(col("collection_name") == collection).select(
        computed_once(build_raw_record(run_id, exported_at)).alias("record")
    )
    columns = RAW_COLUMNS[COLLECTION_TABLES[collection]]
    return records.where("record IS NOT NULL").selectExpr(
        *(f"record['{name}'] AS {name}" for name in columns)
    )


def profile_documents(
    documents: DataFrame, event_field: str = "collection"
) -> DataFrame:
    """Profile each collection's nested schema: types, presence rate, empty rate and an example value per path.

    For the event collection, ``event_types`` lists the values of ``event_field`` that the path occurs with.
    Example values are omitted for PII fields.
    """
    path_keys = ["collection_name", "path"]
    aggs = [
        F.sum("present").alias("present"),
        F.sum("empty").alias("empty"),
        F.min("example").alias("example"),
    ]
    counts = materialize(
        documents.select("collection_name", "doc_json")
        .mapInArrow(
            partial(count_paths, event_field=event_field),
            from_arrow_schema(PATH_COUNTS),
        )
        .groupBy(*path_keys, "type", "event_type")
        .agg(*aggs)
    )
    totals = (
        counts.where("path IS NULL")
        .groupBy("collection_name")
        .agg(
            F.sum("present").alias("documents"), count("event_type").alias("all_events")
        )
    )
    path_counts = counts.where("path IS NOT NULL")

    types_by_frequency = expr(
        "array_sort(collect_list(struct(-present, type))).type AS types"
    )
    stats = (
        path_counts.groupBy(*path_keys, "type")
        .agg(*aggs)
        .groupBy(*path_keys)
        .agg(types_by_frequency, *aggs)
    )

    event_types = (
        path_counts.where("event_type IS NOT NULL")
        .select(*path_keys, "event_type")
        .distinct()
    )
    first_events = (
        event_types.withColumn(
            "position",
            row_number().over(Window.partitionBy(*path_keys).orderBy("event_type")),
        )
        .where(f"position <= {_NAMED_EVENT_TYPES}")
        .groupBy(*path_keys)
        .agg(
            expr(
                "array_join(array_sort(collect_list(event_type)), ', ') AS first_events"
            )
        )
    )
    event_counts = event_types.groupBy(*path_keys).agg(count("*").alias("events"))

    is_pii = substring_index("path", ".", -1).isin(*PERSONAL_COLUMNS)
    return lookup(
        stats.join(first_events, path_keys, "left").join(
            event_counts, path_keys, "left"
        ),
        totals,
        ["collection_name"],
    ).select(
        *path_keys,
        "types",
        col("present").alias("present_count"),
        percent("present", "documents", 1).alias("presence_pct"),
        percent("empty", "present", 1).alias("empty_pct"),
        expr(f"""
            CASE WHEN collection_name != '{EVENT_COLLECTION}' THEN NULL
                 WHEN coalesce(events, 0) = all_events THEN 'all'
                 WHEN events > {_NAMED_EVENT_TYPES}
                     THEN concat(first_events, ' (+', string(events - {_NAMED_EVENT_TYPES}), ')')
                 ELSE coalesce(first_events, '') END AS event_types
        """),
        when(~is_pii, col("example")).alias("example"),
    )
