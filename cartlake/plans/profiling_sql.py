"""DuckDB SQL queries that reproduce the exact results of ``cartlake.plans.profiling``."""

from cartlake.plans import sql_terms as t
from cartlake.plans.staging_sql import TYPED_EVENTS

_DOCUMENTS = f"SELECT collection, {t.json_object('payload')} AS doc FROM raw_events"

RAW_KEY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS total_rows,
           count(DISTINCT {key}) AS distinct_keys, total_rows - distinct_keys AS duplicate_rows,
           total_rows - count({key}) AS null_keys,
           (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {key} HAVING count({key}) > 1)) AS repeated_keys
    FROM {table}
    """
    for table, key in (
        ("raw_events", "event_id"),
        ("raw_ip_locations", "ip"),
        ("raw_products", "product_id"),
    )
)

IP_JOIN_COVERAGE = f"""
SELECT *, {t.pct("located_events", "events_with_ip")} AS location_coverage_pct
FROM (
    SELECT count(ip) AS events_with_ip,
           count(*) FILTER (ip IN (SELECT ip FROM raw_ip_locations)) AS matched_events,
           count(*) FILTER (ip IN (SELECT ip FROM raw_ip_locations WHERE geo_status = 'FOUND')) AS located_events
    FROM raw_events
)
"""

_ID_SOURCES = {
    "product_id": "SELECT product_id FROM raw_events",
    "viewing_product_id": "SELECT viewing_product_id FROM raw_events",
    "recommendation_product_id": f"SELECT {t.scalar_id('doc', '$.recommendation_product_id')} FROM ({_DOCUMENTS})",
    "cart_products": f"""
        SELECT {t.scalar_id("item", "$.product_id")}
        FROM (SELECT unnest({t.elements("doc", "$.cart_products")}) AS item FROM ({_DOCUMENTS}))
    """,
}

PRODUCT_JOIN_COVERAGE = t.with_ctes(
    f"SELECT *, {t.pct('found_ids', 'distinct_ids')} AS coverage_pct FROM counts",
    counts=" UNION ALL ".join(
        f"""SELECT '{name}' AS id_source, count(DISTINCT id) AS distinct_ids,
                   count(DISTINCT id) FILTER (id IN (SELECT product_id FROM raw_products)) AS found_ids
            FROM ({id_query}) AS ids(id) WHERE id != ''"""
        for name, id_query in _ID_SOURCES.items()
    ),
)

EVENT_TYPE_DISTRIBUTION = f"""
SELECT event_type, count(*) AS event_count, {t.pct("count(*)", "(SELECT count(*) FROM raw_events)")} AS pct,
       min(moment) AS first_event, max(moment) AS last_event
FROM (SELECT collection AS event_type, {t.from_epoch(t.integer("time_stamp"))} AS moment FROM raw_events)
GROUP BY event_type
"""

EXPORT_RUN_SUMMARY = f"""
SELECT _run_id, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (event_time IS NULL) AS untimed_events,
       count(DISTINCT event_id) FILTER (event_time > {t.iso_time("_exported_at")}) AS future_events,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ({TYPED_EVENTS})
GROUP BY _run_id
"""

TOP_CATEGORIES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, category NULLS FIRST) AS category_rank, category,
       count(*) AS product_count
FROM raw_products
GROUP BY category
QUALIFY category_rank <= 20
"""

PAYLOAD_TYPE_CENSUS = t.with_ctes(
    """
    SELECT field_name,
           CASE WHEN stored = 'VARCHAR' THEN 'string'
                WHEN stored IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(stored) END AS json_type,
           count(*) AS event_count
    FROM (SELECT field_name, json_type(doc, '$.' || field_name) AS stored FROM fields)
    WHERE stored IS NOT NULL
    GROUP BY ALL
    """,
    fields=f"""
        SELECT doc,
               unnest(['product_id', 'store_id', 'user_id_db', 'time_stamp', 'option', 'cart_products']) AS field_name
        FROM ({_DOCUMENTS})
    """,
)

PAYLOAD_KEY_CENSUS = f"""
SELECT event_type, payload_key, count(*) AS event_count
FROM (SELECT collection AS event_type, unnest(json_keys(doc)) AS payload_key FROM ({_DOCUMENTS}))
GROUP BY ALL
"""
