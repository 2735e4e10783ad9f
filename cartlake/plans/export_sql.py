"""DuckDB SQL equivalent of the file routing in ``cartlake.plans.export``."""

# SQL expressions for the target raw table and load id of an ``object_name``.
TARGET_TABLE = r"nullif(regexp_extract(object_name, '(?s)^staging/(events|ip_locations|products)/incoming/.*\.jsonl\.gz$', 1), '')"
LOAD_ID = (
    "'gcs_load_' || sha256(concat(bucket_name, '/', object_name, '#', generation))[:32]"
)

ROUTE_ARRIVALS = f"""
SELECT delivery_id, {TARGET_TABLE} AS target_table, if(target_table IS NULL, NULL, {LOAD_ID}) AS load_id
FROM file_notifications
"""
