"""Pseudonymized copy of the raw layer for analysts, with PII hashed in columns and removed from payloads."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from cartlake.functions.documents import drop_json_fields
from cartlake.functions.keys import device_hash, email_hash, pii_hash, user_hash
from cartlake.functions.text import clean_string, trim
from cartlake.operators.checks import reconcile_counts, assert_no_violations
from cartlake.operators.staging import PERSONAL_COLUMNS
from cartlake.plans import demo
from cartlake.plans.reporting import log_report
from cartlake.session import new_folder, run_concurrently
from cartlake.sources.inputs import InputTables
from cartlake.sources.tables import StoredTable


def _replace_columns(df: DataFrame, **replacements: Column) -> DataFrame:
    return df.select(*(replacements.get(name, name) for name in df.columns))


def pseudonymize_events(events: DataFrame, salt: str) -> DataFrame:
    """Pseudonymize events with the same hashes as staging. Unparseable payloads may contain PII and are set to null."""
    scrubbed = events.withColumn(
        "scrubbed", drop_json_fields("payload", PERSONAL_COLUMNS)
    )
    return _replace_columns(
        scrubbed,
        ip=pii_hash(clean_string("ip"), salt).alias("ip_hash"),
        user_id_db=user_hash(clean_string("user_id_db"), salt).alias("user_hash"),
        device_id=device_hash(clean_string("device_id"), salt).alias("device_hash"),
        email_address=email_hash(clean_string("email_address"), salt).alias(
            "email_hash"
        ),
        payload=col("scrubbed").alias("payload"),
        scrubbed=(isnotnull("payload") & isnull("scrubbed")).alias("payload_dropped"),
    )


def publish_pseudonymized(
    raw_tables: Mapping[str, DataFrame], target: str, salt: str
) -> DataFrame:
    """Replace ``<target>/events`` and ``<target>/ip_locations`` if they keep every row, and return the events."""
    spark = raw_tables["raw_events"].sparkSession
    pseudonymized = {
        "events": pseudonymize_events(raw_tables["raw_events"], salt),
        "ip_locations": _replace_columns(
            raw_tables["raw_ip_locations"],
            ip=pii_hash(trim("ip"), salt).alias("ip_hash"),
        ),
    }

    def publish(name: str) -> DataFrame:
        def validate_row_count(df: DataFrame) -> None:
            assert_no_violations(
                reconcile_counts(df, raw_tables[f"raw_{name}"]),
                f"the copy of {name} has other rows",
            )

        return StoredTable(spark, f"{target}/{name}").replace(
            pseudonymized[name], validate_row_count
        )

    events, _ = run_concurrently(
        spark, *(partial(publish, name) for name in pseudonymized)
    )
    log_report(
        "published",
        events.selectExpr(
            "count(*) AS events", "count_if(payload_dropped) AS dropped_payloads"
        ),
    )
    return events


def pseudonymize_raw_layer(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Publish the raw events and locations with IP addresses, emails, account IDs and device IDs pseudonymized."""
    return publish_pseudonymized(
        InputTables(spark, data_dir), target or new_folder(spark, "pseudonymized"), salt
    )
