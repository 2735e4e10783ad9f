"""Geolocate visitor IP addresses and report on the results."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import geo
from cartlake.operators.checks import check_unique, assert_no_violations
from cartlake.plans.reporting import log_report
from cartlake.session import new_folder, run_concurrently
from cartlake.sources.handoff import write_handoff
from cartlake.sources.inputs import InputTables
from cartlake.sources.tables import StoredTable


def refresh_locations(
    events: DataFrame, ip_ranges: DataFrame, target: str
) -> DataFrame:
    """Replace ``<target>/ip_locations`` and its CSV backup, log statuses and coverage, and return the table."""
    spark = events.sparkSession
    locations = StoredTable(spark, f"{target}/ip_locations").replace(
        geo.geolocate_ips(geo.ip_event_counts(events), ip_ranges),
        verify=lambda df: assert_no_violations(
            check_unique(df, "ip"), "addresses repeat"
        ),
    )
    run_concurrently(
        spark,
        lambda: write_handoff(locations, f"{target}/ip_locations.csv"),
        lambda: log_report("lookup status", geo.geo_status_summary(locations)),
        lambda: log_report("coverage", geo.geo_coverage(locations, events)),
    )
    return locations


def enrich_ip_locations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Geolocate each distinct visitor IP against the IPv4 and IPv6 ranges and overwrite the location table."""
    tables = InputTables(spark, data_dir)
    return refresh_locations(
        tables["raw_events"],
        tables["ip_ranges"],
        target or new_folder(spark, "locations"),
    )


def classify_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct visitor IP as invalid, non-global or global, and add its sort key."""
    return geo.classify_addresses(
        geo.ip_event_counts(InputTables(spark, data_dir)["raw_events"]).select("ip")
    )


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a fresh geolocation run would reach sufficient IP and event coverage."""
    tables = InputTables(spark, data_dir)
    events = tables["raw_events"]
    return geo.geo_coverage(
        geo.geolocate_ips(geo.ip_event_counts(events), tables["ip_ranges"]), events
    )


def geo_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored IP lookups by status."""
    return geo.geo_status_summary(InputTables(spark, data_dir)["raw_ip_locations"])


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by geolocated event count in the stored IP lookups."""
    return geo.top_countries(InputTables(spark, data_dir)["raw_ip_locations"])


def reconcile_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the stored IP lookups and the events, to show when to rerun geolocation."""
    tables = InputTables(spark, data_dir)
    return geo.reconcile_ip_counts(tables["raw_ip_locations"], tables["raw_events"])
