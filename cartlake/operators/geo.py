"""Geolocation of visitor IP addresses using an IP range table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_sum

from cartlake.functions.addresses import address_key, classify_ip
from cartlake.functions.casts import to_double, to_long
from cartlake.functions.money import percent
from cartlake.functions.text import placeholder_to_null
from cartlake.operators.joins import RangeIndex, lookup_range
from cartlake.operators.ranking import top_k

LOCATION_COLUMNS = (
    "country_code",
    "country_name",
    "region_name",
    "city_name",
    "latitude",
    "longitude",
)

# Target percentage of all events that a run should geolocate.
TARGET_COVERAGE_PCT = 80


def ip_event_counts(events: DataFrame) -> DataFrame:
    """Count events per raw IP string. Aggregating first means each IP is looked up only once."""
    return events.filter("ip != ''").groupBy("ip").agg(count("*").alias("event_count"))


def classify_addresses(df: DataFrame) -> DataFrame:
    """Add ``ip_class`` and a sortable ``address_key``, both derived from the ``ip`` column."""
    keyed_df = df.withColumn("address_key", address_key("ip"))
    return keyed_df.select(
        *df.columns, classify_ip("address_key").alias("ip_class"), "address_key"
    )


def _clean_location_ranges(ranges: DataFrame) -> DataFrame:
    """Drop ranges without a valid country, then clean and cast the location columns."""
    country = placeholder_to_null(col("country_code"))
    return ranges.filter(~country.contains("INVALID")).withColumns(
        {
            "region_name": placeholder_to_null(col("region_name")),
            "city_name": placeholder_to_null(col("city_name")),
            "latitude": to_double("latitude"),
            "longitude": to_double("longitude"),
        }
    )


def index_ranges(ranges: DataFrame, **options: int) -> RangeIndex:
    """Build an IP range index for reuse across ``geolocate_ips`` calls."""
    return RangeIndex(_clean_location_ranges(ranges), "ip_from", "ip_to", **options)


def geolocate_ips(ips: DataFrame, ranges: DataFrame | RangeIndex) -> DataFrame:
    """Add ``LOCATION_COLUMNS`` and ``geo_status`` to rows with an ``ip``.

    The status is INVALID, NON_GLOBAL, NOT_FOUND or FOUND, and only FOUND rows have a location.
    """
    keyed_df = classify_addresses(ips).withColumn(
        "address_key", expr("if(ip_class = 'GLOBAL', address_key, NULL)")
    )
    if isinstance(ranges, RangeIndex):
        joined_df = ranges.lookup(keyed_df, "address_key", "place")
    else:
        joined_df = lookup_range(
            keyed_df,
            "address_key",
            _clean_location_ranges(ranges),
            "ip_from",
            "ip_to",
            "place",
        )
    return joined_df.selectExpr(
        "ip",
        *(f"place.{name}" for name in LOCATION_COLUMNS),
        *(name for name in ips.columns if name != "ip"),
        """CASE WHEN ip_class != 'GLOBAL' THEN ip_class
                WHEN place IS NULL THEN 'NOT_FOUND'
                ELSE 'FOUND' END AS geo_status""",
    )


def _with_numeric_counts(ip_locations: DataFrame) -> DataFrame:
    """Cast ``event_count`` to long. It is a string in the raw layer but numeric in the output of a new run."""
    return ip_locations.withColumn(
        "event_count", to_long(col("event_count").cast("string"))
    )


def geo_status_summary(ip_locations: DataFrame) -> DataFrame:
    """Count IPs and their events per lookup status."""
    return (
        _with_numeric_counts(ip_locations)
        .groupBy("geo_status")
        .agg(count("*").alias("ip_count"), try_sum("event_count").alias("event_count"))
    )


def top_countries(ip_locations: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` country names by number of geolocated events."""
    totals = (
        _with_numeric_counts(ip_locations.filter("geo_status = 'FOUND'"))
        .groupBy("country_name")
        .agg(try_sum("event_count").alias("event_count"))
    )
    return top_k(totals, "event_count", "country_name", k, "country_rank")


def reconcile_ip_counts(ip_locations: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile each IP's latest stored ``event_count`` with the raw events and summarize by state.

    The states are ``agrees``, ``differs``, ``not_looked_up`` and ``no_events``.
    """
    stored_counts = (
        _with_numeric_counts(ip_locations.filter("ip != ''"))
        .groupBy("ip")
        .agg(expr("max(struct(_run_id, event_count)) AS newest"))
    )
    state = expr("""
        CASE WHEN newest IS NULL THEN 'not_looked_up'
             WHEN event_count IS NULL THEN 'no_events'
             WHEN event_count = newest.event_count THEN 'agrees'
             ELSE 'differs' END
    """)
    return (
        ip_event_counts(events)
        .join(stored_counts, "ip", "full")
        .groupBy(state.alias("state"))
        .agg(
            count("*").alias("ip_count"),
            F.sum("event_count").alias("event_count"),
            try_sum("newest.event_count").alias("stored_event_count"),
        )
    )


def geo_coverage(ip_locations: DataFrame, events: DataFrame) -> DataFrame:
    """Return a single row with the percentage of IPs, and of all events, that ``geolocate_ips`` resolved."""
    totals = ip_locations.selectExpr(
        "count(*) AS ip_count",
        "count_if(geo_status = 'FOUND') AS found_ips",
        "coalesce(sum(event_count), 0) AS events_with_ip",
        "coalesce(sum(event_count) FILTER (WHERE geo_status = 'FOUND'), 0) AS found_events",
    ).withColumn("total_events", events.selectExpr("count(*)").scalar())
    ip_denominator = expr("greatest(ip_count, 1)")
    event_denominator = expr("greatest(total_events, 1)")
    return totals.select(
        "ip_count",
        "found_ips",
        "total_events",
        "events_with_ip",
        "found_events",
        percent("found_ips", ip_denominator).alias("ip_coverage_pct"),
        percent("found_events", event_denominator).alias("event_coverage_pct"),
        (col("found_events") * 100 >= event_denominator * TARGET_COVERAGE_PCT).alias(
            "meets_target"
        ),
    )
