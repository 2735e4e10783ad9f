"""Clickstream analytics on raw events: funnels, sessions, recommendations and audience sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    hll_sketch_agg,
    hll_union_agg,
    lag,
    substring_index,
    timestamp_seconds,
)

from cartlake.functions.base import sql_literal
from cartlake.functions.dates import utc_day, utc_hour_start
from cartlake.functions.keys import device_hash
from cartlake.functions.money import percent
from cartlake.functions.text import trimmed_id
from cartlake.operators.dimensions import with_product_details
from cartlake.operators.geo import geolocate_ips
from cartlake.operators.profiling import SKETCH_BITS
from cartlake.operators.sales import sales_by
from cartlake.operators.staging import filter_events, type_events

# Funnel steps from product view to purchase, mapping each count column to its event type.
FUNNEL_STEPS = {
    "views": "view_product_detail",
    "cart_adds": "add_to_cart_action",
    "checkouts": "checkout",
    "successes": "checkout_success",
}
RECOMMENDATION_PLACEMENTS = ("landing_page", "listing_page", "product_detail")
_RECOMMENDATION_ACTIONS = ("visible", "noticed", "clicked")


def funnel_counts(*steps: str) -> list[Column]:
    """Return aggregate expressions that count rows by ``event_type`` for the given steps (all steps by default)."""
    return [
        expr(f"count_if(event_type = '{FUNNEL_STEPS[step]}') AS {step}")
        for step in steps or FUNNEL_STEPS
    ]


def event_funnel(
    events: DataFrame, steps: Sequence[str] = tuple(FUNNEL_STEPS.values())
) -> DataFrame:
    """Count events per funnel step. Visitors are not tracked across steps, so a count can exceed the previous one."""
    count_exprs = [f"count_if(collection = {sql_literal(step)})" for step in steps]
    stack_args = ", ".join(
        f"{step_number}L, {sql_literal(step)}, {count}, {previous}"
        for step_number, (step, count, previous) in enumerate(
            zip(steps, count_exprs, ["NULL", *count_exprs]), start=1
        )
    )
    return (
        filter_events(events, *steps)
        .selectExpr(
            f"stack({len(steps)}, {stack_args}) AS (step_number, event_type, event_count, previous)"
        )
        .withColumn("pct_of_previous", percent("event_count", "previous"))
        .drop("previous")
    )


def country_funnel(events: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Count distinct events and funnel steps per visitor country, pre-aggregating by IP before geolocation."""
    counts_by_ip = (
        events.selectExpr("event_id", "ip", "collection AS event_type")
        .distinct()
        .groupBy("ip")
        .agg(F.count("*").alias("event_count"), *funnel_counts())
    )
    return (
        geolocate_ips(counts_by_ip, ip_ranges)
        .groupBy("country_code")
        .agg(*(F.sum(name).alias(name) for name in ("event_count", *FUNNEL_STEPS)))
        .withColumn("conversion_pct", percent("successes", "views"))
    )


def hourly_funnel_events(events: DataFrame) -> DataFrame:
    """Return deduplicated funnel events that have a timestamp, with their store and UTC hour. Supports streaming."""
    return (
        type_events(filter_events(events, *FUNNEL_STEPS.values()))
        .filter("event_time IS NOT NULL")
        .select(
            "event_id",
            "event_type",
            "store_id",
            utc_hour_start("event_time").alias("hour_start"),
        )
        .dropDuplicates(["event_id"])
    )


def product_conversion(
    events: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute conversion per product by joining views and cart adds to orders and revenue from the ``sales`` mart."""
    normalized_key = {"product_id": trimmed_id("product_id")}
    engagement = (
        filter_events(events, FUNNEL_STEPS["views"], FUNNEL_STEPS["cart_adds"])
        .selectExpr("event_id", "collection AS event_type", "product_id")
        .distinct()
        .withColumns(normalized_key)
        .groupBy("product_id")
        .agg(*funnel_counts("views", "cart_adds"))
    )
    product_sales = sales_by(
        sales.withColumns(normalized_key),
        ["product_id"],
        ["order_count", "revenue_usd"],
    )
    joined = engagement.join(product_sales, "product_id", "full").filter(
        "product_id != ''"
    )
    return with_product_details(
        joined.fillna(0, ["views", "cart_adds", "order_count"]), products
    ).select(
        "product_id",
        "category_group_name",
        "views",
        "cart_adds",
        "order_count",
        "revenue_usd",
        percent("order_count", "views").alias("conversion_pct"),
    )


def recommendation_click_through(events: DataFrame) -> DataFrame:
    """Compute recommendation event counts and click-through rate per placement and device type, excluding bots."""
    separator = "_recommendation_"
    event_types = [
        placement + separator + action
        for placement in RECOMMENDATION_PLACEMENTS
        for action in _RECOMMENDATION_ACTIONS
    ]
    count_exprs = (
        f"count_if(endswith(event_type, '_{action}')) AS {action}_count"
        for action in _RECOMMENDATION_ACTIONS
    )
    return (
        type_events(filter_events(events, *event_types))
        .filter("NOT is_bot")
        .select("event_id", "event_type", "device_type")
        .distinct()
        .groupBy(
            substring_index("event_type", separator, 1).alias("placement"),
            "device_type",
        )
        .agg(*map(expr, count_exprs))
        .withColumn("click_pct", percent("clicked_count", "visible_count"))
    )


def sessionize_events(
    events: DataFrame, salt: str, gap_seconds: int = 1_800
) -> DataFrame:
    """Return each device's sessions with their furthest funnel step. A gap over ``gap_seconds`` starts a new session.

    Events in the same ``gap_seconds`` time bucket always share a session, so they are pre-aggregated per bucket.
    This limits skew: the per-device window sees at most one row per bucket (48 a day by default), even for a bot
    that sends a third of all events.
    """
    step_literals = ", ".join(map(sql_literal, FUNNEL_STEPS.values()))
    time_buckets = (
        type_events(events)
        .filter("device_id IS NOT NULL AND event_time IS NOT NULL")
        .selectExpr(
            "event_id",
            "device_id",
            "unix_seconds(event_time) AS second",
            f"coalesce(array_position(array({step_literals}), event_type), 0) AS step",
        )
        .distinct()
        .groupBy("device_id", floor(col("second") / gap_seconds).alias("slot"))
        .agg(
            *map(
                expr,
                [
                    "min(second) AS first",
                    "max(second) AS last",
                    "count(*) AS events",
                    "max(step) AS step",
                ],
            )
        )
    )
    device_window = Window.partitionBy("device_id").orderBy("slot")
    cumulative_window = device_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        time_buckets.withColumn(
            "after_gap", col("first") - lag("last").over(device_window) > gap_seconds
        )
        .withColumn("session_number", count_if("after_gap").over(cumulative_window) + 1)
        .groupBy("device_id", "session_number")
        .agg(
            timestamp_seconds(F.min("first")).alias("session_start"),
            timestamp_seconds(F.max("last")).alias("session_end"),
            F.sum("events").alias("event_count"),
            F.max("step").alias("furthest_step"),
        )
        .withColumn("device_id", device_hash("device_id", salt))
        .withColumnRenamed("device_id", "device_hash")
    )


def estimate_store_audience(events: DataFrame) -> DataFrame:
    """Estimate distinct devices and IP addresses per store, both daily and across all days.

    The overall estimate is the union of the daily HyperLogLog sketches, so the events are scanned only once.
    """
    daily_sketches = (
        type_events(events)
        .groupBy("store_id", utc_day("event_time").alias("day"))
        .agg(
            *(
                hll_sketch_agg(name, SKETCH_BITS).alias(name)
                for name in ("device_id", "ip")
            )
        )
        .filter("day IS NOT NULL")
    )
    # An unmerged sketch's estimate depends on input order. Union each sketch with itself to make it deterministic.
    return (
        daily_sketches.selectExpr(
            "*", "stack(2, 'day', day, 'all', NULL) AS (period_grain, event_date)"
        )
        .groupBy("period_grain", "store_id", "event_date")
        .agg(
            hll_union_agg("device_id").alias("devices"),
            hll_union_agg("ip").alias("ips"),
        )
        .selectExpr(
            "period_grain",
            "store_id",
            "event_date",
            *(
                f"hll_sketch_estimate(hll_union({name}, {name})) AS approx_{name}"
                for name in ("devices", "ips")
            ),
        )
    )
