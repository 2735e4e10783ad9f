"""Audit reports on how staging processed the checkout events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    when,
)

from cartlake.functions.money import has_decimal_comma, parse_price
from cartlake.functions.variants import json_scalar
from cartlake.operators.joins import lookup
from cartlake.operators.staging import (
    NONPRODUCTION_DOMAINS,
    ORDER_EVENT,
    cart_items,
    earliest_order,
    filter_events,
    order_identity,
)
from cartlake.session import materialize


def audit_checkout_events(events: DataFrame) -> DataFrame:
    """Return one row per checkout event, showing whether it became an order or why it was dropped."""
    drop_reason = (
        when(isnull("order_id"), "no_order_id")
        .when(isnull("store_domain"), "no_domain")
        .when(col("store_domain").rlike(NONPRODUCTION_DOMAINS), "non_production")
    )
    checkouts = materialize(
        filter_events(events, ORDER_EVENT)
        .withColumns(
            {**order_identity(), "line_count": array_size(cart_items("payload"))}
        )
        .groupBy(*order_identity(), "line_count")
        .agg(count("*").alias("copies"))
        .withColumn("dropped", drop_reason)
    )
    earliest_events = earliest_order(checkouts.filter("dropped IS NULL")).selectExpr(
        "order_id", "source_event_id AS winner"
    )
    return lookup(checkouts, earliest_events, ["order_id"]).selectExpr(
        "source_event_id AS event_id",
        "copies",
        "order_id",
        "store_domain",
        "order_time",
        """CASE WHEN dropped IS NOT NULL THEN dropped
                WHEN winner != source_event_id THEN 'duplicate'
                WHEN line_count > 0 THEN 'kept'
                ELSE 'no_lines' END AS outcome""",
        "if(dropped IS NULL, winner, NULL) AS kept_event_id",
    )


def find_order_id_conflicts(candidates: DataFrame) -> DataFrame:
    """Return the order ids whose ``order_candidates`` span multiple stores or customers.

    Staging deduplicates events by order id. That is correct for page reloads, but may drop a real sale for these ids.
    """
    events = candidates.select(
        "order_id", "source_event_id", "store_id", "customer_id_hash"
    )
    return (
        events.groupBy("order_id")
        .agg(
            count_distinct("source_event_id").alias("event_count"),
            count_distinct("store_id").alias("store_count"),
            count_distinct("customer_id_hash").alias("customer_count"),
        )
        .filter("store_count > 1 OR customer_count > 1")
    )


def profile_cart_prices(events: DataFrame) -> DataFrame:
    """Return each distinct raw price string in paid carts with its frequency and parsed value."""
    return (
        filter_events(events, ORDER_EVENT)
        .select(explode(cart_items("payload")).alias("item"))
        .groupBy(json_scalar("item", "$.price").alias("price_raw"))
        .agg(count("*").alias("occurrences"))
        .filter("price_raw IS NOT NULL")
        .withColumns(
            {
                "decimal_comma": has_decimal_comma("price_raw"),
                "price": parse_price("price_raw"),
            }
        )
    )
