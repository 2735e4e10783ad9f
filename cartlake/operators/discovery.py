"""Product and storefront discovery from clickstream events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from cartlake.functions.base import computed_once
from cartlake.functions.text import trim, url_host
from cartlake.functions.variants import elements_or_object, json_id, parse_fields
from cartlake.operators.ranking import number_rows
from cartlake.operators.staging import ORDER_EVENT, filter_events

# Event types that reference a product. The last one fires from another page, so its referrer is the product URL.
PRODUCT_EVENTS = (
    "view_product_detail",
    "select_product_option",
    "select_product_option_quality",
    "add_to_cart_action",
    "product_detail_recommendation_visible",
    "product_detail_recommendation_noticed",
    "back_to_product_action",
    "view_all_recommend",
    "product_view_all_recommend_clicked",
)


def extract_product_mentions(events: DataFrame) -> DataFrame:
    """Extract the ``product_id`` and page ``url`` from each browsing event that references a product."""
    return (
        filter_events(events, *PRODUCT_EVENTS)
        .selectExpr(
            "coalesce(product_id, viewing_product_id) AS product_id",
            f"nullif(if(collection = '{PRODUCT_EVENTS[-1]}', referrer_url, current_url), '') AS url",
        )
        .filter("product_id != ''")
    )


def count_product_events(mentions: DataFrame) -> DataFrame:
    """Count mentions per trimmed product ID, keeping the maximum URL as a deterministic sample."""
    return (
        mentions.groupBy(trim("product_id").alias("product_id"))
        .agg(F.max("url").alias("url"), count("*").alias("event_count"))
        .filter("product_id != ''")
    )


def count_cart_products(events: DataFrame) -> DataFrame:
    """Count cart lines per trimmed product ID across all order events, including duplicates and test stores."""
    return (
        filter_events(events, ORDER_EVENT)
        .select(parse_fields("payload", "cart_products")["cart_products"].alias("cart"))
        .select(explode(elements_or_object("cart")).alias("item"))
        .select(computed_once(json_id("item", "$.product_id")).alias("product_id"))
        .groupBy(trim("product_id").alias("product_id"))
        .agg(count("*").alias("event_count"))
        .filter("product_id != ''")
    )


def discover_products(events: DataFrame) -> DataFrame:
    """Return all browsed or purchased products. Products that appear only in carts have a null URL."""
    browsed_df = count_product_events(extract_product_mentions(events)).withColumn(
        "cart_only", lit(False)
    )
    purchased_df = count_cart_products(events).withColumn("cart_only", lit(True))
    return (
        browsed_df.unionByName(purchased_df, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.max("url").alias("url"),
            F.sum("event_count").alias("event_count"),
            bool_and("cart_only").alias("cart_only"),
        )
    )


def count_products_by_host(products: DataFrame, brand: str) -> DataFrame:
    """Count products by the host of their sample URL, keeping only hosts that contain ``brand``."""
    hosts = products.select(url_host("url").alias("host"))
    return (
        hosts.filter(col("host").contains(brand))
        .groupBy("host")
        .agg(count("*").alias("product_count"))
    )


def storefront_hosts(products: DataFrame, brand: str) -> DataFrame:
    """Rank the output of ``count_products_by_host`` by descending product count, adding a 1-based ``host_rank``."""
    return number_rows(
        count_products_by_host(products, brand),
        [desc("product_count"), "host"],
        "host_rank",
    )


def discovery_summary(products: DataFrame, brand: str) -> DataFrame:
    """Return a single row with counts of the discovered products and their hosts."""
    host = url_host("url")
    return products.agg(
        count("*").alias("discovered_ids"),
        count("url").alias("ids_with_url"),
        count_if("cart_only").alias("cart_only_ids"),
        count_distinct(when(host.contains(brand), host)).alias("host_count"),
    )
