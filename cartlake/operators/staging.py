"""Staging layer: cast raw strings to typed columns, deduplicate rows and hash personal identifiers (PII)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull, upper

from cartlake.functions.base import expression
from cartlake.functions.casts import (
    epoch_time,
    id_number,
    iso_time,
    says_true,
    to_double,
    to_long,
    to_rounded_long,
)
from cartlake.functions.categories import category_group
from cartlake.functions.devices import device_type, is_bot
from cartlake.functions.keys import customer_identity, device_hash, email_hash, pii_hash
from cartlake.functions.money import RATE_TYPE, line_amounts, parse_price
from cartlake.functions.options import item_options, option_value
from cartlake.functions.text import (
    clean_string,
    normalize_id,
    trim,
    trimmed_id,
    url_host,
)
from cartlake.functions.variants import json_elements, json_scalar, parse_fields
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import first_row_per_key

ORDER_EVENT = "checkout_success"

# Hostnames of the shop's staging and development environments.
NONPRODUCTION_DOMAINS = r"^(?:stage|dev[0-9]*)\.|\.local\z"

PERSONAL_COLUMNS = ("user_id_db", "device_id", "email_address", "ip")

# Sort order for deduplicating an order's events; the first is kept. Null times sort first.
ORDER_PRECEDENCE = ("order_time", "source_event_id")

_ORDER_DETAILS = (
    "order_time",
    "store_id",
    "store_domain",
    "customer_id_hash",
    "is_registered",
    "email_hash",
    "ip_hash",
    "user_agent",
    "resolution",
)
ORDER_COLUMNS = ("source_event_id", "order_id", *_ORDER_DETAILS)
LINE_COLUMNS = (
    "order_id",
    "line_number",
    "source_event_id",
    *_ORDER_DETAILS,
    "product_id",
    "order_qty",
    "price_raw",
    "unit_price_local",
    "line_amount_local",
    "currency_symbol",
    "currency_code",
    "alloy_name",
    "diamond_name",
)
EVENT_COLUMNS = (
    "event_id",
    "event_type",
    "event_time",
    "store_id",
    "store_domain",
    "product_id",
    "viewing_product_id",
    "order_id",
    "customer_id_hash",
    "is_registered",
    "device_hash",
    "email_hash",
    "ip_hash",
    "device_type",
    "is_bot",
)


def filter_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the raw events whose type exactly matches one of ``event_types``."""
    return events.filter(col("collection").isin(*event_types))


def clean_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: clean_string(name) for name in columns})


@expression
def _hashed_identifiers(salt: str) -> dict[str, Column]:
    """Build the salted hashes and registration flag that replace the cleaned ``PERSONAL_COLUMNS``."""
    return {
        "customer_id_hash": customer_identity("user_id_db", "device_id", salt),
        "is_registered": isnotnull("user_id_db"),
        "device_hash": device_hash("device_id", salt),
        "email_hash": email_hash("email_address", salt),
        "ip_hash": pii_hash("ip", salt),
    }


@expression
def cart_items(payload: str) -> Column:
    """Return the payload's cart items, or null if the payload is malformed or the cart is not an array."""
    return json_elements(
        parse_fields(payload, "cart_products", keep_digits=True)["cart_products"]
    )


@expression
def order_identity() -> dict[str, Column]:
    """Return the columns used to filter and deduplicate raw checkout events into orders."""
    return {
        "source_event_id": col("event_id"),
        "order_id": trimmed_id("order_id"),
        "order_time": epoch_time("time_stamp"),
        "store_domain": url_host("current_url"),
    }


def drop_nonproduction(
    orders: DataFrame, pattern: str = NONPRODUCTION_DOMAINS
) -> DataFrame:
    """Drop orders with a non-production or null store domain."""
    return orders.filter(~col("store_domain").rlike(pattern))


def earliest_order(orders: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Deduplicate orders, keeping the earliest event. Reloading the confirmation page resends the event."""
    return first_row_per_key(orders, keys, ORDER_PRECEDENCE)


def order_candidates(
    events: DataFrame,
    salt: str,
    carry: Sequence[str] = (),
    nonproduction: str = NONPRODUCTION_DOMAINS,
) -> DataFrame:
    """Return typed, hashed production checkout events that have an order ID, before deduplication.

    Raw columns in ``carry`` are passed through. Only ``cart`` is kept from the payload, so that personal
    identifiers do not propagate downstream.
    """
    typed = (
        clean_columns(
            filter_events(events, ORDER_EVENT),
            "store_id",
            "user_agent",
            "resolution",
            *PERSONAL_COLUMNS
        )
        .withColumns(
            {
                **order_identity(),
                **_hashed_identifiers(salt),
                "cart": cart_items("payload"),
            }
        )
        .selectExpr(*ORDER_COLUMNS, "cart", *carry)
    )
    return drop_nonproduction(typed.filter("order_id IS NOT NULL"), nonproduction)


def stg_checkout_orders(
    events: DataFrame, salt: str, nonproduction: str = NONPRODUCTION_DOMAINS
) -> DataFrame:
    """Return one row per successful order, with ``ORDER_COLUMNS`` and ``cart``.

    Non-production orders are dropped before deduplication, so a test order never displaces a real one.
    """
    return earliest_order(order_candidates(events, salt, nonproduction=nonproduction))


def explode_cart(orders: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode carts into one row per ``item``, with a 1-based ``line_number``.

    If ``keep_empty`` is set, an empty cart produces one row with both columns null.
    """
    # posexplode_outer stops Catalyst from inferring a filter that would parse every payload two more times.
    items = orders.selectExpr(
        "*", "posexplode_outer(cart) AS (line_number, item)"
    ).drop("cart")
    items = items if keep_empty else items.filter("line_number IS NOT NULL")
    return items.withColumn("line_number", expr("line_number + 1L"))


def attach_currency(df: DataFrame, store_currency: DataFrame) -> DataFrame:
    """Look up the currency and market by ``store_domain``, since the cart's currency symbol is ambiguous ($, kr)."""
    return lookup(df, store_currency, ["store_domain"])


@expression
def _item_fields() -> dict[str, Column]:
    return {
        "product_id": normalize_id(json_scalar("item", "$.product_id")),
        "order_qty": json_scalar("item", "$.amount"),
        "price_raw": json_scalar("item", "$.price"),
        "currency_symbol": json_scalar("item", "$.currency"),
        "options": item_options("item"),
    }


def stg_order_lines(
    orders: DataFrame,
    store_currency: DataFrame,
    carry: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Return one typed row per cart item. Lines with an unparseable quantity or price are kept with null amounts."""
    unit_price, line_amount = line_amounts("order_qty", "price")
    return (
        explode_cart(attach_currency(orders, store_currency), keep_empty)
        .withColumns(_item_fields())
        .withColumns(
            {
                "order_qty": to_rounded_long("order_qty"),
                "price": parse_price("price_raw"),
                "currency_symbol": clean_string("currency_symbol"),
                "alloy_name": option_value("options", "alloy"),
                "diamond_name": option_value("options", "diamond"),
            }
        )
        .withColumns({"unit_price_local": unit_price, "line_amount_local": line_amount})
        .selectExpr(*LINE_COLUMNS, *carry)
    )


def best_product(products: DataFrame) -> DataFrame:
    """Deduplicate products, preferring successful crawls, then the latest. The remaining columns break ties."""
    tiebreakers = [
        name
        for name in products.columns
        if name not in ("product_id", "is_crawl_success", "crawled_at")
    ]
    return first_row_per_key(
        products,
        ["product_id"],
        [desc("is_crawl_success"), desc("crawled_at"), *tiebreakers],
    )


@expression
def _product_columns() -> dict[str, Column]:
    return {
        "product_id": trimmed_id("product_id"),
        "product_name": clean_string("product_name"),
        "sku": clean_string("sku"),
        "category_name": clean_string("category"),
        "category_group_name": category_group(clean_string("category")),
        "product_description": clean_string("description"),
        "image_url": clean_string("image_url"),
        "representative_url": clean_string("source_url"),
        "representative_host": clean_string("host"),
        "is_crawl_success": says_true("success"),
        "http_status": to_long("http_status"),
        "crawled_at": iso_time("crawled_at"),
    }


def stg_products(products: DataFrame) -> DataFrame:
    """Return one typed row per crawled product, with its category group."""
    columns = _product_columns()
    return best_product(
        products.filter("product_id IS NOT NULL")
        .withColumns(columns)
        .selectExpr(*columns)
    )


def best_ip_location(locations: DataFrame) -> DataFrame:
    """Deduplicate locations on ``ip_hash``, preferring successful lookups. The remaining columns break ties."""
    tiebreakers = [name for name in locations.columns if name != "ip_hash"]
    return first_row_per_key(
        locations, ["ip_hash"], [expr("geo_status = 'FOUND'").desc(), *tiebreakers]
    )


def stg_ip_locations(ip_locations: DataFrame, salt: str) -> DataFrame:
    """Return one location per hashed IP address."""
    columns = {
        "ip_hash": pii_hash(trim("ip"), salt),
        "country_code": upper(clean_string("country_code")),
        "country_name": clean_string("country_name"),
        "region_name": clean_string("region_name"),
        "city_name": clean_string("city_name"),
        "latitude": to_double("latitude"),
        "longitude": to_double("longitude"),
    }
    typed = (
        ip_locations.filter("ip IS NOT NULL")
        .withColumns(columns)
        .selectExpr(*columns, "geo_status")
    )
    return best_ip_location(typed)


def stg_exchange_rates(rates: DataFrame) -> DataFrame:
    """Clean the manually maintained exchange rate lookup table, which has one rate per currency."""
    columns = {
        "currency_code": upper(trim("currency_code")),
        "currency_name": clean_string("currency_name"),
        "currency_symbol": clean_string("currency_symbol"),
        "usd_per_unit": col("usd_per_unit").cast(RATE_TYPE),
    }
    return (
        rates.filter("currency_code IS NOT NULL")
        .withColumns(columns)
        .selectExpr(*columns)
    )


def stg_daily_rates(daily_rates: DataFrame) -> DataFrame:
    """Normalize currency codes in the daily rate feed to match ``stg_exchange_rates``."""
    return daily_rates.withColumn("currency_code", upper(trim("currency_code")))


@expression
def _event_columns() -> dict[str, Column]:
    return {
        "event_type": col("collection"),
        "event_time": epoch_time("time_stamp"),
        "store_domain": url_host("current_url"),
        **{
            name: id_number(name)
            for name in ("store_id", "product_id", "viewing_product_id")
        },
        "order_id": normalize_id("order_id"),
        "device_type": device_type("user_agent"),
        "is_bot": is_bot("user_agent"),
    }


def type_events(events: DataFrame) -> DataFrame:
    """Convert raw events to typed rows, with ``PERSONAL_COLUMNS`` cleaned but not yet hashed.

    Redelivered events remain as exact duplicates. Deduplicate after selecting the required columns.
    """
    columns = _event_columns()
    cleaned = clean_columns(events, "order_id", "user_agent", *PERSONAL_COLUMNS)
    return cleaned.withColumns(columns).selectExpr(
        "event_id", *columns, *PERSONAL_COLUMNS
    )


def stg_events(events: DataFrame, salt: str) -> DataFrame:
    """Return the full clickstream as typed, deduplicated events with hashed identifiers."""
    # Hash after the shuffle, since hashes are long and do not compress.
    return (
        type_events(events)
        .distinct()
        .withColumns(_hashed_identifiers(salt))
        .selectExpr(*EVENT_COLUMNS)
    )
