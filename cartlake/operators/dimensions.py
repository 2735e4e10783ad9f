"""The seven dimensions of the sales star schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, when

from cartlake.functions.base import expression
from cartlake.functions.dates import calendar_attributes, date_key, utc_day
from cartlake.functions.devices import device_type, is_bot, screen_size
from cartlake.functions.keys import UNKNOWN_KEY, surrogate_key
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import first_row_per_key
from cartlake.operators.staging import attach_currency
from cartlake.sources.tables import create_local_dataframe

UNKNOWN = "Unknown"
PLACE_COLUMNS = ("country_code", "region_name", "city_name")

# Attribute values for each dimension's Unknown member. Attributes not listed here are null.
UNKNOWN_MEMBERS = {
    "date": {
        "day_name": UNKNOWN,
        "month_name": UNKNOWN,
        "year_month": UNKNOWN,
        "quarter_name": UNKNOWN,
        "is_weekend": False,
    },
    "customer": {"customer_type": UNKNOWN, "is_registered": False},
    "product": {
        "product_name": UNKNOWN,
        "category_group_name": UNKNOWN,
        "source_url_count": 0,
    },
    "geo": {"country_name": UNKNOWN, "geo_level": "unknown"},
    "store": {"store_domain": UNKNOWN},
    "device": {"device_type": UNKNOWN, "is_bot": False},
    "currency": {"currency_name": UNKNOWN},
}

_PRODUCT_DETAILS = (
    "product_name",
    "category_name",
    "category_group_name",
    "product_description",
    "image_url",
    "representative_url",
    "representative_host",
)


def with_unknown_member(
    dimension: DataFrame, defaults: Mapping[str, object]
) -> DataFrame:
    """Append the Unknown member for facts with a missing natural key. The first column must be the surrogate key."""
    member = {dimension.columns[0]: UNKNOWN_KEY, "is_unknown": True, **defaults}
    row = [member.get(name) for name in dimension.columns]
    return dimension.unionByName(
        create_local_dataframe(
            dimension.sparkSession, [row], dimension.schema.toNullable()
        )
    )


def _finalize_dimension(
    members: DataFrame, name: str, key: Column, *attributes: str
) -> DataFrame:
    keyed_df = members.withColumn(f"{name}_key", key).selectExpr(
        f"{name}_key", *attributes
    )
    return with_unknown_member(keyed_df, UNKNOWN_MEMBERS[name])


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension, covering full calendar years from the first order to the last."""
    year = F.year(utc_day("order_time"))
    attributes = calendar_attributes("full_date")
    days = (
        orders.agg(F.min(year).alias("first_year"), F.max(year).alias("last_year"))
        .selectExpr(
            "explode(sequence(make_date(first_year, 1, 1), make_date(last_year, 12, 31))) AS full_date"
        )
        .withColumns(attributes)
    )
    return _finalize_dimension(
        days,
        "date",
        date_key("full_date"),
        "full_date",
        *attributes,
        "false AS is_unknown",
    )


@expression
def customer_type(is_registered: str) -> Column:
    return when(col(is_registered), "Registered").otherwise("Guest")


def dim_customer(orders: DataFrame) -> DataFrame:
    """Build the customer dimension, with one row per hashed account or guest device that placed an order."""
    customers = (
        orders.groupBy("customer_id_hash")
        .agg(bool_or("is_registered").alias("is_registered"))
        .filter("customer_id_hash IS NOT NULL")
        .withColumn("customer_type", customer_type("is_registered"))
    )
    key = surrogate_key("customer_id_hash")
    return _finalize_dimension(
        customers, "customer", key, "customer_id_hash", "customer_type", "is_registered"
    )


def with_product_details(df: DataFrame, products: DataFrame) -> DataFrame:
    """Join staged details on ``product_id``. Name and category group default to Unknown without a successful crawl."""
    crawled_products = products.filter("is_crawl_success").selectExpr(
        "product_id", *_PRODUCT_DETAILS, "1L AS source_url_count"
    )
    return lookup(df, crawled_products, ["product_id"]).fillna(
        UNKNOWN_MEMBERS["product"]
    )


def dim_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build the product dimension from all ordered products, including those the crawl did not find."""
    ordered_products = (
        lines.select("product_id").distinct().filter("product_id IS NOT NULL")
    )
    return _finalize_dimension(
        with_product_details(ordered_products, products),
        "product",
        surrogate_key("product_id"),
        "product_id",
        *_PRODUCT_DETAILS,
        "source_url_count",
        "false AS is_unknown",
    )


def canonicalize_geo_names(locations: DataFrame) -> DataFrame:
    """Deduplicate locations, keeping the first country name in ascending order (nulls first)."""
    return first_row_per_key(locations, PLACE_COLUMNS, ["country_name"])


def dim_geo(ip_locations: DataFrame) -> DataFrame:
    """Build the geography dimension from the distinct IP locations that have a country code."""
    locations = ip_locations.filter("country_code IS NOT NULL").select(
        *PLACE_COLUMNS, "country_name"
    )
    geo_level_sql = (
        "CASE WHEN city_name IS NOT NULL THEN 'city' WHEN region_name IS NOT NULL THEN 'region' "
        "ELSE 'country' END AS geo_level"
    )
    return _finalize_dimension(
        canonicalize_geo_names(locations),
        "geo",
        surrogate_key(*PLACE_COLUMNS),
        "country_code",
        "country_name",
        "region_name",
        "city_name",
        geo_level_sql,
        "false AS is_unknown",
    )


def get_primary_store_domain(orders: DataFrame) -> DataFrame:
    """Return the domain with the most orders for each store, breaking ties by ascending domain name."""
    counts = (
        orders.filter("store_id IS NOT NULL")
        .groupBy("store_id", "store_domain")
        .count()
    )
    return first_row_per_key(
        counts, ["store_id"], [desc("count"), "store_domain"]
    ).drop("count")


def dim_store(orders: DataFrame, store_currency: DataFrame) -> DataFrame:
    """Build the store dimension, with each store's primary domain and that domain's market and currency."""
    return _finalize_dimension(
        attach_currency(get_primary_store_domain(orders), store_currency),
        "store",
        surrogate_key("store_id"),
        "store_id",
        "store_domain",
        "market_country_code",
        "currency_code",
        "false AS is_unknown",
    )


def with_device_attributes(df: DataFrame) -> DataFrame:
    """Add ``device_type``, ``is_bot`` and ``device_key``, derived from ``user_agent`` and ``resolution``."""
    classified_df = df.withColumns(
        {"device_type": device_type("user_agent"), "is_bot": is_bot("user_agent")}
    )
    return classified_df.withColumn(
        "device_key", surrogate_key("device_type", "resolution", "is_bot")
    )


def dim_device(orders: DataFrame) -> DataFrame:
    """Build the device dimension from each combination of device type, resolution and bot flag in the orders."""
    width, height = screen_size("resolution")
    devices = (
        with_device_attributes(orders)
        .select("device_key", "device_type", "resolution", "is_bot")
        .distinct()
        .withColumns({"screen_width": width, "screen_height": height})
    )
    return _finalize_dimension(
        devices,
        "device",
        col("device_key"),
        "device_type",
        "resolution AS resolution_name",
        "screen_width",
        "screen_height",
        "is_bot",
        "false AS is_unknown",
    )


def dim_currency(rates: DataFrame) -> DataFrame:
    """Build the currency dimension from the staged exchange rates."""
    return _finalize_dimension(
        rates,
        "currency",
        surrogate_key("currency_code"),
        "currency_code",
        "currency_name",
        "currency_symbol",
        "false AS is_unknown",
    )
