"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINEAGE_COLUMNS = ("_run_id", "_exported_at")

# Columns of the three raw tables. All are nullable strings, so no values are lost on load.
RAW_COLUMNS = {
    "events": (
        "event_id",
        "collection",
        "time_stamp",
        "local_time",
        "ip",
        "user_agent",
        "resolution",
        "user_id_db",
        "device_id",
        "api_version",
        "store_id",
        "current_url",
        "referrer_url",
        "email_address",
        "product_id",
        "viewing_product_id",
        "order_id",
        "cat_id",
        "collect_id",
        "payload",
        *LINEAGE_COLUMNS,
    ),
    "ip_locations": (
        "ip",
        "country_code",
        "country_name",
        "region_name",
        "city_name",
        "latitude",
        "longitude",
        "event_count",
        "geo_status",
        *LINEAGE_COLUMNS,
    ),
    "products": (
        "product_id",
        "product_name",
        "sku",
        "price",
        "currency",
        "category",
        "image_url",
        "description",
        "source_url",
        "host",
        "crawled_at",
        "success",
        "http_status",
        "error",
        *LINEAGE_COLUMNS,
    ),
}

# The natural key of each raw table, and the target table for each document collection.
RAW_KEYS = {"events": "event_id", "ip_locations": "ip", "products": "product_id"}
EVENT_COLLECTION = "summary"
COLLECTION_TABLES = {
    EVENT_COLLECTION: "events",
    "ip_locations": "ip_locations",
    "products": "products",
}

# Manually maintained lookup tables, and the optional daily exchange rate feed.
LOOKUPS = ("store_currency", "exchange_rates")
RATE_FEED = "daily_rates"

# Fields parsed from a product page, the same fields plus crawl metadata, and the crawl log header.
PAGE_COLUMNS = (
    "product_name",
    "sku",
    "price",
    "currency",
    "category",
    "image_url",
    "description",
)
CRAWLED_COLUMNS = (*PAGE_COLUMNS, "source_url", "host", "crawled_at")
LOG_COLUMNS = ("product_id", "success", "http_status", "error", *CRAWLED_COLUMNS)


def text_schema(*names: str, **type_overrides: DataType) -> StructType:
    """Build a schema of nullable columns in the given order, typed as strings unless set in ``type_overrides``."""
    return StructType(
        [StructField(name, type_overrides.get(name, StringType())) for name in names]
    )


SCHEMAS = {
    **{f"raw_{table}": text_schema(*columns) for table, columns in RAW_COLUMNS.items()},
    "source_documents": text_schema("doc_id", "collection_name", "doc_json"),
    "file_notifications": text_schema(
        "delivery_id",
        "delivered_at",
        "bucket_name",
        "object_name",
        "generation",
        delivery_id=LongType(),
        delivered_at=TimestampType(),
        generation=LongType(),
    ),
    "ip_ranges": text_schema(
        "ip_from",
        "ip_to",
        "country_code",
        "country_name",
        "region_name",
        "city_name",
        "latitude",
        "longitude",
    ),
    "crawl_responses": text_schema(
        "fetch_id",
        "product_id",
        "host",
        "source_url",
        "http_status",
        "html",
        "fetch_error",
        "crawled_at",
        fetch_id=LongType(),
        http_status=LongType(),
    ),
    "crawl_log": text_schema("log_seq", *LOG_COLUMNS, log_seq=LongType()),
    "product_catalog": text_schema(
        *LOG_COLUMNS,
        "_loaded_at",
        "_source_file",
        success=BooleanType(),
        http_status=LongType(),
        price=DoubleType(),
        _loaded_at=TimestampType(),
    ),
    "store_currency": text_schema(
        "store_domain", "currency_code", "market_country_code"
    ),
    "exchange_rates": text_schema(
        "currency_code",
        "currency_name",
        "currency_symbol",
        "usd_per_unit",
        usd_per_unit=DecimalType(18, 9),
    ),
    RATE_FEED: text_schema(
        "rate_date",
        "currency_code",
        "usd_per_unit",
        rate_date=DateType(),
        usd_per_unit=DecimalType(18, 9),
    ),
}
