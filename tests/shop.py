"""Synthetic shop data for tests, small enough to calculate expected results by hand."""

import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

SALT = "test-salt"
BASE_EPOCH_SECONDS = 1_585_735_200  # 2020-04-01 10:00:00 UTC
HOUR, DAY = 3_600, 86_400


def make_cart_item(product_id, amount, price, **extra_fields) -> dict:
    return {"product_id": product_id, "amount": amount, "price": price, **extra_fields}


def make_checkout_event(
    event_id: str,
    order_id: str | None,
    cart,
    store: str = "us",
    after: int | None = 0,
    **columns,
) -> dict:
    """Build a raw checkout event timestamped at ``BASE_EPOCH_SECONDS`` plus ``after`` seconds."""
    return {
        "event_id": event_id,
        "collection": "checkout_success",
        "order_id": order_id,
        "time_stamp": None if after is None else str(BASE_EPOCH_SECONDS + after),
        "current_url": f"https://{store}.shop.example/checkout/success",
        "store_id": store,
        "payload": json.dumps(
            {"email_address": columns.get("email_address"), "cart_products": cart}
        ),
        "_run_id": "run_1",
        **columns,
    }


_ACCOUNT_FIELDS = {
    "user_id_db": "account-1",
    "device_id": "device-1",
    "ip": "11.0.0.1",
    "email_address": "Ann@Mail.example",
}
_GUEST_FIELDS = {"user_id_db": "", "device_id": "device-2", "ip": "10.0.0.1"}
_ALLOY_OPTIONS = [{"option_label": "alloy", "value_label": "Gold"}]

EVENTS = [
    make_checkout_event(
        "e1",
        "100.0",
        [
            make_cart_item(1, 2, "1.234,56", option=_ALLOY_OPTIONS),
            make_cart_item(2, 1, "10,00", option=""),
        ],
        "de",
        **_ACCOUNT_FIELDS,
    ),
    make_checkout_event(
        "e2", "100", [make_cart_item(1, 9, "1,00")], "de", HOUR, **_ACCOUNT_FIELDS
    ),
    make_checkout_event(
        "e3", "101", [make_cart_item(1, 1, "5.00")], "stage", 2 * HOUR, **_GUEST_FIELDS
    ),
    make_checkout_event(
        "e4",
        "101",
        [make_cart_item(3, 3, "1.005"), make_cart_item(1, 1, "free")],
        "us",
        3 * HOUR,
        **_GUEST_FIELDS,
    ),
    make_checkout_event(
        "e5", "102", [], "us", 4 * HOUR, device_id="device-3", ip="11.0.0.1"
    ),
    make_checkout_event(
        "e6", "", [make_cart_item(1, 1, None)], "us", 5 * HOUR, collection="checkout"
    ),
]

TABLES = {
    "raw_events": EVENTS,
    "raw_ip_locations": [
        {
            "ip": "11.0.0.1",
            "country_code": "de",
            "country_name": "Germany",
            "city_name": "Ulm",
            "geo_status": "FOUND",
        },
        {"ip": "10.0.0.1", "geo_status": "NON_GLOBAL"},
    ],
    "raw_products": [
        {
            "product_id": "1",
            "product_name": "Band",
            "category": "Wedding Rings",
            "success": "True",
        },
        {"product_id": "2", "success": "False", "http_status": "404"},
        {
            "product_id": "3",
            "product_name": "Charm",
            "category": "Home",
            "success": "True",
        },
    ],
    "store_currency": [
        {
            "store_domain": "de.shop.example",
            "currency_code": "EUR",
            "market_country_code": "DE",
        },
        {
            "store_domain": "us.shop.example",
            "currency_code": "USD",
            "market_country_code": "US",
        },
    ],
    "exchange_rates": [
        {
            "currency_code": " eur",
            "currency_name": "Euro",
            "currency_symbol": "€",
            "usd_per_unit": Decimal("1.1"),
        },
        {
            "currency_code": "USD",
            "currency_name": "US Dollar",
            "currency_symbol": "$",
            "usd_per_unit": Decimal(1),
        },
    ],
}


def sources(spark: SparkSession, **overrides: list[dict]) -> dict[str, DataFrame]:
    return {
        name: table(spark, name, rows) for name, rows in {**TABLES, **overrides}.items()
    }


def make_crawl_response(
    fetch_id: int,
    product_id: str,
    product_name: str | None,
    crawled_at: str = "2021-01-01",
    **columns,
) -> dict:
    """Build a crawl response with product JSON-LD, which is empty if no product name is given."""
    json_ld = json.dumps(
        {"@type": "Product", "name": product_name, "offers": {"price": "5.00"}}
        if product_name
        else {}
    )
    return {
        "fetch_id": fetch_id,
        "product_id": product_id,
        "crawled_at": crawled_at,
        "http_status": 200,
        "html": f'<script type="application/ld+json">{json_ld}</script>',
        **columns,
    }
