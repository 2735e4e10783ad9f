"""Report tests on small synthetic inputs with hand-computed results, covering null groups, ties and zero denominators."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cartlake.plans import catalog, clickstream, geo, profiling, sales, staging
from tests import shop
from tests.shop import (
    BASE_EPOCH_SECONDS,
    DAY,
    HOUR,
    make_checkout_event,
    make_cart_item,
)
from tests.support import table, collect_sorted_tuples

GOLD_OPTIONS = [{"option_label": "alloy", "value_label": "Gold"}]
GOLD_RUBY_OPTIONS = [*GOLD_OPTIONS, {"option_label": "diamond", "value_label": "Ruby"}]

# 2020-04-01 is a Wednesday. Store "xx" has no currency, and the EUR to USD exchange rate is 1.10.
ORDERS = [
    make_checkout_event(
        "a",
        "1",
        [
            make_cart_item(1, 2, "10,00", option=GOLD_OPTIONS),
            make_cart_item(2, -1, "1,00", option=GOLD_RUBY_OPTIONS),
        ],
        "de",
        user_id_db="u",
    ),
    make_checkout_event(
        "b",
        "2",
        [make_cart_item(1, 1, "5.00", option=GOLD_OPTIONS)],
        after=3 * DAY,
        user_id_db="u",
        user_agent="iPhone",
    ),
    make_checkout_event(
        "c",
        "3",
        [make_cart_item("1.0", None, "7.00")],
        after=None,
        device_id="d",
        user_agent="Some bot",
    ),
    make_checkout_event(
        "d", "4", [make_cart_item(3, "x", "9.00")], "xx", after=HOUR // 2
    ),
]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the shop test dataset, with optional table overrides."""

    def run_report(job, **table_overrides) -> list[tuple]:
        for name, rows in (shop.TABLES | table_overrides).items():
            pq.write_table(
                table(spark, name, rows).toArrow(), tmp_path / f"{name}.parquet"
            )
        return collect_sorted_tuples(job(spark, str(tmp_path)))

    return run_report


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            sales.revenue_by_month_currency,
            [
                ("2020-04", None, None, None, 1, 1, 1),
                ("2020-04", "EUR", 19, Decimal("20.90"), 1, 1, 2),
                ("2020-04", "USD", 5, 5, 1, 1, 1),
                ("Unknown", "USD", None, None, 1, 1, 1),
            ],
        ),
        (
            sales.sales_daily_trend,
            [
                (None, "Unknown", None, False, None, 1, 1, 1),
                (date(2020, 4, 1), "2020-04", 14, False, Decimal("20.90"), 2, 2, 3),
                (date(2020, 4, 4), "2020-04", 14, True, 5, 1, 1, 1),
            ],
        ),
        (
            sales.sales_by_weekday_hour,
            [
                (None, "Unknown", None, None, 1, 1, 1),
                (3, "Wednesday", 10, Decimal("20.90"), 2, 2, 3),
                (6, "Saturday", 10, 5, 1, 1, 1),
            ],
        ),
        (
            sales.sales_by_customer_device,
            [
                ("Guest", "Desktop", True, None, 1, 1, 1),
                ("Registered", "Mobile", False, 5, 1, 1, 1),
                ("Registered", "Unknown", False, Decimal("20.90"), 1, 1, 2),
                ("Unknown", "Unknown", False, None, 1, 1, 1),
            ],
        ),
        (
            sales.sales_by_alloy_diamond,
            [
                (None, None, None, None, 2, 2, 2),
                ("Gold", None, 3, 27, 2, 1, 2),
                ("Gold", "Ruby", -1, Decimal("-1.10"), 1, 1, 1),
            ],
        ),
    ],
)
def test_sales_breakdowns(report, job, expected):
    assert report(job, raw_events=ORDERS) == expected


def test_product_conversion(report):
    view = "view_product_detail"
    add_to_cart = "add_to_cart_action"
    browsing_events = _make_rows(
        "event_id collection product_id",
        ("v1", view, "1"),
        ("v1", view, "1"),
        ("v2", view, " 1.00"),
        ("v3", add_to_cart, "2"),
        ("v4", view, "9"),
        ("v5", view, " "),
        ("v6", view, None),
    )
    assert report(
        clickstream.product_conversion, raw_events=ORDERS + browsing_events
    ) == [
        ("1", "Rings", 2, 0, 3, 27, 150.0),
        ("2", "Unknown", 0, 1, 1, Decimal("-1.10"), None),
        ("3", "Unknown", 0, 0, 1, None, None),
        ("9", "Unknown", 1, 0, 0, None, 0.0),
    ]


def test_recommendation_click_through(report):
    impression = "listing_page_recommendation_visible"
    click = "listing_page_recommendation_clicked"
    events = _make_rows(
        "event_id collection user_agent",
        ("1", impression, "iPad"),
        ("2", impression, "iPad"),
        ("3", impression, "iPad"),
        ("4", click, "iPad"),
        ("4", click, "iPad"),
        ("5", click, None),
        ("6", impression, "iPad spider"),
        ("7", "cart_recommendation_visible", "iPad"),
    )
    assert report(clickstream.recommendation_click_through, raw_events=events) == [
        ("listing_page", "Tablet", 3, 0, 1, 33.33),
        ("listing_page", "Unknown", 0, 0, 1, None),
    ]


def test_last_touch_attribution_by_device(report):
    def make_touchpoint(
        event_id: str, device_id: str | None, offset_seconds: int, source, medium=None
    ) -> dict:
        payload = json.dumps({"utm_source": source, "utm_medium": medium})
        return {
            "event_id": event_id,
            "device_id": device_id,
            "time_stamp": str(BASE_EPOCH_SECONDS + offset_seconds),
            "payload": payload,
        }

    cart = [make_cart_item(1, 1, "2.00")]
    events = [
        make_touchpoint("t1", "d", -400 * DAY, "old", "mail"),
        make_touchpoint("t3", " d", 0, "Tied"),
        make_touchpoint("t2", "d", 0, "lost", "ad"),
        make_touchpoint("t4", "d", 0, False),
        make_touchpoint("t5", "d", 1, "late"),
        make_touchpoint("t6", None, -1, "nobody"),
        make_checkout_event("a", "1", cart, device_id="d", user_id_db="u"),
        make_checkout_event("b", "2", [], after=-1, device_id="d"),
        make_checkout_event("c", "3", cart, after=None, device_id="d"),
        make_checkout_event("d", "4", cart, device_id="other"),
        make_checkout_event("e", "5", cart),
    ]
    attributed = report(clickstream.attribute_orders_to_campaigns, raw_events=events)
    assert [(row[0], row[2], *row[4:]) for row in attributed] == [
        ("1", "t3", "Tied", None, 2),
        ("2", "t1", "old", "mail", None),
        ("3", None, None, None, None),
        ("4", None, None, None, 2),
        ("5", None, None, None, 2),
    ]
    assert report(clickstream.campaign_revenue, raw_events=events) == [
        (None, None, 3, 4, 0),
        ("Tied", None, 1, 2, 1),
        ("old", "mail", 1, None, 0),
    ]


def test_order_id_conflicts(report):
    events = [
        make_checkout_event("a", "1", [], user_id_db="u"),
        make_checkout_event("b", "1.0", [], "de", user_id_db="u"),
        make_checkout_event("c", "2", [], user_id_db="u"),
        *[make_checkout_event("d", "2", [], device_id="u")] * 2,
        make_checkout_event("e", "3", [], user_id_db="u"),
        make_checkout_event("f", "3", []),
        make_checkout_event("g", "3", [], "stage"),
    ]
    assert report(staging.order_id_conflicts, raw_events=events) == [
        ("1", 2, 2, 1),
        ("2", 2, 1, 2),
    ]


def test_export_run_summary_and_event_types(report):
    exported_at = "1970-01-01T12:00:00+00:00"
    first_event_time = datetime(1970, 1, 1, 0, 0, 1)
    events = _make_rows(
        "event_id collection time_stamp _run_id _exported_at",
        ("a", "x", " 1", "r1", exported_at),
        ("a", "x", " 1", "r1", exported_at),
        ("b", "x", "86400.0", "r1", exported_at),
        ("c", "x", "soon", "r1", exported_at),
        ("d", "X", "1600000000000", "r2", exported_at),
        ("e", None, None, "r2", exported_at),
    )
    assert report(profiling.export_run_summary, raw_events=events) == [
        ("r1", 4, 3, 1, 1, first_event_time, datetime(1970, 1, 2)),
        ("r2", 2, 2, 2, 0, None, None),
    ]
    assert report(profiling.event_type_distribution, raw_events=events) == [
        (None, 1, 16.67, None, None),
        ("X", 1, 16.67, None, None),
        ("x", 4, 66.67, first_event_time, first_event_time),
    ]


def test_counts_payload_value_types(report):
    payloads = [
        '{"store_id": 1.5, "option": null}',
        '{"store_id": 2}',
        '{"store_id": "2", "option": {}}',
    ]
    payloads += [
        '{"Option": [], "cart_products": [], "user_id_db": false}',
        '[{"store_id": 1}]',
        '{"store_id":',
        None,
    ]
    assert report(
        profiling.payload_type_census,
        raw_events=[{"payload": payload} for payload in payloads],
    ) == [
        ("cart_products", "array", 1),
        ("option", "null", 1),
        ("option", "object", 1),
        ("store_id", "number", 2),
        ("store_id", "string", 1),
        ("user_id_db", "boolean", 1),
    ]


def test_geo_reports_on_stored_ip_locations(report):
    ip_locations = _make_rows(
        "ip country_name event_count geo_status _run_id",
        ("a", "b", "2", "FOUND", "r1"),
        ("a", "b", " 1 ", "FOUND", "r2"),
        ("b", "B", "3", "FOUND", "r1"),
        ("c", None, "3", "FOUND", "r1"),
        (None, "A", "3.0", "FOUND", "r1"),
        ("d", "A", "9", "found", "r1"),
        ("e", "A", "x", None, "r1"),
    )
    assert report(geo.top_countries, raw_ip_locations=ip_locations) == [
        (1, None, 3),
        (2, "B", 3),
        (3, "b", 3),
        (4, "A", None),
    ]
    assert report(geo.geo_status_summary, raw_ip_locations=ip_locations) == [
        (None, 1, None),
        ("FOUND", 5, 9),
        ("found", 1, 9),
    ]
    events = [{"ip": ip} for ip in ("a", "b", "e", "z", "z", "", None)]
    assert report(
        geo.reconcile_ip_counts, raw_ip_locations=ip_locations, raw_events=events
    ) == [
        ("agrees", 1, 1, 1),
        ("differs", 2, 2, 3),
        ("no_events", 2, None, 12),
        ("not_looked_up", 1, 2, None),
    ]


def test_top_categories(report):
    categories = ["z", "z", None, "", "a", "A", *(f"c{i:02}" for i in range(30))]
    ranked = report(
        profiling.top_categories,
        raw_products=[{"category": name} for name in categories],
    )
    assert ranked[:5] == [
        (1, "z", 2),
        (2, None, 1),
        (3, "", 1),
        (4, "A", 1),
        (5, "a", 1),
    ]
    assert ranked[19:] == [(20, "c14", 1)]


def test_crawl_summary_and_catalog_coverage(report):
    log = _make_rows(
        "log_seq product_id success http_status error category crawled_at",
        (1, "1", "True", "200", None, "Rings", "2021-01"),
        (2, "1", "True", "200", None, "", "2021-02"),
        (3, "02", "True", "200", None, "Sets", "2021-01"),
        (4, "02", "True", "200", None, None, "2021-01"),
        (5, "3", "False", "", "not_found", None, "2021-01"),
        (6, "", "False", None, "not_found", None, "2021-01"),
    )
    view_event = {
        "collection": "view_product_detail",
        "product_id": "1",
        "current_url": "https://a.gemshop.example/1",
    }
    assert report(catalog.crawl_summary, crawl_log=log) == [
        ("False", None, 2, 33.33),
        ("True", "200", 4, 66.67),
    ]
    assert report(catalog.catalog_coverage, crawl_log=log, raw_events=[view_event]) == [
        (1, 1, 0, 1, 3, 2, 1, 200.0, 50.0)
    ]
    assert report(catalog.catalog_coverage, crawl_log=[], raw_events=[]) == [
        (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0)
    ]
