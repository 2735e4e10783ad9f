"""Tables updated incrementally by streaming jobs and export runs must match a full rebuild."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from cartlake.functions.addresses import get_cidr_bounds
from cartlake.plans import demo
from cartlake.plans.catalog import catalog_table
from cartlake.plans.incremental import (
    IncrementalFact,
    IncrementalWarehouse,
    fact_sales_incremental,
)
from cartlake.plans.models import LAYER_OF, Models
from cartlake.sources.folders import Journal
from cartlake.sources.tables import StoredTable
from cartlake.streaming.batches import read_stream
from cartlake.streaming.catalog import maintain_catalog
from cartlake.streaming.funnel import funnel_table, maintain_hourly_funnel
from cartlake.streaming.locations import location_table, maintain_locations
from cartlake.streaming.orders import (
    maintain_daily_revenue,
    maintain_orders,
    order_table,
    read_daily_revenue,
)
from tests import brute_force, shop
from tests.shop import (
    DAY,
    SALT,
    make_checkout_event,
    make_cart_item,
    make_crawl_response,
)
from tests.support import (
    assert_same_rows,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
)

# The second batch moves order 1 to another month and currency with fewer lines, empties order 2, and
# leaves order 5 without an amount. Its event for order 3 is dropped as a duplicate, although that order has no lines.
EVENT_BATCHES = [
    [
        make_checkout_event(
            "a2",
            "1",
            [make_cart_item(1, 1, "10.00"), make_cart_item(2, 1, "20.00")],
            after=40 * DAY,
        ),
        make_checkout_event("b2", "2", [make_cart_item(1, 1, "5.00")], after=DAY),
        make_checkout_event("c1", "3", []),
        make_checkout_event(
            "d0", "4", [make_cart_item(1, 1, "99.00")], "stage", after=-DAY
        ),
        make_checkout_event(
            "e2", "5", [make_cart_item(1, 1, "8.00")], after=2 * DAY + 1
        ),
    ],
    [
        make_checkout_event(
            "a1", "1", [make_cart_item(1, 1, "1,00")], "de", _run_id="run_2"
        ),
        make_checkout_event("b1", "2", [], after=None, _run_id="run_2"),
        make_checkout_event("c2", "3", [make_cart_item(1, 1, "7.00")], _run_id="run_2"),
        make_checkout_event("d1", "4", [make_cart_item(1, 2, "2.00")], _run_id="run_2"),
        make_checkout_event(
            "e1", "5", [make_cart_item(1, 1, "free")], after=2 * DAY, _run_id="run_2"
        ),
        make_checkout_event(
            "a2",
            "1",
            [make_cart_item(1, 1, "10.00"), make_cart_item(2, 1, "20.00")],
            after=40 * DAY,
        ),
    ],
    [{"event_id": "z", "collection": "view_home_page", "_run_id": "run_3"}],
]


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a streaming job once per batch. The second batch fails after its first write and is retried."""

    def run_batches(table_name: str, batches: list[list[dict]], start_query) -> None:
        original_append = StoredTable.append

        def append_then_fail(*args):
            original_append(*args)
            raise InterruptedError

        def run_query():
            start_query(
                read_stream(spark, f"{tmp_path}/in", table_name),
                f"{tmp_path}/checkpoint",
            ).awaitTermination()

        for batch_index, rows in enumerate(batches):
            table(spark, table_name, rows).coalesce(1).write.parquet(
                f"{tmp_path}/in", mode="append"
            )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(StoredTable, "append", append_then_fail)
                    run_query()
            run_query()

    return run_batches


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture(scope="module")
def sources(spark):
    return shop.sources(spark, raw_events=sum(EVENT_BATCHES, []))


def test_orders_keep_earliest_event_when_it_arrives_last(
    spark, deliver, target, sources
):
    deliver(
        "raw_events",
        EVENT_BATCHES,
        lambda events, checkpoint: maintain_orders(events, SALT, target, checkpoint),
    )
    assert_same_rows(
        order_table(spark, target).read(),
        Models(sources, SALT).stg_checkout_orders.drop("cart"),
    )


def test_daily_revenue_retracts_superseded_orders_without_table_scan(
    spark, deliver, target, sources, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.delattr(StoredTable, "_scan")
        deliver(
            "raw_events",
            EVENT_BATCHES,
            lambda events, checkpoint: maintain_daily_revenue(
                events,
                sources["store_currency"],
                sources["exchange_rates"],
                SALT,
                target,
                checkpoint,
            ),
        )
    assert collect_sorted_tuples(read_daily_revenue(spark, target)) == [
        (date(2020, 4, 1), "EUR", Decimal("1.10"), 1, 1),
        (date(2020, 4, 1), "USD", Decimal("4.00"), 1, 1),
        (date(2020, 4, 3), "USD", None, 1, 1),
    ]


def test_known_ips_accumulate_counts_without_repeated_geolocation(
    spark, deliver, target
):
    ip_ranges = [
        dict(
            zip(("ip_from", "ip_to"), get_cidr_bounds("11.0.0.0/8")),
            country_code="QA",
            latitude="-1.5",
        )
    ]
    batches = [
        [{"ip": ip} for ip in ips]
        for ips in (
            ["11.0.0.1", "11.0.0.1", "x"],
            ["11.0.0.1", " 11.0.0.1", "x", "::1"],
            [""],
        )
    ]
    deliver(
        "raw_events",
        batches,
        lambda events, checkpoint: maintain_locations(
            events, table(spark, "ip_ranges", ip_ranges), target, checkpoint
        ),
    )
    assert_same_rows(
        location_table(spark, target).read(),
        brute_force.geolocate(sum(batches, []), ip_ranges),
    )
    lookups = spark.read.parquet(*location_table(spark, target).folders()).filter(
        "geo_status IS NOT NULL"
    )
    assert lookups.count() == 4


def test_funnel_counts_late_events_by_event_time_and_ignores_duplicates(
    spark, deliver, target
):
    def make_event(
        event_id: str,
        timestamp: str,
        store_id: str | None = "7.0",
        collection: str = "checkout",
    ) -> dict:
        return {
            "event_id": event_id,
            "time_stamp": timestamp,
            "store_id": store_id,
            "collection": collection,
        }

    batches = [
        [
            make_event("a", "0"),
            make_event("a", "0"),
            make_event("b", "31536000", None, "view_product_detail"),
        ],
        [
            make_event("a", "0"),
            make_event("c", "3599"),
            make_event("d", "never"),
            make_event("e", "0", collection="view_home_page"),
        ],
        [make_event("c", "3599")],
    ]
    deliver(
        "raw_events",
        batches,
        lambda events, checkpoint: maintain_hourly_funnel(events, target, checkpoint),
    )
    assert collect_sorted_tuples(funnel_table(spark, target).read()) == [
        (datetime(1970, 1, 1), 7, 0, 0, 2, 0),
        (datetime(1971, 1, 1), None, 1, 0, 0, 0),
    ]


def test_older_crawl_response_does_not_overwrite_newer_one(spark, deliver, target):
    catalog_table(spark, target).replace(
        table(
            spark,
            "product_catalog",
            [
                {
                    "product_id": "1",
                    "product_name": "Stored",
                    "sku": "s",
                    "crawled_at": "2099",
                    "error": "kept",
                },
                {"product_id": "3", "product_name": "Untouched"},
            ],
        )
    )
    batches = [
        [
            make_crawl_response(5, "1", "Newest", "2021-03"),
            make_crawl_response(7, "2", "Tied"),
        ],
        [
            make_crawl_response(1, "1", "Older", "2021-02"),
            make_crawl_response(6, "2", "First"),
            make_crawl_response(8, "3", None),
        ],
        [make_crawl_response(9, "2", "Last")],
    ]
    deliver(
        "crawl_responses",
        batches,
        lambda pages, checkpoint: maintain_catalog(pages, target, checkpoint),
    )
    assert collect_sorted_tuples(
        catalog_table(spark, target).read(),
        "product_id",
        "product_name",
        "sku",
        "price",
        "error",
    ) == [
        ("1", "Newest", None, 5.0, "kept"),
        ("2", "First", None, 5.0, None),
        ("3", "Untouched", None, None, None),
    ]


def test_incremental_fact_applies_corrections_and_is_idempotent(spark, target, sources):
    def make_fact():
        return IncrementalFact(spark, target)

    assert make_fact().catch_up(sources, SALT, max_runs=1) == ["run_1"]
    assert collect_sorted_tuples(make_fact().read(), "source_event_id") == [
        ("a2",),
        ("a2",),
        ("b2",),
        ("e2",),
    ]
    assert make_fact().catch_up(sources, SALT) == ["run_2", "run_3"]
    assert make_fact().catch_up(sources, SALT) == []
    assert collect_sorted_tuples(make_fact().read(), "source_event_id", "_run_id") == [
        ("a1", "run_2"),
        ("d1", "run_2"),
        ("e1", "run_2"),
    ]
    assert_same_rows(
        make_fact().read().drop("_run_id"),
        Models(sources, SALT).fact_sales_order_detail,
    )


def test_incremental_fact_is_empty_without_events(spark, target):
    fact = IncrementalFact(spark, target)
    assert fact.catch_up(shop.sources(spark, raw_events=[]), SALT) == []
    assert fact.read().count() == 0


def test_incremental_fact_matches_full_rebuild_on_test_dataset(spark, data_dir):
    fact = fact_sales_incremental(spark, data_dir)
    assert_same_rows(
        fact.drop("_run_id"),
        Models.over(spark, data_dir, demo.SALT).fact_sales_order_detail,
    )
    event_run_pairs = {
        (row["event_id"], row["_run_id"])
        for row in read_parquet_rows(data_dir, "raw_events")
    }
    assert (
        set(collect_sorted_tuples(fact, "source_event_id", "_run_id"))
        <= event_run_pairs
    )


def test_pending_runs_applied_together_match_full_rebuild(spark, target, sources):
    fact = IncrementalFact(spark, target)
    assert fact.catch_up(sources, SALT) == ["run_1", "run_2", "run_3"]
    assert_same_rows(
        fact.read().drop("_run_id"), Models(sources, SALT).fact_sales_order_detail
    )


def _list_partition_files(stored_table: StoredTable, month: str) -> set[str]:
    return {path for path in stored_table.read().inputFiles() if f"={month}/" in path}


def test_late_rows_of_applied_run_rewrite_only_their_month_partition(spark, target):
    fact = IncrementalFact(spark, target)
    late_event = make_checkout_event("f", "6", [make_cart_item(1, 1, "1.00")])
    fact.catch_up(shop.sources(spark, raw_events=EVENT_BATCHES[0]), SALT)
    april_files = _list_partition_files(fact.table, "2020-04")
    may_files = _list_partition_files(fact.table, "2020-05")
    assert fact.catch_up(
        shop.sources(spark, raw_events=[*EVENT_BATCHES[0], late_event]), SALT
    ) == ["run_1"]
    assert collect_sorted_tuples(fact.read(), "source_event_id") == [
        ("a2",),
        ("a2",),
        ("b2",),
        ("e2",),
        ("f",),
    ]
    assert (
        may_files
        and _list_partition_files(fact.table, "2020-05") == may_files
        and not _list_partition_files(fact.table, "2020-04") & april_files
    )


def test_incremental_warehouse_matches_full_rebuild_after_interruption(
    spark, target, monkeypatch
):
    def make_order(
        order_id: int,
        product_id: int,
        store: str,
        month_offset: int,
        run: int = 1,
        **columns,
    ) -> dict:
        cart = [make_cart_item(product_id, 1, "10.00")]
        return make_checkout_event(
            f"e{order_id}{run}",
            str(order_id),
            cart,
            store,
            31 * month_offset * DAY,
            _run_id=f"run_{run}",
            **columns,
        )

    def make_location(ip: str, country: str, run: int) -> dict:
        return {
            "ip": ip,
            "country_code": country[0],
            "country_name": country,
            "geo_status": "FOUND",
            "_run_id": f"run_{run}",
        }

    # Run 2 updates April (late-arriving location), May (late-arriving product), June (new country spelling) and July
    # (a store's primary domain), and moves an order from September to March with another product. August is unchanged.
    source_tables = shop.sources(
        spark,
        raw_events=[
            make_order(1, 1, "us", 0, ip="a"),
            make_order(2, 2, "us", 1),
            make_order(3, 1, "us", 2, ip="b"),
            make_order(4, 1, "us", 3, store_id="x"),
            make_order(5, 1, "us", 4),
            make_order(6, 9, "us", 5),
            make_order(6, 1, "de", -1, 2, store_id="x"),
        ],
        raw_ip_locations=[
            make_location("b", "Germany", 1),
            make_location("a", "France", 2),
            make_location("c", "GERMANY", 2),
        ],
        raw_products=[
            {
                "product_id": "2",
                "category": "Rings",
                "success": "True",
                "_run_id": "run_2",
            }
        ],
    )
    job = IncrementalWarehouse(spark, target)
    original_save = Journal.save
    august_files = []
    sales_tables = [
        job.warehouse.table(name) for name in ("fact_sales_order_detail", "mart_sales")
    ]

    def fail_before_saving_products(journal: Journal, state: dict) -> dict:
        if august_files and "stg_products" in journal._folder.path:
            raise InterruptedError
        return original_save(journal, state)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "save", fail_before_saving_products)
        job.catch_up(
            source_tables,
            SALT,
            lambda _: august_files.extend(
                _list_partition_files(stored_table, "2020-08")
                for stored_table in sales_tables
            ),
        )
    assert (job.catch_up(source_tables, SALT), job.catch_up(source_tables, SALT)) == (
        ["run_2"],
        [],
    )
    rebuilt_models = Models(source_tables, SALT)
    stored_models = job.warehouse.models()
    for name in LAYER_OF:
        assert_same_rows(
            stored_models[name].drop("cart"), rebuilt_models[name].drop("cart")
        )
    assert all(august_files) and august_files == [
        _list_partition_files(stored_table, "2020-08") for stored_table in sales_tables
    ]
