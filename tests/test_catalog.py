import json
from collections import Counter, defaultdict
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from cartlake.operators.category_model import CategoryModel
from cartlake.plans import catalog, sales
from cartlake.plans.catalog import CatalogFolder, catalog_table
from cartlake.sources.handoff import read_crawl_log, write_handoff
from cartlake.sources.inputs import InputTables
from cartlake.sources.schemas import LOG_COLUMNS
from cartlake.sources.tables import Batch, create_local_dataframe
from tests import brute_force, shop
from tests.shop import make_checkout_event, make_cart_item, make_crawl_response
from tests.support import (
    assert_same_rows,
    collect_records,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
)

LOADED_AT = datetime(2021, 2, 1, tzinfo=UTC)


@pytest.fixture
def folder(tmp_path):
    return CatalogFolder.at(str(tmp_path))


def _make_view_event(product_id: str | None, host: str, **columns) -> dict:
    return {
        "collection": "view_product_detail",
        "product_id": product_id,
        "current_url": f"https://{host}/p",
        **columns,
    }


def _write_crawl_log(spark, folder: CatalogFolder, *entries: dict) -> None:
    log_df = table(
        spark,
        "crawl_log",
        [{"log_seq": log_seq, **entry} for log_seq, entry in enumerate(entries)],
    )
    write_handoff(log_df, folder.crawl_log, LOG_COLUMNS, ["log_seq"], Batch("earlier"))


def test_discovers_products_from_events(spark, folder):
    events_df = table(
        spark,
        "raw_events",
        [
            _make_view_event("1", "a.shop.example"),
            _make_view_event(" 1\t", "b.shop.example"),
            _make_view_event("1.0", "other.example"),
            _make_view_event(
                None, "a.shop.example", viewing_product_id="2", current_url=""
            ),
            _make_view_event("", "a.shop.example", viewing_product_id="3"),
            _make_view_event(" ", "a.shop.example"),
            _make_view_event(
                "4",
                "a.shop.example",
                collection="product_view_all_recommend_clicked",
                referrer_url="https://c.shop.example",
            ),
            _make_view_event("5", "a.shop.example", collection="view_listing_page"),
            make_checkout_event(
                "e1",
                "1",
                [
                    make_cart_item(1.0, 5, "1"),
                    make_cart_item(6, 1, "1"),
                    make_cart_item([7], 1, "1"),
                    None,
                ],
                "stage",
            ),
            make_checkout_event("e2", "1", make_cart_item("6", 1, "1")),
            make_checkout_event(
                "e3",
                "1",
                [],
                payload=json.dumps({"cart_products": [make_cart_item(8, 1, "1")]})[:-1],
            ),
        ],
    )
    assert collect_sorted_tuples(
        catalog.publish_discovery(events_df, "shop", folder)
    ) == [
        ("1", "https://b.shop.example/p", 3, False),
        ("1.0", "https://other.example/p", 1, False),
        ("2", None, 1, False),
        ("4", "https://c.shop.example", 1, False),
        ("6", None, 2, True),
    ]


def test_work_list_prioritizes_pending_products_and_assigns_hosts(spark, folder):
    events = [
        _make_view_event(f"{index:02d}", f"h{index % 13:02d}.shop.example")
        for index in range(30)
        for _ in range(1 + index // 25)
    ]
    catalog.publish_discovery(table(spark, "raw_events", events), "shop", folder)

    limited_df = catalog.publish_work_list(
        spark, folder, ["unseen.shop.example"], limit=2
    )
    assert collect_sorted_tuples(limited_df, "queue_position", "primary_url") == [
        (1, "https://unseen.shop.example/catalog/product/view/id/25"),
        (2, "https://unseen.shop.example/catalog/product/view/id/26"),
    ]

    _write_crawl_log(
        spark,
        folder,
        {"product_id": "00", "success": "True"},
        {"product_id": "00", "success": "False", "error": "http_503"},
        {"product_id": "01", "success": "False", "error": "not_found"},
        {"product_id": "02", "success": "False", "error": "not_product_page"},
        {"product_id": "3", "success": "True"},
    )
    work_list_df = catalog.publish_work_list(
        spark, folder, ["unseen.shop.example", "h12.shop.example", "h00.shop.example"]
    )
    expected_queue = [f"{index:02d}" for index in [*range(25, 30), *range(2, 25)]]
    assert collect_sorted_tuples(work_list_df, "queue_position", "product_id") == list(
        enumerate(expected_queue, start=1)
    )
    assert Counter(
        url[8:11] for url, in collect_sorted_tuples(work_list_df, "primary_url")
    ) == {"h12": 14, "h00": 14}
    assert {
        url[8:11] for url, in collect_sorted_tuples(work_list_df, "fallback_url")
    } == {f"h{index:02d}" for index in range(1, 11)}


@pytest.fixture
def stocked(spark, folder):
    catalog_table(spark, folder.catalog).replace(
        table(
            spark,
            "product_catalog",
            [
                {
                    "product_id": "1",
                    "success": False,
                    "error": "old",
                    "sku": "old",
                    "crawled_at": "2099",
                    "_source_file": "old.csv",
                },
                {"product_id": "9", "product_name": "Kept", "price": 9.0},
            ],
        )
    )
    _write_crawl_log(
        spark,
        folder,
        {
            "product_id": "1",
            "success": "False",
            "http_status": "503",
            "product_name": "",
        },
        {
            "product_id": "1",
            "success": "True",
            "http_status": "200",
            "product_name": "First",
            "price": "1,5",
            "crawled_at": "1",
        },
        {
            "product_id": "1",
            "success": "True",
            "product_name": ' "New",\n',
            "price": "2.5",
            "crawled_at": "2",
        },
        {
            "product_id": "1",
            "success": "True",
            "product_name": "Tied",
            "crawled_at": "2",
        },
        {
            "product_id": "01",
            "success": "False",
            "http_status": "404",
            "error": "not_found",
        },
        {"product_id": "2", "success": "True", "product_name": "Two"},
        {"product_id": "", "success": "True", "product_name": "No id"},
    )
    return folder


COLUMNS = (
    "product_id",
    "success",
    "http_status",
    "error",
    "product_name",
    "sku",
    "price",
    "_source_file",
    "change",
)


def test_load_catalog_upserts_full_rows(spark, stocked):
    loaded_df = catalog.load_catalog(
        spark, stocked.crawl_log, stocked.catalog, LOADED_AT
    )
    assert collect_sorted_tuples(loaded_df, *COLUMNS) == [
        (
            "01",
            False,
            404,
            "not_found",
            None,
            None,
            None,
            "products_raw.csv",
            "inserted",
        ),
        ("1", True, 200, None, "First", None, None, "products_raw.csv", "updated"),
        ("2", True, None, None, "Two", None, None, "products_raw.csv", "inserted"),
        ("9", None, None, None, "Kept", None, 9.0, None, "kept"),
    ]
    assert set(collect_sorted_tuples(loaded_df, "_loaded_at")) == {
        (None,),
        (datetime(2021, 2, 1),),
    }
    catalog.load_catalog(spark, stocked.crawl_log, stocked.catalog, LOADED_AT)
    assert_same_rows(
        catalog_table(spark, stocked.catalog).read(), loaded_df.drop("change")
    )


def test_merge_crawls_overwrites_only_crawled_columns(spark, stocked):
    merged_df = catalog.merge_crawls(spark, stocked)
    assert collect_sorted_tuples(merged_df, *COLUMNS) == [
        ("1", False, None, "old", ' "New",\n', None, 2.5, "old.csv", "updated"),
        ("2", None, None, None, "Two", None, None, None, "inserted"),
        ("9", None, None, None, "Kept", None, 9.0, None, "kept"),
    ]
    catalog.merge_crawls(spark, stocked)
    assert_same_rows(
        catalog_table(spark, stocked.catalog).read(), merged_df.drop("change")
    )


def test_update_catalog_applies_responses_only_to_pending_products(spark, stocked):
    events_df = table(
        spark,
        "raw_events",
        [
            _make_view_event(product_id, "a.shop.example")
            for product_id in ("01", "2", "3", "4", "5", "9")
        ],
    )
    responses_df = table(
        spark,
        "crawl_responses",
        [
            make_crawl_response(1, "01", "Revived"),
            make_crawl_response(2, "2", "Renamed"),
            make_crawl_response(3, "3", None, http_status=503),
            make_crawl_response(5, "3", "Later"),
            make_crawl_response(4, "3", "Three"),
            make_crawl_response(6, "4", None, http_status=404),
            make_crawl_response(7, "5", None),
            make_crawl_response(8, "undiscovered", "Stray"),
        ],
    )
    report, rerun_report = (
        collect_sorted_tuples(
            catalog.update_catalog(
                events_df, responses_df, "shop", stocked, "crawl_2"
            ).drop("event_count", "category")
        )
        for _ in range(2)
    )
    assert (
        report
        == rerun_report
        == [
            ("01", "not_found", 0, "not_found", None),
            ("2", "crawled", 0, "crawled", "Two"),
            ("3", "pending", 3, "crawled", "Three"),
            ("4", "pending", 1, "not_found", None),
            ("5", "pending", 1, "pending", None),
            ("9", "pending", 0, "pending", "Kept"),
        ]
    )


def test_log_responses_is_idempotent(spark, data_dir, folder):
    for _ in range(2):
        catalog.log_responses(
            InputTables(spark, data_dir)["crawl_responses"], folder.crawl_log, "crawl_1"
        )
    expected = map(
        brute_force.log_record, read_parquet_rows(data_dir, "crawl_responses")
    )
    assert_same_rows(read_crawl_log(spark, folder.crawl_log).drop("log_seq"), expected)


@pytest.mark.parametrize("scale, allowed_gap", [("sf0.01", 25), ("sf0.1", 5)])
def test_category_model_accuracy_is_comparable_to_first_word_baseline(
    spark, data_dir, scale, allowed_gap
):
    rows = collect_records(
        catalog.infer_category_from_name(spark, data_dir.removesuffix("sf0.01") + scale)
    )
    counts_by_first_word = defaultdict(Counter)
    overall_counts = Counter()
    for row in rows:
        is_held_out = brute_force.salted_hash(row["product_id"], "")[0] in "0123"
        assert row["data_split"] == (
            "unlabelled"
            if row["known_group"] is None
            else "test" if is_held_out else "train"
        )
        if row["data_split"] == "train":
            counts_by_first_word[row["product_name"].lower().split()[0]][
                row["known_group"]
            ] += 1
            overall_counts[row["known_group"]] += 1
    assert {row["predicted_group"] for row in rows} <= set(overall_counts)

    def predict_baseline(product_name: str) -> str:
        counts = counts_by_first_word.get(
            product_name.lower().split()[0], overall_counts
        )
        return min(counts, key=lambda group: (-counts[group], group))

    test_rows = [row for row in rows if row["data_split"] == "test"]
    model_correct = sum(
        row["predicted_group"] == row["known_group"] for row in test_rows
    )
    baseline_correct = sum(
        predict_baseline(row["product_name"]) == row["known_group"] for row in test_rows
    )
    print(
        f"{scale}: model {model_correct}, rule {baseline_correct} of {len(test_rows)}"
    )
    assert 100 * (baseline_correct - model_correct) / len(test_rows) <= allowed_gap


def test_category_model_handles_unseen_names_and_empty_training_set(spark):
    train_df = create_local_dataframe(
        spark,
        [("Band One", "Rings"), ("Band Two", "Rings"), ("Hoop Three", "Earrings")],
        "product_name string, known_group string",
    )
    names_df = create_local_dataframe(
        spark, [("HOOP Four",), ("💍",)], "product_name string"
    )
    assert collect_sorted_tuples(
        CategoryModel.fit(train_df).predict(names_df), "predicted_group"
    ) == [("Earrings",), ("Rings",)]
    assert collect_sorted_tuples(
        CategoryModel.fit(train_df.limit(0)).predict(names_df), "predicted_group"
    ) == [(None,), (None,)]


def test_infers_category_only_for_named_uncategorized_products(spark, tmp_path):
    for name, df in shop.sources(spark).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    repaired_df = sales.sales_by_repaired_category(spark, str(tmp_path))
    assert collect_sorted_tuples(
        repaired_df, "category_group_name", "is_inferred", "revenue_usd", "line_count"
    ) == [
        ("Rings", False, Decimal("2716.03"), 2),
        ("Rings", True, Decimal("3.02"), 1),
        ("Unknown", False, 11, 1),
    ]
