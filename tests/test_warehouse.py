from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cartlake.operators import audit, sales, staging, suites
from cartlake.operators.facts import revalue_lines
from cartlake.operators.mart import MART_COLUMNS
from cartlake.plans import demo, quality, warehouse
from cartlake.plans import sales as reports
from cartlake.plans.models import LAYER_OF, Models
from cartlake.plans.published import Warehouse
from cartlake.session import materialize
from cartlake.sources.handoff import write_handoff
from cartlake.sources.schemas import LOOKUPS
from cartlake.sources.tables import create_local_dataframe
from tests import shop
from tests.shop import make_checkout_event, make_cart_item
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_records,
    table,
    collect_sorted_tuples,
)


def _refresh_warehouse(spark, root, namespace="tiny", rate_feed=None, **overrides):
    sources = shop.sources(spark, **overrides)
    lookup_paths = {name: f"{root}/{name}.csv" for name in LOOKUPS}
    for name, path in lookup_paths.items():
        write_handoff(sources[name], path)
    return warehouse.refresh_warehouse(
        sources, lookup_paths, f"{root}/warehouse", shop.SALT, namespace, rate_feed
    )


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("shop")


@pytest.fixture(scope="module")
def build(spark, root):
    """Build the sample shop's warehouse, overwriting an earlier build that had no events."""
    empty_build = _refresh_warehouse(spark, root, raw_events=[])
    assert collect_sorted_tuples(
        sales.sales_kpis(spark.table("tiny_mart.mart_sales"))
    ) == [(None, 0, 0, 0, 0)]
    assert (
        empty_build.models.dim_date.count(),
        empty_build.models.fact_exchange_rate_usd.count(),
    ) == (1, 0)
    return _refresh_warehouse(spark, root)


def test_sales_mart_has_expected_rows_and_kpis(spark, build):
    columns = "order_id line_number unit_price_local line_amount_usd country_name category_group_name customer_type"
    assert collect_sorted_tuples(
        spark.table("tiny_mart.mart_sales"), *columns.split()
    ) == [
        (
            "100",
            1,
            Decimal("1234.56"),
            Decimal("2716.03"),
            "Germany",
            "Rings",
            "Registered",
        ),
        (
            "100",
            2,
            Decimal("10.00"),
            Decimal("11.00"),
            "Germany",
            "Unknown",
            "Registered",
        ),
        ("101", 1, Decimal("1.01"), Decimal("3.02"), "Unknown", "Unknown", "Guest"),
        ("101", 2, None, None, "Unknown", "Rings", "Guest"),
    ]
    assert collect_sorted_tuples(sales.sales_kpis(build.models.mart_sales)) == [
        (Decimal("2730.05"), 2, 2, 4, 1)
    ]


@pytest.mark.parametrize(
    "report",
    [
        reports.sales_by_geography,
        reports.sales_by_product,
        reports.sales_by_store,
        reports.uncategorized_sales,
        reports.sales_by_repaired_category,
        reports.sales_by_alloy_diamond,
        quality.quality_report,
    ],
)
def test_reports_from_warehouse_match_reports_from_raw_sources(
    spark, build, root, report
):
    for name, df in shop.sources(spark).items():
        pq.write_table(df.toArrow(), root / f"{name}.parquet")
    assert_same_rows(report(spark, str(root / "warehouse")), report(spark, str(root)))


def test_every_model_is_published_in_its_layer(spark, build):
    row_counts = dict(collect_sorted_tuples(build.summary(), "model_name", "row_count"))
    assert [row_counts[name] for name in LAYER_OF] == [
        3,
        4,
        3,
        2,
        2,
        367,
        4,
        4,
        2,
        3,
        2,
        3,
        732,
        4,
        4,
    ]
    for name, layer in LAYER_OF.items():
        assert spark.table(f"tiny_{layer}.{name}").count() == row_counts[name]
        assert spark.catalog.getTable(f"tiny_{layer}.{name}").tableType == (
            "VIEW" if layer == "staging" else "EXTERNAL"
        )
    assert spark.table("tiny_staging.stg_checkout_orders").columns == list(
        staging.ORDER_COLUMNS
    )


def test_stored_files_contain_no_pii(build, root):
    stored_text = "".join(
        str(pq.ParquetFile(file).read().to_pylist())
        for file in root.glob("warehouse/**/*.parquet")
    ).lower()
    assert "germany" in stored_text
    assert not [
        value
        for value in ("account-1", "device-1", "11.0.0.1", "ann@mail", shop.SALT)
        if value in stored_text
    ]


def test_unparseable_price_only_warns(build):
    assert not build.tests.has_errors
    assert build.tests.report.count() == 68
    assert collect_sorted_tuples(build.tests.report.filter("status != 'pass'")) == [
        ("fact_sales_order_detail", "line_amount_usd", "not_null", 1, "warn"),
        ("stg_order_lines", "unit_price_local", "not_null", 1, "warn"),
    ]


def test_every_data_test_can_fail_and_counts_failing_rows(build):
    """Corrupt each table with duplicate rows, an all-null row, and a row of invalid values."""
    corrupted_tables = {}
    for index, name in enumerate([*LAYER_OF, *LOOKUPS]):
        df = build.models[name].drop("cart")
        invalid_values = {
            "string": f"misfit {index}",
            "long": -100 - index,
            "decimal": Decimal(-1 - index),
        }
        invalid_rows = [
            [None] * len(df.columns),
            [invalid_values.get(field.dataType.typeName()) for field in df.schema],
        ]
        duplicated_rows = df.collect() * (3 if name == "stg_order_lines" else 2)
        corrupted_tables[name] = create_local_dataframe(
            df.sparkSession, duplicated_rows + invalid_rows, df.schema
        ).coalesce(1)
    report = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            suites.quality_report(corrupted_tables, quality.ALL_CHECKS)
        )
    }
    for check in quality.ALL_CHECKS:
        assert report[check.model, check.column, check.check_type] == (
            check.offenders(corrupted_tables).count(),
            check.severity,
        )


def test_missing_exchange_rate_reports_error_but_keeps_order_lines(spark, tmp_path):
    models = Models(
        shop.sources(spark, exchange_rates=shop.TABLES["exchange_rates"][1:]),
        shop.SALT,
        lambda _, df: materialize(df),
    )
    models.build(LAYER_OF)
    result = quality.run_data_tests(models, str(tmp_path))
    assert result.has_errors
    assert collect_sorted_tuples(
        result.report.filter("status = 'error'"),
        "model_name",
        "column_name",
        "failures",
    ) == [
        ("fact_sales_order_detail", "currency_key", 2),
        ("stg_order_lines", "currency_code", 2),
    ]
    eur_lines = models.mart_sales.filter("currency_code = 'EUR'")
    assert (
        collect_sorted_tuples(eur_lines, "currency_name", "line_amount_usd")
        == [(None, None)] * 2
    )


def test_corrupted_or_stale_published_warehouse_fails_data_tests(spark, tmp_path):
    _refresh_warehouse(spark, tmp_path, namespace=None)
    published = Warehouse(spark, f"{tmp_path}/warehouse")
    mart = published.table("mart_sales")
    mart.append(mart.read())
    duplicate_errors = [
        ("mart_sales", "line_amount_usd", 1),
        ("mart_sales", "sales_order_detail_key", 4),
    ]

    def collect_errors(report) -> list[tuple]:
        return collect_sorted_tuples(
            report.filter("status = 'error'"), "model_name", "column_name", "failures"
        )

    assert (
        collect_errors(quality.quality_report(spark, published.root))
        == duplicate_errors
    )
    updated_sources = shop.sources(
        spark,
        raw_events=[
            *shop.EVENTS,
            make_checkout_event("e9", "999", [make_cart_item(1, 1, "50.00")]),
        ],
    )
    result = quality.audit_warehouse(published.root, updated_sources, shop.SALT)
    assert result.has_errors and collect_errors(result.report) == [
        ("fact_sales_order_detail", "order_id", 1),
        *duplicate_errors,
    ]
    assert mart.read().count() == 8


def test_daily_rate_feed_propagates_to_mart_and_missing_rates_stay_null(
    spark, tmp_path
):
    feed_path = tmp_path / "feed.csv"
    feed_path.write_text(
        "rate_date,currency_code,usd_per_unit\n2020-04-01,eur ,1.5\n2020-04-02,EUR,1.005\n"
    )
    events = [
        make_checkout_event(
            f"e{day}", str(day), [make_cart_item(1, 1, "1,00")], "de", day * shop.DAY
        )
        for day in range(3)
    ]
    models = _refresh_warehouse(
        spark, tmp_path, None, str(feed_path), raw_events=events
    ).models
    facts = models.fact_exchange_rate_usd, models.fact_sales_order_detail
    report = sales.reconcile_daily_rates(*facts, models.mart_sales)
    assert report.count() == 2 * 366
    assert collect_sorted_tuples(report.filter("line_count > 0")) == [
        (20200401, "EUR", Decimal("1.5"), 1, 0, Decimal("1.50"), Decimal("1.50")),
        (20200402, "EUR", Decimal("1.005"), 1, 0, Decimal("1.01"), Decimal("1.01")),
        (20200403, "EUR", None, 1, 1, None, None),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        "2020-04-01,EUR,1\n2020-04-01,eur,1",
        "2020-04,EUR,1",
        "2020-02-30,EUR,1",
        ",EUR,1",
    ],
)
def test_load_rate_feed_rejects_malformed_or_duplicate_rates(spark, tmp_path, rows):
    (tmp_path / "feed.csv").write_text(
        f"rate_date,currency_code,usd_per_unit\n{rows}\n"
    )
    with pytest.raises(
        Exception, match="repeats rates|unreadable rate_date|lack a day"
    ):
        Warehouse(spark, str(tmp_path)).load_rate_feed(str(tmp_path / "feed.csv"))


def test_failed_model_is_not_retried_and_downstream_models_are_skipped(spark):
    attempted_models = []

    def store_model(name, df):
        attempted_models.append(name)
        if name == "stg_order_lines":
            raise InterruptedError
        return df

    with pytest.raises(InterruptedError):
        Models(shop.sources(spark), shop.SALT, store_model).build(LAYER_OF)
    assert sorted(attempted_models) == sorted(
        LAYER_OF.keys() - {"dim_product", "fact_sales_order_detail", "mart_sales"}
    )


def test_layer_reports_match_full_report(spark, data_dir):
    full_report = collect_sorted_tuples(quality.quality_report(spark, data_dir))
    staging_report = collect_sorted_tuples(quality.check_staging_layer(spark, data_dir))
    core_report = collect_sorted_tuples(quality.check_core_layer(spark, data_dir))
    assert (len(full_report), len(staging_report), len(core_report)) == (68, 25, 38)
    assert set(staging_report + core_report) <= set(full_report)
    failure_counts = Counter(
        collect_sorted_tuples(
            quality.failing_order_lines(spark, data_dir), "column_name", "check_type"
        )
    )
    assert failure_counts == {
        row[1:3]: row[3]
        for row in staging_report
        if row[0] == "stg_order_lines" and row[3]
    }


def test_checkout_events_are_filtered_and_deduplicated_into_orders(spark):
    cart = [make_cart_item(1, 1, "1.00")]
    events = table(
        spark,
        "raw_events",
        [
            make_checkout_event("a1", "1", cart, after=5),
            make_checkout_event("a2", " 1.00\t", [], "de", after=None),
            make_checkout_event("b2", "2", cart),
            make_checkout_event("b1", "2", cart),
            make_checkout_event("b1", "2", cart),
            make_checkout_event("c1", "", cart),
            make_checkout_event("c2", " ", cart, after=1),
            make_checkout_event("d1", None, cart),
            make_checkout_event("d2", "3", cart, current_url="/success"),
            make_checkout_event("e1", "4", cart, "dev12"),
            make_checkout_event("e2", "4", cart, current_url="http://shop.local:80"),
            make_checkout_event("e3", "4", {"product_id": 1}, "devices", after=9),
            make_checkout_event("f1", "5", cart, collection="Checkout_Success"),
        ],
    )
    assert collect_sorted_tuples(
        audit.audit_checkout_events(events),
        "event_id",
        "copies",
        "outcome",
        "kept_event_id",
    ) == [
        ("a1", 1, "duplicate", "a2"),
        ("a2", 1, "no_lines", "a2"),
        ("b1", 2, "kept", "b1"),
        ("b2", 1, "duplicate", "b1"),
        ("c1", 1, "kept", "c1"),
        ("c2", 1, "duplicate", "c1"),
        ("d1", 1, "no_order_id", None),
        ("d2", 1, "no_domain", None),
        ("e1", 1, "non_production", None),
        ("e2", 1, "non_production", None),
        ("e3", 1, "no_lines", "e3"),
    ]
    orders = staging.stg_checkout_orders(events, shop.SALT)
    assert collect_sorted_tuples(orders, "order_id", "source_event_id") == [
        ("", "c1"),
        ("1", "a2"),
        ("2", "b1"),
        ("4", "e3"),
    ]


def test_malformed_cart_items_are_kept_as_order_lines(spark):
    cart = [
        None,
        "gift wrap",
        make_cart_item(7.0, 2.5, 319.0),
        make_cart_item(" 8 ", "3", {"net": "9"}),
        make_cart_item([9], "many", "2,00"),
    ]
    lines = Models(
        shop.sources(spark, raw_events=[make_checkout_event("e", "1", cart)]), shop.SALT
    ).stg_order_lines
    assert collect_sorted_tuples(
        lines,
        "line_number",
        "product_id",
        "order_qty",
        "price_raw",
        "line_amount_local",
    ) == [
        (1, None, None, None, None),
        (2, None, None, None, None),
        (3, "7", 3, "319.0", 957),
        (4, " 8 ", 3, None, None),
        (5, None, None, "2,00", None),
    ]


def test_daily_rates_are_not_forward_filled(spark):
    events = [
        make_checkout_event(
            f"e{index}", str(index), [make_cart_item(1, 1, "0.05")], after=offset
        )
        for index, offset in enumerate([0, shop.DAY, None])
    ]
    lines = Models(shop.sources(spark, raw_events=events), shop.SALT).stg_order_lines
    daily_rates = create_local_dataframe(
        spark,
        [(20200401, "USD", Decimal("0.5")), (20200402, "EUR", Decimal(2))],
        "date_key long, currency_code string, exchange_rate_to_usd decimal(18,9)",
    )
    assert collect_sorted_tuples(
        revalue_lines(lines, daily_rates), "order_id", "line_amount_usd"
    ) == [("0", Decimal("0.03")), ("1", None), ("2", None)]


def test_mart_matches_sales_lines_and_is_partitioned_and_sorted(
    spark, data_dir, tmp_path
):
    mart = warehouse.mart_sales(spark, data_dir, target=str(tmp_path))
    sales_lines = Models.over(spark, data_dir, demo.SALT).sales_lines
    common_columns = [
        name
        for name in MART_COLUMNS
        if name in sales_lines.columns and name != "store_domain"
    ]
    assert_same_rows(sales_lines.select(common_columns), mart.select(common_columns))

    months = set()
    for file in tmp_path.glob("mart/mart_sales/*/*/*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        sort_keys = [
            (row["country_name"] or "", row["category_group_name"]) for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert {f"order_month={row['year_month'].lower()}" for row in rows} == {
            file.parent.name
        }
        months.add(rows[0]["year_month"])
    assert months == {row["year_month"] for row in collect_records(mart)}


def test_orders_use_predicate_pushdown_and_partial_deduplication_before_shuffle(
    spark, small_data_dir
):
    models = Models.over(spark, small_data_dir, demo.SALT)
    plan = get_executed_plan(models.dim_customer)
    assert "EqualTo(collection,checkout_success)" in plan
    assert "row_number(), 1, Partial" in plan
    assert "payload" not in plan
    plan = get_executed_plan(models.fact_sales_order_detail)
    assert not [
        operator
        for operator in ("Python", "NestedLoop", "Cartesian")
        if operator in plan
    ]
