"""End-to-end CLI tests, from source files to the sales mart."""

import csv
import json
from decimal import Decimal

import pytest

from cartlake import cli
from cartlake.functions.addresses import get_cidr_bounds
from cartlake.plans.catalog import catalog_table
from cartlake.plans.incremental import IncrementalFact
from cartlake.plans.published import Warehouse
from cartlake.sources.raw_layer import RawLayer
from cartlake.sources.schemas import LOOKUPS, SCHEMAS
from cartlake.sources.tables import StoredTable
from tests import shop
from tests.support import settings, table, collect_sorted_tuples, write_gzip

EXPECTED_REVENUE = Decimal("2730.05")


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write the synthetic shop data as a document dump, lookup CSV files and Parquet tables."""
    root = tmp_path_factory.mktemp("inputs")
    documents = [
        {"_id": {"$oid": event["event_id"]}, **event, **json.loads(event["payload"])}
        for event in shop.EVENTS
    ]
    write_gzip(root / "events.jsonl.gz", *documents)
    tables = {
        **shop.TABLES,
        "source_documents": [
            {
                "doc_id": document["event_id"],
                "collection_name": "summary",
                "doc_json": json.dumps(document),
            }
            for document in documents
        ],
        "ip_ranges": [
            dict(
                zip(("ip_from", "ip_to"), get_cidr_bounds("11.0.0.0/8")),
                country_code="FR",
                country_name="France",
            )
        ],
        "crawl_responses": [
            shop.make_crawl_response(1, "1", "Band"),
            shop.make_crawl_response(2, "2", None, http_status=404),
        ],
    }
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    for name in LOOKUPS:
        with (root / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [SCHEMAS[name].names, *(row.values() for row in shop.TABLES[name])]
            )
    return root


@pytest.fixture
def run(spark):
    with settings(spark, {cli.SALT_CONFIG_KEY: shop.SALT}):
        yield lambda command: cli.main(command.split(), spark)


def test_run_all_builds_mart_and_is_idempotent(spark, inputs, run, tmp_path):
    results = []
    for _ in range(2):
        assert (
            run(
                f"run-all --data {inputs} --lookups {inputs} --target {tmp_path} --run-id first"
            )
            == 0
        )
        raw_tables = RawLayer(spark, f"{tmp_path}/warehouse/raw").tables()
        assert [df.count() for df in raw_tables.values()] == [6, 2, 2]
        mart_df = Warehouse(spark, f"{tmp_path}/warehouse").table("mart_sales").read()
        results.append(collect_sorted_tuples(mart_df))
    assert results[0] == results[1]
    assert collect_sorted_tuples(
        mart_df, "country_name", "product_name", "line_amount_usd"
    ) == [
        ("France", "Band", Decimal("2716.03")),
        ("France", "Unknown", Decimal("11.00")),
        ("Unknown", "Band", None),
        ("Unknown", "Unknown", Decimal("3.02")),
    ]


def test_commands_accept_loaded_warehouse_as_data_dir(
    spark, inputs, run, tmp_path, capsys
):
    dump = f"summary={inputs}/events.jsonl.gz"
    warehouse = tmp_path / "warehouse"
    run(f"archive --dump {dump} --target {tmp_path}/archive --part-size 4")
    assert len(list(tmp_path.glob("archive/raw/summary/*/*.jsonl.gz"))) == 2
    run(
        f"land --dump {dump} --landing {tmp_path}/bucket --warehouse {warehouse} --run-id first"
    )
    run(f"load --landing {tmp_path}/bucket --bucket bucket --warehouse {warehouse}")
    run(
        f"ingest --landing {tmp_path}/bucket --bucket bucket --warehouse {warehouse} --checkpoint {tmp_path}/progress"
    )
    assert RawLayer(spark, f"{warehouse}/raw").read("events").count() == 6

    assert (
        run(f"build --data {warehouse} --lookups {inputs} --warehouse {warehouse}") == 0
    )
    run(f"increment --data {warehouse} --target {tmp_path}/fact")
    assert IncrementalFact(spark, f"{tmp_path}/fact").read().count() == 4
    assert run(f"audit --data {warehouse} --warehouse {warehouse}") == 0
    run(f"update --data {warehouse} --warehouse {tmp_path}/current")
    for warehouse_dir in (warehouse, tmp_path / "current"):
        capsys.readouterr()
        run(f"report sales_kpis --data {warehouse_dir}")
        assert str(EXPECTED_REVENUE) in capsys.readouterr().out
    run(f"pseudonymize --data {warehouse} --target {tmp_path}/shared")
    run(f"import-dump --dump {dump} --target {tmp_path}/store")
    for table_dir in ("shared/events", "store/collection-summary"):
        assert StoredTable(spark, f"{tmp_path}/{table_dir}").read().count() == 6
    run(f"report raw_table_catalog --data {warehouse} --output {tmp_path}/tables")
    assert set(
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/tables"), "table_name", "row_count"
        )
    ) == {
        ("raw_events", 6),
        ("raw_ip_locations", 0),
        ("raw_products", 0),
    }


def test_catalog_jobs_consume_upstream_outputs(spark, inputs, run, tmp_path):
    for command in (
        f"discover --data {inputs} --brand shop",
        f"log-crawl --data {inputs} --run-id first",
        "plan-crawl --hosts us.shop.example",
        "merge-catalog",
        "load-catalog",
        f"refresh-catalog --data {inputs} --brand shop --run-id second",
    ):
        assert run(f"{command} --catalog {tmp_path}") == 0
    work_list = "".join(
        part_file.read_text() for part_file in tmp_path.glob("work_list.csv/*/*.csv")
    )
    assert [f"/id/{product_id}" in work_list for product_id in (1, 2, 3)] == [
        False,
        False,
        True,
    ]
    catalog_df = catalog_table(spark, f"{tmp_path}/product_catalog").read()
    assert collect_sorted_tuples(catalog_df, "product_id", "product_name", "error") == [
        ("1", "Band", None),
        ("2", None, "not_found"),
    ]


@pytest.mark.parametrize(
    "name, rows",
    [("orders", 3), ("revenue", 2), ("locations", 2), ("funnel", 6), ("catalog", 1)],
)
def test_streams_process_available_data_and_terminate(
    spark, inputs, run, tmp_path, name, rows
):
    source = inputs / (
        "crawl_responses.parquet" if name == "catalog" else "raw_events.parquet"
    )
    run(
        f"stream {name} --source {source} --data {inputs} --target {tmp_path}/table --checkpoint {tmp_path}/progress"
    )
    assert (
        StoredTable(spark, f"{tmp_path}/table{'/totals' * (name == 'revenue')}")
        .read()
        .count()
        == rows
    )


@pytest.mark.parametrize(
    "name, missing",
    [("stg_events", cli.SALT_CONFIG_KEY), ("storefront_hosts", "--brand")],
)
def test_missing_config_exits_instead_of_using_demo_defaults(
    spark, inputs, name, missing
):
    with pytest.raises(SystemExit, match=missing):
        cli.main(["report", name, "--data", str(inputs)], spark)


def test_report_writes_table_to_target(spark, inputs, run, tmp_path):
    run(f"report dim_currency --data {inputs} --target {tmp_path}")
    assert Warehouse(spark, str(tmp_path)).table("dim_currency").read().count() == 3
