"""Data quality tests for the warehouse."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.categories import CATEGORY_GROUPS
from cartlake.functions.devices import DEVICE_TYPES
from cartlake.operators import checks, suites
from cartlake.operators.dimensions import UNKNOWN_MEMBERS
from cartlake.operators.suites import (
    Check,
    accepted_range,
    accepted_values,
    not_null,
    primary_key,
    relationship,
    unique_combination,
)
from cartlake.plans import demo
from cartlake.plans.models import LAYER_OF, LAYERS, Models, make_scratch_store
from cartlake.plans.published import Warehouse
from cartlake.session import new_folder
from cartlake.sources.tables import StoredTable

log = logging.getLogger(__name__)

_LINES = "stg_order_lines"
_RATE_FACT = "fact_exchange_rate_usd"
_SALES_FACT = "fact_sales_order_detail"
_MART = "mart_sales"

STAGING_CHECKS = (
    *primary_key("store_currency", "store_domain"),
    *primary_key("exchange_rates", "currency_code"),
    *primary_key("stg_checkout_orders", "order_id"),
    not_null("stg_checkout_orders", "order_time"),
    not_null("stg_checkout_orders", "store_domain"),
    unique_combination(_LINES, "order_id", "line_number"),
    not_null(_LINES, "product_id"),
    not_null(_LINES, "order_qty"),
    accepted_range(_LINES, "order_qty", 1),
    not_null(_LINES, "unit_price_local", severity="warn"),
    accepted_range(_LINES, "unit_price_local", 0),
    not_null(_LINES, "currency_code"),
    relationship(_LINES, "currency_code", "stg_exchange_rates"),
    *primary_key("stg_products", "product_id"),
    accepted_values("stg_products", "category_group_name", CATEGORY_GROUPS),
    *primary_key("stg_ip_locations", "ip_hash"),
    *primary_key("stg_exchange_rates", "currency_code"),
    not_null("stg_exchange_rates", "usd_per_unit"),
    accepted_range("stg_exchange_rates", "usd_per_unit", 0, inclusive=False),
)

CORE_CHECKS = (
    *(
        check
        for name in UNKNOWN_MEMBERS
        for check in primary_key(f"dim_{name}", f"{name}_key")
    ),
    accepted_values("dim_geo", "geo_level", ("city", "region", "country", "unknown")),
    accepted_values("dim_product", "category_group_name", CATEGORY_GROUPS),
    accepted_values("dim_device", "device_type", DEVICE_TYPES),
    accepted_values(
        "dim_customer", "customer_type", ("Registered", "Guest", "Unknown")
    ),
    *primary_key(_RATE_FACT, "exchange_rate_key"),
    unique_combination(_RATE_FACT, "date_key", "currency_key"),
    relationship(_RATE_FACT, "date_key", "dim_date"),
    relationship(_RATE_FACT, "currency_key", "dim_currency"),
    not_null(_RATE_FACT, "exchange_rate_to_usd"),
    accepted_range(_RATE_FACT, "exchange_rate_to_usd", 0, inclusive=False),
    *primary_key(_SALES_FACT, "sales_order_detail_key"),
    *(
        relationship(_SALES_FACT, f"{name}_key", f"dim_{name}")
        for name in UNKNOWN_MEMBERS
    ),
    not_null(_SALES_FACT, "order_qty"),
    accepted_range(_SALES_FACT, "order_qty", 1),
    accepted_range(_SALES_FACT, "line_amount_local", 0),
    not_null(_SALES_FACT, "line_amount_usd", severity="warn"),
)

ALL_CHECKS = (
    *STAGING_CHECKS,
    *CORE_CHECKS,
    *primary_key(_MART, "sales_order_detail_key"),
    Check(
        _LINES,
        "currency_code",
        "custom",
        lambda tables: checks.check_domain_currency(tables[_LINES]),
    ),
    Check(
        _SALES_FACT,
        "order_id",
        "custom",
        lambda tables: checks.reconcile_counts(tables[_SALES_FACT], tables[_LINES]),
    ),
    Check(
        _MART,
        "line_amount_usd",
        "custom",
        lambda tables: checks.reconcile_sums(
            tables[_MART], tables[_SALES_FACT], "line_amount_usd"
        ),
    ),
)


@dataclass(frozen=True)
class QualityResult:
    report: DataFrame
    has_errors: bool


def run_data_tests(models: Models, target: str) -> QualityResult:
    """Run all data tests on the built models, write the report to ``target`` and log any failures."""
    results = suites.quality_report(models, ALL_CHECKS)
    report = StoredTable(results.sparkSession, target).replace(results)
    failed_checks = report.filter("status != 'pass'").collect()
    for row in failed_checks:
        log.info(
            "%s: %s of %s.%s, %d failures",
            row.status,
            row.check_type,
            row.model_name,
            row.column_name,
            row.failures,
        )
    log.info(
        "%d of %d data tests passed",
        len(ALL_CHECKS) - len(failed_checks),
        len(ALL_CHECKS),
    )
    return QualityResult(report, any(row.status == "error" for row in failed_checks))


def audit_warehouse(
    root: str, sources: Mapping[str, DataFrame], salt: str, target: str | None = None
) -> QualityResult:
    """Test a published warehouse without rebuilding its tables, and write the report.

    Staging models are recomputed from the raw tables and lookups in ``sources`` to detect a stale fact table.
    """
    warehouse = Warehouse(sources["raw_events"].sparkSession, root)
    published_models = {
        name: warehouse.table(name).read()
        for name in (*LAYERS["core"], *LAYERS["mart"])
    }
    models = Models(
        sources,
        salt,
        make_scratch_store(["stg_checkout_orders", _LINES]),
        published_models,
    )
    return run_data_tests(models, target or warehouse.test_report)


def _load_models_under_test(
    spark: SparkSession, data_dir: str, salt: str, reused: Collection[str] = ()
) -> Models:
    """Load the models stored in ``data_dir`` and derive any missing ones from the raw tables."""
    return Models.over(
        spark, data_dir, salt, reused, Warehouse(spark, data_dir).models()
    )


def quality_report(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Return each data test's failure count and status for a stored warehouse or one built in scratch space."""
    models = _load_models_under_test(spark, data_dir, salt, reused=LAYER_OF)
    return run_data_tests(models, target or new_folder(spark, "quality_report")).report


def check_staging_layer(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT
) -> DataFrame:
    """Run the data tests for the staging models and lookup tables."""
    return suites.quality_report(
        _load_models_under_test(spark, data_dir, salt, reused=["stg_checkout_orders"]),
        STAGING_CHECKS,
    )


def check_core_layer(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT
) -> DataFrame:
    """Run the data tests for the dimension and fact tables."""
    models = _load_models_under_test(
        spark,
        data_dir,
        salt,
        reused=("stg_checkout_orders", "stg_ip_locations", _LINES),
    )
    return suites.quality_report(models, CORE_CHECKS)


def failing_order_lines(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT
) -> DataFrame:
    """Return the order lines that fail a data test, with their source event IDs."""
    id_columns = ["order_id", "line_number", "source_event_id"]
    return suites.failing_rows(
        _load_models_under_test(spark, data_dir, salt),
        STAGING_CHECKS,
        _LINES,
        id_columns,
    )


def domains_without_currency(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT
) -> DataFrame:
    """Return the store domains that have orders but are missing from the currency lookup."""
    return checks.check_domain_currency(
        Models.over(spark, data_dir, salt).stg_order_lines
    )
