"""Full and per-table refreshes of the sales warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.checks import (
    check_unique,
    reconcile_counts,
    reconcile_sums,
    assert_no_violations,
)
from cartlake.plans import demo
from cartlake.plans.models import LAYER_OF, Models
from cartlake.plans.published import SALES_CLUSTERING, Warehouse
from cartlake.plans.quality import QualityResult, run_data_tests
from cartlake.plans.reporting import log_report
from cartlake.session import new_folder, run_concurrently
from cartlake.sources.schemas import RATE_FEED


@dataclass(frozen=True)
class WarehouseBuild:
    models: Models
    tests: QualityResult

    def summary(self) -> DataFrame:
        """Return each model's row count and, where applicable, its total revenue."""
        totals = (
            self.models[name].selectExpr(
                f"'{name}' AS model_name",
                f"'{layer}' AS layer",
                "count(*) AS row_count",
                f"CAST({'sum(line_amount_usd)' if name in SALES_CLUSTERING else 'NULL'} AS decimal(28,2)) "
                "AS revenue_usd",
            )
            for name, layer in LAYER_OF.items()
        )
        return reduce(DataFrame.unionByName, totals)


def refresh_warehouse(
    raw_tables: Mapping[str, DataFrame],
    lookup_files: Mapping[str, str],
    target: str,
    salt: str,
    namespace: str | None = "shop",
    rate_feed: str | None = None,
) -> WarehouseBuild:
    """Rebuild every model under ``target`` and run the data tests. Test failures do not abort the build.

    ``raw_tables`` holds raw_events, raw_ip_locations and raw_products; ``lookup_files`` holds the CSV paths of
    ``LOOKUPS``. The staging views read data materialized by this build, so the events are scanned once
    and no view definition contains the salt. Catalog registration is skipped without a ``namespace``. ``rate_feed``
    is a CSV file of rate_date, currency_code and usd_per_unit that overrides the average exchange rates.
    """
    if not salt:
        raise ValueError("a salt is required")
    warehouse = Warehouse(raw_tables["raw_events"].sparkSession, target)
    sources = {
        name: raw_tables[name]
        for name in ("raw_events", "raw_ip_locations", "raw_products")
    }
    if rate_feed:
        sources[RATE_FEED] = warehouse.load_rate_feed(rate_feed)
    models = Models(
        {**sources, **warehouse.load_lookups(lookup_files)}, salt, warehouse.replace
    )
    models.build(LAYER_OF)
    if namespace:
        warehouse.register(namespace)
    return WarehouseBuild(models, run_data_tests(models, warehouse.test_report))


def _warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, target or new_folder(spark, "warehouse"))


def _refresh_model(
    name: str, spark: SparkSession, data_dir: str, salt: str, target: str | None
) -> DataFrame:
    return _warehouse(spark, target).replace(
        name, Models.over(spark, data_dir, salt)[name]
    )


def dim_date(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Refresh the date dimension: full calendar years from the first order to the last."""
    return _refresh_model("dim_date", spark, data_dir, salt, target)


def dim_customer(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Refresh the customer dimension: hashed account IDs and guest device IDs."""
    return _refresh_model("dim_customer", spark, data_dir, salt, target)


def dim_product(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Refresh the product dimension: every ordered product with its crawled attributes."""
    return _refresh_model("dim_product", spark, data_dir, salt, target)


def dim_geo(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Refresh the geography dimension: locations at city grain."""
    return _refresh_model("dim_geo", spark, data_dir, salt, target)


def dim_store(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Refresh the store dimension: each store's primary domain, market and currency."""
    return _refresh_model("dim_store", spark, data_dir, salt, target)


def dim_device(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Refresh the device dimension: device types and screen resolutions seen in orders."""
    return _refresh_model("dim_device", spark, data_dir, salt, target)


def dim_currency(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Refresh the currency dimension."""
    return _refresh_model("dim_currency", spark, data_dir, salt, target)


def fact_exchange_rate_usd(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Refresh the exchange rate fact table: one rate per calendar day and currency."""
    return _refresh_model("fact_exchange_rate_usd", spark, data_dir, salt, target)


def fact_sales_order_detail(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Refresh the sales fact table if its new row count reconciles with staging. Log surrogate key collisions."""
    models = Models.over(spark, data_dir, salt, reused=["stg_order_lines"])

    def validate_fact(fact: DataFrame) -> None:
        count_mismatch = reconcile_counts(fact, models.stg_order_lines)
        collisions = check_unique(fact, "sales_order_detail_key").selectExpr(
            "count(*) AS keys",
            "sum(row_count) AS lines",
            "min(sales_order_detail_key) AS smallest_key",
        )
        run_concurrently(
            spark,
            lambda: assert_no_violations(
                count_mismatch, "the fact and the staged lines differ"
            ),
            lambda: log_report("key collisions", collisions.filter("keys > 0")),
        )

    name = "fact_sales_order_detail"
    return _warehouse(spark, target).replace(name, models[name], validate_fact)


def mart_sales(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Refresh the denormalized sales mart if its new revenue total reconciles with the fact table."""
    reused = (
        "stg_checkout_orders",
        "stg_order_lines",
        "stg_products",
        "stg_ip_locations",
        "fact_sales_order_detail",
    )
    models = Models.over(spark, data_dir, salt, reused)

    def validate_revenue(mart: DataFrame) -> None:
        revenue_mismatch = reconcile_sums(
            mart, models.fact_sales_order_detail, "line_amount_usd"
        )
        assert_no_violations(
            revenue_mismatch, "the revenue of the mart and the fact differ"
        )

    return _warehouse(spark, target).replace(
        "mart_sales", models.mart_sales, validate_revenue
    )
