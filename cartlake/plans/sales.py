"""Sales reports for the dashboard.

On a built warehouse, reports read the materialized mart. On raw tables they return the same results, but join
only the attributes that they group by.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import sales
from cartlake.operators.category_model import CategoryModel, label_products
from cartlake.operators.dimensions import with_product_details
from cartlake.operators.facts import attach_geo
from cartlake.operators.joins import lookup
from cartlake.operators.mart import attach_dimension
from cartlake.plans import demo
from cartlake.plans.models import Models
from cartlake.plans.published import Warehouse
from cartlake.session import materialize

_MART = "mart_sales"


def _load_models(
    spark: SparkSession, data_dir: str, stored: str, reused: Collection[str] = ()
) -> Models:
    """Load the models for ``data_dir``, reading the mart and the ``stored`` model from storage if already built."""
    # Reports expose no hashed columns, so the results do not depend on the salt.
    built_models = Warehouse(spark, data_dir).models({_MART, stored})
    return Models.over(
        spark,
        data_dir,
        demo.SALT,
        () if _MART in built_models else reused,
        built_models,
    )


def _attach_location(lines: DataFrame, models: Models) -> DataFrame:
    return attach_geo(lines, models.stg_ip_locations)


def _attach_country_name(lines: DataFrame, models: Models) -> DataFrame:
    return attach_dimension(_attach_location(lines, models), "geo", models.dim_geo)


def _attach_product(lines: DataFrame, models: Models) -> DataFrame:
    return with_product_details(lines, models.stg_products)


def _store(lines: DataFrame, models: Models) -> DataFrame:
    return attach_dimension(lines, "store", models.dim_store)


def _load_mart(
    spark: SparkSession,
    data_dir: str,
    *lookups: Callable[[DataFrame, Models], DataFrame],
    reused: Collection[str] = ()
) -> DataFrame:
    models = _load_models(spark, data_dir, _MART, reused)
    if _MART in models.built:
        return models.mart_sales
    lines = models.sales_lines
    for apply_lookup in lookups:
        lines = apply_lookup(lines, models)
    return lines


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall KPIs: revenue and counts of orders, customers, lines, and lines without a USD amount."""
    return sales.sales_kpis(_load_mart(spark, data_dir))


def revenue_by_month_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month and currency, in local currency and in USD."""
    return sales.revenue_by_month_currency(_load_mart(spark, data_dir))


def sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by UTC day."""
    return sales.sales_by(
        _load_mart(spark, data_dir),
        ["order_date", "year_month", "week_of_year", "is_weekend"],
    )


def sales_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of week and UTC hour."""
    return sales.sales_by(
        _load_mart(spark, data_dir), ["day_of_week", "day_name", "order_hour_utc"]
    )


def sales_by_customer_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer type (registered or guest), device type and bot flag."""
    return sales.sales_by(
        _load_mart(spark, data_dir), ["customer_type", "device_type", "is_bot"]
    )


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the customer's country, region and city."""
    return sales.sales_by_geography(_load_mart(spark, data_dir, _attach_location))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product, ranked by revenue within each category group."""
    return sales.sales_by_product(_load_mart(spark, data_dir, _attach_product))


def sales_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country and category group."""
    return sales.sales_by(
        _load_mart(spark, data_dir, _attach_country_name, _attach_product),
        ["country_name", "category_group_name"],
    )


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store, including the count of orders from outside the store's market."""
    return sales.sales_by_store(
        _load_mart(
            spark, data_dir, _attach_location, _store, reused=["stg_checkout_orders"]
        )
    )


def sales_by_alloy_diamond(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by alloy and diamond option.

    These columns exist only in staging, so a materialized mart is joined back to ``stg_order_lines``.
    """
    models = _load_models(spark, data_dir, "stg_order_lines")
    join_keys = ["order_id", "line_number"]
    if _MART in models.built:
        lines = lookup(
            models.mart_sales,
            models.stg_order_lines.select(*join_keys, "alloy_name", "diamond_name"),
            join_keys,
        )
    else:
        lines = models.sales_lines
    return sales.sales_by(
        lines, ["alloy_name", "diamond_name"], ["quantity", *sales.KPIS]
    )


def uncategorized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down sales in the Unknown category group by cause, to show whether more crawling or a repair would help."""
    return sales.uncategorized_sales(
        _load_mart(spark, data_dir),
        _load_models(spark, data_dir, "stg_products").stg_products,
    )


def sales_by_repaired_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category group, using product names to impute groups missing from the crawl."""
    products = materialize(_load_models(spark, data_dir, "stg_products").stg_products)
    labeled = label_products(products)
    predictions = CategoryModel.fit(labeled.filter("known_group IS NOT NULL")).predict(
        labeled.filter("known_group IS NULL")
    )
    return sales.sales_by_repaired_category(
        _load_mart(spark, data_dir), products, predictions
    )
