"""Sales dashboard metrics. Each function takes the sales mart, or any table with the required mart columns.

Order and customer counts are exact. Spark first shuffles distinct counts by the counted value, so even a
heavily skewed group is distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from cartlake.functions.categories import UNKNOWN_GROUP
from cartlake.functions.dates import date_key
from cartlake.operators.dimensions import PLACE_COLUMNS
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import number_rows

_MEASURES = {
    "revenue_usd": "sum(line_amount_usd)",
    "order_count": "count(DISTINCT order_id)",
    "customer_count": "count(DISTINCT customer_key)",
    "line_count": "count(*)",
    "quantity": "try_sum(order_qty)",
    "unconverted_lines": "count_if(line_amount_usd IS NULL)",
    # Lines with a null currency code may be in different currencies, so exclude their local amounts.
    "revenue_local": "sum(if(currency_code IS NULL, NULL, line_amount_local))",
    "foreign_order_count": "count(DISTINCT if(country_code != market_country_code, order_id, NULL))",
}
KPIS = ("revenue_usd", "order_count", "customer_count", "line_count")


def _measures(names: Sequence[str]) -> list[Column]:
    return [expr(f"{_MEASURES[name]} AS {name}") for name in names]


def sales_by(
    mart: DataFrame, dimensions: Sequence[str], measures: Sequence[str] = KPIS
) -> DataFrame:
    """Aggregate ``measures`` by ``dimensions``. All unknown customers count as a single customer."""
    return mart.groupBy(*dimensions).agg(*_measures(measures))


def sales_kpis(mart: DataFrame) -> DataFrame:
    return sales_by(mart, [], [*KPIS, "unconverted_lines"])


def revenue_by_month_currency(mart: DataFrame) -> DataFrame:
    return sales_by(mart, ["year_month", "currency_code"], ["revenue_local", *KPIS])


def sales_by_geography(mart: DataFrame) -> DataFrame:
    """Aggregate sales at country, region and city grain. Distinct customers are counted separately at each grain."""
    grain = expr(
        "CASE WHEN grouping(region_name) = 1 THEN 'country' WHEN grouping(city_name) = 1 THEN 'region' "
        "ELSE 'city' END AS geo_grain"
    )
    grouping_sets = [PLACE_COLUMNS[:depth] for depth in (1, 2, 3)]
    grouped = mart.groupingSets(grouping_sets, *PLACE_COLUMNS).agg(
        grain, *_measures(KPIS)
    )
    return grouped.select("geo_grain", *PLACE_COLUMNS, *KPIS)


def sales_by_product(mart: DataFrame) -> DataFrame:
    """Aggregate sales by product and rank by revenue within each category group."""
    totals = sales_by(
        mart, ["product_id", "product_name", "category_group_name"], ["quantity", *KPIS]
    )
    return number_rows(
        totals,
        [desc("revenue_usd"), "product_id"],
        "revenue_rank",
        ["category_group_name"],
    )


def sales_by_store(mart: DataFrame) -> DataFrame:
    """Aggregate sales by store, including the number of orders placed from outside its market."""
    return sales_by(
        mart,
        ["store_id", "store_domain", "market_country_code"],
        [*KPIS, "foreign_order_count"],
    )


def uncategorized_sales(mart: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales in the Unknown category group by ``reason``, derived from the staged ``products``."""
    crawls = products.selectExpr(
        "product_id",
        "struct(is_crawl_success, category_name, category_group_name) AS crawl",
    )
    reason = expr(f"""
        CASE WHEN product_id IS NULL THEN 'no_product_id'
             WHEN crawl IS NULL THEN 'not_crawled'
             WHEN crawl.is_crawl_success IS NOT TRUE THEN 'crawl_failed'
             WHEN crawl.category_name IS NULL THEN 'no_category'
             WHEN crawl.category_group_name = '{UNKNOWN_GROUP}' THEN 'home_page_category' END
    """)
    with_reason = lookup(mart, crawls, ["product_id"]).withColumn("reason", reason)
    return sales_by(with_reason.filter("reason IS NOT NULL"), ["reason"])


def sales_by_repaired_category(
    mart: DataFrame, products: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Aggregate sales by category group, preferring ``predicted_group`` over the group in the staged ``products``."""
    category_groups = (
        products.filter("is_crawl_success")
        .join(predictions, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(predicted_group, category_group_name) AS category_group_name",
            "predicted_group IS NOT NULL AS is_inferred",
        )
    )
    defaults = {"category_group_name": UNKNOWN_GROUP, "is_inferred": False}
    return sales_by(
        lookup(mart.drop(*defaults), category_groups, ["product_id"]).fillna(defaults),
        list(defaults),
    )


def reconcile_daily_rates(
    rates: DataFrame, fact: DataFrame, mart: DataFrame
) -> DataFrame:
    """Compare sales fact and mart revenue per day and currency, alongside the exchange rate and fact line counts."""
    group_keys = ("date_key", "currency_code")
    dated_mart = mart.withColumn("date_key", date_key("order_date"))
    return (
        rates.select(*group_keys, "exchange_rate_to_usd")
        .unionByName(
            fact.selectExpr(*group_keys, "true AS is_line", "line_amount_usd"),
            allowMissingColumns=True,
        )
        .unionByName(
            dated_mart.selectExpr(*group_keys, "line_amount_usd AS in_mart"),
            allowMissingColumns=True,
        )
        .groupBy(*group_keys)
        .agg(
            expr("max(exchange_rate_to_usd) AS exchange_rate_to_usd"),
            expr("count(is_line) AS line_count"),
            expr("count(is_line) - count(line_amount_usd) AS unconverted_lines"),
            expr("sum(line_amount_usd) AS fact_revenue_usd"),
            expr("sum(in_mart) AS mart_revenue_usd"),
        )
    )
