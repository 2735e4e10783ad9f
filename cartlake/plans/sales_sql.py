"""DuckDB SQL equivalents of ``cartlake.plans.sales``, computed from the full mart."""

from cartlake.plans import sql_terms as t
from cartlake.plans.staging_sql import STG_ORDER_LINES, STG_PRODUCTS
from cartlake.plans.warehouse_sql import MART_SALES_ATTRIBUTES

_MART = f"""
SELECT m.*, coalesce(l.customer_id_hash, 'unknown') AS customer, l.alloy_name, l.diamond_name
FROM ({MART_SALES_ATTRIBUTES}) m JOIN ({STG_ORDER_LINES}) l USING (order_id, line_number)
"""

_KPIS = """
sum(line_amount_usd)::DECIMAL(28,2) AS revenue_usd, count(DISTINCT order_id) AS order_count,
count(DISTINCT customer) AS customer_count, count(*) AS line_count
"""
_QUANTITY = "sum(order_qty)::BIGINT AS quantity"


def _report(columns: str) -> str:
    return f"SELECT {columns} FROM ({_MART}) GROUP BY ALL"


SALES_KPIS = _report(f"{_KPIS}, count(*) - count(line_amount_usd) AS unconverted_lines")

REVENUE_BY_MONTH_CURRENCY = _report(f"""
    year_month, currency_code,
    (sum(line_amount_local) FILTER (currency_code IS NOT NULL))::DECIMAL(28,2) AS revenue_local, {_KPIS}
""")

SALES_DAILY_TREND = _report(
    f"order_date, year_month, week_of_year, is_weekend, {_KPIS}"
)

SALES_BY_WEEKDAY_HOUR = _report(f"day_of_week, day_name, order_hour_utc, {_KPIS}")

SALES_BY_CUSTOMER_DEVICE = _report(f"customer_type, device_type, is_bot, {_KPIS}")

SALES_BY_ALLOY_DIAMOND = _report(f"alloy_name, diamond_name, {_QUANTITY}, {_KPIS}")

SALES_BY_COUNTRY_CATEGORY = _report(f"country_name, category_group_name, {_KPIS}")

SALES_BY_STORE = _report(f"""
    store_id, store_domain, market_country_code, {_KPIS},
    count(DISTINCT order_id) FILTER (country_code != market_country_code) AS foreign_order_count
""")

SALES_BY_PRODUCT = f"""
SELECT *, row_number() OVER (
    PARTITION BY category_group_name ORDER BY revenue_usd DESC NULLS LAST, product_id NULLS FIRST
) AS revenue_rank
FROM ({_report(f"product_id, product_name, category_group_name, {_QUANTITY}, {_KPIS}")})
"""

SALES_BY_GEOGRAPHY = t.with_ctes(
    f"""
    SELECT 'city' AS geo_grain, country_code, region_name, city_name, {_KPIS} FROM mart GROUP BY 2, 3, 4
    UNION ALL SELECT 'region', country_code, region_name, NULL, {_KPIS} FROM mart GROUP BY 2, 3
    UNION ALL SELECT 'country', country_code, NULL, NULL, {_KPIS} FROM mart GROUP BY 2
    """,
    mart=_MART,
)

UNCATEGORIZED_SALES = t.with_ctes(
    f"""
    SELECT CASE WHEN product_id IS NULL THEN 'no_product_id'
                WHEN category_name IS NOT NULL THEN 'home_page_category'
                WHEN succeeded THEN 'no_category'
                WHEN tried THEN 'crawl_failed'
                ELSE 'not_crawled' END AS reason, {_KPIS}
    FROM mart LEFT JOIN crawls USING (product_id)
    WHERE category_group_name = 'Unknown'
    GROUP BY 1
    """,
    mart=_MART,
    crawls=f"SELECT product_id, true AS tried, is_crawl_success AS succeeded FROM ({STG_PRODUCTS})",
)
