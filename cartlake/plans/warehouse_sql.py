"""DuckDB SQL equivalents of ``cartlake.plans.warehouse``.

Surrogate keys use a hash function that DuckDB lacks, so the ``*_ATTRIBUTES`` queries return all other columns.
"""

from cartlake.plans import sql_terms as t
from cartlake.plans.staging_sql import (
    STG_CHECKOUT_ORDERS,
    STG_EXCHANGE_RATES,
    STG_IP_LOCATIONS,
    STG_ORDER_LINES,
    STG_PRODUCTS,
)

DIM_DATE = t.with_ctes(
    """
    SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS full_date, day(d) AS day_of_month,
           isodow(d) AS day_of_week, dayname(d) AS day_name, week(d) AS week_of_year, month(d) AS month_number,
           monthname(d) AS month_name, strftime(d, '%Y-%m') AS year_month, quarter(d) AS quarter_number,
           'Q' || quarter(d) AS quarter_name, year(d) AS year, isodow(d) > 5 AS is_weekend, false AS is_unknown
    FROM days
    UNION ALL BY NAME
    SELECT -1 AS date_key, 'Unknown' AS day_name, 'Unknown' AS month_name, 'Unknown' AS year_month,
           'Unknown' AS quarter_name, false AS is_weekend, true AS is_unknown
    """,
    days=f"""
        SELECT unnest(generate_series(
            make_date(year(min(order_time)), 1, 1), make_date(year(max(order_time)), 12, 31), INTERVAL 1 DAY
        ))::DATE AS d
        FROM ({STG_CHECKOUT_ORDERS})
    """,
)

DIM_CUSTOMER_ATTRIBUTES = f"""
SELECT customer_id_hash, if(bool_or(o.is_registered), 'Registered', 'Guest') AS customer_type,
       bool_or(o.is_registered) AS is_registered
FROM ({STG_CHECKOUT_ORDERS}) o
WHERE customer_id_hash IS NOT NULL
GROUP BY customer_id_hash
UNION ALL SELECT NULL, 'Unknown', false
"""

DIM_PRODUCT_ATTRIBUTES = f"""
SELECT DISTINCT l.product_id, coalesce(p.product_name, 'Unknown') AS product_name, category_name,
       coalesce(p.category_group_name, 'Unknown') AS category_group_name, product_description, image_url,
       representative_url, representative_host, (p.product_id IS NOT NULL)::BIGINT AS source_url_count,
       l.product_id IS NULL AS is_unknown
FROM (SELECT product_id FROM ({STG_ORDER_LINES}) UNION SELECT NULL) l
LEFT JOIN ({STG_PRODUCTS}) p ON p.product_id = l.product_id AND p.is_crawl_success
"""

DIM_GEO_ATTRIBUTES = f"""
SELECT country_code, first(l.country_name ORDER BY l.country_name NULLS FIRST) AS country_name, region_name,
       city_name, if(city_name IS NULL, if(region_name IS NULL, 'country', 'region'), 'city') AS geo_level,
       false AS is_unknown
FROM ({STG_IP_LOCATIONS}) l
WHERE country_code IS NOT NULL
GROUP BY country_code, region_name, city_name
UNION ALL SELECT NULL, 'Unknown', NULL, NULL, 'unknown', true
"""

DIM_STORE_ATTRIBUTES = t.with_ctes(
    """
    SELECT store_id, store_domain, market_country_code, currency_code, false AS is_unknown
    FROM main_domains LEFT JOIN store_currency USING (store_domain)
    UNION ALL SELECT NULL, 'Unknown', NULL, NULL, true
    """,
    counts=f"SELECT store_id, store_domain AS domain, count(*) AS n FROM ({STG_CHECKOUT_ORDERS}) GROUP BY ALL",
    main_domains="""
        SELECT store_id, first(domain ORDER BY n DESC, domain) AS store_domain
        FROM counts WHERE store_id IS NOT NULL GROUP BY store_id
    """,
)

DIM_DEVICE_ATTRIBUTES = f"""
SELECT DISTINCT {t.device_type("user_agent")} AS device_type, resolution AS resolution_name,
       {t.integer("split_part(resolution, 'x', 1)")} AS screen_width,
       {t.integer("split_part(resolution, 'x', 2)")} AS screen_height,
       {t.is_bot("user_agent")} AS is_bot, false AS is_unknown
FROM ({STG_CHECKOUT_ORDERS})
UNION ALL SELECT 'Unknown', NULL, NULL, NULL, false, true
"""

DIM_CURRENCY_ATTRIBUTES = f"""
SELECT currency_code, currency_name, currency_symbol, false AS is_unknown FROM ({STG_EXCHANGE_RATES})
UNION ALL SELECT NULL, 'Unknown', NULL, true
"""

FACT_EXCHANGE_RATE_USD_ATTRIBUTES = f"""
SELECT unnest((SELECT list(date_key) FROM ({DIM_DATE}) WHERE NOT is_unknown)) AS date_key, currency_code,
       usd_per_unit AS exchange_rate_to_usd
FROM ({STG_EXCHANGE_RATES})
"""

# Staged order lines with their date key and USD amount.
PRICED_LINES = f"""
SELECT *, {t.money("line_amount_local::DECIMAL(20,2) * exchange_rate_to_usd")} AS line_amount_usd
FROM (SELECT *, coalesce(strftime(order_time, '%Y%m%d')::BIGINT, -1) AS date_key FROM ({STG_ORDER_LINES}))
LEFT JOIN ({FACT_EXCHANGE_RATE_USD_ATTRIBUTES}) USING (date_key, currency_code)
"""

FACT_SALES_ORDER_DETAIL_ATTRIBUTES = f"""
SELECT order_id, line_number, date_key, order_qty, unit_price_local, line_amount_local, line_amount_usd,
       currency_code, order_time, source_event_id
FROM ({PRICED_LINES})
"""

MART_SALES_ATTRIBUTES = t.with_ctes(
    f"""
    SELECT l.order_id, l.line_number, d.full_date AS order_date,
           d.* EXCLUDE (date_key, full_date, day_of_month, quarter_number, is_unknown),
           hour(l.order_time) AS order_hour_utc, g.* EXCLUDE (geo_level, is_unknown),
           s.* EXCLUDE (currency_code, is_unknown), p.product_id, p.product_name, p.category_name,
           p.category_group_name, c.customer_type, {t.device_type("l.user_agent")} AS device_type,
           {t.is_bot("l.user_agent")} AS is_bot, l.order_qty, l.unit_price_local, l.line_amount_local,
           l.currency_code, m.currency_name, l.line_amount_usd
    FROM priced l
    JOIN dates d USING (date_key)
    LEFT JOIN addresses a ON a.ip_hash = l.ip_hash AND a.country_code IS NOT NULL
    JOIN places g ON g.country_code IS NOT DISTINCT FROM a.country_code
        AND g.region_name IS NOT DISTINCT FROM a.region_name AND g.city_name IS NOT DISTINCT FROM a.city_name
    JOIN stores s ON s.store_id IS NOT DISTINCT FROM l.store_id
    JOIN products p ON p.product_id IS NOT DISTINCT FROM l.product_id
    JOIN customers c ON c.customer_id_hash IS NOT DISTINCT FROM l.customer_id_hash
    LEFT JOIN currencies m ON m.currency_code IS NOT DISTINCT FROM l.currency_code
    """,
    priced=PRICED_LINES,
    dates=DIM_DATE,
    addresses=STG_IP_LOCATIONS,
    places=DIM_GEO_ATTRIBUTES,
    stores=DIM_STORE_ATTRIBUTES,
    products=DIM_PRODUCT_ATTRIBUTES,
    customers=DIM_CUSTOMER_ATTRIBUTES,
    currencies=DIM_CURRENCY_ATTRIBUTES,
)
