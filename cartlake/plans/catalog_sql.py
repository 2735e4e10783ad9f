"""DuckDB SQL equivalents of the ``cartlake.plans.catalog`` queries that need no page parsing."""

from cartlake.plans import sql_terms as t
from cartlake.plans.demo import BRAND

_BROWSED_PRODUCTS = """
SELECT coalesce(product_id, viewing_product_id) AS id,
       if(collection = 'product_view_all_recommend_clicked', referrer_url, current_url) AS page
FROM raw_events
WHERE collection IN (
    'view_product_detail', 'select_product_option', 'select_product_option_quality', 'add_to_cart_action',
    'product_detail_recommendation_visible', 'product_detail_recommendation_noticed', 'back_to_product_action',
    'view_all_recommend', 'product_view_all_recommend_clicked'
)
"""

_CART_PRODUCTS = f"""
SELECT {t.scalar_id("item", "$.product_id")} AS id
FROM (
    SELECT unnest({t.elements(t.json_object("payload"), "$.cart_products", lone_object=True)}) AS item
    FROM raw_events WHERE collection = 'checkout_success'
)
"""

DISCOVER_PRODUCTS = f"""
SELECT {t.trimmed("id")} AS product_id, max(nullif(page, '')) AS url, count(*) AS event_count,
       bool_and(in_cart) AS cart_only
FROM (SELECT *, false AS in_cart FROM ({_BROWSED_PRODUCTS}) UNION ALL SELECT id, NULL, true FROM ({_CART_PRODUCTS}))
WHERE product_id != ''
GROUP BY product_id
"""

STOREFRONT_HOSTS = f"""
SELECT host, count(*) AS product_count, row_number() OVER (ORDER BY count(*) DESC, host) AS host_rank
FROM (SELECT {t.host("url")} AS host FROM ({DISCOVER_PRODUCTS}))
WHERE contains(host, '{BRAND}')
GROUP BY host
"""

# Match the crawl log's CSV reader: empty strings become null, and records without an id are skipped.
LOG_RECORDS = """
SELECT log_seq, nullif(COLUMNS(* EXCLUDE (log_seq)), '') AS '\\0' FROM crawl_log WHERE crawl_log.product_id != ''
"""

LATEST_SUCCESSFUL_CRAWLS = f"""
SELECT DISTINCT ON (product_id) * EXCLUDE (log_seq, success, http_status, error)
FROM ({LOG_RECORDS})
WHERE success = 'True'
ORDER BY crawled_at DESC NULLS LAST, log_seq
"""

CRAWL_SUMMARY = f"""
SELECT *, {t.pct("record_count", "sum(record_count) OVER ()")} AS pct
FROM (
    SELECT nullif(success, '') AS success, nullif(http_status, '') AS http_status, count(*) AS record_count
    FROM crawl_log GROUP BY 1, 2
)
"""

CATALOG_COVERAGE = t.with_ctes(
    f"""
    SELECT *, {t.pct("crawled_ids", "greatest(discovered_ids, 1)")} AS coverage_pct,
           {t.pct("ids_with_category", "greatest(crawled_ids, 1)")} AS category_pct
    FROM counts
    """,
    latest=LATEST_SUCCESSFUL_CRAWLS,
    counts=f"""
        SELECT count(*) AS discovered_ids, count(url) AS ids_with_url, count(*) FILTER (cart_only) AS cart_only_ids,
               (SELECT count(*) FROM ({STOREFRONT_HOSTS})) AS host_count,
               (SELECT count(DISTINCT product_id) FROM ({LOG_RECORDS}) WHERE success = 'True' OR error = 'not_found')
                   AS finished_ids,
               (SELECT count(*) FROM latest) AS crawled_ids,
               (SELECT count(category) FROM latest) AS ids_with_category
        FROM ({DISCOVER_PRODUCTS})
    """,
)
