"""DuckDB SQL equivalents of ``cartlake.plans.staging``."""

from cartlake.plans import sql_terms as t

_USER = "'user:' || " + t.cleaned("user_id_db")
_DEVICE = "'device:' || " + t.cleaned("device_id")

# All raw events, with the typed and hashed columns derived in staging.
TYPED_EVENTS = f"""
SELECT *,
       {t.from_epoch(t.rounded("time_stamp"))} AS event_time,
       {t.host("current_url")} AS store_domain,
       {t.salted_hash(_USER)} AS user_hash,
       {t.salted_hash(_DEVICE)} AS device_hash,
       {t.salted_hash(f"lower({t.cleaned('email_address')})")} AS email_hash,
       {t.salted_hash(t.cleaned("ip"))} AS ip_hash,
       {t.cleaned("user_agent")} AS agent
FROM raw_events
"""

_CHECKOUTS = f"""
SELECT event_id AS source_event_id, {t.strip_zero_fraction(t.trimmed("order_id"))} AS order_id, event_time AS order_time,
       {t.cleaned("store_id")} AS store_id, store_domain,
       coalesce(user_hash, device_hash) AS customer_id_hash, user_hash IS NOT NULL AS is_registered,
       email_hash, ip_hash, agent AS user_agent, {t.cleaned("resolution")} AS resolution,
       {t.elements(t.json_object("payload"), "$.cart_products")} AS cart,
       regexp_full_match(split_part(store_domain, '.', 1), 'stage|dev[0-9]*') AND contains(store_domain, '.')
           OR ends_with(store_domain, '.local') AS is_test
FROM ({TYPED_EVENTS})
WHERE collection = 'checkout_success'
"""

_ORDERS = f"""
SELECT DISTINCT ON (order_id) * EXCLUDE (is_test)
FROM ({_CHECKOUTS})
WHERE order_id IS NOT NULL AND NOT is_test
ORDER BY order_time NULLS FIRST, source_event_id
"""

STG_CHECKOUT_ORDERS = f"SELECT * EXCLUDE (cart) FROM ({_ORDERS})"


def _option(label: str) -> str:
    options = t.elements("item", "$.option")
    return t.scalar(
        f"[o FOR o IN {options} IF json_extract_string(o, '$.option_label') = '{label}'][1]",
        "$.value_label",
    )


STG_ORDER_LINES = t.with_ctes(
    f"""
    SELECT order_id, line_number, source_event_id, order_time, store_id, store_domain, customer_id_hash,
           is_registered, email_hash, ip_hash, user_agent, resolution,
           {t.strip_zero_fraction(t.scalar("item", "$.product_id"))} AS product_id, order_qty, price_raw,
           {t.money(t.price("price_raw"))} AS unit_price_local,
           {t.money(f"try(order_qty::DECIMAL(38,0) * {t.price('price_raw')})")} AS line_amount_local,
           {t.cleaned(t.scalar("item", "$.currency"))} AS currency_symbol, currency_code,
           {_option("alloy")} AS alloy_name, {_option("diamond")} AS diamond_name
    FROM fields LEFT JOIN store_currency USING (store_domain)
    """,
    items=f"SELECT *, unnest(cart) AS item, generate_subscripts(cart, 1) AS line_number FROM ({_ORDERS})",
    fields=f"""
        SELECT *, {t.rounded(t.scalar("item", "$.amount"))} AS order_qty, {t.scalar("item", "$.price")} AS price_raw
        FROM items
    """,
)

STG_PRODUCTS = t.with_ctes(
    r"""
    SELECT DISTINCT ON (product_id) product_id, product_name, sku, category_name,
           CASE WHEN category_name ILIKE '%earring%' THEN 'Earrings'
                WHEN category_name ILIKE '%ring%' THEN 'Rings'
                WHEN category_name ILIKE '%necklace%' OR category_name ILIKE '%pendant%' THEN 'Necklaces'
                WHEN category_name ILIKE '%bracelet%' OR category_name ILIKE '%bangle%' THEN 'Bracelets'
                WHEN 'set' IN regexp_split_to_array(lower(category_name), '[^\pL\pN_]') THEN 'Sets'
                WHEN lower(category_name) NOT IN (
                    'home', 'startseite', 'acasă', 'hem', 'accueil', 'inicio', 'hjem', 'etusivu', 'startpagina'
                ) THEN 'Other'
                ELSE 'Unknown' END AS category_group_name,
           product_description, image_url, representative_url, representative_host, is_crawl_success,
           http_status, crawled_at
    FROM typed
    ORDER BY is_crawl_success DESC NULLS LAST, crawled_at DESC NULLS LAST, product_name NULLS FIRST,
             sku NULLS FIRST, category_name NULLS FIRST, product_description NULLS FIRST, image_url NULLS FIRST,
             representative_url NULLS FIRST, representative_host NULLS FIRST, http_status NULLS FIRST
    """,
    typed=f"""
        SELECT {t.strip_zero_fraction(t.trimmed("product_id"))} AS product_id, {t.cleaned("product_name")} AS product_name,
               {t.cleaned("sku")} AS sku, {t.cleaned("category")} AS category_name,
               {t.cleaned("description")} AS product_description, {t.cleaned("image_url")} AS image_url,
               {t.cleaned("source_url")} AS representative_url, {t.cleaned("host")} AS representative_host,
               {t.trimmed("success")} ILIKE 'true' AS is_crawl_success, {t.integer("http_status")} AS http_status,
               {t.iso_time("crawled_at")} AS crawled_at
        FROM raw_products
        WHERE raw_products.product_id IS NOT NULL
    """,
)

STG_IP_LOCATIONS = t.with_ctes(
    """
    SELECT DISTINCT ON (ip_hash) *
    FROM typed
    ORDER BY geo_status != 'FOUND' NULLS LAST, country_code NULLS FIRST, country_name NULLS FIRST,
             region_name NULLS FIRST, city_name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, geo_status
    """,
    typed=f"""
        SELECT {t.salted_hash(t.trimmed("ip"))} AS ip_hash, upper({t.cleaned("country_code")}) AS country_code,
               {t.cleaned("country_name")} AS country_name, {t.cleaned("region_name")} AS region_name,
               {t.cleaned("city_name")} AS city_name, {t.number("latitude")} AS latitude,
               {t.number("longitude")} AS longitude, geo_status
        FROM raw_ip_locations
        WHERE ip IS NOT NULL
    """,
)

STG_EXCHANGE_RATES = f"""
SELECT upper({t.trimmed("currency_code")}) AS currency_code, {t.cleaned("currency_name")} AS currency_name,
       {t.cleaned("currency_symbol")} AS currency_symbol, usd_per_unit
FROM exchange_rates
WHERE exchange_rates.currency_code IS NOT NULL
"""

STG_EVENTS = f"""
SELECT DISTINCT event_id, collection AS event_type, event_time,
       {t.integer(t.strip_zero_fraction(t.cleaned("store_id")))} AS store_id, store_domain,
       {t.integer(t.strip_zero_fraction(t.cleaned("product_id")))} AS product_id,
       {t.integer(t.strip_zero_fraction(t.cleaned("viewing_product_id")))} AS viewing_product_id,
       {t.strip_zero_fraction(t.cleaned("order_id"))} AS order_id,
       coalesce(user_hash, device_hash) AS customer_id_hash, user_hash IS NOT NULL AS is_registered,
       device_hash, email_hash, ip_hash, {t.device_type("agent")} AS device_type, {t.is_bot("agent")} AS is_bot
FROM ({TYPED_EVENTS})
"""

PARSE_CART_PRICES = t.with_ctes(
    f"""
    SELECT price_raw, count(*) AS occurrences, {t.has_decimal_comma("price_raw")} AS decimal_comma,
           {t.price("price_raw")} AS price
    FROM (SELECT {t.scalar("item", "$.price")} AS price_raw FROM items)
    WHERE price_raw IS NOT NULL
    GROUP BY price_raw
    """,
    items=f"SELECT unnest(cart) AS item FROM ({_CHECKOUTS})",
)

CHECKOUT_EVENT_AUDIT = t.with_ctes(
    """
    SELECT e.source_event_id AS event_id, count(*) AS copies, e.order_id, e.store_domain, e.order_time,
           CASE WHEN e.order_id IS NULL THEN 'no_order_id'
                WHEN e.store_domain IS NULL THEN 'no_domain'
                WHEN e.is_test THEN 'non_production'
                WHEN o.source_event_id != e.source_event_id THEN 'duplicate'
                WHEN coalesce(len(o.cart), 0) = 0 THEN 'no_lines'
                ELSE 'kept' END AS outcome,
           o.source_event_id AS kept_event_id
    FROM checkouts e LEFT JOIN staged o ON o.order_id = e.order_id AND NOT e.is_test
    GROUP BY ALL
    """,
    checkouts=_CHECKOUTS,
    staged=_ORDERS,
)

ORDER_ID_CONFLICTS = f"""
SELECT order_id, count(DISTINCT source_event_id) AS event_count, count(DISTINCT store_id) AS store_count,
       count(DISTINCT customer_id_hash) AS customer_count
FROM ({_CHECKOUTS})
WHERE order_id IS NOT NULL AND NOT is_test
GROUP BY order_id
HAVING greatest(store_count, customer_count) > 1
"""
