"""DuckDB SQL equivalents of the ``cartlake.plans.clickstream`` queries, with exact results."""

from cartlake.plans import sql_terms as t
from cartlake.plans.staging_sql import STG_CHECKOUT_ORDERS, STG_EVENTS, STG_PRODUCTS
from cartlake.plans.warehouse_sql import PRICED_LINES

_FUNNEL_STEPS = (
    "['view_product_detail', 'add_to_cart_action', 'checkout', 'checkout_success']"
)

_DOCUMENTS = f"""
SELECT * FROM (SELECT DISTINCT ON (event_id) event_id, collection, {t.json_object("payload")} AS doc FROM raw_events)
WHERE doc IS NOT NULL
"""


def _text_field(field: str) -> str:
    return f"if(json_type(doc, '$.{field}') = 'BOOLEAN', NULL, {t.cleaned(t.scalar('doc', f'$.{field}'))}) AS {field}"


def _boolean_field(field: str) -> str:
    return f"CASE lower({t.scalar('doc', f'$.{field}')}) WHEN 'true' THEN true WHEN 'false' THEN false END"


EXTRACT_PAYLOAD_FIELDS = f"""
SELECT event_id, collection AS event_type, {_text_field("utm_source")}, {_text_field("utm_medium")}, {_text_field("key_search")},
       {t.price(t.scalar("doc", "$.price"))} AS price, {_text_field("currency")}, {_text_field("recommendation_product_id")},
       coalesce({t.integer(t.scalar("doc", "$.recommendation_clicked_position"))},
                {t.integer(t.scalar("doc", "$.recommendation_product_position"))}) AS recommendation_position,
       {_boolean_field("recommendation")} AS from_recommendation, {_boolean_field("show_recommendation")} AS show_recommendation
FROM ({_DOCUMENTS})
"""

_OPTION_FIELDS = (
    "option_label",
    "option_id",
    "value_label",
    "value_id",
    "alloy",
    "diamond",
)

NORMALIZE_EVENT_OPTIONS = t.with_ctes(
    f"""
    SELECT event_id, option_number, source_shape,
           CASE WHEN json_type(element) = 'OBJECT' THEN list_sort(json_keys(element)) END AS option_keys,
           {", ".join(f"{t.scalar('element', f'$.{name}')} AS {name}" for name in _OPTION_FIELDS)}
    FROM (SELECT *, unnest(choices) AS element, generate_subscripts(choices, 1) AS option_number FROM shapes)
    """,
    shapes=f"""
        SELECT event_id, lower(json_type(doc, '$.option')) AS source_shape,
               {t.elements("doc", "$.option", lone_object=True)} AS choices
        FROM ({_DOCUMENTS})
    """,
)

EVENT_FUNNEL = t.with_ctes(
    f"SELECT *, {t.pct('event_count', 'lag(event_count) OVER (ORDER BY step_number)')} AS pct_of_previous FROM counts",
    counts=f"""
        SELECT step_number, event_type, count(collection) AS event_count
        FROM (SELECT generate_subscripts({_FUNNEL_STEPS}, 1) AS step_number, unnest({_FUNNEL_STEPS}) AS event_type)
        LEFT JOIN raw_events ON collection = event_type
        GROUP BY ALL
    """,
)

PRODUCT_CONVERSION = t.with_ctes(
    f"""
    SELECT id AS product_id, coalesce(p.category_group_name, 'Unknown') AS category_group_name, views, cart_adds,
           order_count, revenue_usd, {t.pct("order_count", "views")} AS conversion_pct
    FROM totals LEFT JOIN ({STG_PRODUCTS}) p ON p.product_id = id AND p.is_crawl_success
    WHERE id != ''
    """,
    activity=f"""
        SELECT product_id, event_id, collection FROM raw_events
        WHERE collection IN ('view_product_detail', 'add_to_cart_action')
        UNION ALL BY NAME
        SELECT product_id, order_id, line_amount_usd FROM ({PRICED_LINES})
    """,
    totals=f"""
        SELECT {t.strip_zero_fraction(t.trimmed("product_id"))} AS id,
               count(DISTINCT event_id) FILTER (collection = 'view_product_detail') AS views,
               count(DISTINCT event_id) FILTER (collection = 'add_to_cart_action') AS cart_adds,
               count(DISTINCT order_id) AS order_count, sum(line_amount_usd)::DECIMAL(28,2) AS revenue_usd
        FROM activity GROUP BY id
    """,
)

RECOMMENDATION_CLICK_THROUGH = t.with_ctes(
    f"""
    SELECT parts[1] AS placement, device_type, count(*) FILTER (parts[2] = 'visible') AS visible_count,
           count(*) FILTER (parts[2] = 'noticed') AS noticed_count,
           count(*) FILTER (parts[2] = 'clicked') AS clicked_count,
           {t.pct("clicked_count", "visible_count")} AS click_pct
    FROM people
    WHERE len(parts) = 2 AND parts[1] IN ('landing_page', 'listing_page', 'product_detail')
      AND parts[2] IN ('visible', 'noticed', 'clicked')
    GROUP BY 1, 2
    """,
    people=f"SELECT device_type, split(event_type, '_recommendation_') AS parts FROM ({STG_EVENTS}) WHERE NOT is_bot",
)

DEVICE_SESSIONS = t.with_ctes(
    f"""
    SELECT device_hash, session_number, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS event_count, coalesce(max(list_position({_FUNNEL_STEPS}, event_type)), 0)::BIGINT AS furthest_step
    FROM numbered
    GROUP BY 1, 2
    """,
    gaps=f"""
        SELECT *, epoch(event_time) - lag(epoch(event_time)) OVER (PARTITION BY device_hash ORDER BY event_time) AS gap
        FROM ({STG_EVENTS})
        WHERE device_hash IS NOT NULL AND event_time IS NOT NULL
    """,
    numbered="""
        SELECT *, 1 + count(*) FILTER (gap > 1800) OVER (PARTITION BY device_hash ORDER BY event_time) AS session_number
        FROM gaps
    """,
)

# The exact distinct counts that approx_store_audience estimates.
EXACT_STORE_AUDIENCE = f"""
SELECT if(event_date IS NULL, 'all', 'day') AS period_grain, store_id, event_date,
       count(DISTINCT device_hash) AS devices, count(DISTINCT ip_hash) AS ips
FROM (SELECT *, event_time::DATE AS event_date FROM ({STG_EVENTS}) WHERE event_time IS NOT NULL)
GROUP BY store_id, ROLLUP (event_date)
"""

ORDERS_BY_LAST_TOUCH = t.with_ctes(
    f"""
    SELECT o.order_id, order_time, touch_event_id, touch_time, utm_source, utm_medium,
           (SELECT sum(line_amount_usd) FROM lines WHERE lines.order_id = o.order_id)::DECIMAL(28,2) AS revenue_usd
    FROM ({STG_CHECKOUT_ORDERS}) o
    JOIN staged ON staged.event_id = source_event_id
    LEFT JOIN touches ON touches.device_hash = staged.device_hash AND touch_time <= order_time
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY touch_time DESC, touch_event_id DESC) = 1
    """,
    staged=STG_EVENTS,
    lines=PRICED_LINES,
    touches=f"""
        SELECT event_id AS touch_event_id, event_time AS touch_time, device_hash, utm_source, utm_medium
        FROM staged JOIN ({EXTRACT_PAYLOAD_FIELDS}) USING (event_id)
        WHERE utm_source IS NOT NULL
    """,
)

CAMPAIGN_REVENUE = f"""
SELECT utm_source, utm_medium, count(*) AS order_count, sum(revenue_usd)::DECIMAL(28,2) AS revenue_usd,
       count(*) FILTER (order_time <= touch_time + INTERVAL 1 DAY) AS orders_within_a_day
FROM ({ORDERS_BY_LAST_TOUCH})
GROUP BY ALL
"""
