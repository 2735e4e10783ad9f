"""DuckDB SQL equivalents of ``cartlake.plans.quality``, with one query per data test."""

from cartlake.plans import sql_terms as t
from cartlake.plans import staging_sql, warehouse_sql
from cartlake.plans.staging_sql import STG_EXCHANGE_RATES, STG_ORDER_LINES

DOMAINS_WITHOUT_CURRENCY = f"""
SELECT store_domain, count(*) AS line_count FROM ({STG_ORDER_LINES}) WHERE currency_code IS NULL GROUP BY ALL
"""

_LINE_RULES = (
    ("product_id", "not_null", "IS NULL", "error"),
    ("order_qty", "not_null", "IS NULL", "error"),
    ("unit_price_local", "not_null", "IS NULL", "warn"),
    ("currency_code", "not_null", "IS NULL", "error"),
    ("order_qty", "accepted_range", "< 1", "error"),
    ("unit_price_local", "accepted_range", "< 0", "error"),
    (
        "currency_code",
        "relationships",
        "IS NOT NULL AND currency_code NOT IN (FROM codes)",
        "error",
    ),
)

FAILING_ORDER_LINES = t.with_ctes(
    " UNION ALL ".join(
        f"""SELECT order_id, line_number, source_event_id, '{column}' AS column_name, '{check_type}' AS check_type,
                   {column}::VARCHAR AS bad_value, '{severity}' AS severity
            FROM order_lines WHERE {column} {condition}"""
        for column, check_type, condition, severity in _LINE_RULES
    ),
    order_lines=STG_ORDER_LINES,
    codes=f"SELECT currency_code FROM ({STG_EXCHANGE_RATES})",
)


def _key(name: str, *key_columns: str, unknown: str | None = None) -> str:
    """Emulate a surrogate key by serializing the natural key as a JSON string."""
    return f"if({unknown or f'{key_columns[0]} IS NULL'}, '-1', json_array({', '.join(key_columns)})::VARCHAR) AS {name}_key"


_KEYS = {
    "customer": _key("customer", "customer_id_hash"),
    "product": _key("product", "product_id"),
    "geo": _key("geo", "country_code", "region_name", "city_name"),
    "store": _key("store", "store_id"),
    "device": _key(
        "device", "device_type", "resolution_name", "is_bot", unknown="is_unknown"
    ),
    "currency": _key("currency", "currency_code"),
}
_LINE_KEY = _key("sales_order_detail", "order_id", "line_number")
_RATES = "fact_exchange_rate_usd"
_SALES = "fact_sales_order_detail"

_MODELS = {
    "stg_checkout_orders": staging_sql.STG_CHECKOUT_ORDERS,
    "stg_order_lines": STG_ORDER_LINES,
    "stg_products": staging_sql.STG_PRODUCTS,
    "stg_ip_locations": staging_sql.STG_IP_LOCATIONS,
    "stg_exchange_rates": STG_EXCHANGE_RATES,
    "dim_date": warehouse_sql.DIM_DATE,
    **{
        f"dim_{name}": f"SELECT *, {key} FROM ({getattr(warehouse_sql, f'DIM_{name.upper()}_ATTRIBUTES')})"
        for name, key in _KEYS.items()
    },
    _RATES: f"""
        SELECT *, {_key("exchange_rate", "date_key", "currency_code")}, {_KEYS["currency"]}
        FROM ({warehouse_sql.FACT_EXCHANGE_RATE_USD_ATTRIBUTES})
    """,
    _SALES: f"""
        SELECT *, {t.device_type("user_agent")} AS device_type, {t.is_bot("user_agent")} AS is_bot,
               resolution AS resolution_name, false AS is_unknown, {_LINE_KEY}, {", ".join(_KEYS.values())}
        FROM ({warehouse_sql.PRICED_LINES}) LEFT JOIN stg_ip_locations USING (ip_hash)
    """,
    "mart_sales": f"SELECT *, {_LINE_KEY} FROM ({warehouse_sql.MART_SALES_ATTRIBUTES})",
}


def _check_query(
    target: str, check_type: str, violation_clause: str, severity: str = "error"
) -> str:
    """Build the query that returns one report row for a check on ``target`` (``model.column``).

    ``violation_clause`` follows ``FROM model`` and selects the failing rows; ``?`` is a placeholder for the column.
    """
    model, column = target.split(".")
    return f"""SELECT '{model}' AS model_name, '{column}' AS column_name, '{check_type}' AS check_type,
                      count(*) AS failures, if(failures = 0, 'pass', '{severity}') AS status
               FROM (SELECT 1 FROM {model} {violation_clause.replace("?", column)})"""


def _not_null(target: str, severity: str = "error") -> str:
    return _check_query(target, "not_null", "WHERE ? IS NULL", severity)


def _primary_keys(*targets: str) -> list[str]:
    return [
        *map(_not_null, targets),
        *(
            _check_query(key, "unique", "GROUP BY ? HAVING count(?) > 1")
            for key in targets
        ),
    ]


def _unique_combination(target: str) -> str:
    return _check_query(target, "unique_combination", "GROUP BY ? HAVING count(*) > 1")


def _accepted_range(target: str, bound: str) -> str:
    return _check_query(target, "accepted_range", f"WHERE NOT ? {bound}")


def _accepted_values(target: str, values: str) -> str:
    return _check_query(
        target, "accepted_values", f"WHERE ? NOT IN {tuple(values.split())} GROUP BY ?"
    )


def _relationship(target: str, parent_model: str) -> str:
    return _check_query(
        target,
        "relationships",
        f"ANTI JOIN {parent_model} USING (?) WHERE ? IS NOT NULL",
    )


_CATEGORY_GROUPS = "Rings Necklaces Earrings Bracelets Sets Other Unknown"

_STAGING_TESTS = [
    *_primary_keys(
        "stg_checkout_orders.order_id",
        "stg_products.product_id",
        "stg_exchange_rates.currency_code",
        "stg_ip_locations.ip_hash",
        "store_currency.store_domain",
        "exchange_rates.currency_code",
    ),
    _not_null("stg_checkout_orders.order_time"),
    _not_null("stg_checkout_orders.store_domain"),
    _unique_combination("stg_order_lines.order_id,line_number"),
    *(
        _not_null(f"stg_order_lines.{column}")
        for column in ("product_id", "order_qty", "currency_code")
    ),
    _not_null("stg_order_lines.unit_price_local", "warn"),
    _accepted_range("stg_order_lines.order_qty", ">= 1"),
    _accepted_range("stg_order_lines.unit_price_local", ">= 0"),
    _relationship("stg_order_lines.currency_code", "stg_exchange_rates"),
    _accepted_values("stg_products.category_group_name", _CATEGORY_GROUPS),
    _not_null("stg_exchange_rates.usd_per_unit"),
    _accepted_range("stg_exchange_rates.usd_per_unit", "> 0"),
]

_CORE_TESTS = [
    *_primary_keys(*(f"dim_{name}.{name}_key" for name in ("date", *_KEYS))),
    *_primary_keys(f"{_RATES}.exchange_rate_key", f"{_SALES}.sales_order_detail_key"),
    *(
        _relationship(f"{_SALES}.{name}_key", f"dim_{name}")
        for name in ("date", *_KEYS)
    ),
    *(
        _relationship(f"{_RATES}.{name}_key", f"dim_{name}")
        for name in ("date", "currency")
    ),
    _accepted_values("dim_geo.geo_level", "city region country unknown"),
    _accepted_values("dim_product.category_group_name", _CATEGORY_GROUPS),
    _accepted_values("dim_device.device_type", "Mobile Tablet Desktop Unknown"),
    _accepted_values("dim_customer.customer_type", "Registered Guest Unknown"),
    _unique_combination(f"{_RATES}.date_key,currency_key"),
    _not_null(f"{_RATES}.exchange_rate_to_usd"),
    _accepted_range(f"{_RATES}.exchange_rate_to_usd", "> 0"),
    _not_null(f"{_SALES}.order_qty"),
    _accepted_range(f"{_SALES}.order_qty", ">= 1"),
    _accepted_range(f"{_SALES}.line_amount_local", ">= 0"),
    _not_null(f"{_SALES}.line_amount_usd", "warn"),
]

_OTHER_TESTS = [
    *_primary_keys("mart_sales.sales_order_detail_key"),
    _check_query(
        "stg_order_lines.currency_code",
        "custom",
        "WHERE ? IS NULL GROUP BY store_domain",
    ),
    _check_query(
        f"{_SALES}.order_id",
        "custom",
        "HAVING count(*) != (SELECT count(*) FROM stg_order_lines)",
    ),
    _check_query(
        "mart_sales.line_amount_usd",
        "custom",
        f"HAVING abs(coalesce(sum(?), 0) - (SELECT coalesce(sum(?), 0) FROM {_SALES})) > 0.01",
    ),
]

CHECK_STAGING_LAYER = t.with_ctes(" UNION ALL ".join(_STAGING_TESTS), **_MODELS)

CHECK_CORE_LAYER = t.with_ctes(" UNION ALL ".join(_CORE_TESTS), **_MODELS)

QUALITY_REPORT = t.with_ctes(
    " UNION ALL ".join([*_STAGING_TESTS, *_CORE_TESTS, *_OTHER_TESTS]), **_MODELS
)
