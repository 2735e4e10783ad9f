"""Compare each job expressible in SQL with its DuckDB reference query on the shared test tables."""

import pytest

from cartlake.operators.staging import stg_exchange_rates
from cartlake.plans import (
    catalog,
    catalog_sql,
    clickstream,
    clickstream_sql,
    export,
    export_sql,
    geo,
    geo_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    staging,
    staging_sql,
    warehouse,
    warehouse_sql,
)
from cartlake.sources.inputs import InputTables
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    catalog.discover_products: catalog_sql.DISCOVER_PRODUCTS,
    catalog.storefront_hosts: catalog_sql.STOREFRONT_HOSTS,
    catalog.crawl_summary: catalog_sql.CRAWL_SUMMARY,
    catalog.catalog_coverage: catalog_sql.CATALOG_COVERAGE,
    clickstream.extract_payload_fields: clickstream_sql.EXTRACT_PAYLOAD_FIELDS,
    clickstream.normalize_event_options: clickstream_sql.NORMALIZE_EVENT_OPTIONS,
    clickstream.event_funnel: clickstream_sql.EVENT_FUNNEL,
    clickstream.product_conversion: clickstream_sql.PRODUCT_CONVERSION,
    clickstream.recommendation_click_through: clickstream_sql.RECOMMENDATION_CLICK_THROUGH,
    clickstream.device_sessions: clickstream_sql.DEVICE_SESSIONS,
    clickstream.attribute_orders_to_campaigns: clickstream_sql.ORDERS_BY_LAST_TOUCH,
    clickstream.campaign_revenue: clickstream_sql.CAMPAIGN_REVENUE,
    export.route_arrivals: export_sql.ROUTE_ARRIVALS,
    geo.geo_status_summary: geo_sql.GEO_STATUS_SUMMARY,
    geo.top_countries: geo_sql.TOP_COUNTRIES,
    geo.reconcile_ip_counts: geo_sql.RECONCILE_IP_COUNTS,
    profiling.raw_key_profile: profiling_sql.RAW_KEY_PROFILE,
    profiling.ip_join_coverage: profiling_sql.IP_JOIN_COVERAGE,
    profiling.product_join_coverage: profiling_sql.PRODUCT_JOIN_COVERAGE,
    profiling.event_type_distribution: profiling_sql.EVENT_TYPE_DISTRIBUTION,
    profiling.export_run_summary: profiling_sql.EXPORT_RUN_SUMMARY,
    profiling.top_categories: profiling_sql.TOP_CATEGORIES,
    profiling.payload_type_census: profiling_sql.PAYLOAD_TYPE_CENSUS,
    profiling.payload_key_census: profiling_sql.PAYLOAD_KEY_CENSUS,
    quality.domains_without_currency: quality_sql.DOMAINS_WITHOUT_CURRENCY,
    quality.failing_order_lines: quality_sql.FAILING_ORDER_LINES,
    quality.check_staging_layer: quality_sql.CHECK_STAGING_LAYER,
    quality.check_core_layer: quality_sql.CHECK_CORE_LAYER,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    sales.sales_kpis: sales_sql.SALES_KPIS,
    sales.revenue_by_month_currency: sales_sql.REVENUE_BY_MONTH_CURRENCY,
    sales.sales_daily_trend: sales_sql.SALES_DAILY_TREND,
    sales.sales_by_weekday_hour: sales_sql.SALES_BY_WEEKDAY_HOUR,
    sales.sales_by_customer_device: sales_sql.SALES_BY_CUSTOMER_DEVICE,
    sales.sales_by_alloy_diamond: sales_sql.SALES_BY_ALLOY_DIAMOND,
    sales.sales_by_country_category: sales_sql.SALES_BY_COUNTRY_CATEGORY,
    sales.sales_by_store: sales_sql.SALES_BY_STORE,
    sales.sales_by_product: sales_sql.SALES_BY_PRODUCT,
    sales.sales_by_geography: sales_sql.SALES_BY_GEOGRAPHY,
    sales.uncategorized_sales: sales_sql.UNCATEGORIZED_SALES,
    staging.stg_checkout_orders: staging_sql.STG_CHECKOUT_ORDERS,
    staging.stg_order_lines: staging_sql.STG_ORDER_LINES,
    staging.stg_products: staging_sql.STG_PRODUCTS,
    staging.stg_ip_locations: staging_sql.STG_IP_LOCATIONS,
    staging.stg_events: staging_sql.STG_EVENTS,
    staging.parse_cart_prices: staging_sql.PARSE_CART_PRICES,
    staging.checkout_event_audit: staging_sql.CHECKOUT_EVENT_AUDIT,
    staging.order_id_conflicts: staging_sql.ORDER_ID_CONFLICTS,
    warehouse.dim_date: warehouse_sql.DIM_DATE,
}

REFERENCE_SQL_WITHOUT_KEYS = {
    warehouse.dim_customer: warehouse_sql.DIM_CUSTOMER_ATTRIBUTES,
    warehouse.dim_product: warehouse_sql.DIM_PRODUCT_ATTRIBUTES,
    warehouse.dim_geo: warehouse_sql.DIM_GEO_ATTRIBUTES,
    warehouse.dim_store: warehouse_sql.DIM_STORE_ATTRIBUTES,
    warehouse.dim_device: warehouse_sql.DIM_DEVICE_ATTRIBUTES,
    warehouse.dim_currency: warehouse_sql.DIM_CURRENCY_ATTRIBUTES,
    warehouse.fact_exchange_rate_usd: warehouse_sql.FACT_EXCHANGE_RATE_USD_ATTRIBUTES,
    warehouse.fact_sales_order_detail: warehouse_sql.FACT_SALES_ORDER_DETAIL_ATTRIBUTES,
    warehouse.mart_sales: warehouse_sql.MART_SALES_ATTRIBUTES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(REFERENCE_SQL[job], data_dir)
    assert expected
    assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize("job", REFERENCE_SQL_WITHOUT_KEYS)
def test_table_matches_reference_sql_and_has_unique_surrogate_key(spark, data_dir, job):
    actual_df = job(spark, data_dir)
    expected = run_sql(REFERENCE_SQL_WITHOUT_KEYS[job], data_dir)
    surrogate_keys = [
        name
        for name in actual_df.columns
        if name.endswith("_key") and name != "date_key"
    ]
    assert_same_rows(actual_df.drop(*surrogate_keys), expected)
    assert (
        actual_df.select(surrogate_keys[0]).dropna().distinct().count()
        == len(expected)
        > 0
    )


def test_stg_exchange_rates_matches_reference_sql(spark, data_dir):
    rates_df = stg_exchange_rates(InputTables(spark, data_dir)["exchange_rates"])
    assert_same_rows(rates_df, run_sql(staging_sql.STG_EXCHANGE_RATES, data_dir))
