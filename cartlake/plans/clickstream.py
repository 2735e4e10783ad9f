"""Reports on visitor behaviour over the whole clickstream."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import campaigns, clickstream, identities, payloads, staging
from cartlake.operators.facts import convert_to_usd
from cartlake.plans import demo
from cartlake.plans.models import Models
from cartlake.sources.inputs import InputTables


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["raw_events"]


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the campaign, search, price and recommendation payload fields as typed columns."""
    return payloads.extract_payload_fields(_read_raw_events(spark, data_dir))


def normalize_event_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the ``option`` field, which may be an array or an object, to a single schema."""
    return payloads.normalize_options(_read_raw_events(spark, data_dir))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events at each funnel step from product view to successful checkout."""
    return clickstream.event_funnel(_read_raw_events(spark, data_dir))


def country_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and conversion per visitor country."""
    tables = InputTables(spark, data_dir)
    return clickstream.country_funnel(tables["raw_events"], tables["ip_ranges"])


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's views and cart additions with its orders and revenue."""
    models = Models.over(spark, data_dir, demo.SALT)
    return clickstream.product_conversion(
        models["raw_events"], models.sales_lines, models.stg_products
    )


def recommendation_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often recommendations are visible, noticed and clicked, per placement and device type."""
    return clickstream.recommendation_click_through(_read_raw_events(spark, data_dir))


def device_sessions(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT
) -> DataFrame:
    """Sessionize events by device and report the furthest funnel step reached in each session."""
    return clickstream.sessionize_events(_read_raw_events(spark, data_dir), salt)


def approx_store_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices and IP addresses per store, by day and over the whole period."""
    return clickstream.estimate_store_audience(_read_raw_events(spark, data_dir))


def resolve_customer_identities(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT
) -> DataFrame:
    """Resolve devices, accounts and emails to persons to avoid double-counting customers."""
    return identities.resolve_identities(_read_raw_events(spark, data_dir), salt)


def customers_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the dashboard's customer count overstates the number of distinct buyers."""
    models = Models.over(spark, data_dir, demo.SALT)
    persons = identities.resolve_identities(models["raw_events"], models.salt)
    return identities.customers_per_person(models.stg_checkout_orders, persons)


def attribute_orders_to_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order and its revenue to the last campaign touch on the buyer's device."""
    models = Models.over(spark, data_dir, demo.SALT)
    events = models["raw_events"]
    orders = staging.earliest_order(
        staging.order_candidates(events, models.salt, carry=["device_hash"])
    )
    order_lines = staging.stg_order_lines(
        orders, models["store_currency"], carry=["device_hash"], keep_empty=True
    )
    touches = campaigns.extract_campaign_touches(events, models.salt)
    return campaigns.attribute_last_touch(
        convert_to_usd(order_lines, models.stg_exchange_rates), touches
    )


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and orders placed within a day of the touch by campaign source and medium."""
    return campaigns.aggregate_campaign_revenue(
        attribute_orders_to_campaigns(spark, data_dir)
    )
