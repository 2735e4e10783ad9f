"""Staging models, and audit reports on how staging transforms the raw data."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import audit, staging
from cartlake.plans import demo
from cartlake.plans.models import Models
from cartlake.sources.inputs import InputTables


def stg_checkout_orders(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT
) -> DataFrame:
    """Return one row per successful order, deduplicated, with test stores excluded and PII hashed."""
    return Models.over(spark, data_dir, salt).stg_checkout_orders.drop("cart")


def stg_order_lines(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT
) -> DataFrame:
    """Return one row per cart item, with its parsed price, selected options and store currency."""
    return Models.over(spark, data_dir, salt).stg_order_lines


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per crawled product, with its category group."""
    return staging.stg_products(InputTables(spark, data_dir)["raw_products"])


def stg_ip_locations(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT
) -> DataFrame:
    """Return one location per hashed IP address, preferring a successful lookup."""
    return Models.over(spark, data_dir, salt).stg_ip_locations


def stg_events(spark: SparkSession, data_dir: str, salt: str = demo.SALT) -> DataFrame:
    """Return all clickstream events, typed and deduplicated, without raw PII."""
    return staging.stg_events(InputTables(spark, data_dir)["raw_events"], salt)


def parse_cart_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct price string in successful checkouts with its parsed value, to spot parsing errors."""
    return audit.profile_cart_prices(InputTables(spark, data_dir)["raw_events"])


def checkout_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each checkout event: staged as an order, or the reason it was dropped."""
    return audit.audit_checkout_events(InputTables(spark, data_dir)["raw_events"])


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs shared by multiple stores or customers, where deduplication may drop a real sale."""
    return audit.find_order_id_conflicts(
        staging.order_candidates(InputTables(spark, data_dir)["raw_events"], demo.SALT)
    )
