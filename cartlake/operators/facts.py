"""The two fact tables: daily exchange rates and order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cartlake.functions.dates import date_key, utc_day
from cartlake.functions.keys import foreign_key, surrogate_key
from cartlake.functions.money import at_rate
from cartlake.operators.dimensions import PLACE_COLUMNS, with_device_attributes
from cartlake.operators.joins import lookup

SALES_FACT_COLUMNS = (
    "sales_order_detail_key",
    "order_id",
    "line_number",
    "store_key",
    "product_key",
    "geo_key",
    "device_key",
    "date_key",
    "customer_key",
    "currency_key",
    "order_qty",
    "unit_price_local",
    "line_amount_local",
    "line_amount_usd",
    "currency_code",
    "order_time",
    "source_event_id",
)


def fact_exchange_rate_usd(
    dim_date: DataFrame, rates: DataFrame, feed: DataFrame | None = None
) -> DataFrame:
    """Build one rate per currency and calendar day, from the staged daily ``feed`` if given or the average rates.

    Gaps in the feed are left null. Days are rebalanced across tasks because one outlier date can add millennia.
    """
    currencies = rates.selectExpr(
        "collect_list(struct(currency_code, usd_per_unit))"
    ).scalar()
    days = (
        dim_date.filter("full_date IS NOT NULL")
        .selectExpr("date_key", "full_date AS rate_date")
        .hint("rebalance")
    )
    daily_rates = days.withColumn("currencies", currencies).selectExpr(
        "date_key", "rate_date", "inline(currencies)"
    )
    if feed is not None:
        daily_rates = lookup(
            daily_rates.drop("usd_per_unit"), feed, ["rate_date", "currency_code"]
        )
    return daily_rates.select(
        surrogate_key("date_key", "currency_code").alias("exchange_rate_key"),
        "date_key",
        surrogate_key("currency_code").alias("currency_key"),
        "currency_code",
        col("usd_per_unit").alias("exchange_rate_to_usd"),
    )


def convert_to_usd(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``order_date``, ``date_key``, ``exchange_rate_to_usd`` and ``line_amount_usd`` to order lines.

    ``rates`` is either a daily feed with the ``fact_exchange_rate_usd`` schema, joined on the exact order
    date, or the staged average rates, which apply to every date. The USD amount is null for lines with
    no order time or no matching rate.
    """
    dated_df = lines.withColumn("order_date", utc_day("order_time")).withColumn(
        "date_key", date_key("order_date")
    )
    if "date_key" in rates.columns:
        join_keys = ["date_key", "currency_code"]
        joined_df = lookup(
            dated_df, rates.select(*join_keys, "exchange_rate_to_usd"), join_keys
        )
    else:
        joined_df = lookup(
            dated_df, rates.select("currency_code", "usd_per_unit"), ["currency_code"]
        )
        joined_df = joined_df.withColumn(
            "exchange_rate_to_usd", expr("if(order_date IS NULL, NULL, usd_per_unit)")
        )
    return joined_df.withColumn(
        "line_amount_usd", at_rate("line_amount_local", "exchange_rate_to_usd")
    )


def attach_geo(lines: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Add the customer's location and its ``geo_key``. Locations without a country are treated as missing."""
    valid_locations = ip_locations.filter("country_code IS NOT NULL").select(
        "ip_hash", *PLACE_COLUMNS
    )
    return lookup(lines, valid_locations, ["ip_hash"]).withColumn(
        "geo_key", foreign_key(*PLACE_COLUMNS)
    )


def with_line_keys(lines: DataFrame) -> DataFrame:
    """Add the surrogate and foreign keys that can be derived from an order line without a join."""
    return with_device_attributes(lines).withColumns(
        {
            "sales_order_detail_key": surrogate_key("order_id", "line_number"),
            "store_key": foreign_key("store_id"),
            "product_key": foreign_key("product_id"),
            "customer_key": foreign_key("customer_id_hash"),
            "currency_key": foreign_key("currency_code"),
        }
    )


def fact_sales_order_detail(
    lines: DataFrame,
    ip_locations: DataFrame,
    rates: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the sales fact table: one row per order line, with its seven dimension keys and USD amount."""
    keyed_df = attach_geo(with_line_keys(convert_to_usd(lines, rates)), ip_locations)
    return keyed_df.selectExpr(*SALES_FACT_COLUMNS, *carry)


def revalue_lines(lines: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Revalue each order line at the daily rate for its order date. Missing rates are not forward-filled."""
    return convert_to_usd(lines, daily_rates).selectExpr(
        "order_id",
        "line_number",
        "order_date",
        "currency_code",
        "exchange_rate_to_usd AS daily_rate",
        "line_amount_usd",
    )
