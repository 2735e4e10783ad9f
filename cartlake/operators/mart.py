"""The denormalized sales mart used by dashboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from cartlake.functions.dates import calendar_attributes, utc_hour
from cartlake.operators.dimensions import UNKNOWN, UNKNOWN_MEMBERS, customer_type
from cartlake.operators.facts import convert_to_usd, with_line_keys
from cartlake.operators.joins import lookup

# Attributes selected from each dimension, in join order. Dimensions that grow with the data are joined first,
# so that rows are still narrow if a shuffle is needed.
DIMENSION_ATTRIBUTES = {
    "customer": ("customer_type",),
    "geo": ("country_code", "country_name", "region_name", "city_name"),
    "product": ("product_id", "product_name", "category_name", "category_group_name"),
    "device": ("device_type", "is_bot"),
    "store": ("store_id", "store_domain", "market_country_code"),
    "currency": ("currency_name",),
    "date": (
        "order_date",
        "year_month",
        "year",
        "quarter_name",
        "month_number",
        "month_name",
        "week_of_year",
        "day_of_week",
        "day_name",
        "is_weekend",
    ),
}

MART_COLUMNS = (
    "sales_order_detail_key",
    "order_id",
    "line_number",
    *DIMENSION_ATTRIBUTES["date"],
    "order_hour_utc",
    *DIMENSION_ATTRIBUTES["geo"],
    *DIMENSION_ATTRIBUTES["store"],
    *DIMENSION_ATTRIBUTES["product"],
    "customer_key",
    "customer_type",
    *DIMENSION_ATTRIBUTES["device"],
    "order_qty",
    "unit_price_local",
    "line_amount_local",
    "currency_code",
    "currency_name",
    "line_amount_usd",
)


def attach_dimension(df: DataFrame, name: str, dimension: DataFrame) -> DataFrame:
    """Join a dimension's mart attributes on ``<name>_key``, replacing any existing columns with the same names."""
    join_key = f"{name}_key"
    attributes = DIMENSION_ATTRIBUTES[name]
    members = dimension.withColumnRenamed("full_date", "order_date").selectExpr(
        join_key, *attributes
    )
    return lookup(df.drop(*attributes), members, [join_key])


def mart_sales(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join the sales fact table to all seven dimensions. ``dimensions`` is keyed by short name, such as ``geo``."""
    mart_df = fact.withColumn("order_hour_utc", utc_hour("order_time"))
    for name in DIMENSION_ATTRIBUTES:
        mart_df = attach_dimension(mart_df, name, dimensions[name])
    return mart_df.selectExpr(*MART_COLUMNS)


def sales_lines(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the mart's measures, keys, and calendar, customer and device attributes to staged order lines.

    These are derived directly from each line, so reports that use them do not need to build any dimensions.
    """
    known_customer_type = when(
        isnotnull("customer_id_hash"), customer_type("is_registered")
    )
    return (
        with_line_keys(convert_to_usd(lines, rates))
        .withColumns(
            {
                **calendar_attributes("order_date"),
                "order_hour_utc": utc_hour("order_time"),
                "customer_type": known_customer_type.otherwise(UNKNOWN),
            }
        )
        .fillna(UNKNOWN_MEMBERS["date"])
    )
