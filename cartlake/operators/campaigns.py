"""Last-touch attribution of orders to marketing campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, unix_seconds

from cartlake.functions.base import computed_once
from cartlake.functions.casts import epoch_time
from cartlake.functions.keys import device_hash
from cartlake.functions.text import clean_string
from cartlake.functions.variants import may_have_key, parse_fields
from cartlake.operators.joins import lookup_as_of
from cartlake.operators.payloads import text_field
from cartlake.session import materialize, run_concurrently

_CAMPAIGN_COLUMNS = ("utm_source", "utm_medium")


def extract_campaign_touches(events: DataFrame, salt: str) -> DataFrame:
    """Extract touches from the raw events that have a campaign source, a device and a timestamp."""
    return (
        events.filter(may_have_key("payload", "utm_source"))
        .withColumn(
            "fields",
            computed_once(
                parse_fields("payload", *_CAMPAIGN_COLUMNS, keep_digits=True)
            ),
        )
        .select(
            device_hash(clean_string("device_id"), salt).alias("device_hash"),
            epoch_time("time_stamp").alias("touch_time"),
            col("event_id").alias("touch_event_id"),
            *(
                clean_string(text_field(f"fields.{name}")).alias(name)
                for name in _CAMPAIGN_COLUMNS
            ),
        )
        .dropna(subset=["device_hash", "touch_time", "utm_source"])
    )


def attribute_last_touch(order_lines: DataFrame, touches: DataFrame) -> DataFrame:
    """Return each order in the priced ``order_lines`` with its revenue and its device's latest touch as of order time.

    Ties on touch time are broken by the highest event id. Orders and touches are range-partitioned by device and
    time, which spreads a bot's device across tasks and avoids skew.
    """
    orders = order_lines.groupBy("order_id", "order_time", "device_hash").agg(
        F.sum("line_amount_usd").alias("revenue_usd")
    )
    # Materialize first: the sort samples its input, which would otherwise parse the payloads twice.
    orders, touches = run_concurrently(
        order_lines.sparkSession,
        lambda: materialize(orders),
        lambda: materialize(touches),
    )
    sort_key_template = (
        "struct(device_hash, {} AS time, {} AS is_order, {} AS event_id) AS moment"
    )
    matched = lookup_as_of(
        orders.selectExpr("*", sort_key_template.format("order_time", "true", "''")),
        "moment",
        touches.selectExpr(
            "*", sort_key_template.format("touch_time", "false", "touch_event_id")
        ),
        "moment",
        "touch",
    )
    return matched.withColumn(
        "touch", expr("if(touch.device_hash = device_hash, touch, NULL)")
    ).select(
        "order_id",
        "order_time",
        *(
            f"touch.{name}"
            for name in ("touch_event_id", "touch_time", *_CAMPAIGN_COLUMNS)
        ),
        "revenue_usd",
    )


def aggregate_campaign_revenue(attributed_orders: DataFrame) -> DataFrame:
    """Aggregate ``attribute_last_touch`` output by source and medium. Unattributed orders form the null group."""
    seconds_since_touch = unix_seconds("order_time") - unix_seconds("touch_time")
    return attributed_orders.groupBy(*_CAMPAIGN_COLUMNS).agg(
        count("*").alias("order_count"),
        F.sum("revenue_usd").cast("decimal(28,2)").alias("revenue_usd"),
        count_if(seconds_since_touch <= 86_400).alias("orders_within_a_day"),
    )
