"""Profiling and extraction of fields that exist only in the JSON payload of raw events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    map_keys,
    posexplode,
    schema_of_variant,
    sort_array,
    struct,
    when,
)

from cartlake.functions.base import computed_once, expression
from cartlake.functions.casts import to_boolean, to_long
from cartlake.functions.money import parse_price
from cartlake.functions.text import clean_string
from cartlake.functions.variants import (
    elements_or_object,
    is_object,
    json_keys,
    json_scalar,
    json_type,
    may_have_key,
    parse_fields,
    parse_members,
)
from cartlake.operators.sampling import sample_fraction
from cartlake.session import materialize

# Payload fields whose JSON type varies between events.
MIXED_TYPE_FIELDS = (
    "product_id",
    "store_id",
    "user_id_db",
    "time_stamp",
    "option",
    "cart_products",
)

_TEXT_FIELDS = (
    "utm_source",
    "utm_medium",
    "key_search",
    "currency",
    "recommendation_product_id",
)
_OTHER_FIELDS = (
    "price",
    "recommendation_clicked_position",
    "recommendation_product_position",
    "recommendation",
    "show_recommendation",
)
_OPTION_FIELDS = (
    "option_label",
    "option_id",
    "value_label",
    "value_id",
    "alloy",
    "diamond",
)
_COPIES_PER_ARRAY = 4_096


def count_json_types(
    events: DataFrame, fields: Sequence[str] = MIXED_TYPE_FIELDS
) -> DataFrame:
    """Count events per top-level payload field and JSON type. Missing fields are not counted."""
    return (
        events.select(parse_fields("payload", *fields).alias("fields"))
        .select(*(json_type(f"fields.{name}").alias(name) for name in fields))
        .unpivot([], list(fields), "field_name", "json_type")
        .groupBy("field_name", "json_type")
        .agg(count("json_type").alias("event_count"))
        .filter("event_count > 0")
    )


def count_json_keys(events: DataFrame, weight: str = "1") -> DataFrame:
    """Count events per event type and top-level payload key, weighting each row by the SQL expression ``weight``."""
    keys = explode(map_keys(parse_members("payload", "string")))
    return (
        events.select(
            col("collection").alias("event_type"),
            expr(f"{weight} AS weight"),
            keys.alias("payload_key"),
        )
        .groupBy("event_type", "payload_key")
        .agg(F.sum("weight").alias("event_count"))
    )


def estimate_json_key_counts(
    events: DataFrame, percent: float = 5, seed: int = 0
) -> DataFrame:
    """Estimate ``count_json_keys`` from a sample, parsing only the sampled payloads.

    Rows are sampled by event ID and duplicate number, so the sample is independent of the physical data layout.
    First occurrences are sampled during the scan; duplicates are counted and sampled using only their IDs.
    """

    def sample_rows(df: DataFrame) -> DataFrame:
        return sample_fraction(df, struct("event_id", "copy"), percent, seed)

    duplicates = (
        events.groupBy("event_id")
        .count()
        .filter("count > 1")
        .selectExpr("*", f"explode(sequence(2, count, {_COPIES_PER_ARRAY})) AS first")
        .selectExpr(
            "event_id",
            f"explode(sequence(first, least(first + {_COPIES_PER_ARRAY - 1}, count))) AS copy",
        )
    )
    payloads = events.select("event_id", "collection", "payload")
    original_sample = sample_rows(
        payloads.selectExpr("*", "1L AS copy")
    ).withColumnRenamed("copy", "count")
    duplicate_sample = payloads.join(
        materialize(sample_rows(duplicates).groupBy("event_id").count()), "event_id"
    ).distinct()
    key_counts = count_json_keys(
        original_sample.unionByName(duplicate_sample), weight="count"
    )
    estimate = F.round(col("sample_count") * 100 / percent).cast("long")
    return key_counts.withColumnRenamed("event_count", "sample_count").withColumn(
        "estimated_count", estimate
    )


@expression
def text_field(value: str) -> Column:
    """Extract a string or number as text. Booleans become null because the tracker writes false for "no campaign"."""
    return when(schema_of_variant(value) != "BOOLEAN", json_scalar(value))


def extract_payload_fields(events: DataFrame) -> DataFrame:
    """Extract campaign, search, price and recommendation fields from each distinct event with a parseable payload."""
    position = coalesce(
        to_long("recommendation_clicked_position"),
        to_long("recommendation_product_position"),
    )
    fields = parse_fields("payload", *_TEXT_FIELDS, *_OTHER_FIELDS, keep_digits=True)
    return (
        events.withColumn("fields", computed_once(fields))
        .filter("fields IS NOT NULL")
        .withColumns(
            {
                **{name: text_field(f"fields.{name}") for name in _TEXT_FIELDS},
                **{name: json_scalar(f"fields.{name}") for name in _OTHER_FIELDS},
            }
        )
        .withColumns(
            {
                **{name: clean_string(name) for name in _TEXT_FIELDS},
                "price": parse_price("price"),
                "recommendation_position": position,
                "from_recommendation": to_boolean("recommendation"),
                "show_recommendation": to_boolean("show_recommendation"),
            }
        )
        .selectExpr(
            "event_id",
            "collection AS event_type",
            "utm_source",
            "utm_medium",
            "key_search",
            "price",
            "currency",
            "recommendation_product_id",
            "recommendation_position",
            "from_recommendation",
            "show_recommendation",
        )
        .distinct()
    )


def normalize_options(events: DataFrame) -> DataFrame:
    """Explode each distinct event's ``option`` field, an array or a single object, into one row per element."""
    option = parse_fields("payload", "option", keep_digits=True)["option"]
    return (
        events.filter(may_have_key("payload", "option"))
        .select("event_id", option.alias("option"))
        .select(
            "event_id",
            when(is_object("option"), "object")
            .otherwise("array")
            .alias("source_shape"),
            posexplode(elements_or_object("option")).alias("position", "element"),
        )
        .withColumns(
            {
                "option_keys": sort_array(json_keys("element")),
                **{
                    name: json_scalar("element", f"$.{name}") for name in _OPTION_FIELDS
                },
            }
        )
        .selectExpr(
            "event_id",
            "position + 1L AS option_number",
            "source_shape",
            "option_keys",
            *_OPTION_FIELDS,
        )
        .distinct()
    )
