"""Profiling for the string-typed raw tables: key uniqueness, type conformance, nulls and join coverage."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    spark_partition_id,
    transform,
    when,
)

from cartlake.functions.addresses import is_ip
from cartlake.functions.base import expression, sql_literal
from cartlake.functions.casts import (
    epoch_time,
    from_epoch,
    iso_time,
    safe_cast,
    to_long,
)
from cartlake.functions.money import percent
from cartlake.functions.variants import (
    json_elements,
    json_id,
    may_have_key,
    parse_fields,
)
from cartlake.operators.ranking import top_k
from cartlake.sources.schemas import LINEAGE_COLUMNS
from cartlake.sources.tables import create_local_dataframe

# HyperLogLog (HLL) sketches with 2^14 buckets have a typical error of 0.8%.
SKETCH_BITS = 14
_SKETCH_MERGE_BUCKETS = 256

_COLUMN_COUNT_EXPRS = {
    "total_rows": "count(*)",
    "null_count": "count(*) - count({0})",
    "blank_count": r"count_if({0} NOT RLIKE r'(?U)\S')",
}

_EMAIL_PATTERN = r"(?U)^[^@\s]++@(?=[^@\s]++\z).+\..+\z"

PRODUCT_ID_SOURCES = (
    "product_id",
    "viewing_product_id",
    "recommendation_product_id",
    "cart_products",
)


def union_table_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Union the profiles of several tables, adding a ``table_name`` column."""
    labeled_dfs = (
        df.selectExpr(f"{sql_literal(name)} AS table_name", "*")
        for name, df in profiles.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of whether ``key`` is a valid primary key. Null keys count as duplicates."""
    return (
        df.groupBy(col(key).alias("key"))
        .count()
        .selectExpr(
            f"{sql_literal(key)} AS key_column",
            "coalesce(sum(count), 0) AS total_rows",
            "count(key) AS distinct_keys",
            "coalesce(sum(count), 0) - count(key) AS duplicate_rows",
            "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS null_keys",
            "count_if(key IS NOT NULL AND count > 1) AS repeated_keys",
        )
    )


def profile_columns(
    df: DataFrame, exclude: Sequence[str] = (), exact: bool = False
) -> DataFrame:
    """Count rows, nulls, blanks and distinct values for each column in a single scan.

    Distinct counts are estimated with HLL sketches unless ``exact`` is set, which shuffles every distinct value.
    """
    names = [name for name in df.columns if name not in exclude]
    string_df = df.selectExpr(
        *(f"string(`{name}`) AS value_{index}" for index, name in enumerate(names))
    )
    if exact:
        stack_args = ", ".join(
            f"{sql_literal(name)}, {value}"
            for name, value in zip(names, string_df.columns)
        )
        unpivoted = string_df.selectExpr(
            f"stack({len(names)}, {stack_args}) AS (column_name, value)"
        )
        counts = (
            expr(f"{template.format('value')} AS {name}")
            for name, template in _COLUMN_COUNT_EXPRS.items()
        )
        partial_aggs = unpivoted.groupBy("column_name", "value").agg(*counts)
        distinct_count = count("value")
    else:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them. Merge in two
        # stages so that a single task does not receive the sketches from every input task.
        sketch = (
            f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_BITS})"
        )
        measures = ", ".join(
            f"{sql} AS {name}"
            for name, sql in {**_COLUMN_COUNT_EXPRS, "sketch": sketch}.items()
        )
        column_structs = ", ".join(
            f"struct({sql_literal(name)} AS column_name, {measures.format(value)})"
            for name, value in zip(names, string_df.columns)
        )
        buckets = string_df.withColumn(
            "merger", spark_partition_id() % _SKETCH_MERGE_BUCKETS
        ).groupBy("merger")
        partial_aggs = buckets.agg(
            expr(f"array({column_structs}) AS columns")
        ).selectExpr("inline(columns)")
        distinct_count = hll_sketch_estimate(hll_union_agg("sketch", True))
    # Add a placeholder row per column so that an empty table still lists its columns.
    placeholders = create_local_dataframe(
        df.sparkSession, [(name,) for name in names], "column_name string"
    )
    totals = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COLUMN_COUNT_EXPRS
    )
    return (
        partial_aggs.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*totals, distinct_count.alias("distinct_approx"))
        .withColumn("null_pct", percent("null_count", "total_rows"))
        .select(
            "column_name",
            "total_rows",
            "null_count",
            "null_pct",
            "blank_count",
            "distinct_approx",
        )
    )


class TypeRule(NamedTuple):
    """The expected type of a raw column: ip, email or a type supported by ``safe_cast``."""

    column: str
    expected_type: str
    null_passes: bool = True
    empty_passes: bool = False


@expression
def _count_invalid_rows(rule: TypeRule) -> Column:
    value = col(rule.column)
    if rule.expected_type == "ip":
        matches_type = is_ip(rule.column)
    elif rule.expected_type == "email":
        matches_type = value.rlike(_EMAIL_PATTERN)
    else:
        matches_type = safe_cast(rule.column, rule.expected_type).isNotNull()
    is_valid = (
        when(value.isNull(), rule.null_passes)
        .when(value == "", rule.empty_passes)
        .otherwise(matches_type)
    )
    return count_if(~is_valid).alias(rule.column)


def type_conformance(df: DataFrame, rules: Sequence[TypeRule]) -> DataFrame:
    """For each rule, count the rows whose value cannot be parsed as the expected type."""
    stack_args = ", ".join(
        f"'{rule.column}', '{rule.expected_type}', `{rule.column}`" for rule in rules
    )
    counts = df.agg(*map(_count_invalid_rows, rules))
    return counts.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (column_name, expected_type, invalid_rows)"
    )


def value_distribution(
    df: DataFrame, columns: Sequence[str], count_column: str, *measures: Column
) -> DataFrame:
    """Group by ``columns`` and return the row count, percentage of all rows (``pct``) and any extra measures."""
    counts = df.groupBy(*columns).agg(count("*").alias(count_column), *measures)
    return counts.withColumn("_total", df.selectExpr("count(*)").scalar()).select(
        *columns,
        count_column,
        percent(count_column, "_total").alias("pct"),
        *counts.columns[len(columns) + 1 :],
    )


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Return the count and time range per event type. The range ignores non-integer timestamps."""
    event_time = from_epoch(to_long("time_stamp"))
    return value_distribution(
        events.withColumnRenamed("collection", "event_type"),
        ["event_type"],
        "event_count",
        F.min(event_time).alias("first_event"),
        F.max(event_time).alias("last_event"),
    )


def event_time_range(distribution: DataFrame) -> DataFrame:
    """Return the overall first and last event times from the output of ``event_type_distribution``."""
    return distribution.selectExpr(
        "min(first_event) AS first_event", "max(last_event) AS last_event"
    )


def export_run_summary(events: DataFrame) -> DataFrame:
    """Return the row count, distinct event count and time range of each export run.

    Also counts events whose timestamp is missing or later than their export time.
    """
    return (
        events.withColumn("event_time", epoch_time("time_stamp"))
        .groupBy("event_id", "event_time", *LINEAGE_COLUMNS)
        .count()
        .groupBy("_run_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("event_count"),
            count_if(isnull("event_time")).alias("untimed_events"),
            count_if(col("event_time") > iso_time("_exported_at")).alias(
                "future_events"
            ),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def top_categories(products: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent raw category values."""
    counts = products.groupBy("category").agg(count("*").alias("product_count"))
    return top_k(counts, "product_count", "category", k, "category_rank")


def ip_join_coverage(events: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Return one row counting the events whose IP is in the raw location table, and those that are geolocated."""
    events_per_ip = events.filter("ip IS NOT NULL").groupBy("ip").count()
    known_ips = ip_locations.groupBy("ip").agg(
        expr("bool_or(geo_status <=> 'FOUND') AS found")
    )
    return (
        events_per_ip.join(known_ips, "ip", "left")
        .selectExpr(
            "coalesce(sum(count), 0) AS events_with_ip",
            "coalesce(sum(count) FILTER (WHERE found IS NOT NULL), 0) AS matched_events",
            "coalesce(sum(count) FILTER (WHERE found), 0) AS located_events",
        )
        .withColumn(
            "location_coverage_pct", percent("located_events", "events_with_ip")
        )
    )


def product_join_coverage(events: DataFrame, products: DataFrame) -> DataFrame:
    """For each of ``PRODUCT_ID_SOURCES``, count how many of its distinct IDs exist in the raw catalog."""
    column_ids = events.selectExpr(
        "stack(2, 'product_id', product_id, 'viewing_product_id', viewing_product_id) AS (id_source, id)"
    )
    fields = ("recommendation_product_id", "cart_products")
    cart_item_ids = transform(
        json_elements("fields.cart_products"),
        lambda item: json_id(item, "$.product_id"),
    )
    payload_ids = (
        events.filter(may_have_key("payload", *fields))
        .select(parse_fields("payload", *fields).alias("fields"))
        .select(
            array(json_id("fields.recommendation_product_id")).alias("recommended"),
            cart_item_ids.alias("carted"),
        )
        .selectExpr(
            "stack(2, 'recommendation_product_id', recommended, 'cart_products', carted) AS (id_source, ids)"
        )
        .selectExpr("id_source", "explode(ids) AS id")
    )
    catalog_ids = products.selectExpr("'catalog' AS id_source", "product_id AS id")
    stack_args = ", ".join(
        f"'{name}', count_if({name}), count_if({name} AND catalog)"
        for name in PRODUCT_ID_SOURCES
    )
    return (
        column_ids.unionByName(payload_ids)
        .unionByName(catalog_ids)
        .filter("id != ''")
        .groupBy("id")
        .agg(
            *(
                expr(f"bool_or(id_source = '{name}') AS {name}")
                for name in (*PRODUCT_ID_SOURCES, "catalog")
            )
        )
        .selectExpr(
            f"stack({len(PRODUCT_ID_SOURCES)}, {stack_args}) AS (id_source, distinct_ids, found_ids)"
        )
        .withColumn("coverage_pct", percent("found_ids", "distinct_ids"))
    )
