"""Ingestion rules for files arriving in object storage: routing, load ids and record validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    concat,
    exists,
    expr,
    is_valid_utf8,
    isnull,
    lit,
    map_keys,
    map_values,
    when,
)

from cartlake.functions.base import computed_once, expression
from cartlake.functions.variants import is_nested, parse_members, quote_numbers
from cartlake.sources.schemas import RAW_COLUMNS

# The source object prefix for each raw table, the load file suffix and the load id prefix.
ROUTES = {table: f"staging/{table}/incoming/" for table in RAW_COLUMNS}
LOAD_FILE_SUFFIX = ".jsonl.gz"
LOAD_ID_PREFIX = "gcs_load_"

LOAD_COLUMNS = ("load_id", "bucket_name", "object_name", "generation", "target_table")
CORRUPT_FILE_ERROR = "damaged gzip file"


def route_arrivals(
    arrivals: DataFrame,
    routes: Mapping[str, str] = ROUTES,
    suffix: str = LOAD_FILE_SUFFIX,
) -> DataFrame:
    """Add ``target_table`` and ``load_id``, both null for objects that are not load files. Supports streaming.

    The id depends only on bucket, object name and generation, so it is stable across message redeliveries.
    """
    object_name = col("object_name")
    table_matches = (
        when(object_name.startswith(prefix), table) for table, prefix in routes.items()
    )
    key_expr = (
        "concat(bucket_name, '/', object_name, '#', coalesce(string(generation), ''))"
    )
    return arrivals.withColumn(
        "target_table", when(object_name.endswith(suffix), coalesce(*table_matches))
    ).withColumn(
        "load_id",
        expr(
            f"if(target_table IS NULL, NULL, '{LOAD_ID_PREFIX}' || left(sha2({key_expr}, 256), 32))"
        ),
    )


def get_requested_loads(notifications: DataFrame) -> DataFrame:
    """Return one row per distinct load requested by the notifications."""
    return (
        route_arrivals(notifications)
        .filter("target_table IS NOT NULL")
        .select(*LOAD_COLUMNS)
        .distinct()
    )


@expression
def _get_line_error(columns: Sequence[str]) -> Column:
    unknown_field = array_min(array_except(map_keys("members"), lit(list(columns))))
    return coalesce(
        when(isnull("line"), CORRUPT_FILE_ERROR)
        .when(~is_valid_utf8("line"), "not UTF-8")
        .when(isnull("members"), "not one JSON object"),
        concat(lit("unknown field "), unknown_field),
        when(
            exists(map_values("members"), lambda value: is_nested(value)),
            "nested value",
        ),
    )


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each non-blank ``line`` with its parsed ``columns`` and any validation error in ``_problem``.

    Each line is parsed only once. Numbers and booleans keep their JSON text. A null line indicates a corrupt file.
    """
    return (
        lines.filter(
            isnull("line") | col("line").startswith("{") | col("line").rlike(r"(?U)\S")
        )
        .withColumn("members", computed_once(parse_members(quote_numbers("line"))))
        .withColumn("_problem", _get_line_error(tuple(columns)))
        .selectExpr(
            *(name for name in lines.columns if name != "line"),
            *(f"try_cast(members['{name}'] AS string) AS {name}" for name in columns),
            "_problem",
        )
    )
