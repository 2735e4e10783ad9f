"""Product crawl transformations: fetch planning, page parsing and crawl log summaries.

Fetching runs outside Spark, and the responses are provided as a table. A crawl log contains the
``LOG_COLUMNS`` as strings and a ``log_seq`` column that gives the order in which records were logged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    format_string,
    get,
    isnull,
    lit,
    regexp_replace,
    substring,
    trim,
)

from cartlake.functions.base import computed_once
from cartlake.functions.casts import to_double, to_long
from cartlake.functions.money import percent
from cartlake.functions.pages import extract_page_metadata
from cartlake.functions.text import empty_to_null
from cartlake.operators.profiling import value_distribution
from cartlake.operators.ranking import first_row_per_key, number_rows
from cartlake.sources.schemas import CRAWLED_COLUMNS, LOG_COLUMNS, PAGE_COLUMNS

# Storefront product page URL, formatted with the host and the product id.
PRODUCT_URL_TEMPLATE = "https://%s/catalog/product/view/id/%s"

_MAX_DESCRIPTION_LENGTH = 1_000
_MAX_ERROR_LENGTH = 200


def _parse_pages(responses: DataFrame) -> DataFrame:
    """Add page metadata as ``facts`` and the ``PAGE_COLUMNS`` from JSON-LD. Only HTTP 200 responses are parsed."""
    metadata = computed_once(
        extract_page_metadata(expr("if(http_status = 200, html, NULL)"))
    )
    normalized_description = trim(regexp_replace("facts.description", r"(?U)\s+", " "))
    return (
        responses.withColumn("facts", metadata)
        .selectExpr(
            "*",
            "facts.product_type IS NOT NULL AS has_product",
            *(f"facts.{name}" for name in PAGE_COLUMNS),
        )
        .withColumn(
            "description", substring(normalized_description, 1, _MAX_DESCRIPTION_LENGTH)
        )
    )


def _with_fallbacks(pages: DataFrame) -> DataFrame:
    # For price and currency, the first element present takes precedence, even if it is empty.
    fallbacks = {
        "product_name": "coalesce(nullif(facts.og_title, ''), facts.title)",
        "price": "coalesce(facts.property_price, facts.meta_price, facts.element_price)",
        "currency": "coalesce(facts.property_currency, facts.meta_currency)",
        "category": "facts.breadcrumb",
        "image_url": "facts.og_image",
    }
    return pages.withColumns(
        {
            "is_product": expr(
                "has_product OR contains(coalesce(facts.og_type, ''), 'product')"
            ),
            **{
                name: expr(f"coalesce({name}, nullif({fallback}, ''))")
                for name, fallback in fallbacks.items()
            },
        }
    )


def extract_structured_products(responses: DataFrame) -> DataFrame:
    """Extract product attributes from the JSON-LD of each HTTP 200 response."""
    pages = _parse_pages(responses.filter("http_status = 200"))
    return pages.selectExpr("fetch_id", "product_id", "has_product", *PAGE_COLUMNS)


def extract_products(responses: DataFrame) -> DataFrame:
    """Like ``extract_structured_products``, but fill missing values from meta tags, the title and breadcrumbs."""
    pages = _with_fallbacks(_parse_pages(responses.filter("http_status = 200")))
    return pages.selectExpr("fetch_id", "product_id", "is_product", *PAGE_COLUMNS)


def classify_fetches(responses: DataFrame) -> DataFrame:
    """Build one crawl log record per response, sequenced by ``fetch_id``. Success requires a product page with a name."""
    success_condition = "is_product AND product_name IS NOT NULL"
    return _with_fallbacks(_parse_pages(responses)).selectExpr(
        "fetch_id AS log_seq",
        "product_id",
        f"if({success_condition}, 'True', 'False') AS success",
        "string(http_status) AS http_status",
        f"""CASE WHEN {success_condition} THEN NULL
                 WHEN http_status = 200 THEN 'not_product_page'
                 WHEN http_status = 404 THEN 'not_found'
                 WHEN http_status IS NULL THEN left(fetch_error, {_MAX_ERROR_LENGTH})
                 ELSE concat('http_', string(http_status)) END AS error""",
        *CRAWLED_COLUMNS,
    )


def _clean_log_records(log: DataFrame) -> DataFrame:
    """Drop records without a product id and convert empty strings to null."""
    return log.filter("product_id != ''").withColumns(
        {name: empty_to_null(name) for name in LOG_COLUMNS[1:]}
    )


def get_crawl_states(log: DataFrame) -> DataFrame:
    """Return finished product ids with their ``state``: crawled if any fetch succeeded, else not_found after a 404."""
    return (
        log.filter("product_id != '' AND (success = 'True' OR error = 'not_found')")
        .groupBy("product_id")
        .agg(expr("if(bool_or(success = 'True'), 'crawled', 'not_found') AS state"))
    )


def get_pending_products(products: DataFrame, log: DataFrame) -> DataFrame:
    """Return the products that still need to be crawled. Failures other than a 404 are retryable."""
    return products.join(get_crawl_states(log), "product_id", "left_anti")


def build_host_pools(
    hosts: DataFrame, preferred_hosts: Sequence[str], top_hosts: int = 10
) -> tuple[list[str], list[str]]:
    """Return the primary and fallback host pools.

    The primary pool holds the preferred hosts that were observed, or the first preferred host if none were.
    The fallback pool holds the ``top_hosts`` highest-ranked remaining hosts.
    """
    observed = {
        row.host
        for row in hosts.filter(col("host").isin(*preferred_hosts))
        .select("host")
        .distinct()
        .collect()
    }
    primary = [host for host in preferred_hosts if host in observed] or [
        preferred_hosts[0]
    ]
    fallback = (
        hosts.filter(~col("host").isin(*primary)).orderBy("host_rank").limit(top_hosts)
    )
    return primary, [row.host for row in fallback.collect()]


def _build_round_robin_url(pool: Sequence[str]) -> Column:
    if not pool:
        return lit(None).cast("string")
    host_index = ((col("queue_position") - 1) % len(pool)).cast("int")
    return format_string(
        PRODUCT_URL_TEMPLATE, get(lit(list(pool)), host_index), "product_id"
    )


def plan_fetches(
    pending: DataFrame,
    hosts: DataFrame,
    preferred_hosts: Sequence[str],
    top_hosts: int = 10,
    limit: int | None = None,
) -> DataFrame:
    """Build the fetch queue in descending order of event count, assigning hosts from each pool round-robin."""
    primary, fallback = build_host_pools(hosts, preferred_hosts, top_hosts)
    order_by = [desc("event_count"), "product_id"]
    queue = number_rows(
        pending.select("product_id", "event_count"), order_by, "queue_position"
    )
    if limit is not None:
        queue = queue.filter(col("queue_position") <= limit)
    return queue.withColumns(
        {
            "primary_url": _build_round_robin_url(primary),
            "fallback_url": _build_round_robin_url(fallback),
        }
    )


def get_successful_crawls(log: DataFrame) -> DataFrame:
    return (
        _clean_log_records(log)
        .filter("success = 'True'")
        .selectExpr("log_seq", "product_id", *CRAWLED_COLUMNS)
    )


def get_latest_successful_crawl(log: DataFrame) -> DataFrame:
    """Return the ``CRAWLED_COLUMNS`` of each product's latest successful crawl, breaking ties by lowest ``log_seq``."""
    return first_row_per_key(
        get_successful_crawls(log), ["product_id"], [desc("crawled_at"), "log_seq"]
    ).drop("log_seq")


def deduplicate_crawl_log(log: DataFrame) -> DataFrame:
    """Keep the first logged record per product, preferring records with a product name. Failed crawls are included."""
    return first_row_per_key(
        _clean_log_records(log), ["product_id"], [isnull("product_name"), "log_seq"]
    ).drop("log_seq")


def cast_to_catalog_types(records: DataFrame) -> DataFrame:
    """Cast crawl log columns to their catalog types. Unparseable values become null."""
    casts = {
        "success": expr(
            "CASE success WHEN 'True' THEN true WHEN 'False' THEN false END"
        ),
        "http_status": to_long("http_status"),
        "price": to_double("price"),
    }
    return records.withColumns(
        {name: column for name, column in casts.items() if name in records.columns}
    )


def crawl_summary(log: DataFrame) -> DataFrame:
    """Return the count and share of records per outcome and HTTP status."""
    outcome_columns = {name: empty_to_null(name) for name in ("success", "http_status")}
    return value_distribution(
        log.withColumns(outcome_columns), list(outcome_columns), "record_count"
    )


def catalog_coverage(discovery: DataFrame, log: DataFrame) -> DataFrame:
    """Add crawl progress and coverage metrics to the single-row output of ``discovery_summary``."""
    finished_count = get_crawl_states(log).selectExpr("count(*)").scalar()
    crawled_counts = (
        get_latest_successful_crawl(log)
        .selectExpr(
            "struct(count(*) AS crawled_ids, count(category) AS ids_with_category)"
        )
        .scalar()
    )
    return (
        discovery.withColumns(
            {"finished_ids": finished_count, "crawled": crawled_counts}
        )
        .select(*discovery.columns, "finished_ids", "crawled.*")
        .withColumns(
            {
                "coverage_pct": percent(
                    "crawled_ids", expr("greatest(discovered_ids, 1)")
                ),
                "category_pct": percent(
                    "ids_with_category", expr("greatest(crawled_ids, 1)")
                ),
            }
        )
    )
