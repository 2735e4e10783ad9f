"""Product catalog jobs: discover product ids, plan the crawl, log its results and upsert them.

The jobs exchange files through a shared ``CatalogFolder``, from which the crawler also reads its work list.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import LongType

from cartlake.operators import category_model, crawl, discovery
from cartlake.operators.checks import check_unique, assert_no_violations
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import first_row_per_key
from cartlake.operators.staging import stg_products
from cartlake.operators.upserts import upsert_columns, upsert_replace
from cartlake.plans import demo
from cartlake.plans.reporting import log_report
from cartlake.session import materialize, new_folder, run_concurrently
from cartlake.sources.handoff import (
    read_crawl_log,
    read_handoff,
    read_lines,
    write_handoff,
    write_lines,
)
from cartlake.sources.inputs import InputTables
from cartlake.sources.schemas import LOG_COLUMNS, SCHEMAS, text_schema
from cartlake.sources.tables import (
    WRITE_ID_COLUMN,
    Batch,
    StoredTable,
    VersionedFolder,
    create_local_dataframe,
)

log = logging.getLogger(__name__)

_ID_LIST = text_schema("product_id", "url", "event_count", event_count=LongType())


@dataclass(frozen=True)
class CatalogFolder:
    """Input and output paths of the catalog jobs."""

    id_list: str
    host_list: str
    work_list: str
    crawl_log: str
    clean_records: str
    catalog: str

    @classmethod
    def at(cls, root: str) -> "CatalogFolder":
        return cls(
            id_list=f"{root}/id_list.csv",
            host_list=f"{root}/host_list.txt",
            work_list=f"{root}/work_list.csv",
            crawl_log=f"{root}/products_raw.csv",
            clean_records=f"{root}/latest_crawls.csv",
            catalog=f"{root}/product_catalog",
        )


def catalog_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the catalog table, deduplicated to the most recently written row per product."""
    return StoredTable(
        spark,
        path,
        combine=lambda df: first_row_per_key(
            df, ["product_id"], [desc(WRITE_ID_COLUMN)]
        ),
    )


def publish_discovery(
    events: DataFrame, brand: str, folder: CatalogFolder
) -> DataFrame:
    """Write the id and host lists in descending order of frequency, and return the discovered products."""
    products = materialize(discovery.discover_products(events))
    hosts = discovery.count_products_by_host(products, brand)
    run_concurrently(
        events.sparkSession,
        lambda: write_handoff(
            products,
            folder.id_list,
            _ID_LIST.names,
            [desc("event_count"), "product_id"],
        ),
        lambda: write_lines(
            hosts, folder.host_list, "host", [desc("product_count"), "host"]
        ),
        lambda: log_report("discovery", discovery.discovery_summary(products, brand)),
    )
    return products


def publish_work_list(
    spark: SparkSession,
    folder: CatalogFolder,
    preferred_hosts: Sequence[str],
    limit: int | None = None,
) -> DataFrame:
    """Write and return the queue of products still to be fetched, truncated to ``limit`` if given."""
    products = read_handoff(spark, folder.id_list, _ID_LIST)
    pending = crawl.get_pending_products(
        products, read_crawl_log(spark, folder.crawl_log)
    )
    hosts = read_lines(spark, folder.host_list, "host", position="host_rank")
    work_list = crawl.plan_fetches(pending, hosts, preferred_hosts, limit=limit)
    write_handoff(work_list, folder.work_list, order_by=["queue_position"])
    return read_handoff(spark, folder.work_list, work_list.schema)


def log_responses(
    responses: DataFrame,
    crawl_log: str,
    crawl_id: str,
    product_ids: DataFrame | None = None,
) -> DataFrame:
    """Append a crawl's results to the CSV log and return them. The append is idempotent per ``crawl_id``.

    If ``product_ids`` is given, the responses are filtered to those ids, which must be distinct.
    """
    if product_ids is not None:
        responses = lookup(
            responses,
            product_ids.selectExpr("product_id", "true AS wanted"),
            ["product_id"],
        ).filter("wanted")
    records = materialize(crawl.classify_fetches(responses))
    # A crawl's batch number is the number of writes that precede it.
    dataset = VersionedFolder(responses.sparkSession, crawl_log)
    batch_number = dataset.applied().get(crawl_id, len(dataset.folders()))
    run_concurrently(
        responses.sparkSession,
        lambda: write_handoff(
            records,
            crawl_log,
            LOG_COLUMNS,
            ["log_seq"],
            append=Batch(crawl_id, batch_number),
        ),
        lambda: log_report(f"crawl {crawl_id}", crawl.crawl_summary(records)),
    )
    return records


def _upsert_catalog(
    records: DataFrame, catalog: str, upsert: Callable[..., DataFrame]
) -> DataFrame:
    spark = records.sparkSession
    table = catalog_table(spark, catalog)
    current = (
        table.read()
        if table.exists()
        else create_local_dataframe(spark, [], SCHEMAS["product_catalog"])
    )
    merged = materialize(
        upsert(current, crawl.cast_to_catalog_types(records), "product_id")
    )
    change_counts = merged.selectExpr(
        *(
            f"count_if(change = '{change}') AS {change}"
            for change in ("inserted", "updated", "kept")
        )
    )
    _, (counts,) = run_concurrently(
        spark,
        lambda: table.replace(
            merged.drop("change"),
            lambda df: assert_no_violations(
                check_unique(df, "product_id"), "product ids repeat"
            ),
        ),
        lambda: log_report("catalog", change_counts),
    )
    log.info(
        "the catalog has %d products, the deduplicated log %d",
        sum(counts),
        counts.inserted + counts.updated,
    )
    return merged


def load_catalog(
    spark: SparkSession, crawl_log: str, catalog: str, loaded_at: datetime
) -> DataFrame:
    """Upsert one full log record per product, including failures. Return the catalog with a ``change`` column."""
    records = crawl.deduplicate_crawl_log(
        read_crawl_log(spark, crawl_log, required=True)
    ).withColumns(
        {
            "_loaded_at": lit(loaded_at),
            "_source_file": lit(crawl_log.rstrip("/").rpartition("/")[2]),
        }
    )
    return _upsert_catalog(records, catalog, upsert_replace)


def merge_crawls(spark: SparkSession, folder: CatalogFolder) -> DataFrame:
    """Upsert the columns of each product's latest successful crawl. Return the catalog with a ``change`` column."""
    latest_crawls = materialize(
        crawl.get_latest_successful_crawl(
            read_crawl_log(spark, folder.crawl_log, required=True)
        )
    )
    merged, _ = run_concurrently(
        spark,
        lambda: _upsert_catalog(latest_crawls, folder.catalog, upsert_columns),
        lambda: write_handoff(latest_crawls, folder.clean_records),
    )
    return merged


def update_catalog(
    events: DataFrame,
    responses: DataFrame,
    brand: str,
    folder: CatalogFolder,
    crawl_id: str,
) -> DataFrame:
    """Discover products, log the crawl responses for the pending ones and merge them into the catalog.

    Returns every discovered product with its state before and after: crawled, not_found or pending.
    Rerunning a ``crawl_id`` gives the same report, because its own records are excluded from the prior state.
    """
    spark = events.sparkSession
    prior_write_count = VersionedFolder(spark, folder.crawl_log).applied().get(crawl_id)
    products, prior_states = run_concurrently(
        spark,
        lambda: publish_discovery(events, brand, folder),
        lambda: materialize(
            crawl.get_crawl_states(
                read_crawl_log(spark, folder.crawl_log, writes=prior_write_count)
            )
        ),
    )
    records = log_responses(
        responses,
        folder.crawl_log,
        crawl_id,
        products.join(prior_states, "product_id", "left_anti"),
    )

    updated_log = read_crawl_log(spark, folder.crawl_log)
    coverage = crawl.catalog_coverage(
        discovery.discovery_summary(products, brand), updated_log
    )
    catalog, _ = run_concurrently(
        spark,
        lambda: merge_crawls(spark, folder),
        lambda: log_report("coverage", coverage),
    )
    return (
        products.join(
            prior_states.withColumnRenamed("state", "earlier_state"),
            "product_id",
            "left",
        )
        .join(records.groupBy("product_id").count(), "product_id", "left")
        .join(crawl.get_crawl_states(updated_log), "product_id", "left")
        .join(catalog, "product_id", "left")
        .selectExpr(
            "product_id",
            "event_count",
            "coalesce(earlier_state, 'pending') AS state_before",
            "coalesce(count, 0) AS fetch_count",
            "coalesce(state, 'pending') AS state_after",
            "product_name",
            "category",
        )
    )


def discover_products(
    spark: SparkSession,
    data_dir: str,
    brand: str = demo.BRAND,
    target: str | None = None,
) -> DataFrame:
    """List every product seen in browsing events or successful checkouts, with a sample URL and event count."""
    folder = CatalogFolder.at(target or new_folder(spark, "catalog"))
    return publish_discovery(InputTables(spark, data_dir)["raw_events"], brand, folder)


def storefront_hosts(
    spark: SparkSession, data_dir: str, brand: str = demo.BRAND
) -> DataFrame:
    """Rank storefront hosts by the number of products whose sample URL is on each host."""
    return discovery.storefront_hosts(
        discovery.discover_products(InputTables(spark, data_dir)["raw_events"]), brand
    )


def extract_structured_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product attributes from the JSON-LD blocks of the fetched pages."""
    return crawl.extract_structured_products(
        InputTables(spark, data_dir)["crawl_responses"]
    )


def extract_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched pages into product records, falling back to meta tags, title and breadcrumbs."""
    return crawl.extract_products(InputTables(spark, data_dir)["crawl_responses"])


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the crawl log by outcome and HTTP status."""
    return crawl.crawl_summary(InputTables(spark, data_dir)["crawl_log"])


def catalog_coverage(
    spark: SparkSession, data_dir: str, brand: str = demo.BRAND
) -> DataFrame:
    """Report the number of discovered products and their crawl coverage."""
    tables = InputTables(spark, data_dir)
    summary = discovery.discovery_summary(
        discovery.discover_products(tables["raw_events"]), brand
    )
    return crawl.catalog_coverage(summary, tables["crawl_log"])


def infer_category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category group from its name, and log the accuracy on held-out products.

    The predictions are used to impute crawled categories that are missing or just the home page.
    """
    products = materialize(
        category_model.label_products(
            stg_products(InputTables(spark, data_dir)["raw_products"])
        )
    )
    model = category_model.CategoryModel.fit(products.filter("data_split = 'train'"))
    predictions = materialize(model.predict(products))
    log_report("category model", category_model.compute_holdout_accuracy(predictions))
    return predictions
