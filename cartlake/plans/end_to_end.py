"""End-to-end pipeline from event documents and fetched pages to the sales mart."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from cartlake.plans.catalog import CatalogFolder, load_catalog, log_responses
from cartlake.plans.export import export_and_load, reconcile_load
from cartlake.plans.geo import refresh_locations
from cartlake.plans.reporting import log_report
from cartlake.plans.warehouse import WarehouseBuild, refresh_warehouse
from cartlake.session import run_concurrently
from cartlake.sources.schemas import EVENT_COLLECTION


@dataclass(frozen=True)
class ProjectFolders:
    """Storage paths. ``operational`` holds the location table and the ``CatalogFolder``; ``landing`` is a bucket."""

    operational: str
    landing: str
    warehouse: str

    @classmethod
    def at(cls, root: str) -> "ProjectFolders":
        return cls(f"{root}/operational", f"{root}/landing", f"{root}/warehouse")


def _as_documents(table: DataFrame, collection: str, key_column: str) -> DataFrame:
    return table.select(
        col(key_column).alias("doc_id"),
        lit(collection).alias("collection_name"),
        to_json(struct("*")).alias("doc_json"),
    )


def run_project(
    documents: DataFrame,
    ip_ranges: DataFrame,
    responses: DataFrame,
    lookup_files: Mapping[str, str],
    folders: ProjectFolders,
    run_id: str,
    run_time: datetime,
    salt: str,
    namespace: str | None = None,
) -> WarehouseBuild:
    """Load the events, enrich them with locations and products, and build and test the warehouse.

    Steps are idempotent per ``run_id``: an interrupted run can be resumed, and rerunning a finished one changes nothing.
    Loads are append-only, so a later run with a different id should be given only new documents.
    """
    spark = documents.sparkSession
    events = documents.filter(col("collection_name") == EVENT_COLLECTION)

    def load_and_geolocate_events() -> DataFrame:
        _, raw_layer = export_and_load(
            events,
            folders.landing,
            folders.warehouse,
            run_id,
            run_time,
            [EVENT_COLLECTION],
        )
        return refresh_locations(
            raw_layer.read("events"), ip_ranges, folders.operational
        )

    def load_products() -> DataFrame:
        catalog_folder = CatalogFolder.at(folders.operational)
        log_responses(responses, catalog_folder.crawl_log, run_id)
        return load_catalog(
            spark, catalog_folder.crawl_log, catalog_folder.catalog, run_time
        )

    locations, products = run_concurrently(
        spark, load_and_geolocate_events, load_products
    )
    enrichment_docs = _as_documents(locations, "ip_locations", "ip").unionByName(
        _as_documents(products, "products", "product_id")
    )
    export, raw_layer = export_and_load(
        enrichment_docs, folders.landing, folders.warehouse, run_id, run_time
    )
    build, _ = run_concurrently(
        spark,
        lambda: refresh_warehouse(
            raw_layer.tables(), lookup_files, folders.warehouse, salt, namespace
        ),
        lambda: log_report(
            "loaded",
            reconcile_load(
                export, events.unionByName(enrichment_docs), raw_layer, run_id
            ),
        ),
    )
    return build
