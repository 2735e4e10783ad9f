"""Maintain the product catalog from a stream of crawl responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.crawl import (
    classify_fetches,
    get_successful_crawls,
    cast_to_catalog_types,
)
from cartlake.operators.upserts import upsert_columns
from cartlake.plans.catalog import catalog_table
from cartlake.session import materialize
from cartlake.sources.schemas import CRAWLED_COLUMNS, SCHEMAS
from cartlake.sources.tables import Batch, create_local_dataframe
from cartlake.streaming.batches import for_each_batch


def maintain_catalog(
    responses: DataFrame,
    catalog_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each product's latest successful crawl into the ``catalog_table`` at ``catalog_path``.

    The state store tracks the latest crawl per product, so an older page that arrives late has no
    effect. Each micro-batch writes only the products it has pages for.
    """
    latest_crawls = (
        get_successful_crawls(classify_fetches(responses))
        .groupBy("product_id")
        .agg(
            expr(
                f"max_by(struct({', '.join(CRAWLED_COLUMNS)}), struct(crawled_at, ~log_seq)) AS crawl"
            )
        )
        .select("product_id", "crawl.*")
    )

    def upsert_batch(crawls: DataFrame, batch: Batch) -> None:
        spark = crawls.sparkSession
        crawls = materialize(cast_to_catalog_types(crawls))
        table = catalog_table(spark, catalog_path)
        if table.exists():
            existing_df = table.read(matching=crawls.select("product_id"))
        else:
            existing_df = create_local_dataframe(spark, [], SCHEMAS["product_catalog"])
        table.append(
            upsert_columns(existing_df, crawls, "product_id").drop("change"), batch
        )

    return for_each_batch(latest_crawls, checkpoint, upsert_batch, interval)
