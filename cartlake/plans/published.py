"""Read and write the published tables in a warehouse directory.

The directory contains ``<layer>/<model>``, ``lookups/<name>`` and ``reports/data_tests``, each a ``StoredTable``,
plus the ``RawLayer`` under ``raw`` if any files have been ingested.
"""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit

from cartlake.functions.dates import utc_day
from cartlake.operators.checks import check_unique_combination, assert_no_violations
from cartlake.operators.staging import stg_daily_rates
from cartlake.plans.models import LAYER_OF, LAYERS
from cartlake.session import run_concurrently
from cartlake.sources import metastore
from cartlake.sources.folders import Folder
from cartlake.sources.handoff import read_seed
from cartlake.sources.inputs import LOOKUP_FOLDER
from cartlake.sources.schemas import LOOKUPS, RATE_FEED
from cartlake.sources.tables import StoredTable

# Partition column of the sales fact and the mart: yyyy-MM, or "unknown" for lines without an order timestamp.
MONTH_COLUMN = "order_month"
SALES_CLUSTERING = {
    "fact_sales_order_detail": ("store_key", "product_key"),
    "mart_sales": ("country_name", "category_group_name"),
}


def with_month(sales: DataFrame) -> DataFrame:
    order_date = (
        col("order_date") if "order_date" in sales.columns else utc_day("order_time")
    )
    return sales.withColumn(
        MONTH_COLUMN, coalesce(date_format(order_date, "yyyy-MM"), lit("unknown"))
    )


class Warehouse:
    """The model tables stored under a warehouse root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.test_report = f"{root}/reports/data_tests"

    def table(self, name: str) -> StoredTable:
        path = f"{self.root}/{LAYER_OF.get(name, LOOKUP_FOLDER)}/{name}"
        if name in SALES_CLUSTERING:
            return StoredTable(
                self.spark,
                path,
                partition_by=[MONTH_COLUMN],
                cluster_by=SALES_CLUSTERING[name],
            )
        return StoredTable(self.spark, path)

    def models(self, names: Collection[str] = LAYER_OF) -> dict[str, DataFrame]:
        """Read the named models from storage, skipping any that do not exist."""
        layers = Folder(self.spark, self.root).names("{" + ",".join(LAYERS) + "}")
        tables = {name: self.table(name) for name in names if LAYER_OF[name] in layers}
        return {
            name: table.read().drop(MONTH_COLUMN)
            for name, table in tables.items()
            if table.exists()
        }

    def replace(
        self,
        name: str,
        model: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite a model's table and return the written rows."""
        df = with_month(model) if name in SALES_CLUSTERING else model
        return self.table(name).replace(df, verify).drop(MONTH_COLUMN)

    def load_lookups(self, csv_paths: Mapping[str, str]) -> dict[str, DataFrame]:
        """Overwrite both lookup tables from their CSV files. A malformed row or rate fails the load."""
        load_tasks = (
            partial(self.replace, name, read_seed(self.spark, csv_paths[name], name))
            for name in LOOKUPS
        )
        return dict(zip(LOOKUPS, run_concurrently(self.spark, *load_tasks)))

    def load_rate_feed(self, path: str) -> DataFrame:
        """Overwrite the daily rates from a CSV file. Fail on malformed rows or duplicate (date, currency) keys."""

        def validate_rate_keys(feed: DataFrame) -> None:
            assert_no_violations(
                feed.filter("rate_date IS NULL OR nvl(currency_code, '') = ''"),
                "rates lack a day or currency",
            )
            assert_no_violations(
                check_unique_combination(feed, ["rate_date", "currency_code"]),
                "the feed repeats rates",
            )

        return self.replace(
            RATE_FEED,
            stg_daily_rates(read_seed(self.spark, path, RATE_FEED)),
            validate_rate_keys,
        )

    def register(self, namespace: str) -> None:
        """Register models in the metastore as ``<namespace>_<layer>.<model>``: staging as views, the rest as tables."""
        for layer, names in LAYERS.items():
            database = f"{namespace}_{layer}"
            metastore.create_database(self.spark, database, f"{self.root}/{layer}")
            for name in names:
                if layer == "staging":
                    metastore.publish_view(
                        self.table(name), database, name, hide=["cart"]
                    )
                else:
                    metastore.publish_table(self.table(name), database, name)
