"""Incremental loads of the sales fact or the full warehouse, one export run at a time.

Each run overwrites only the affected order month partitions. Its raw row count is recorded, so the run is merged
again if more of its files are loaded later. Merges are idempotent.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnull, lit, struct

from cartlake.functions.keys import foreign_key
from cartlake.operators import staging
from cartlake.operators.dimensions import PLACE_COLUMNS
from cartlake.operators.facts import SALES_FACT_COLUMNS, fact_sales_order_detail
from cartlake.operators.mart import DIMENSION_ATTRIBUTES, mart_sales
from cartlake.operators.sales import sales_by
from cartlake.plans import demo
from cartlake.plans.models import DIMENSIONS, Models
from cartlake.plans.published import (
    MONTH_COLUMN,
    SALES_CLUSTERING,
    Warehouse,
    with_month,
)
from cartlake.session import materialize, new_folder, run_concurrently, scratch_scope
from cartlake.sources.inputs import InputTables
from cartlake.sources.schemas import LOOKUPS, RAW_COLUMNS
from cartlake.sources.tables import Batch, StoredTable, create_local_dataframe

log = logging.getLogger(__name__)

_RUN_ID_COLUMN = "_run_id"
_RAW_TABLES = tuple(f"raw_{table}" for table in RAW_COLUMNS)
_ORDERS = "stg_checkout_orders"
_LINES = "stg_order_lines"
_LOCATIONS = "stg_ip_locations"
_FACT = "fact_sales_order_detail"
_MART = "mart_sales"
_SALES_HISTORY_SCHEMA = (
    "_run_id string, country_name string, category_group_name string, revenue_usd decimal(28,2), order_count long, "
    "customer_count long, line_count long"
)


def _pending_runs(
    raw_tables: Iterable[DataFrame], applied_counts: Mapping[str, int]
) -> list[Batch]:
    """Return the runs that are new or whose row count changed since they were applied, oldest first."""
    run_counts = (
        reduce(DataFrame.union, (table.select(_RUN_ID_COLUMN) for table in raw_tables))
        .groupBy(_RUN_ID_COLUMN)
        .count()
    )
    return sorted(
        Batch(run_id, count)
        for run_id, count in run_counts.toLocalIterator()
        if applied_counts.get(run_id) != count
    )


def _find_orders_to_upsert(
    incoming: DataFrame, existing: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Return the incoming orders that are new or precede their stored event, and their old and new month partitions."""
    precedence = struct(*staging.ORDER_PRECEDENCE)
    existing_orders = existing.select(
        "order_id", precedence.alias("held"), col(MONTH_COLUMN).alias("former_month")
    )
    should_upsert = isnull("held") | (precedence < col("held"))
    upserts = materialize(
        with_month(incoming)
        .join(existing_orders, "order_id", "left")
        .filter(should_upsert)
    )
    months = _collect_months(
        upserts.select(explode(array(MONTH_COLUMN, "former_month")).alias(MONTH_COLUMN))
    )
    return upserts.select(*incoming.columns, MONTH_COLUMN), months


def _collect_months(df: DataFrame) -> set[str]:
    return {row[0] for row in df.select(MONTH_COLUMN).dropna().distinct().collect()}


def _filter_by_months(df: DataFrame, months: Collection[str]) -> DataFrame:
    return df.filter(col(MONTH_COLUMN).isin(*months))


def _upsert_orders(
    existing: DataFrame,
    months: Collection[str],
    upserts: DataFrame,
    new_rows: DataFrame,
) -> DataFrame:
    """Return ``new_rows`` plus the existing rows in ``months`` whose ``order_id`` is not in ``upserts``."""
    return new_rows.unionByName(
        _filter_by_months(existing, months).join(upserts, "order_id", "left_anti")
    )


class IncrementalFact:
    """An incrementally loaded sales fact table at ``path``, partitioned by order month.

    Each order also has a header row with a null ``line_number``, so orders without lines are still tracked.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, [MONTH_COLUMN], SALES_CLUSTERING[_FACT])

    def read(self) -> DataFrame:
        """Return the fact's order lines, each with the ``_run_id`` of its source event."""
        return (
            self.table.read()
            .filter("line_number IS NOT NULL")
            .selectExpr(*SALES_FACT_COLUMNS, _RUN_ID_COLUMN)
        )

    def catch_up(
        self, sources: Mapping[str, DataFrame], salt: str, max_runs: int | None = None
    ) -> list[str]:
        """Merge the pending runs of ``raw_events``, oldest first, and return their IDs."""
        runs = _pending_runs([sources["raw_events"]], self.table.applied())[:max_runs]
        run_ids = [run.source for run in runs]
        if runs or not self.table.exists():
            with scratch_scope(self.table.spark):
                incoming = self._offered(
                    sources["raw_events"].filter(col(_RUN_ID_COLUMN).isin(*run_ids)),
                    Models(sources, salt),
                )
                if not self.table.exists():
                    self.table.replace(incoming.limit(0))
                for run in runs:
                    self._merge(incoming.filter(col(_RUN_ID_COLUMN) == run.source), run)
        return run_ids

    @staticmethod
    def _offered(events: DataFrame, models: Models) -> DataFrame:
        """Build the order header and line rows for all pending runs, parsing their events only once."""
        candidates = staging.order_candidates(
            events, models.salt, carry=[_RUN_ID_COLUMN]
        )
        orders = materialize(
            staging.earliest_order(candidates, keys=[_RUN_ID_COLUMN, "order_id"])
        )
        lines = staging.stg_order_lines(
            orders, models["store_currency"], carry=[_RUN_ID_COLUMN]
        )
        facts = fact_sales_order_detail(
            lines,
            models.stg_ip_locations,
            models.stg_exchange_rates,
            carry=[_RUN_ID_COLUMN],
        )
        headers = orders.select(_RUN_ID_COLUMN, "order_id", *staging.ORDER_PRECEDENCE)
        return materialize(
            with_month(
                facts.unionByName(headers, allowMissingColumns=True)
            ).sortWithinPartitions(_RUN_ID_COLUMN)
        )

    def _merge(self, incoming: DataFrame, run: Batch) -> None:
        existing = self.table.read()
        is_header = isnull("line_number")
        headers = incoming.filter(is_header).select(
            "order_id", *staging.ORDER_PRECEDENCE
        )
        upserts, months = _find_orders_to_upsert(headers, existing.filter(is_header))
        merged = _upsert_orders(
            existing, months, upserts, incoming.join(upserts, "order_id", "left_semi")
        )
        with self.table.replacing(merged, months, run):
            log.info("%s changes %s of %s", run.source, sorted(months), self.table.path)


class IncrementalWarehouse:
    """An incrementally loaded warehouse whose tables match a full build after every export run.

    Each run's raw rows are staged and merged into the stored staging tables, from which the dimensions are rebuilt.
    Sales are recomputed for months with changed orders, or with lines whose location, product or store changed.
    Lookup changes are not backfilled into earlier sales; that requires a full build.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.warehouse = Warehouse(spark, root)

    def catch_up(
        self,
        sources: Mapping[str, DataFrame],
        salt: str,
        after_run: Callable[[str], None] = lambda run_id: None,
    ) -> list[str]:
        """Apply the pending runs of the three raw tables, oldest first, and return their IDs."""
        orders = self._table(_ORDERS)
        if orders.exists() and MONTH_COLUMN not in orders.schema().names:
            raise ValueError(
                f"{self.warehouse.root} holds a full build, which does not record its export runs"
            )
        runs = _pending_runs((sources[name] for name in _RAW_TABLES), orders.applied())
        lookups = {
            name: self.warehouse.replace(name, sources[name])
            for name in LOOKUPS
            if runs
        }
        for run in runs:
            incoming = {
                name: sources[name].filter(col(_RUN_ID_COLUMN) == run.source)
                for name in _RAW_TABLES
            }
            # Tables are published in reverse write order, with orders last. If the run is interrupted, a retry
            # therefore detects the same changes for every table that has not been published yet.
            with scratch_scope(self.warehouse.spark), ExitStack() as pending_commits:
                self._apply(
                    Models(incoming | lookups, salt),
                    run,
                    partial(self._write, pending_commits),
                )
            log.info("applied %s to %s", run.source, self.warehouse.root)
            after_run(run.source)
        return [run.source for run in runs]

    def _table(self, name: str) -> StoredTable:
        table = self.warehouse.table(name)
        return (
            StoredTable(table.spark, table.path, [MONTH_COLUMN])
            if name in (_ORDERS, _LINES)
            else table
        )

    def _published(self, name: str, schema_template: DataFrame) -> DataFrame:
        return (
            table.read()
            if (table := self._table(name)).exists()
            else schema_template.limit(0)
        )

    def _write(
        self, pending_commits: ExitStack, name: str, df: DataFrame, *options
    ) -> DataFrame:
        return pending_commits.enter_context(self._table(name).replacing(df, *options))

    def _apply(
        self, incoming: Models, run: Batch, write: Callable[..., DataFrame]
    ) -> None:
        spark = self.warehouse.spark
        existing_orders = self._published(_ORDERS, with_month(incoming[_ORDERS]))
        upserts, months = _find_orders_to_upsert(incoming[_ORDERS], existing_orders)
        orders = write(
            _ORDERS,
            _upsert_orders(existing_orders, months, upserts, upserts),
            months,
            run,
        )

        def merge_staging_table(
            name: str, deduplicate: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            return write(
                name,
                deduplicate(
                    incoming[name].unionByName(self._published(name, incoming[name]))
                ),
            )

        new_lines = staging.stg_order_lines(
            _filter_by_months(orders, months),
            incoming["store_currency"],
            carry=[MONTH_COLUMN],
        )
        lines, locations, products, rates = run_concurrently(
            spark,
            lambda: write(_LINES, new_lines, months),
            lambda: merge_staging_table(_LOCATIONS, staging.best_ip_location),
            lambda: merge_staging_table("stg_products", staging.best_product),
            lambda: write("stg_exchange_rates", incoming.stg_exchange_rates),
        )
        staged = {
            _ORDERS: orders,
            _LINES: lines,
            _LOCATIONS: locations,
            "stg_products": products,
        }
        models = Models(
            incoming.sources,
            incoming.salt,
            write,
            staged | {"stg_exchange_rates": rates},
        )

        def recompute_fact() -> DataFrame:
            months.update(
                _collect_months(
                    lines.join(self._moved_addresses(locations), "ip_hash", "left_semi")
                )
            )
            return write(
                _FACT,
                fact_sales_order_detail(
                    _filter_by_months(lines, months), locations, rates, [MONTH_COLUMN]
                ),
                months,
            )

        fact, _ = run_concurrently(
            spark,
            recompute_fact,
            lambda: models.build([*DIMENSIONS, "fact_exchange_rate_usd"]),
        )
        # The other dimensions need no change detection because their keys determine their attributes.
        stale_months = (
            self._restated(fact, models, name)
            for name in ("geo", "product", "store", "currency")
        )
        months.update(_collect_months(reduce(DataFrame.union, stale_months)))
        dim_tables = {name: models[f"dim_{name}"] for name in DIMENSION_ATTRIBUTES}
        write(
            _MART,
            with_month(mart_sales(_filter_by_months(fact, months), dim_tables)),
            months,
        )

    def _moved_addresses(self, locations: DataFrame) -> DataFrame:
        """Return IP hashes whose location differs from the published one. A null location counts as a missing row."""
        current, previous = (
            df.filter("country_code IS NOT NULL").select(
                "ip_hash", foreign_key(*PLACE_COLUMNS).alias("geo_key")
            )
            for df in (locations, self._published(_LOCATIONS, locations))
        )
        return (
            current.union(previous)
            .groupBy("ip_hash", "geo_key")
            .count()
            .filter("count = 1")
        )

    def _restated(self, fact: DataFrame, models: Models, name: str) -> DataFrame:
        """Return the order month of each fact row whose mart attributes changed in the given dimension."""
        dimension = models[f"dim_{name}"]
        mart_columns = [f"{name}_key", *DIMENSION_ATTRIBUTES[name]]
        changed = dimension.select(mart_columns).subtract(
            self._published(f"dim_{name}", dimension).select(mart_columns)
        )
        return fact.join(changed, mart_columns[0], "left_semi").select(MONTH_COLUMN)


def fact_sales_incremental(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Merge all pending export runs into the fact table at ``target`` and return its rows."""
    fact = IncrementalFact(spark, target or new_folder(spark, "incremental_fact"))
    fact.catch_up(InputTables(spark, data_dir), salt)
    return fact.read()


def warehouse_incremental(
    spark: SparkSession, data_dir: str, salt: str = demo.SALT, target: str | None = None
) -> DataFrame:
    """Update the warehouse at ``target`` and return a snapshot of sales by country and category after each run."""
    job = IncrementalWarehouse(spark, target or new_folder(spark, "warehouse"))
    history = [create_local_dataframe(spark, [], _SALES_HISTORY_SCHEMA)]

    def snapshot_sales(run_id: str) -> None:
        sales = sales_by(
            job.warehouse.table(_MART).read(), ["country_name", "category_group_name"]
        )
        history.append(materialize(sales.withColumn(_RUN_ID_COLUMN, lit(run_id))))

    job.catch_up(InputTables(spark, data_dir), salt, snapshot_sales)
    return reduce(DataFrame.unionByName, history)
