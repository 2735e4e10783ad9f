"""Run a Cartlake job. Spark settings come from spark-submit or spark-defaults.conf."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.sales import sales_by
from cartlake.plans import (
    catalog,
    clickstream,
    export,
    geo,
    privacy,
    profiling,
    quality,
    sales,
    staging,
    warehouse,
)
from cartlake.plans.catalog import CatalogFolder
from cartlake.plans.dumps import import_dumps
from cartlake.plans.end_to_end import ProjectFolders, run_project
from cartlake.plans.incremental import IncrementalFact, IncrementalWarehouse
from cartlake.session import build_session, materialize, scratch_scope
from cartlake.sources.dumps import read_documents
from cartlake.sources.inputs import RAW_FOLDER, InputTables
from cartlake.sources.landing import list_uploads
from cartlake.sources.parts import DEFAULT_STEPS
from cartlake.sources.raw_layer import RawLayer
from cartlake.sources.schemas import LOOKUPS
from cartlake.streaming.batches import read_stream
from cartlake.streaming.catalog import maintain_catalog
from cartlake.streaming.funnel import maintain_hourly_funnel
from cartlake.streaming.ingest import ingest_files, ingest_notifications
from cartlake.streaming.locations import maintain_locations
from cartlake.streaming.orders import maintain_daily_revenue, maintain_orders

# Pass the salt via Spark config, since CLI arguments show up in process lists. Spark redacts keys containing "secret".
SALT_CONFIG_KEY = "spark.cartlake.secret.salt"

REPORTS = {
    name: function
    for module in (
        catalog,
        clickstream,
        export,
        geo,
        privacy,
        profiling,
        quality,
        sales,
        staging,
        warehouse,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

_OPTIONS = {
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "table": {"choices": ["orders", "revenue", "locations", "funnel", "catalog"]},
    "--data": {
        "required": True,
        "help": "folder of <table>.parquet inputs, or a warehouse folder",
    },
    "--dump": {
        "required": True,
        "nargs": "+",
        "metavar": "COLLECTION=PATH",
        "help": "JSON Lines dumps",
    },
    "--source": {"required": True, "help": "folder in which Parquet files arrive"},
    "--target": {"required": True, "help": "folder to write to"},
    "--landing": {"required": True, "help": "folder of load files"},
    "--warehouse": {"required": True, "help": "warehouse folder"},
    "--catalog": {
        "required": True,
        "help": "folder of the id list, host list, crawl log and catalog",
    },
    "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "--lookups": {
        "required": True,
        "help": "folder with store_currency.csv and exchange_rates.csv",
    },
    "--rates": {
        "help": "CSV feed of rate_date, currency_code and usd_per_unit, to use instead of average rates"
    },
    "--run-id": {
        "required": True,
        "help": "names this run; repeating it resumes the run",
    },
    "--brand": {"required": True, "help": "word that the shop's own hosts contain"},
    "--hosts": {
        "required": True,
        "nargs": "+",
        "help": "storefronts to fetch from first",
    },
    "--bucket": {
        "help": "the landing folder is this one bucket instead of a folder of buckets"
    },
    "--notifications": {
        "help": "folder in which notifications arrive; without it the files are watched"
    },
    "--interval": {
        "help": "keep running with a batch every so often, such as '1 minute'"
    },
    "--namespace": {
        "default": "shop",
        "help": "prefix of the databases to register (default: %(default)s)",
    },
    "--part-size": {
        "type": int,
        "default": export.DOCUMENTS_PER_PART,
        "help": "documents per file",
    },
    "--steps": {
        "type": int,
        "default": DEFAULT_STEPS,
        "help": "how often to save progress, at most",
    },
    "--limit": {"type": int, "help": "take only the head of the queue"},
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
}

Command = Callable[[SparkSession, Namespace], int | None]
_COMMANDS: dict[Command, dict[str, dict]] = {}


def _register_command(
    *options: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = {option: _OPTIONS[option] for option in options}
        _COMMANDS[handler] |= {
            option: _OPTIONS[option] | {"required": False} for option in optional
        }
        return handler

    return register


def _show(df: DataFrame) -> None:
    df.show(100, truncate=False)


def _get_salt(spark: SparkSession) -> str:
    if not (salt := spark.conf.get(SALT_CONFIG_KEY, None)):
        raise SystemExit(f"this job hashes personal data: set {SALT_CONFIG_KEY}")
    return salt


def _parse_dump_paths(args: Namespace) -> dict[str, str]:
    return dict(dump.split("=", 1) for dump in args.dump)


def _load_documents(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, list[str]]:
    paths = _parse_dump_paths(args)
    dump_dfs = (
        read_documents(spark, path, collection) for collection, path in paths.items()
    )
    # Materialize so the dumps are parsed once. Sorting lets each export step skip data outside its ID range.
    documents_df = reduce(DataFrame.unionByName, dump_dfs).sortWithinPartitions(
        "collection_name", "doc_id"
    )
    return materialize(documents_df), list(paths)


def _get_lookup_paths(args: Namespace) -> dict[str, str]:
    return {name: f"{args.lookups}/{name}.csv" for name in LOOKUPS}


@_register_command("name", "--data", "--output", optional=["--brand", "--target"])
def report(spark: SparkSession, args: Namespace) -> None:
    """Compute one report, profile or model."""
    job = REPORTS[args.name]
    parameters = inspect.signature(job).parameters
    if "brand" in parameters and not args.brand:
        raise SystemExit(f"{args.name} needs --brand")
    options = {
        name: getattr(args, name) for name in ("brand", "target") if name in parameters
    }
    if "salt" in parameters:
        options["salt"] = _get_salt(spark)
    result_df = job(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


@_register_command("--dump", "--target")
def import_dump(spark: SparkSession, args: Namespace) -> None:
    """Overwrite each stored collection from its dump, quarantining malformed lines."""
    _show(
        import_dumps(spark, _parse_dump_paths(args), args.target)
        .groupBy("collection_name", "status")
        .count()
    )


@_register_command("--dump", "--target", "--part-size", "--steps")
def archive(spark: SparkSession, args: Namespace) -> None:
    """Export document collections to gzipped JSON Lines part files, or resume an interrupted export."""
    documents_df, collections = _load_documents(spark, args)
    exporter = export.archive_export(spark, args.target, collections, args.part_size)
    exporter.run(documents_df, args.steps)
    _show(export.reconcile_export(exporter, documents_df))


@_register_command("--dump", "--landing", "--warehouse", "--run-id", "--steps")
def land(spark: SparkSession, args: Namespace) -> None:
    """Flatten document collections into load files and load them into the raw tables."""
    documents_df, collections = _load_documents(spark, args)
    exporter, raw_layer = export.export_and_load(
        documents_df,
        args.landing,
        args.warehouse,
        args.run_id,
        datetime.now(UTC),
        collections,
        steps=args.steps,
    )
    _show(export.reconcile_load(exporter, documents_df, raw_layer, args.run_id))


@_register_command("--landing", "--warehouse", "--bucket")
def load(spark: SparkSession, args: Namespace) -> None:
    """Load new files from the landing zone into the raw tables."""
    raw_layer = RawLayer(spark, f"{args.warehouse}/{RAW_FOLDER}")
    raw_layer.load_uploads(list_uploads(spark, args.landing, args.bucket))
    _show(raw_layer.ledger().groupBy("target_table", "status").count())


@_register_command(
    "--landing",
    "--warehouse",
    "--checkpoint",
    "--bucket",
    "--notifications",
    "--interval",
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream new files into the raw tables, using directory listing or file notifications."""
    ingest_args = (
        args.landing,
        f"{args.warehouse}/{RAW_FOLDER}",
        args.checkpoint,
        args.bucket,
        args.interval,
    )
    if args.notifications:
        query = ingest_notifications(
            read_stream(spark, args.notifications, "file_notifications"), *ingest_args
        )
    else:
        query = ingest_files(spark, *ingest_args)
    query.awaitTermination()


@_register_command("--data", "--target")
def locate(spark: SparkSession, args: Namespace) -> None:
    """Geolocate every visitor IP address and overwrite the location table."""
    geo.enrich_ip_locations(spark, args.data, args.target)


@_register_command("--data", "--catalog", "--brand")
def discover(spark: SparkSession, args: Namespace) -> None:
    """Write the lists of product IDs and storefront hosts."""
    catalog.discover_products(spark, args.data, args.brand, args.catalog)


@_register_command("--catalog", "--hosts", "--limit")
def plan_crawl(spark: SparkSession, args: Namespace) -> None:
    """Write the crawl queue of products that still need to be fetched."""
    catalog.publish_work_list(
        spark, CatalogFolder.at(args.catalog), args.hosts, args.limit
    )


@_register_command("--data", "--catalog", "--run-id")
def log_crawl(spark: SparkSession, args: Namespace) -> None:
    """Parse fetched pages and append the results to the crawl log."""
    responses_df = InputTables(spark, args.data)["crawl_responses"]
    catalog.log_responses(
        responses_df, CatalogFolder.at(args.catalog).crawl_log, args.run_id
    )


@_register_command("--catalog")
def load_catalog(spark: SparkSession, args: Namespace) -> None:
    """Upsert full catalog rows from the crawl log."""
    folder = CatalogFolder.at(args.catalog)
    catalog.load_catalog(spark, folder.crawl_log, folder.catalog, datetime.now(UTC))


@_register_command("--catalog")
def merge_catalog(spark: SparkSession, args: Namespace) -> None:
    """Merge each product's latest successful crawl into the catalog."""
    catalog.merge_crawls(spark, CatalogFolder.at(args.catalog))


@_register_command("--data", "--catalog", "--brand", "--run-id")
def refresh_catalog(spark: SparkSession, args: Namespace) -> None:
    """Discover products, log crawl responses for pending products and merge them into the catalog."""
    tables = InputTables(spark, args.data)
    folder = CatalogFolder.at(args.catalog)
    states_df = catalog.update_catalog(
        tables["raw_events"], tables["crawl_responses"], args.brand, folder, args.run_id
    )
    _show(states_df.groupBy("state_before", "state_after").count())


@_register_command("--data", "--lookups", "--warehouse", "--namespace", "--rates")
def build(spark: SparkSession, args: Namespace) -> int:
    """Rebuild and test the warehouse. Exit with status 1 if any data test reports an error."""
    tables = InputTables(spark, args.data)
    result = warehouse.refresh_warehouse(
        tables,
        _get_lookup_paths(args),
        args.warehouse,
        _get_salt(spark),
        args.namespace,
        args.rates,
    )
    _show(result.summary())
    return int(result.tests.has_errors)


@_register_command("--data", "--warehouse")
def audit(spark: SparkSession, args: Namespace) -> int:
    """Test a published warehouse against the current raw tables without rebuilding. Exit 1 on a data test error."""
    result = quality.audit_warehouse(
        args.warehouse, InputTables(spark, args.data), _get_salt(spark)
    )
    _show(result.report.filter("status != 'pass'"))
    return int(result.has_errors)


@_register_command("--data", "--warehouse")
def update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the warehouse from export runs that are new or have additional rows."""
    IncrementalWarehouse(spark, args.warehouse).catch_up(
        InputTables(spark, args.data), _get_salt(spark)
    )


@_register_command("--data", "--target")
def pseudonymize(spark: SparkSession, args: Namespace) -> None:
    """Publish pseudonymized copies of the raw events and locations."""
    privacy.publish_pseudonymized(
        InputTables(spark, args.data), args.target, _get_salt(spark)
    )


@_register_command("--data", "--target")
def increment(spark: SparkSession, args: Namespace) -> None:
    """Merge new export runs into the incremental sales fact table."""
    IncrementalFact(spark, args.target).catch_up(
        InputTables(spark, args.data), _get_salt(spark)
    )


@_register_command(
    "table", "--source", "--data", "--target", "--checkpoint", "--interval"
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Update a table from the event stream, or the catalog from the crawl response stream."""
    static_tables = InputTables(spark, args.data)
    sink_args = (args.target, args.checkpoint, args.interval)
    df = read_stream(
        spark,
        args.source,
        "crawl_responses" if args.table == "catalog" else "raw_events",
    )
    match args.table:
        case "orders":
            query = maintain_orders(df, _get_salt(spark), *sink_args)
        case "revenue":
            query = maintain_daily_revenue(
                df,
                *(static_tables[name] for name in LOOKUPS),
                _get_salt(spark),
                *sink_args,
            )
        case "locations":
            query = maintain_locations(df, static_tables["ip_ranges"], *sink_args)
        case "funnel":
            query = maintain_hourly_funnel(df, *sink_args)
        case _:
            query = maintain_catalog(df, *sink_args)
    query.awaitTermination()


@_register_command("--data", "--lookups", "--target", "--run-id", "--namespace")
def run_all(spark: SparkSession, args: Namespace) -> int:
    """Run the full pipeline from documents and crawl responses to the warehouse. Exit 1 on a data test error."""
    tables = InputTables(spark, args.data)
    result = run_project(
        tables["source_documents"],
        tables["ip_ranges"],
        tables["crawl_responses"],
        _get_lookup_paths(args),
        ProjectFolders.at(args.target),
        args.run_id,
        datetime.now(UTC),
        _get_salt(spark),
        args.namespace,
    )
    _show(sales_by(result.models.mart_sales, ["country_name", "category_group_name"]))
    return int(result.tests.has_errors)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for func, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for option, definition in options.items():
            subparser.add_argument(option, **definition)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    spark = spark or build_session(f"cartlake {args.run.__name__}")
    with scratch_scope(spark):
        return args.run(spark, args) or 0
