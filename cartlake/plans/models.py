"""How the fifteen warehouse models are made from the raw tables and from each other."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import dimensions, facts, mart, staging
from cartlake.session import materialize, run_concurrently
from cartlake.sources.inputs import InputTables
from cartlake.sources.schemas import RATE_FEED

DIMENSIONS = tuple(f"dim_{name}" for name in dimensions.UNKNOWN_MEMBERS)
LAYERS = {
    "staging": (
        "stg_checkout_orders",
        "stg_order_lines",
        "stg_products",
        "stg_ip_locations",
        "stg_exchange_rates",
    ),
    "core": (*DIMENSIONS, "fact_exchange_rate_usd", "fact_sales_order_detail"),
    "mart": ("mart_sales",),
}
LAYER_OF = {name: layer for layer, names in LAYERS.items() for name in names}

ModelStore = Callable[[str, DataFrame], DataFrame]


def make_scratch_store(names: Collection[str]) -> ModelStore:
    """Stores the named models in scratch space and leaves the others lazy."""
    return lambda name, df: materialize(df) if name in names else df


def _model(define: Callable[["Models"], DataFrame]) -> property:
    """Make the first thread that asks for a model define and store it, and all others wait for that."""

    @wraps(define)
    def once(self: "Models") -> DataFrame:
        if define.__name__ in self.built:
            return self.built[define.__name__]
        mine = Future()
        outcome = self._outcomes.setdefault(define.__name__, mine)
        if outcome is mine:
            try:
                mine.set_result(self._store(define.__name__, define(self)))
            except BaseException as error:
                mine.set_exception(error)
        return outcome.result()

    return property(once)


class Models:
    """The warehouse models over ``sources``: the three raw tables and the two lookups, by name.

    A model is defined on first use. It stays a lazy plan unless ``store`` writes it somewhere and returns
    the written rows. The ``built`` models are taken as they are. ``models[name]`` gives a model or a source.
    With a ``RATE_FEED`` among the sources, sales are converted at its daily rates.
    """

    def __init__(
        self,
        sources: Mapping[str, DataFrame],
        salt: str,
        store: ModelStore = lambda name, df: df,
        built: Mapping[str, DataFrame] | None = None,
    ):
        self.sources = sources
        self.salt = salt
        self._store = store
        self.built = built or {}
        self._outcomes: dict[str, Future] = {}

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        salt: str,
        reused: Collection[str] = (),
        built: Mapping | None = None,
    ) -> "Models":
        """The models of a data folder. The ``reused`` ones, which a job reads often, go to scratch space now."""
        models = cls(
            InputTables(spark, data_dir), salt, make_scratch_store(reused), built
        )
        if reused:
            models.build(reused)
        return models

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name) if name in LAYER_OF else self.sources[name]

    def build(self, names: Collection[str]) -> None:
        """Store the named models, each as soon as those that it needs are ready."""
        if missing := [name for name in names if name not in self.built]:
            run_concurrently(
                self["raw_events"].sparkSession,
                *(partial(getattr, self, name) for name in missing),
            )

    @_model
    def stg_checkout_orders(self) -> DataFrame:
        return staging.stg_checkout_orders(self["raw_events"], self.salt)

    @_model
    def stg_order_lines(self) -> DataFrame:
        return staging.stg_order_lines(self.stg_checkout_orders, self["store_currency"])

    @_model
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self["raw_products"])

    @_model
    def stg_ip_locations(self) -> DataFrame:
        return staging.stg_ip_locations(self["raw_ip_locations"], self.salt)

    @_model
    def stg_exchange_rates(self) -> DataFrame:
        return staging.stg_exchange_rates(self["exchange_rates"])

    @_model
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.stg_checkout_orders)

    @_model
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.stg_checkout_orders)

    @_model
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.stg_order_lines, self.stg_products)

    @_model
    def dim_geo(self) -> DataFrame:
        return dimensions.dim_geo(self.stg_ip_locations)

    @_model
    def dim_store(self) -> DataFrame:
        return dimensions.dim_store(self.stg_checkout_orders, self["store_currency"])

    @_model
    def dim_device(self) -> DataFrame:
        return dimensions.dim_device(self.stg_checkout_orders)

    @_model
    def dim_currency(self) -> DataFrame:
        return dimensions.dim_currency(self.stg_exchange_rates)

    @_model
    def fact_exchange_rate_usd(self) -> DataFrame:
        return facts.fact_exchange_rate_usd(
            self.dim_date, self.stg_exchange_rates, self.sources.get(RATE_FEED)
        )

    @_model
    def fact_sales_order_detail(self) -> DataFrame:
        # Without a feed the rate fact only repeats the averages, so it need not be built first.
        rates = (
            self.fact_exchange_rate_usd
            if RATE_FEED in self.sources
            else self.stg_exchange_rates
        )
        return facts.fact_sales_order_detail(
            self.stg_order_lines, self.stg_ip_locations, rates
        )

    @_model
    def mart_sales(self) -> DataFrame:
        members = {name: self[f"dim_{name}"] for name in mart.DIMENSION_ATTRIBUTES}
        return mart.mart_sales(self.fact_sales_order_detail, members)

    @property
    def sales_lines(self) -> DataFrame:
        """The part of the mart that needs no dimension table."""
        return mart.sales_lines(self.stg_order_lines, self.stg_exchange_rates)
