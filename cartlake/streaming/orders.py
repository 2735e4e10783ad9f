"""Maintain orders and daily revenue from a stream of raw events.

Orders are deduplicated by earliest event time, not arrival order, so streaming ``dropDuplicates`` cannot be used.
"""

import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, inline
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from cartlake.operators import staging
from cartlake.operators.facts import convert_to_usd
from cartlake.session import materialize
from cartlake.sources.tables import Batch, StoredTable
from cartlake.streaming.batches import for_each_batch

_DAILY_GROUP_KEYS = ("order_date", "currency_code")
_METRIC_COLUMNS = ("revenue_usd", "converted_lines", "order_count", "line_count")
# Schema of the per-order state in the state store.
_ORDER_STATE_SCHEMA = (
    "second long, source_event_id string, order_date string, currency_code string, revenue string, converted long, "
    "lines long"
)


def order_table(spark: SparkSession, path: str) -> StoredTable:
    """Return an order table that keeps the earliest event per order, regardless of write order."""
    return StoredTable(spark, path, combine=staging.earliest_order)


def maintain_orders(
    events: DataFrame,
    salt: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the ``order_table`` at ``target`` in sync with the staged orders from all events processed so far."""

    def upsert_batch(candidates: DataFrame, batch: Batch) -> None:
        order_table(candidates.sparkSession, target).append(
            staging.earliest_order(candidates), batch
        )

    return for_each_batch(
        staging.order_candidates(events, salt).drop("cart"),
        checkpoint,
        upsert_batch,
        interval,
    )


def _sum_daily_totals(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy(*_DAILY_GROUP_KEYS).agg(
        *(expr(f"sum({name}) AS {name}") for name in _METRIC_COLUMNS)
    )
    return totals.withColumn("revenue_usd", col("revenue_usd").cast("decimal(28,2)"))


def _totals_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/totals", combine=_sum_daily_totals)


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Read the revenue, order count and line count per day and currency written by ``maintain_daily_revenue``."""
    return (
        _totals_table(spark, target)
        .read()
        .where("line_count > 0")
        .selectExpr(
            *_DAILY_GROUP_KEYS,
            "if(converted_lines > 0, revenue_usd, NULL) AS revenue_usd",
            "order_count",
            "line_count",
        )
    )


def _compute_revenue_deltas(order_lines: DataFrame) -> DataFrame:
    """Compute deltas from a stream of priced lines: add new or corrected orders and retract superseded totals.

    The state store holds each order's earliest event and totals, so a micro-batch only touches its own orders.
    """
    sort_keys = ["second", "source_event_id"]
    delta_schema = StructType.fromDDL(f"sign long, {_ORDER_STATE_SCHEMA}")

    def serialize_earliest_lines(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(sort_keys)
        earliest_event_ids = rows.groupby("order_id")["source_event_id"].transform(
            "first"
        )
        rows = rows[rows["source_event_id"] == earliest_event_ids].drop_duplicates(
            ["order_id", "line_number"]
        )
        serialized = [
            (order_id, json.dumps(line)) for order_id, *line in rows.to_numpy().tolist()
        ]
        return pd.DataFrame(serialized, columns=["order_id", "line"])

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        earliest, amounts, deltas = None, {}, []
        for *event, line_number, amount in (
            json.loads(line) for pdf in pdfs for _, line in pdf.to_numpy()
        ):
            if earliest is None or event[:2] < earliest[:2]:
                earliest, amounts = event, {}
            if event[:2] == earliest[:2] and line_number:
                amounts[line_number] = amount
        if not state.exists or tuple(earliest[:2]) < state.get[:2]:
            converted_amounts = [
                Decimal(amount) for amount in amounts.values() if amount is not None
            ]
            deltas = [(-1, *state.get)] if state.exists else []
            state.update(
                (
                    *earliest,
                    str(sum(converted_amounts)),
                    len(converted_amounts),
                    len(amounts),
                )
            )
            deltas.append((1, *state.get))
        # A worker buffers the state of every processed order until it has a full output batch,
        # so emit a row even for unchanged orders.
        yield pd.Series(
            [json.dumps([dict(zip(delta_schema.names, row)) for row in deltas])]
        ).to_frame("changes")

    # Pass values through pandas as strings and non-null integers to avoid precision loss.
    # Each column adds time and memory overhead per order, so ``update_state`` takes and returns them as JSON.
    projected_df = order_lines.selectExpr(
        "order_id",
        f"coalesce(unix_seconds(order_time), {-2**62}) AS second",
        "source_event_id",
        "string(order_date) AS order_date",
        "currency_code",
        "coalesce(line_number, 0) AS line_number",
        "string(line_amount_usd) AS amount",
    )
    return (
        # Deduplicate before the shuffle to reduce skew from hot order IDs.
        projected_df.mapInPandas(
            lambda pdfs: map(serialize_earliest_lines, pdfs),
            "order_id string, line string",
        )
        .groupBy("order_id")
        .applyInPandasWithState(
            update_state,
            "changes string",
            _ORDER_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(inline(from_json("changes", ArrayType(delta_schema))))
        .where("lines > 0")
        .selectExpr(
            "date(order_date) AS order_date",
            "currency_code",
            "tinyint(sign) * CAST(revenue AS decimal(28,2)) AS revenue_usd",
            "sign * converted AS converted_lines",
            "sign AS order_count",
            "sign * lines AS line_count",
        )
    )


def maintain_daily_revenue(
    events: DataFrame,
    store_currency: DataFrame,
    exchange_rates: DataFrame,
    salt: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update daily totals under ``target``, retracting an order's totals when an earlier event arrives late.

    Each micro-batch writes only its deltas and does not read any stored table.
    """

    def process_batch(deltas: DataFrame, batch: Batch) -> None:
        # Spark commits state only after the batch is consumed, so materialize it even on replay.
        _totals_table(deltas.sparkSession, target).append(
            materialize(_sum_daily_totals(deltas)), batch
        )

    order_lines = staging.stg_order_lines(
        staging.order_candidates(events, salt), store_currency, keep_empty=True
    )
    priced_lines = convert_to_usd(
        order_lines, staging.stg_exchange_rates(exchange_rates)
    )
    return for_each_batch(
        _compute_revenue_deltas(priced_lines), checkpoint, process_batch, interval
    )
