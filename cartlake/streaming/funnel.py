"""Maintain hourly funnel counts per store from a stream of raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.clickstream import (
    FUNNEL_STEPS,
    funnel_counts,
    hourly_funnel_events,
)
from cartlake.session import materialize
from cartlake.sources.tables import Batch, StoredTable
from cartlake.streaming.batches import for_each_batch

_HOURLY_GROUP_KEYS = ("hour_start", "store_id")


def funnel_table(spark: SparkSession, path: str) -> StoredTable:
    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*_HOURLY_GROUP_KEYS).agg(
            *(F.sum(step).alias(step) for step in FUNNEL_STEPS)
        )

    return StoredTable(spark, path, combine=sum_counts)


def maintain_hourly_funnel(
    events: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``funnel_table`` at ``target``, deduplicating redelivered events.

    Duplicates can arrive at any time, so the state store retains the ID of every funnel event.
    """

    def process_batch(new_events: DataFrame, batch: Batch) -> None:
        # Spark commits state only after the batch is consumed, so materialize it even on replay.
        counts = materialize(
            new_events.groupBy(*_HOURLY_GROUP_KEYS).agg(*funnel_counts())
        )
        funnel_table(new_events.sparkSession, target).append(counts, batch)

    return for_each_batch(
        hourly_funnel_events(events), checkpoint, process_batch, interval
    )
