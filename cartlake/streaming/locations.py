"""Maintain the IP location table from a stream of raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.geo import (
    LOCATION_COLUMNS,
    geolocate_ips,
    index_ranges,
    ip_event_counts,
)
from cartlake.session import materialize
from cartlake.sources.tables import WRITE_ID_COLUMN, Batch, StoredTable
from cartlake.streaming.batches import for_each_batch


def _merge_location_counts(rows: DataFrame) -> DataFrame:
    """Keep each IP's geolocation from its earliest batch and sum its event counts across all batches."""
    first_lookup = min_by(struct(*LOCATION_COLUMNS, "geo_status"), WRITE_ID_COLUMN)
    totals = rows.groupBy("ip").agg(
        first_lookup.alias("lookup"), F.sum("event_count").alias("event_count")
    )
    return totals.select(
        "ip",
        *(f"lookup.{name}" for name in LOCATION_COLUMNS),
        "event_count",
        "lookup.geo_status",
    )


def location_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, combine=_merge_location_counts)


def maintain_locations(
    events: DataFrame,
    ranges: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert into the ``location_table`` at ``target``: insert new IPs and increment counts for existing ones.

    IP ranges are indexed once at startup. The state store keeps a running count per IP, so new IPs can be
    detected without reading the table: their running total equals their count in the current batch.
    """
    range_index = index_ranges(ranges)
    ips = events.filter("ip != ''").select("ip")
    totals = ip_event_counts(ips).withColumnRenamed("event_count", "total")

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        batch_count = count_if(isnull("total"))
        counts = rows.groupBy("ip").agg(
            batch_count.alias("event_count"),
            (F.max("total") == batch_count).alias("is_new"),
        )
        counts = materialize(counts)
        new_ips, existing_ips = (
            counts.filter(col("is_new") == is_new).drop("is_new")
            for is_new in (True, False)
        )
        changes = geolocate_ips(new_ips, range_index).unionByName(
            existing_ips, allowMissingColumns=True
        )
        location_table(rows.sparkSession, target).append(changes, batch)

    return for_each_batch(
        totals.unionByName(ips, allowMissingColumns=True),
        checkpoint,
        process_batch,
        interval,
    )
