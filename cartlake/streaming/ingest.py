"""Streaming file ingestion into the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlake.sources.landing import LandingZone
from cartlake.sources.raw_layer import RawLayer
from cartlake.sources.tables import Batch
from cartlake.streaming.batches import for_each_batch


def ingest_files(
    spark: SparkSession,
    landing_path: str,
    raw_path: str,
    checkpoint: str,
    bucket: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Watch a landing zone, or a single ``bucket`` at that path, and load each new path exactly once.

    Rejected files are recorded in the ledger and do not stop the stream. Spark's file source ignores
    hidden files, so they are listed separately at startup and in every micro-batch.
    """

    def load_batch(uploads: DataFrame, _: Batch) -> None:
        hidden_df = LandingZone(
            uploads.sparkSession, landing_path, bucket
        ).hidden_uploads()
        RawLayer(uploads.sparkSession, raw_path).load_uploads(
            uploads.unionByName(hidden_df), new_objects_only=True
        )

    zone = LandingZone(spark, landing_path, bucket)
    RawLayer(spark, raw_path).load_uploads(zone.hidden_uploads(), new_objects_only=True)
    return for_each_batch(zone.watch(), checkpoint, load_batch, interval)


def ingest_notifications(
    notifications: DataFrame,
    landing_path: str,
    raw_path: str,
    checkpoint: str,
    bucket: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the files referenced by a stream of storage notifications.

    Ledger entries never expire, so a redelivered message is always a no-op. A new generation of an
    object is treated as a new load. Only the referenced objects are looked up.
    """

    def load_batch(batch_df: DataFrame, _: Batch) -> None:
        spark = batch_df.sparkSession
        RawLayer(spark, raw_path).load_announced(
            batch_df, LandingZone(spark, landing_path, bucket)
        )

    return for_each_batch(notifications, checkpoint, load_batch, interval)
