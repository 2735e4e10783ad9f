"""Helpers for reading a table as a stream and processing its micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlake.session import use_rocksdb_state_store, scratch_scope
from cartlake.sources.folders import Folder
from cartlake.sources.schemas import SCHEMAS
from cartlake.sources.tables import Batch


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files under ``path``, regardless of age, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, Batch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ``Batch`` identifier.

    With an ``interval`` such as "1 minute" the query keeps running; otherwise it stops after processing all
    available data. After a failure Spark replays the last batch with the same identifier, which lets
    ``StoredTable.append`` skip it. A checkpoint and its target tables must be retained or reset together.
    """
    source = Folder(stream.sparkSession, checkpoint).path

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, Batch(source, batch_id))

    use_rocksdb_state_store(stream.sparkSession)
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
