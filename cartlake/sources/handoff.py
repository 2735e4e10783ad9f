"""Readers and writers for CSV and text files exchanged with users and external programs.

The readers accept a single file, a folder of files, or a versioned folder written by this module.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DateType, NumericType, StructType

from cartlake.sources.folders import Folder, escape_glob
from cartlake.sources.schemas import LOG_COLUMNS, SCHEMAS, text_schema
from cartlake.sources.tables import Batch, VersionedFolder, create_local_dataframe

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _load(
    spark: SparkSession,
    reader: DataFrameReader,
    path: str,
    position: str | None,
    writes: int | None = None,
) -> DataFrame:
    batch_folders = VersionedFolder(spark, path).folders()[:writes]
    # Recursive lookup stops Spark from inferring partitions from the batch folder names.
    df = reader.option("recursiveFileLookup", True).load(
        [escape_glob(p) for p in batch_folders or [path]]
    )
    if position is None:
        return df
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return df.withColumn(position, sort_key)


def handoff_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has data to read. A folder with only an uncommitted write counts as empty."""
    dataset = VersionedFolder(spark, path)
    folder = Folder(spark, path)
    return bool(dataset.folders()) or (
        folder.exists() and not dataset.unused_folders() and folder.size() > 0
    )


def read_handoff(
    spark: SparkSession,
    path: str,
    schema: StructType,
    position: str | None = None,
    writes: int | None = None,
) -> DataFrame:
    """Read CSV with a header. Empty cells are null; a mismatched header or a malformed row fails the read.

    ``position`` names an extra column that sorts the rows in file order. If ``writes`` is set, only the first
    ``writes`` batches of a dataset are read.
    """
    reader = spark.read.format("csv").schema(schema)
    reader = reader.options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return _load(spark, reader, path, position, writes)


def write_handoff(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    order_by: Sequence[Column | str] = (),
    append: Batch | None = None,
) -> None:
    """Overwrite the CSV dataset at ``path``, or idempotently append ``df`` as the batch given by ``append``."""
    dataset = VersionedFolder(df.sparkSession, path)
    if dataset.has(append):
        return
    if append and not dataset.folders() and handoff_exists(df.sparkSession, path):
        raise ValueError(
            f"{path} was not written by write_handoff; copy it with read_handoff first"
        )
    output_df = df.orderBy(*order_by) if order_by else df
    with dataset.writing(dataset.folders() if append else [], append) as folder:
        output_df.select(*(columns or df.columns)).write.options(
            **_CSV_DIALECT, quoteAll=True
        ).csv(folder)


def read_lines(spark: SparkSession, path: str, column: str, position: str) -> DataFrame:
    """Read the non-empty lines of a text dataset, with a ``position`` column that sorts them in file order."""
    lines_df = _load(spark, spark.read.format("text"), path, position)
    return lines_df.filter("value != ''").withColumnRenamed("value", column)


def write_lines(
    df: DataFrame, path: str, column: str, order_by: Sequence[Column | str]
) -> None:
    """Overwrite the text dataset at ``path`` with one column of ``df``."""
    with VersionedFolder(df.sparkSession, path).writing(keep=[]) as folder:
        df.orderBy(*order_by).select(column).write.text(folder)


def read_seed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the ``store_currency`` or ``exchange_rates`` lookup, or the ``daily_rates`` feed, with its declared types.

    An unparseable number or date fails the read. Both are read as strings first, because Spark would parse the
    rate "1,10" as 110 and the date "2020" as January 1.
    """
    seed_df = read_handoff(spark, path, text_schema(*SCHEMAS[name].names))
    for field in SCHEMAS[name]:
        if isinstance(field.dataType, NumericType | DateType):
            raw = col(field.name)
            cast_input = (
                when(raw.rlike(r"^\d{4}-\d\d-\d\d\z"), raw)
                if field.dataType == DateType()
                else raw
            )
            parse_error = when(
                raw.isNotNull(),
                raise_error(concat(lit(f"unreadable {field.name}: "), raw)),
            )
            seed_df = seed_df.withColumn(
                field.name, coalesce(cast_input.try_cast(field.dataType), parse_error)
            )
    return seed_df


def read_crawl_log(
    spark: SparkSession, path: str, required: bool = False, writes: int | None = None
) -> DataFrame:
    """Read the CSV crawl log, with ``log_seq`` giving the log order. A missing log is empty unless ``required``."""
    if writes == 0 or not (required or handoff_exists(spark, path)):
        return create_local_dataframe(spark, [], SCHEMAS["crawl_log"])
    return read_handoff(spark, path, text_schema(*LOG_COLUMNS), "log_seq", writes)
