"""Schema and size statistics for stored Parquet tables. Reads only metadata, never column data."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from cartlake.sources.folders import input_files
from cartlake.sources.tables import create_local_dataframe


def _required_columns(table: DataFrame) -> set[str]:
    """Return the columns declared non-nullable in the first file's footer. Spark reads every column as nullable."""
    if not (files := input_files(table)):
        return set()
    apache = table.sparkSession._jvm.org.apache
    hadoop_conf = table.sparkSession._jsparkSession.sessionState().newHadoopConf()
    file = apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        apache.hadoop.fs.Path(unquote(files[0])), hadoop_conf
    )
    reader = apache.parquet.hadoop.ParquetFileReader.open(file)
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        return {
            field.getName()
            for field in fields
            if field.getRepetition().name() == "REQUIRED"
        }
    finally:
        reader.close()


def column_catalog(table: DataFrame) -> DataFrame:
    """Return the position, name, type and nullability of each column."""
    required = _required_columns(table)
    columns = [
        (
            position,
            field.name,
            field.dataType.simpleString().upper(),
            field.name not in required,
        )
        for position, field in enumerate(table.schema, start=1)
    ]
    schema = "ordinal_position long, column_name string, data_type string, is_nullable boolean"
    return create_local_dataframe(table.sparkSession, columns, schema)


def table_stats(table: DataFrame) -> DataFrame:
    """Return a single row with the table's row count and the total size in GB of the files that contain rows."""
    if not input_files(table):
        return table.selectExpr("count(*) AS row_count", "0d AS size_gb")
    file_stats_df = table.groupBy("_metadata.file_path", "_metadata.file_size").count()
    return file_stats_df.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "round(coalesce(sum(file_size), 0) / 1e9, 2) AS size_gb",
    )


def describe_table(table: DataFrame) -> DataFrame:
    """Return ``column_catalog`` with the ``table_stats`` columns added to every row."""
    stats = table_stats(table).selectExpr("struct(*)").scalar()
    return (
        column_catalog(table)
        .withColumn("stats", stats)
        .select("*", "stats.*")
        .drop("stats")
    )
