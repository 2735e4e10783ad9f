"""Data skew tests: a hot key with a third of the rows must not be processed by a single task."""

from pyspark.sql import Window
from pyspark.sql.functions import desc, input_file_name, row_number, spark_partition_id

from cartlake.operators.joins import lookup
from cartlake.operators.ranking import first_row_per_key, number_rows
from cartlake.sources.tables import StoredTable
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    get_executed_plan,
    settings,
)

NUM_ROWS = 60_000


def _make_skewed_df(spark):
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key"
    )


def _get_max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_lookup_against_aggregated_table_uses_skew_join(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, {**FORCE_SHUFFLE_CONF, **skew_join_conf}):
        lookup_table = first_row_per_key(
            _make_skewed_df(spark), ["key"], ["id"]
        ).withColumnRenamed("id", "first_id")
        joined = lookup(_make_skewed_df(spark), lookup_table, ["key"])
        assert "skew=true" in get_executed_plan(joined)
        assert joined.filter("string(first_id) = key").count() == NUM_ROWS


def test_number_rows_matches_row_number_without_partition_skew(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "id", "nullif(least(id % 6, 2), 1) AS kind", "nullif(id % 50, 7) AS score"
    )
    order_by = [desc("score"), "id"]
    with settings(spark, FORCE_SHUFFLE_CONF):
        for partition_by in ([], ["kind"]):
            numbered = number_rows(df, order_by, "position", partition_by)
            assert_same_rows(
                numbered,
                df.withColumn(
                    "position",
                    row_number().over(
                        Window.partitionBy(*partition_by).orderBy(*order_by)
                    ),
                ),
            )
            assert (
                _get_max_partition_size(numbered.filter("position > 0")) < NUM_ROWS / 8
            )


def test_hot_clustering_key_is_written_by_multiple_tasks(spark, tmp_path):
    with settings(spark, FORCE_SHUFFLE_CONF):
        stored = StoredTable(spark, str(tmp_path), cluster_by=["key"]).replace(
            _make_skewed_df(spark)
        )
    assert stored.filter("key = '0'").select(input_file_name()).distinct().count() >= 4
