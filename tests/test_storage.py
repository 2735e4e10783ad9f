"""Tests for stored tables and handoff files. The edge-case and malformed inputs are synthetic."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cartlake.operators.checks import DataTestError, check_unique, assert_no_violations
from cartlake.plans.reporting import log_report
from cartlake.session import materialize, run_concurrently, scratch_scope, shared_folder
from cartlake.sources.folders import Journal
from cartlake.sources.handoff import (
    read_crawl_log,
    read_handoff,
    read_lines,
    read_seed,
    write_handoff,
    write_lines,
)
from cartlake.sources.schemas import text_schema
from cartlake.sources.tables import Batch, StoredTable, create_local_dataframe
from tests.support import FORCE_SHUFFLE_CONF, settings, collect_sorted_tuples

KEY_VALUE_SCHEMA = text_schema("key", "value")


def _make_counts_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, n long")


def test_failed_replace_preserves_existing_data(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "odd [name] 100%"))
    table.replace(_make_counts_df(spark, ("a", 1)))
    with pytest.raises(DataTestError, match="repeated"):
        table.replace(
            _make_counts_df(spark, ("b", 1), ("b", 2)),
            lambda df: assert_no_violations(check_unique(df, "key"), "repeated"),
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.replace(table.read().withColumn("n", col("n") + 1))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]
    assert len(table.unused_folders()) == 2


def test_batch_appends_are_idempotent_across_compaction(spark, tmp_path):
    table = StoredTable(
        spark,
        str(tmp_path),
        combine=lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        compact_after=2,
    )
    for batch_id in (0, 0, 1, 2, 2, 3):
        table.append(
            _make_counts_df(spark, ("a", 1), (f"b{batch_id}", 1)),
            Batch("stream", batch_id),
        )
    assert collect_sorted_tuples(table.read()) == [
        ("a", 4),
        ("b0", 1),
        ("b1", 1),
        ("b2", 1),
        ("b3", 1),
    ]
    assert collect_sorted_tuples(
        table.read(matching=_make_counts_df(spark, ("a", 0)).select("key"))
    ) == [("a", 4)]
    assert len(table.folders()) == 2
    with pytest.raises(ValueError, match="was the source reset"):
        table.append(_make_counts_df(spark, ("a", 1)), Batch("stream", 1))
    with pytest.raises(ValueError, match="holds changes"):
        StoredTable(spark, str(tmp_path)).read()


def test_compaction_skips_large_older_write(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), compact_after=3)
    for num_rows in (100_000, 1, 2, 3):
        table.append(spark.range(num_rows, numPartitions=1))
    assert [folder[-19:-9] for folder in table.folders()] == [
        "0000000001",
        "0000000005",
    ]
    assert table.read().count() == 100_006


def test_log_report_does_not_truncate_rows(spark):
    assert len(log_report("numbers", spark.range(250))) == 250


def test_empty_partitioned_table_preserves_columns(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["key"], cluster_by=["n"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(_make_counts_df(spark))
    assert (sorted(table.read().columns), table.read().count()) == (["key", "n"], 0)


def test_journal_rejects_conflicting_commit(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    state = journal.load()
    journal.save({**state, "by": "first"})
    with pytest.raises(FileExistsError):
        journal.save({**state, "by": "second"})
    assert journal.load()["by"] == "first"


def test_journal_rolls_over_at_version_1000(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    state = journal.save({"version": 998})
    # Simulate a crash just before the rename that commits the next entry, which leaves its directory empty.
    (tmp_path / "0000001").mkdir()
    assert journal.load() == state
    assert journal.save(state) == journal.load() == {"version": 1_000}


@pytest.fixture(scope="module")
def awkward_rows():
    rng, tokens = random.Random(2), [
        ",",
        '"',
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "#",
        "'",
        "a",
        "💍",
        "null",
        " ",
    ]
    return [
        (f"{i:05d}", "".join(rng.choices(tokens, k=rng.randint(0, 5))) or None)
        for i in range(3_000)
    ]


def test_csv_round_trip_preserves_special_characters_and_row_order(
    spark, tmp_path, awkward_rows
):
    with settings(spark, FORCE_SHUFFLE_CONF):
        for name, rows in (
            ("first", awkward_rows[:2_000]),
            ("second", awkward_rows[2_000:]),
            ("first", awkward_rows),
        ):
            write_handoff(
                create_local_dataframe(spark, rows[::-1], KEY_VALUE_SCHEMA),
                str(tmp_path),
                order_by=["key"],
                append=Batch(name),
            )
    actual = (
        read_handoff(spark, str(tmp_path), KEY_VALUE_SCHEMA, position="place")
        .orderBy("place")
        .drop("place")
    )
    assert [tuple(row) for row in actual.collect()] == awkward_rows

    csv_reader_rows = []
    for part_file in sorted(tmp_path.glob("*/*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            csv_reader_rows += [
                (row["key"], row["value"] or None) for row in csv.DictReader(file)
            ]
    assert csv_reader_rows == awkward_rows


def test_external_csv_is_readable_but_rejects_appends(spark, tmp_path):
    rows = [("007", 'a "b",\nc\\'), ("1", " padded "), ("2", None)]
    with (tmp_path / "list.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([KEY_VALUE_SCHEMA.names, *rows])
    assert (
        collect_sorted_tuples(
            read_handoff(spark, str(tmp_path / "list.csv"), KEY_VALUE_SCHEMA)
        )
        == rows
    )
    with pytest.raises(ValueError, match="not written by"):
        write_handoff(
            create_local_dataframe(spark, rows, KEY_VALUE_SCHEMA),
            str(tmp_path),
            append=Batch("more"),
        )


def test_text_round_trip_preserves_line_order(spark, tmp_path):
    with settings(spark, FORCE_SHUFFLE_CONF):
        write_lines(
            spark.range(50).selectExpr("id", "concat('h', id) AS host"),
            str(tmp_path),
            "host",
            [desc("id")],
        )
    hosts = read_lines(spark, str(tmp_path), "host", "place").orderBy("place")
    assert [row.host for row in hosts.collect()] == [
        f"h{i}" for i in reversed(range(50))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "currency_code,currency_name,currency_symbol,usd_per_unit\nEUR,Euro,€,high\n",
        'currency_code,currency_name,currency_symbol,usd_per_unit\nEUR,Euro,€,"1,10"\n',
        "currency_code,currency_name,currency_symbol,usd_per_unit\nEUR,Euro,€,1,10\n",
        "currency_code,currency_name,currency_symbol,usd_per_unit\nEUR,Euro\n",
        "currency_name,currency_code,currency_symbol,usd_per_unit\nEuro,EUR,€,1.1\n",
    ],
)
def test_read_seed_rejects_malformed_csv(spark, tmp_path, text):
    (tmp_path / "rates.csv").write_text(text, encoding="utf-8")
    with pytest.raises(Exception, match="FAILED_READ_FILE|unreadable usd_per_unit"):
        read_seed(spark, str(tmp_path / "rates.csv"), "exchange_rates").collect()


def test_missing_crawl_log_is_empty_unless_required(spark, tmp_path):
    assert read_crawl_log(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_crawl_log(spark, str(tmp_path / "none"), required=True)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    preexisting = materialize(spark.range(3))
    paths_before = set(Path(shared_folder(spark)).iterdir())
    with scratch_scope(spark):
        assert run_concurrently(
            spark,
            materialize(preexisting).count,
            lambda: materialize(preexisting).count(),
        ) == [3, 3]
    assert set(Path(shared_folder(spark)).iterdir()) == paths_before
    assert preexisting.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
