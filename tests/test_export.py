import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from cartlake.plans import demo, export
from cartlake.session import materialize
from cartlake.sources.folders import Folder, Journal
from cartlake.sources.raw_layer import RawLayer
from cartlake.sources.schemas import COLLECTION_TABLES, LINEAGE_COLUMNS, RAW_KEYS
from tests import brute_force
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    read_gzip,
    collect_records,
    settings,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
)

IDS = [f"{number:04d}" for number in range(1, 61)]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        ("summary", doc_id, json.dumps({"_id": {"$oid": doc_id}, "ring size": "é"}))
        for doc_id in IDS
    ]
    # The next three documents are deliberately invalid: truncated or not JSON objects.
    rows += [
        ("summary", "0000", "{"),
        ("summary", "9999", "[]"),
        ("products", "0001", '{"a'),
        ("other", "0002", "{}"),
    ]
    random.Random(0).shuffle(rows)
    return table(
        spark,
        "source_documents",
        [dict(zip(("collection_name", "doc_id", "doc_json"), row)) for row in rows],
    )


def _read_ids_by_part(directory: Path, key: str = "_id") -> list[list[str]]:
    return [
        [json.loads(line)[key] for line in read_gzip(part)]
        for part in sorted(directory.glob("*/*.jsonl.gz"))
    ]


def _assert_export_complete(spark, documents, export_dir: Path) -> None:
    ids_by_part = _read_ids_by_part(export_dir / "raw/summary")
    assert sum(ids_by_part, []) == IDS
    assert max(map(len, ids_by_part)) <= 4
    assert sum(_read_ids_by_part(export_dir / "rejected/summary", "doc_id"), []) == [
        "0000",
        "9999",
    ]
    assert collect_sorted_tuples(
        export.reconcile_export(
            export.archive_export(spark, str(export_dir)), documents
        )
    ) == [
        ("products", 1, 0, 1, None, None, "MISMATCH", 0),
        ("summary", 62, 60, 2, "0001", "0060", "MISMATCH", len(ids_by_part)),
    ]


@pytest.mark.parametrize("steps", [1, 3])
def test_part_files_are_size_limited_ordered_and_disjoint(
    spark, documents, tmp_path, steps
):
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert export.archive_export(spark, str(tmp_path), part_size=4).run(
            documents, steps
        ) == {"summary": 60}
    _assert_export_complete(spark, documents, tmp_path)
    assert (
        read_gzip(min((tmp_path / "raw/summary").glob("*/*.gz")))[0]
        == '{"_id":"0001","ring_size":"é"}'
    )


def test_resume_exports_only_remaining_documents(spark, documents, tmp_path):
    def create_exporter():
        return export.archive_export(spark, str(tmp_path), part_size=4)

    assert create_exporter().export_up_to(documents, {"summary": "0010"}) == {
        "summary": 10
    }
    assert collect_sorted_tuples(
        create_exporter().manifest(), "collection_name", "last_id", "done"
    ) == [("summary", "0010", False)]
    part_mtimes = {
        part: part.stat().st_mtime_ns for part in tmp_path.glob("raw/*/*/*.gz")
    }
    assert create_exporter().run(documents) == {"summary": 50}
    assert create_exporter().run(documents) == {}
    assert {part: part.stat().st_mtime_ns for part in part_mtimes} == part_mtimes
    _assert_export_complete(spark, documents, tmp_path)


@pytest.mark.parametrize(
    "owner, method, calls_allowed", [(Journal, "save", 1), (Folder, "move", 3)]
)
def test_crash_before_or_after_commit_causes_no_data_loss_or_duplicates(
    spark, documents, tmp_path, monkeypatch, owner, method, calls_allowed
):
    original_method = getattr(owner, method)
    calls = []

    def crash_after_allowed_calls(*args):
        calls.append(args)
        if len(calls) > calls_allowed:
            raise SimulatedCrash
        return original_method(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, crash_after_allowed_calls)
        export.archive_export(spark, str(tmp_path), part_size=2).run(documents, steps=3)
    export.archive_export(spark, str(tmp_path), part_size=4).run(documents)
    _assert_export_complete(spark, documents, tmp_path)


def test_export_handles_empty_input(spark, tmp_path):
    empty_df = table(spark, "source_documents", [])
    exporter, raw = export.export_and_load(
        empty_df, f"{tmp_path}/landing", str(tmp_path), "run", demo.RUN_TIME
    )
    assert collect_sorted_tuples(export.reconcile_export(exporter, empty_df)) == []
    assert collect_sorted_tuples(
        export.reconcile_load(exporter, empty_df, raw, "run")
    ) == [(name, 0, 0, 0, 0, "OK") for name in RAW_KEYS]


def _collect_without_lineage(df) -> list[dict]:
    rows = collect_records(df.drop(*LINEAGE_COLUMNS))
    return [
        (
            row | {"payload": json.dumps(json.loads(row["payload"]), sort_keys=True)}
            if "payload" in row
            else row
        )
        for row in rows
    ]


def test_export_collections_on_test_dataset(spark, data_dir):
    source_rows = read_parquet_rows(data_dir, "source_documents")
    expected = []
    for name in sorted(COLLECTION_TABLES):
        collection_rows = [row for row in source_rows if row["collection_name"] == name]
        ids = [
            row["doc_id"]
            for row in collection_rows
            if brute_force.parse_object(row["doc_json"]) is not None
        ]
        rejected_count = len(collection_rows) - len(ids)
        expected.append(
            (
                name,
                len(collection_rows),
                len(ids),
                rejected_count,
                min(ids),
                max(ids),
                "MISMATCH" if rejected_count else "OK",
            )
        )
    assert (
        collect_sorted_tuples(
            export.export_collections(spark, data_dir).drop("part_count")
        )
        == expected
    )


def test_flatten_events_on_test_dataset(spark, data_dir):
    flattened_df = export.flatten_events_to_raw(spark, data_dir)
    assert_same_rows(
        _collect_without_lineage(flattened_df),
        brute_force.build_raw_rows(
            read_parquet_rows(data_dir, "source_documents"), "summary"
        ),
    )
    assert set(collect_sorted_tuples(flattened_df, *LINEAGE_COLUMNS)) == {
        ("run_manual", "2021-02-01T00:00:00+00:00")
    }


def test_documents_load_into_raw_tables_exactly_once(spark, data_dir, tmp_path):
    source_rows = read_parquet_rows(data_dir, "source_documents")
    reports = [
        collect_sorted_tuples(
            export.export_load_reconcile(
                spark, data_dir, f"{tmp_path}/landing", str(tmp_path)
            )
        )
        for _ in range(2)
    ]
    expected = []
    for collection, table_name in COLLECTION_TABLES.items():
        rows = brute_force.build_raw_rows(source_rows, collection)
        assert_same_rows(
            _collect_without_lineage(
                RawLayer(spark, f"{tmp_path}/raw").read(table_name)
            ),
            rows,
        )
        source_count = sum(row["collection_name"] == collection for row in source_rows)
        key_count = len({row[RAW_KEYS[table_name]] for row in rows} - {None})
        expected.append(
            (
                table_name,
                source_count,
                len(rows),
                len(rows),
                key_count,
                "OK" if source_count == len(rows) else "MISMATCH",
            )
        )
    assert reports == [expected, expected]


def test_failed_landing_export_resumes_from_checkpoint_by_default(
    spark, documents, tmp_path, monkeypatch
):
    def run_pipeline(source_df):
        return export.export_and_load(
            source_df,
            f"{tmp_path}/landing",
            str(tmp_path),
            "run",
            demo.RUN_TIME,
            part_size=20,
        )

    failing_df = materialize(documents).withColumn(
        "doc_json", expr("if(doc_id = '0060', raise_error('x'), doc_json)")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_pipeline(failing_df)
    part_mtimes = {
        part: part.stat().st_mtime_ns
        for part in tmp_path.glob("landing/staging/**/*.gz")
    }
    assert 30 < sum(len(read_gzip(part)) for part in part_mtimes) < 60

    moved_paths, original_move = [], Folder.move
    monkeypatch.setattr(
        Folder,
        "move",
        lambda *args: moved_paths.append(args[1]) or original_move(*args),
    )
    _, raw = run_pipeline(documents)
    assert collect_sorted_tuples(raw.read("events"), "event_id") == [
        (doc_id,) for doc_id in IDS
    ]
    assert {part: part.stat().st_mtime_ns for part in part_mtimes} == part_mtimes
    assert not [path for path in moved_paths if path.endswith(".gz")]


def test_rejects_run_id_that_would_create_hidden_files(spark, tmp_path):
    with pytest.raises(ValueError, match="file name"):
        export.load_file_export(spark, str(tmp_path), "_hidden", demo.RUN_TIME)
