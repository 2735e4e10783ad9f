"""Tests for landing zone ingestion. All malformed lines and corrupt files are synthetic."""

import gzip
import random
from hashlib import sha256

import pytest

from cartlake.sources import landing, raw_layer
from cartlake.sources.folders import Folder, Journal
from cartlake.sources.landing import list_uploads
from cartlake.sources.raw_layer import RawLayer
from cartlake.streaming.batches import read_stream
from cartlake.streaming.ingest import ingest_files, ingest_notifications
from tests.support import table, collect_sorted_tuples, write_gzip

EVENTS_PREFIX = "staging/events/incoming"
VALID_EVENT = {"event_id": "good"}


@pytest.fixture
def zone(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def raw(spark, tmp_path):
    return RawLayer(spark, str(tmp_path / "raw"))


def _outcomes(raw: RawLayer, *columns: str) -> dict:
    assert collect_sorted_tuples(raw.ledger()) == collect_sorted_tuples(
        raw.audited_ledger()
    )
    return {
        name.rpartition("/")[2]: tuple(values)
        for name, *values in collect_sorted_tuples(
            raw.ledger(), "object_name", *columns
        )
    }


def test_invalid_line_rejects_only_its_file(spark, zone, raw):
    bad_lines = {
        "cut": ('{"event_id": "x', "not one JSON object"),
        "trailing": ('{"event_id": "x"} retry', "not one JSON object"),
        "two": ('{"event_id": "x"},{"event_id": "y"}', "not one JSON object"),
        "array": ('[{"event_id": "x"}]', "not one JSON object"),
        "case": ('{"Event_id": null}', "unknown field Event_id"),
        "other_table": ('{"sku": "x"}', "unknown field sku"),
        "object": ('{"ip": {}}', "nested value"),
        "list": ('{"ip": []}', "nested value"),
    }
    for name, (line, _) in bad_lines.items():
        write_gzip(zone / f"a/{EVENTS_PREFIX}/{name}.jsonl.gz", VALID_EVENT, line, line)
    write_gzip(
        zone / f"a/{EVENTS_PREFIX}/fine.jsonl.gz",
        VALID_EVENT,
        VALID_EVENT,
        "",
        " \t ",
        "{}",
        '{"event_id": 1.50, "ip": true, "payload": "{\\"a\\": 1.0}"}\r',
    )
    write_gzip(zone / f"a/{EVENTS_PREFIX}/blank.jsonl.gz", "")
    write_gzip(zone / f"a/{EVENTS_PREFIX}/empty.jsonl.gz")
    raw.load_uploads(list_uploads(spark, str(zone)))

    assert _outcomes(raw, "status", "bad_lines", "output_rows", "reason") == {
        **{
            f"{name}.jsonl.gz": ("rejected", 2, 0, reason)
            for name, (_, reason) in bad_lines.items()
        },
        "fine.jsonl.gz": ("loaded", 0, 4, None),
        "blank.jsonl.gz": ("loaded", 0, 0, None),
        "empty.jsonl.gz": ("loaded", 0, 0, None),
    }
    assert collect_sorted_tuples(raw.read("events"), "event_id", "ip", "payload") == [
        (None, None, None),
        ("1.50", "true", '{"a": 1.0}'),
        ("good", None, None),
        ("good", None, None),
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_each_file_is_read_once_and_gets_one_ledger_row(
    spark, zone, raw, tmp_path, monkeypatch, streamed
):
    rng = random.Random(0)
    incoming_dir = zone / f"a/{EVENTS_PREFIX}"
    write_gzip(
        incoming_dir / "fine.jsonl.gz",
        *({"payload": rng.randbytes(1_000).hex()} for _ in range(3_000)),
    )
    numeric_json = (
        '{"event_id":-0,"ip"'
        + " " * 99
        + ':1.50,"cat_id":1E+2,"store_id":'
        + "9" * 50
        + "}"
    )
    for name in ("_u", ".v", "_sub/deep/w", "_a=1"):
        write_gzip(incoming_dir / f"{name}.jsonl.gz", numeric_json)
    valid_gzip = (incoming_dir / "fine.jsonl.gz").read_bytes()
    corrupt_files = {
        "cut": valid_gzip[: len(valid_gzip) // 2],
        "no_end": valid_gzip[:-1],
        "flipped": valid_gzip[:-6] + b"??" + valid_gzip[-4:],
        "plain": b'{"event_id": "not compressed"}\n',
        "trailing": valid_gzip + b"more",
    }
    edge_case_files = {
        "latin": gzip.compress(b'{"event_id":"caf\xe9 x"}'),
        "members": 2 * gzip.compress(b"\n{}"),
    }
    for name, content in (corrupt_files | edge_case_files).items():
        (incoming_dir / f"{name}.jsonl.gz").write_bytes(content)

    read_paths = []
    original_read = landing.read_gzip_lines
    monkeypatch.setattr(
        landing,
        "read_gzip_lines",
        lambda spark, paths: read_paths.extend(paths) or original_read(spark, paths),
    )
    for _ in range(2):
        if streamed:
            ingest_files(
                spark, str(zone), raw.path, str(tmp_path / "checkpoint")
            ).awaitTermination()
        else:
            raw.load_uploads(list_uploads(spark, str(zone)))
    assert raw.ledger().count() == len(read_paths) == 12
    assert _outcomes(raw, "output_rows", "reason") == {
        "fine.jsonl.gz": (3_000, None),
        "members.jsonl.gz": (2, None),
        "latin.jsonl.gz": (0, "not UTF-8"),
        **{f"{name}.jsonl.gz": (1, None) for name in ("_u", ".v", "w", "_a=1")},
        **{f"{name}.jsonl.gz": (0, "damaged gzip file") for name in corrupt_files},
    }
    loaded_rows = collect_sorted_tuples(
        raw.read("events").filter("ip IS NOT NULL"),
        "event_id",
        "ip",
        "cat_id",
        "store_id",
    )
    assert loaded_rows == [("-0", "1.50", "1E+2", "9" * 50)] * 4


def test_each_version_of_overwritten_file_loads_once(spark, zone, raw):
    for lines in ([VALID_EVENT, "{"], [VALID_EVENT], [VALID_EVENT]):
        write_gzip(zone / f"a/{EVENTS_PREFIX}/x.jsonl.gz", *lines)
        for _ in range(2):
            raw.load_uploads(list_uploads(spark, str(zone)))
    history = collect_sorted_tuples(
        raw.audited_ledger(), "generation", "status", "output_rows"
    )
    assert [version[1:] for version in history] == [
        ("rejected", 0),
        ("loaded", 1),
        ("loaded", 1),
    ]


def test_routing_handles_special_characters_and_generations(spark, zone, raw):
    for path in (
        f"a/{EVENTS_PREFIX}/sub/x y+[1]{{2}}.jsonl.gz",
        f"b/{EVENTS_PREFIX}/%5Fz%3A.jsonl.gz#7.gz",
        f"b/{EVENTS_PREFIX}/%5Fz%3A.jsonl.gz#8.gz",
        "a/staging/products/incoming/p.jsonl.gz",
        f"a/{EVENTS_PREFIX}/x.csv.gz",
        f"a/old/{EVENTS_PREFIX}/x.jsonl.gz",
        "a/staging/returns/incoming/x.jsonl.gz",
        "a/staging/events/done/x.jsonl.gz",
    ):
        write_gzip(zone / path, "{}")
    raw.load_uploads(list_uploads(spark, str(zone)))
    ledger_df = raw.audited_ledger().selectExpr(
        "*", "nullif(generation, file_modified) AS kept_as"
    )
    assert collect_sorted_tuples(
        ledger_df,
        "bucket_name",
        "object_name",
        "kept_as",
        "target_table",
        "output_rows",
    ) == [
        ("a", f"{EVENTS_PREFIX}/sub/x y+[1]{{2}}.jsonl.gz", None, "events", 1),
        ("a", "staging/products/incoming/p.jsonl.gz", None, "products", 1),
        ("b", f"{EVENTS_PREFIX}/_z:.jsonl.gz", 7, "events", 1),
        ("b", f"{EVENTS_PREFIX}/_z:.jsonl.gz", 8, "events", 1),
    ]


def test_crash_between_write_and_ledger_commit_creates_no_duplicates(
    spark, zone, raw, monkeypatch
):
    write_gzip(zone / f"a/{EVENTS_PREFIX}/x.jsonl.gz", VALID_EVENT)

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "save", simulate_crash)
        raw.load_uploads(list_uploads(spark, str(zone)))
    assert raw.read("events").count() == 0
    for _ in range(2):
        raw.load_uploads(list_uploads(spark, str(zone)))
    assert raw.read("events").count() == 1


def test_backlog_is_loaded_in_batches_and_small_files_are_compacted(
    spark, zone, tmp_path
):
    raw = RawLayer(spark, str(tmp_path / "raw"), compact_every=3, files_per_step=2)
    for i in range(7):
        write_gzip(zone / f"a/{EVENTS_PREFIX}/{i}.jsonl.gz", {"event_id": str(i)})
    raw.load_uploads(list_uploads(spark, str(zone)))
    assert _outcomes(raw, "output_rows") == {f"{i}.jsonl.gz": (1,) for i in range(7)}
    for df in (raw.ledger(), raw.read("events")):
        assert len({path.rpartition("/")[0] for path in df.inputFiles()}) == 2


def test_file_overwritten_during_load_is_not_committed(spark, zone, raw, monkeypatch):
    def overwrite_then_read(*args):
        write_gzip(zone / f"a/{EVENTS_PREFIX}/x.jsonl.gz", VALID_EVENT)
        return landing.read_records(*args)

    write_gzip(zone / f"a/{EVENTS_PREFIX}/x.jsonl.gz", VALID_EVENT, VALID_EVENT)
    monkeypatch.setattr(raw_layer, "read_records", overwrite_then_read)
    with pytest.raises(OSError, match="changed"):
        raw.load_uploads(list_uploads(spark, str(zone)))
    assert (raw.ledger().count(), raw.read("events").count()) == (0, 0)


def test_file_stream_ingests_each_path_once_across_restarts(spark, zone, raw, tmp_path):
    def ingest_available_files():
        ingest_files(
            spark, str(zone), raw.path, str(tmp_path / "checkpoint"), bucket="a"
        ).awaitTermination()

    ingest_available_files()
    write_gzip(zone / f"{EVENTS_PREFIX}/first.jsonl.gz", {"event_id": "1"})
    write_gzip(zone / f"{EVENTS_PREFIX}/bad.jsonl.gz", "{")
    ingest_available_files()
    for name in ("first", "bad", "second"):
        write_gzip(zone / f"{EVENTS_PREFIX}/{name}.jsonl.gz", {"event_id": "2"})
    ingest_available_files()
    assert collect_sorted_tuples(raw.read("events"), "event_id") == [("1",), ("2",)]
    assert collect_sorted_tuples(raw.record_origins())[0] == (
        "events",
        "a",
        f"{EVENTS_PREFIX}/first.jsonl.gz",
        "1",
        1,
        1,
    )
    assert _outcomes(raw, "bucket_name", "status")["bad.jsonl.gz"] == ("a", "rejected")


@pytest.fixture
def announce(spark, zone, raw, tmp_path):
    def publish_and_ingest(*notifications: tuple[str, int | None]):
        rows = [
            {
                "bucket_name": "a",
                "object_name": f"{EVENTS_PREFIX}/{name}",
                "generation": generation,
            }
            for name, generation in notifications
        ]
        table(spark, "file_notifications", rows).coalesce(1).write.parquet(
            str(tmp_path / "messages"), mode="append"
        )
        stream_df = read_stream(spark, str(tmp_path / "messages"), "file_notifications")
        ingest_notifications(
            stream_df, str(zone), raw.path, str(tmp_path / "checkpoint")
        ).awaitTermination()

    return publish_and_ingest


def test_live_file_resolves_to_one_generation_without_listing(
    zone, raw, announce, monkeypatch
):
    listed_paths = []
    original_matches = Folder._matches
    monkeypatch.setattr(
        Folder,
        "_matches",
        lambda folder, glob: listed_paths.append(folder.path)
        or original_matches(folder, glob),
    )
    write_gzip(
        zone / f"a/{EVENTS_PREFIX}/_x%3A100%25.jsonl.gz", VALID_EVENT, VALID_EVENT
    )
    announce(
        ("_x:100%.jsonl.gz", 1), ("_x:100%.jsonl.gz", 2), ("sub/../_x:100%.jsonl.gz", 5)
    )
    announce(("_x:100%.jsonl.gz", 0))
    write_gzip(zone / f"a/{EVENTS_PREFIX}/_x%3A100%25.jsonl.gz", VALID_EVENT)
    announce(("_x:100%.jsonl.gz", 3), ("_x:100%.jsonl.gz", 2))
    assert collect_sorted_tuples(
        raw.audited_ledger(), "generation", "status", "output_rows"
    ) == [
        (0, "missing", 0),
        (1, "missing", 0),
        (2, "loaded", 2),
        (3, "loaded", 1),
        (5, "missing", 0),
    ]
    assert not [path for path in listed_paths if str(zone) in path]


def test_redelivered_notifications_are_deduplicated(zone, raw, announce):
    write_gzip(zone / f"a/{EVENTS_PREFIX}/x.jsonl.gz#9.gz", VALID_EVENT, VALID_EVENT)
    write_gzip(zone / f"a/{EVENTS_PREFIX}/x.jsonl.gz#10.gz", VALID_EVENT)
    write_gzip(
        zone / f"a/{EVENTS_PREFIX}/live.jsonl.gz", VALID_EVENT, VALID_EVENT, VALID_EVENT
    )
    write_gzip(zone / f"a/{EVENTS_PREFIX}/unannounced.jsonl.gz", VALID_EVENT)
    announce(("x.jsonl.gz", 9), ("x.jsonl.gz", 9), ("x.jsonl.gz", 11), ("x.csv", 1))
    write_gzip(zone / f"a/{EVENTS_PREFIX}/x.jsonl.gz#11.gz", *[VALID_EVENT] * 4)
    announce(
        ("x.jsonl.gz", 9),
        ("x.jsonl.gz", 10),
        ("x.jsonl.gz", 11),
        ("x.jsonl.gz", None),
        ("live.jsonl.gz", 5),
    )

    assert collect_sorted_tuples(
        raw.audited_ledger(), "generation", "status", "output_rows"
    ) == [
        (None, "loaded", 4),
        (5, "loaded", 3),
        (9, "loaded", 2),
        (10, "loaded", 1),
        (11, "missing", 0),
    ]
    assert raw.read("events").count() == 10
    assert (
        "gcs_load_"
        + sha256(f"a/{EVENTS_PREFIX}/x.jsonl.gz#".encode()).hexdigest()[:32],
    ) in collect_sorted_tuples(raw.ledger(), "load_id")


def test_stored_events_are_sorted_by_event_type(spark, zone, raw):
    write_gzip(
        zone / f"a/{EVENTS_PREFIX}/x.jsonl.gz",
        *({"collection": name} for name in "bacab"),
    )
    raw.load_uploads(list_uploads(spark, str(zone)))
    assert [row.collection for row in raw.read("events").collect()] == list("aabbc")
