import json
import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from cartlake.operators import documents
from cartlake.operators.sampling import sample_fraction, sample_rows
from cartlake.plans import export, profiling
from cartlake.plans.dumps import import_dumps
from cartlake.sources.dumps import read_documents
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_records,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
    write_gzip,
)

# Synthetic inputs that are not valid JSON objects, including deliberately truncated or malformed ones.
INVALID_DOCUMENTS = ['{"a": 1', '{"a": 1} x', "[{}]", "7", "null", "", '{"a": NaN}']


def dump(texts: list[str], collection: str = "summary") -> list[dict]:
    return [
        {"doc_id": f"{i:06d}", "collection_name": collection, "doc_json": text}
        for i, text in enumerate(texts)
    ]


def generate_documents(count: int) -> list[str]:
    rng = random.Random(3)
    keys = ["a", "a b", "a-b", "a.b", "3d", "_3d", "größe", "💍", "", "$oid2", "ip"]
    scalars = [
        None,
        True,
        0,
        -1.5,
        "",
        " - ",
        'say "hi"\n\\',
        {"$oid": "ab"},
        {"$date": "2021"},
        {"$numberDecimal": "1.50"},
    ]

    def generate_value(depth: int):
        shape = rng.random() if depth else 0
        if shape < 0.4 and depth < 6:
            return {
                key: generate_value(depth + 1)
                for key in rng.sample(keys, rng.randint(0, 4))
            }
        return (
            [generate_value(depth + 1) for _ in range(rng.randint(0, 2))]
            if shape < 0.55
            else rng.choice(scalars)
        )

    return [
        json.dumps(generate_value(0) | {"collection": rng.choice([*"abcdefg", None])})
        for _ in range(count)
    ]


def _assert_sanitized(result_df, source_rows: list[dict]) -> None:
    parsed = {
        row["doc_id"]: brute_force.parse_object(row["doc_json"]) for row in source_rows
    }
    expected = {
        doc_id: brute_force.sanitize(value)
        for doc_id, value in parsed.items()
        if value is not None
    }
    rows = collect_records(result_df)
    assert len(rows) == len(expected)
    for row in rows:
        assert json.loads(row["clean_json"]) == expected[row["doc_id"]]
        assert list(row["key_paths"]) == sorted(
            brute_force.key_paths(expected[row["doc_id"]])
        )


def test_sanitize_matches_brute_force_and_is_idempotent(spark):
    source_rows = dump(
        generate_documents(400) + INVALID_DOCUMENTS + ['{"k-":' * 200 + "1" + "}" * 200]
    )
    sanitized_df = documents.sanitize_documents(
        table(spark, "source_documents", source_rows)
    )
    _assert_sanitized(sanitized_df, source_rows)
    assert_same_rows(
        documents.sanitize_documents(
            sanitized_df.withColumnRenamed("clean_json", "doc_json")
        ),
        sanitized_df,
    )


def test_sanitize_handles_nesting_beyond_default_recursion_limit(spark):
    source_df = table(
        spark, "source_documents", dump(['{"-":[' * 1_000 + "]}" * 1_000])
    )
    assert collect_sorted_tuples(
        documents.sanitize_documents(source_df), "clean_json"
    ) == [('{"_":[' * 1_000 + "]}" * 1_000,)]


def test_top_level_extended_json_wrapper_is_not_dropped(spark):
    source_df = table(spark, "source_documents", dump(['{"$oid":"x"}', '"x"']))
    assert collect_sorted_tuples(
        documents.sanitize_documents(source_df), "clean_json", "key_paths"
    ) == [('"x"', ())]
    flattened_df = documents.to_raw_layer(
        source_df, "summary", "run", datetime.now(UTC)
    )
    assert collect_sorted_tuples(flattened_df, "ip", "payload") == [(None, '"x"')]


def test_sanitize_documents_on_test_dataset(spark, data_dir):
    _assert_sanitized(
        export.sanitize_documents(spark, data_dir),
        read_parquet_rows(data_dir, "source_documents"),
    )


def test_raw_layer_preserves_values_as_strings(spark):
    text = (
        '{"_id": {"$oid": "x"}, "order id": 3000000001.0, "cat_id": 1.50, "ip": " ", "store_id": "",'
        ' "collect_id": null, "api_version": false, "resolution": [1.0, {"a b": true}],'
        ' "local_time": {"$date": "2021"}, "payload": 1}'
    )
    source_df = table(
        spark,
        "source_documents",
        dump([text, *INVALID_DOCUMENTS]) + dump(["{}"], "other"),
    )
    (row,) = collect_records(
        documents.to_raw_layer(
            source_df, "summary", "run_7", datetime(2021, 2, 1, tzinfo=UTC)
        )
    )
    assert json.loads(row.pop("payload")) == brute_force.sanitize(json.loads(text))
    assert {name: value for name, value in row.items() if value is not None} == {
        "event_id": "000000",
        "order_id": "3000000001.0",
        "cat_id": "1.50",
        "ip": " ",
        "store_id": "",
        "api_version": "False",
        "resolution": '[1.0,{"a_b":true}]',
        "local_time": "2021",
        "_run_id": "run_7",
        "_exported_at": "2021-02-01T00:00:00+00:00",
    }


def test_profile_matches_brute_force(spark):
    source_rows = dump(generate_documents(300) + INVALID_DOCUMENTS) + dump(
        ['{"a": [{"x": 1e3}, {"y": 2}]}', '{"a": "-"}', "{}"], "other"
    )
    profile_df = documents.profile_documents(
        table(spark, "source_documents", source_rows)
    )
    assert_same_rows(
        profile_df.drop("example"), brute_force.profile_documents(source_rows)
    )


def test_profile_examples_are_truncated_and_exclude_pii(spark):
    # The IP and email addresses are synthetic.
    texts = [
        '{"a": "-", "b": "", "d": false, "ip": "11.0.0.1", "c": {"email_address": "a@b.example"}}',
        json.dumps({"a": "x" * 50}),
    ]
    profile_df = documents.profile_documents(
        table(spark, "source_documents", dump(texts))
    )
    assert collect_sorted_tuples(
        profile_df.filter("example IS NOT NULL"), "path", "example"
    ) == [("a", "x" * 40), ("d", "false")]


def test_profile_documents_on_test_dataset(spark, data_dir):
    expected = brute_force.profile_documents(
        read_parquet_rows(data_dir, "source_documents")
    )
    assert_same_rows(
        profiling.profile_documents(spark, data_dir).drop("example"), expected
    )
    sample_profile_df = profiling.profile_documents(
        spark, data_dir, ["summary"], sample_size=50
    )
    assert {
        name for name, in collect_sorted_tuples(sample_profile_df, "collection_name")
    } == {"summary"}
    assert 45 <= max(collect_sorted_tuples(sample_profile_df, "present_count"))[0] <= 50


def test_read_documents_preserves_all_non_blank_lines(spark, tmp_path):
    write_gzip(
        tmp_path / "dump.jsonl.gz",
        {"_id": {"$oid": "a1"}},
        {"_id": "b2"},
        "",
        '{"_id": ',
    )
    rows = collect_sorted_tuples(
        read_documents(spark, str(tmp_path), "summary"),
        "doc_json",
        "doc_id",
        "collection_name",
    )
    assert [row[1:] for row in rows] == [
        (brute_force.salted_hash('{"_id": ', ""), "summary"),
        ("b2", "summary"),
        ("a1", "summary"),
    ]


def test_import_dumps_records_line_status_and_overwrites_collection(spark, tmp_path):
    ids_by_line = {
        '{"_id": {"$oid": "a"}}': "a",
        ' {"_id": ""}\r': "",
        '{"_id": 7}': None,
        '{"_id": {"$oid": 7}}': None,
        '{"_id": {"$oid": "a", "b": 1}}': None,
        '{"a":' * 2_000 + "1" + "}" * 2_000: None,
    }
    write_gzip(
        tmp_path / "dump/one.jsonl.gz",
        *ids_by_line,
        *INVALID_DOCUMENTS,
        " \t",
        *ids_by_line,
    )
    for _ in range(2):
        imported_df = import_dumps(
            spark, {"a/b": str(tmp_path / "dump")}, str(tmp_path / "store")
        )
    assert Counter(
        collect_sorted_tuples(imported_df, "doc_json", "status", "doc_id")
    ) == Counter(
        [(line, "loaded", doc_id) for line, doc_id in ids_by_line.items()] * 2
        + [(line, "rejected", None) for line in INVALID_DOCUMENTS if line]
    )
    assert {
        (name, file.rpartition("/")[2])
        for name, file in collect_sorted_tuples(imported_df, "collection_name", "file")
    } == {("a/b", "one.jsonl.gz")}


@pytest.fixture(scope="module")
def population(spark):
    return spark.range(30_000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'small' WHEN id % 3 > 0 THEN 'large' END AS kind"
    )


def test_fixed_size_sample_is_exact_uniform_and_deterministic(population):
    sample = collect_sorted_tuples(
        sample_rows(population, "id", 4_000, seed=1, within=["kind"])
    )
    assert Counter(kind for _, kind in set(sample)) == {
        "small": 7,
        "large": 4_000,
        None: 4_000,
    }
    quartile_counts = Counter(
        row_id * 4 // 30_000 for row_id, kind in sample if kind == "large"
    )
    assert all(900 <= quartile_counts[quartile] <= 1_100 for quartile in range(4))
    assert (
        collect_sorted_tuples(
            sample_rows(population.repartition(5), "id", 4_000, seed=1, within=["kind"])
        )
        == sample
    )
    assert (
        collect_sorted_tuples(
            sample_rows(population, "id", 4_000, seed=2, within=["kind"])
        )
        != sample
    )


def test_fraction_sample_is_deterministic(population):
    sample = collect_sorted_tuples(sample_fraction(population, "id", 5))
    assert 1_350 <= len(sample) <= 1_650
    assert (
        collect_sorted_tuples(sample_fraction(population.repartition(5), "id", 5))
        == sample
    )
    assert sample_fraction(population, "id", 100).count() == 30_000


def test_sample_documents_on_test_dataset(spark, data_dir):
    source_rows = read_parquet_rows(data_dir, "source_documents")
    assert_same_rows(profiling.sample_documents(spark, data_dir), source_rows)
    sample = collect_records(profiling.sample_documents(spark, data_dir, size=20))
    assert set(Counter(row["collection_name"] for row in sample).values()) == {20}
    assert all(row in source_rows for row in sample)
