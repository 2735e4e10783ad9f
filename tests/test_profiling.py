import math
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartlake.operators import profiling
from cartlake.plans import profiling as jobs
from cartlake.sources.inventory import describe_table
from cartlake.sources.tables import create_local_dataframe
from tests import brute_force
from tests.brute_force import WHITE_SPACE
from tests.support import (
    collect_records,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
)


def _conforms_to_rule(value: str | None, rule: profiling.TypeRule) -> bool:
    if not value:
        return rule.null_passes if value is None else rule.empty_passes
    trimmed = value.strip(WHITE_SPACE)
    if rule.expected_type == "integer":
        return (
            bool(re.fullmatch("[+-]?[0-9]+", trimmed))
            and -(2**63) <= int(trimmed) < 2**63
        )
    if rule.expected_type == "float":
        return brute_force.to_float(trimmed) is not None
    if rule.expected_type == "ip":
        return trimmed == value and brute_force.classify_address(value)[0] != "INVALID"
    if rule.expected_type == "email":
        parts = value.split("@")
        return (
            not set(value) & set(WHITE_SPACE)
            and len(parts) == 2
            and bool(parts[0])
            and "." in parts[1][1:-1]
        )
    try:
        return bool(datetime.fromisoformat(trimmed))
    except ValueError:
        return False


def test_type_conformance_matches_reference(spark, data_dir):
    tables = {name: read_parquet_rows(data_dir, name) for name in jobs.TYPE_RULES}
    assert collect_sorted_tuples(jobs.raw_type_conformance(spark, data_dir)) == sorted(
        (
            name,
            rule.column,
            rule.expected_type,
            sum(not _conforms_to_rule(row[rule.column], rule) for row in tables[name]),
        )
        for name, rules in jobs.TYPE_RULES.items()
        for rule in rules
    )


# Synthetic email and IP addresses.
@pytest.mark.parametrize(
    "kind, good, bad",
    [
        (
            "email",
            ["a@b.c", "a.b@c.d.e", None],
            ["", "@b.c", "a@.c", "a@b.", "a@b@c.d", "a@b.c\n", "a @b.c", "a.b@c"],
        ),
        (
            "ip",
            ["10.0.0.1", "::1", "fe80::1%eth0", None],
            ["", " 11.0.0.1", "11.0.0.1\n", "fe80::1%eth0 ", "1::2::3"],
        ),
    ],
)
def test_strict_email_and_ip_validation(spark, kind, good, bad):
    for values, invalid_count in ((good, 0), (bad, len(bad))):
        df = create_local_dataframe(
            spark, [(value,) for value in values], "value string"
        )
        assert collect_sorted_tuples(
            profiling.type_conformance(df, [profiling.TypeRule("value", kind)])
        ) == [("value", kind, invalid_count)]


@pytest.mark.parametrize("exact", [False, True])
def test_column_profile_matches_reference(spark, data_dir, exact):
    tables = {name: read_parquet_rows(data_dir, name) for name in jobs.RAW_TABLE_KEYS}
    profile = collect_records(jobs.profile_raw_layer(spark, data_dir, exact=exact))
    assert len(profile) == 39
    assert profile == sorted(
        profile, key=lambda row: (row["table_name"], -row["null_pct"])
    )
    for row in profile:
        values = [record[row["column_name"]] for record in tables[row["table_name"]]]
        non_null_values = [value for value in values if value is not None]
        null_count = len(values) - len(non_null_values)
        assert (row["total_rows"], row["null_count"], row["null_pct"]) == (
            len(values),
            null_count,
            brute_force.percent(null_count, len(values)),
        )
        assert row["blank_count"] == sum(
            not value.strip(WHITE_SPACE) for value in non_null_values
        )
        assert row["distinct_approx"] == (
            len(set(non_null_values))
            if exact
            else pytest.approx(len(set(non_null_values)), rel=0.05, abs=2)
        )


def test_profiling_handles_empty_tables(spark):
    events, locations, products = (
        table(spark, name, []) for name in jobs.RAW_TABLE_KEYS
    )
    assert collect_sorted_tuples(profiling.profile_columns(events.select("ip"))) == [
        ("ip", 0, 0, None, 0, 0)
    ]
    assert collect_sorted_tuples(profiling.key_profile(events, "event_id")) == [
        ("event_id", 0, 0, 0, 0, 0)
    ]
    assert collect_sorted_tuples(profiling.ip_join_coverage(events, locations)) == [
        (0, 0, 0, None)
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            profiling.product_join_coverage(events, products)
        )
    ] == [(0, 0, None)] * 4
    assert (
        collect_sorted_tuples(
            profiling.type_conformance(products, jobs.TYPE_RULES["raw_products"]),
            "invalid_rows",
        )
        == [(0,)] * 3
    )


def test_payload_key_estimates_are_within_sampling_error(spark, data_dir):
    exact_counts = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(jobs.payload_key_census(spark, data_dir))
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(jobs.estimate_payload_keys(spark, data_dir))
    }
    assert estimates.keys() <= exact_counts.keys()
    for group_key, count in exact_counts.items():
        sample_count, estimate = estimates.get(group_key, (0, 0))
        assert estimate == 20 * sample_count
        assert abs(sample_count - count / 20) <= 5 + 5 * math.sqrt(count / 20)


def test_describe_table_reports_parquet_schema(spark, tmp_path):
    schema = pa.schema(
        [pa.field("id", pa.int64(), nullable=False), ("name", pa.string())]
    )
    pq.write_table(
        pa.table({"id": [1, 1], "name": ["a", "b"]}, schema), tmp_path / "t.parquet"
    )
    assert collect_sorted_tuples(describe_table(spark.read.parquet(str(tmp_path)))) == [
        (1, "id", "BIGINT", False, 2, 0.0),
        (2, "name", "STRING", True, 2, 0.0),
    ]


def test_raw_table_catalog_lists_all_columns(spark, data_dir):
    expected = []
    for name in jobs.RAW_TABLE_KEYS:
        rows = read_parquet_rows(data_dir, name)
        expected += [
            (name, position, column, "STRING", True, len(rows))
            for position, column in enumerate(rows[0], start=1)
        ]
    assert (
        collect_sorted_tuples(jobs.raw_table_catalog(spark, data_dir).drop("size_gb"))
        == expected
    )


def test_duplicate_events_are_sampled_independently(spark, tmp_path):
    duplicates = spark.range(20_000).selectExpr(
        "'same' AS event_id", "'view' AS collection", """'{"a": 1}' AS payload"""
    )
    duplicates.coalesce(1).write.parquet(f"{tmp_path}/raw_events.parquet")
    ((_, _, _, estimate),) = collect_sorted_tuples(
        jobs.estimate_payload_keys(spark, str(tmp_path))
    )
    assert estimate == pytest.approx(20_000, rel=0.15)


def test_sampling_is_independent_of_file_layout(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/raw_events.parquet").repartition(3).write.parquet(
        f"{tmp_path}/raw_events.parquet"
    )
    before, after = (
        collect_sorted_tuples(jobs.estimate_payload_keys(spark, input_dir))
        for input_dir in (data_dir, str(tmp_path))
    )
    assert before == after
