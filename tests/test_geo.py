"""Tests for IP geolocation. All addresses, ranges and locations are synthetic."""

import ipaddress
import random

import pytest

from cartlake.functions.addresses import (
    GLOBAL_EXCEPTIONS,
    NON_GLOBAL_BLOCKS,
    get_cidr_bounds,
)
from cartlake.operators import geo
from cartlake.plans import geo as jobs
from cartlake.sources.handoff import read_handoff
from cartlake.sources.tables import StoredTable, create_local_dataframe
from tests import brute_force
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    get_executed_plan,
    collect_records,
    settings,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
)


def _format_ipv6(ip_int: int) -> str:
    return str(ipaddress.IPv6Address(ip_int))


def _make_ip_range(cidr: str, country_code: str | None, **location) -> dict:
    return dict(
        zip(("ip_from", "ip_to"), get_cidr_bounds(cidr)),
        country_code=country_code,
        **location,
    )


def test_address_classification_matches_standard_library(spark):
    rng = random.Random(1)
    boundary_ips = [
        _format_ipv6(ip_int)
        for cidr in NON_GLOBAL_BLOCKS + GLOBAL_EXCEPTIONS
        for bound in get_cidr_bounds(cidr)
        for ip_int in range(max(int(bound, 16) - 1, 0), int(bound, 16) + 2)
    ]
    groups = [
        "",
        "0",
        "1",
        "00a",
        "FFFF",
        "3a01",
        "12345",
        "g",
        "11.2.3.4",
        "1.2.3.256",
    ]
    fuzzed_ips = [
        ":".join(
            rng.choices(groups, [4, 5, 5, 5, 5, 5, 1, 1, 2, 1], k=rng.randint(2, 10))
        )
        for _ in range(4_000)
    ]
    edge_cases = [
        " 11.0.0.1\t",
        "011.0.0.1",
        "999.1.1.1",
        "11.0.0",
        "11.0.0.1:80",
        "11.0.0.1%eth0",
        "11.0.0.1/24",
        "١.1.1.1",
        "::",
        ":::",
        "fe80::1%eth0",
        "fe80::1%",
        "1:2:3:4:5:6:7::",
        "1::2:3:4:5:6:7:8",
        "::ffff:10.0.0.1",
        "-",
        " ",
    ]
    addresses = sorted({*boundary_ips, *fuzzed_ips, *edge_cases})
    classified_df = geo.classify_addresses(
        create_local_dataframe(
            spark, [(ip,) for ip in addresses], "ip string"
        ).repartition(2)
    )
    assert collect_sorted_tuples(classified_df) == [
        (ip, *brute_force.classify_address(ip)) for ip in addresses
    ]


def test_geolocation_assigns_statuses_and_handles_placeholders(spark):
    ranges = [
        _make_ip_range(
            "11.0.0.0/24",
            "QA",
            country_name="-",
            region_name="-",
            city_name=" - ",
            latitude="1.5",
            longitude="-",
        ),
        _make_ip_range("11.0.2.0/24", "-", country_name="Nowhere"),
        _make_ip_range("11.0.3.0/24", "INVALID IP ADDRESS"),
        _make_ip_range("11.0.4.0/24", None),
        _make_ip_range("10.0.0.0/8", "QB"),
    ]
    ips = [
        "11.0.0.0",
        "11.0.0.0",
        " 11.0.0.255",
        "11.0.1.0",
        "11.0.2.1",
        "11.0.3.1",
        "11.0.4.1",
        "10.0.0.1",
        "x",
        "",
        None,
    ]
    events_df = table(spark, "raw_events", [{"ip": ip} for ip in ips])
    locations_df = geo.geolocate_ips(
        geo.ip_event_counts(events_df), table(spark, "ip_ranges", ranges)
    )
    expected_location = ("QA", "-", None, " - ", 1.5, None)
    null_location = (None,) * 6
    assert collect_sorted_tuples(locations_df) == [
        (" 11.0.0.255", *expected_location, 1, "FOUND"),
        ("10.0.0.1", *null_location, 1, "NON_GLOBAL"),
        ("11.0.0.0", *expected_location, 2, "FOUND"),
        *((ip, *null_location, 1, "NOT_FOUND") for ip in ips[3:7]),
        ("x", *null_location, 1, "INVALID"),
    ]
    assert collect_sorted_tuples(geo.geo_coverage(locations_df, events_df)) == [
        (8, 2, 11, 9, 3, 25.0, 27.27, False)
    ]


@pytest.mark.parametrize("range_count", [0, 1, 300])
def test_lookup_matches_ranges_of_any_width_across_partitions(spark, range_count):
    rng = random.Random(range_count)
    base = 0x3000 << 112
    bounds = sorted(
        {
            base
            + rng.getrandbits(
                rng.randint(90, 114) if range_count == 1 else rng.randint(1, 114)
            )
            for _ in range(2 * range_count)
        }
    )
    ranges = [
        {"ip_from": f"{low:032x}", "ip_to": f"{high:032x}", "country_code": f"C{i}"}
        for i, (low, high) in enumerate(zip(bounds[::2], bounds[1::2]))
    ]
    ip_ints = [bound + offset for bound in bounds for offset in (-1, 0, 1)]
    ip_ints += [base + rng.getrandbits(rng.randint(80, 114)) for _ in range(600)]
    events = [{"ip": _format_ipv6(ip_int)} for ip_int in ip_ints] + [
        {"ip": f"junk{i}"} for i in range(400)
    ]
    with settings(spark, FORCE_SHUFFLE_CONF):
        counts_df = geo.ip_event_counts(table(spark, "raw_events", events))
        locations_df = geo.geolocate_ips(counts_df, table(spark, "ip_ranges", ranges))
        assert_same_rows(locations_df, brute_force.geolocate(events, ranges))
        assert "Join" not in get_executed_plan(locations_df)
        range_index = geo.index_ranges(
            table(spark, "ip_ranges", ranges), ranges_per_slice=20
        )
        assert_same_rows(geo.geolocate_ips(counts_df, range_index), locations_df)
        assert "rangepartitioning" not in get_executed_plan(
            geo.geolocate_ips(counts_df, range_index)
        )


def test_addresses_in_skewed_range_are_not_aggregated_into_one_row(spark):
    base = 0x3000 << 112
    ranges = [
        {
            "ip_from": f"{base:032x}",
            "ip_to": f"{base + 9_000:032x}",
            "country_code": "QA",
        }
    ]
    events = [{"ip": _format_ipv6(base + offset)} for offset in range(10_000)]
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"},
    ):
        counts_df = geo.ip_event_counts(table(spark, "raw_events", events))
        locations_df = geo.geolocate_ips(
            counts_df, geo.index_ranges(table(spark, "ip_ranges", ranges))
        )
        assert_same_rows(
            [row.asDict() for row in locations_df.collect()],
            brute_force.geolocate(events, ranges),
        )
    plan_node = locations_df._jdf.queryExecution().executedPlan()
    while "Join" not in plan_node.nodeName():
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() == 3


def test_coverage_is_zero_for_empty_input(spark):
    events_df = table(spark, "raw_events", [])
    locations_df = geo.geolocate_ips(
        geo.ip_event_counts(events_df), table(spark, "ip_ranges", [])
    )
    assert collect_sorted_tuples(geo.geo_coverage(locations_df, events_df)) == [
        (0, 0, 0, 0, 0, 0.0, 0.0, False)
    ]


@pytest.fixture(scope="module")
def expected_locations(data_dir):
    return brute_force.geolocate(
        read_parquet_rows(data_dir, "raw_events"),
        read_parquet_rows(data_dir, "ip_ranges"),
    )


def test_enrichment_overwrites_table_and_backup(
    spark, data_dir, expected_locations, tmp_path
):
    for _ in range(2):
        locations_df = jobs.enrich_ip_locations(spark, data_dir, str(tmp_path))
    assert_same_rows(locations_df, expected_locations)
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/ip_locations").read(), expected_locations
    )
    assert_same_rows(
        read_handoff(spark, f"{tmp_path}/ip_locations.csv", locations_df.schema),
        expected_locations,
    )


def test_classify_ip_addresses_on_test_dataset(spark, data_dir, expected_locations):
    expected = sorted(
        (row["ip"], *brute_force.classify_address(row["ip"]))
        for row in expected_locations
    )
    assert (
        collect_sorted_tuples(jobs.classify_ip_addresses(spark, data_dir)) == expected
    )


def test_geo_coverage_on_test_dataset(spark, data_dir, expected_locations):
    found_event_counts = [
        row["event_count"] for row in expected_locations if row["geo_status"] == "FOUND"
    ]
    total_events = len(read_parquet_rows(data_dir, "raw_events"))
    assert collect_records(jobs.geo_coverage(spark, data_dir)) == [
        {
            "ip_count": len(expected_locations),
            "found_ips": len(found_event_counts),
            "total_events": total_events,
            "events_with_ip": sum(row["event_count"] for row in expected_locations),
            "found_events": sum(found_event_counts),
            "ip_coverage_pct": brute_force.percent(
                len(found_event_counts), len(expected_locations)
            ),
            "event_coverage_pct": brute_force.percent(
                sum(found_event_counts), total_events
            ),
            "meets_target": sum(found_event_counts) / total_events >= 0.8,
        }
    ]
