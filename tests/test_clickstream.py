import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from cartlake.operators import clickstream, payloads
from cartlake.operators.graphs import connected_components
from cartlake.operators.identities import resolve_identities
from cartlake.plans import clickstream as jobs
from cartlake.plans import demo
from cartlake.plans.clickstream_sql import EXACT_STORE_AUDIENCE
from cartlake.plans.staging_sql import STG_CHECKOUT_ORDERS
from cartlake.sources.tables import create_local_dataframe
from tests import brute_force
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    collect_records,
    run_sql,
    settings,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
)


def test_sessions_split_only_when_inactivity_gap_is_exceeded(spark):
    timestamps_by_device = {
        "a": [-1, 1_799, 3_599, 3_599, 5_400, 86_399, 86_400],
        "b": [0],
        " ": [0],
    }
    events = [
        {
            "event_id": f"{device}{index}",
            "device_id": device,
            "time_stamp": str(timestamp),
            "collection": "checkout" if index == 1 else None,
        }
        for device, timestamps in timestamps_by_device.items()
        for index, timestamp in enumerate(timestamps)
    ]
    sessions_df = clickstream.sessionize_events(
        table(spark, "raw_events", [*events, *events[:2], {"device_id": "a"}]), "s"
    )
    actual_df = sessions_df.selectExpr(
        "device_hash",
        "session_number",
        "unix_seconds(session_start)",
        "unix_seconds(session_end)",
        "event_count",
        "furthest_step",
    )
    hash_a, hash_b = (
        brute_force.salted_hash(f"device:{device}", "s") for device in "ab"
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        [
            (hash_a, 1, -1, 3_599, 4, 3),
            (hash_a, 2, 5_400, 5_400, 1, 0),
            (hash_a, 3, 86_399, 86_400, 2, 0),
            (hash_b, 1, 0, 0, 1, 0),
        ]
    )


def test_funnel_includes_steps_without_events(spark):
    events_df = table(
        spark,
        "raw_events",
        [
            {"collection": event_type}
            for event_type in ("checkout", "checkout", "checkout_success", None)
        ],
    )
    assert collect_sorted_tuples(
        clickstream.event_funnel(events_df),
        "step_number",
        "event_count",
        "pct_of_previous",
    ) == [
        (1, 0, None),
        (2, 0, None),
        (3, 2, None),
        (4, 1, 50.0),
    ]


def test_country_funnel_matches_reference(spark, data_dir):
    events = list(
        {
            row["event_id"]: row for row in read_parquet_rows(data_dir, "raw_events")
        }.values()
    )
    country_by_ip = {
        row["ip"]: row["country_code"]
        for row in brute_force.geolocate(
            events, read_parquet_rows(data_dir, "ip_ranges")
        )
    }
    counts_by_country = defaultdict(Counter)
    for event in events:
        counts_by_country[country_by_ip.get(event["ip"])][event["collection"]] += 1
    assert_same_rows(
        jobs.country_funnel(spark, data_dir),
        [
            {
                "country_code": country,
                "event_count": counts.total(),
                **{
                    step: counts[event_type]
                    for step, event_type in clickstream.FUNNEL_STEPS.items()
                },
                "conversion_pct": brute_force.percent(
                    counts["checkout_success"], counts["view_product_detail"]
                ),
            }
            for country, counts in counts_by_country.items()
        ],
    )


def test_audience_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts = {
        tuple(row.values())[:3]: tuple(row.values())[3:]
        for row in run_sql(EXACT_STORE_AUDIENCE, data_dir)
    }
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(jobs.approx_store_audience(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    for group_key, counts in exact_counts.items():
        assert estimates[group_key] == pytest.approx(counts, rel=0.05, abs=3)


def test_large_audience_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    events_df = table(spark, "raw_events", []).unionByName(
        spark.range(60_000).selectExpr(
            "string(id % 50000) AS device_id",
            "string(id div 30000 * 86400) AS time_stamp",
        ),
        allowMissingColumns=True,
    )
    estimates = collect_sorted_tuples(
        clickstream.estimate_store_audience(events_df.coalesce(1)),
        "period_grain",
        "approx_devices",
        "approx_ips",
    )
    assert [row[1] for row in estimates] == pytest.approx(
        [50_000, 30_000, 30_000], rel=0.03
    )
    assert {row[2] for row in estimates} == {0}
    shuffled_df = events_df.unionByName(events_df).repartition(7)
    assert (
        collect_sorted_tuples(
            clickstream.estimate_store_audience(shuffled_df),
            "period_grain",
            "approx_devices",
            "approx_ips",
        )
        == estimates
    )


def _make_raw_events(spark, *documents):
    rows = [
        {"event_id": str(index), "payload": json.dumps(document)}
        for index, document in enumerate(documents)
    ]
    return table(
        spark,
        "raw_events",
        rows + rows[:1] + [{"event_id": "cut", "payload": rows[0]["payload"][:-1]}],
    )


def test_extracts_payload_fields(spark):
    payload = {
        "utm_source": False,
        "utm_medium": "false",
        "key_search": " - ",
        "price": 12.5,
        "currency": ["$"],
        "recommendation_product_id": 7,
        "recommendation_clicked_position": 2.5,
        "recommendation_product_position": "3",
        "recommendation": "TRUE",
        "show_recommendation": 1,
    }
    rows = sorted(
        collect_records(
            payloads.extract_payload_fields(_make_raw_events(spark, payload, {}, []))
        ),
        key=lambda row: row["event_id"],
    )
    assert [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ] == [
        {
            "event_id": "0",
            "utm_medium": "false",
            "price": Decimal("12.5"),
            "recommendation_product_id": "7",
            "recommendation_position": 3,
            "from_recommendation": True,
        },
        {"event_id": "1"},
    ]


def test_normalizes_array_and_object_options(spark):
    events_df = _make_raw_events(
        spark,
        {"option": [{"value_id": 1.0, "alloy": [], "B": None}, "x"]},
        {"option": {"alloy": "", "💍": 1, "￿": 2}},
        {"option": ""},
        {"option": []},
        {"nested": {"option": {}}},
    )
    assert collect_sorted_tuples(
        payloads.normalize_options(events_df),
        "event_id",
        "option_number",
        "source_shape",
        "option_keys",
        "value_id",
        "alloy",
    ) == [
        ("0", 1, "array", ("B", "alloy", "value_id"), "1.0", None),
        ("0", 2, "array", None, None, None),
        ("1", 1, "object", ("alloy", "￿", "💍"), None, ""),
    ]


def test_connected_components_handles_path_star_and_isolated_nodes_across_partitions(
    spark,
):
    rng = random.Random(4)
    nodes = [f"{rng.getrandbits(40):010x}" for _ in range(700)]
    edges = [
        *zip(nodes[:200], nodes[1:201]),
        *((nodes[300], node) for node in nodes[301:500]),
    ]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(90)] + [
        (node, node) for node in nodes[250:260]
    ]
    with settings(
        spark,
        {
            **FORCE_SHUFFLE_CONF,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        },
    ):
        actual = collect_sorted_tuples(
            connected_components(
                create_local_dataframe(spark, edges, "a string, b string"),
                links_per_task=60,
            )
        )
    assert actual == sorted(
        (node, min(component))
        for component in brute_force.components(edges)
        for node in component
    )


def _resolve_identities(events: list[dict], salt: str) -> list[dict]:
    def extract_identifiers(event: dict):
        for kind, prefix, column in (
            ("user", "user:", "user_id_db"),
            ("device", "device:", "device_id"),
            ("email", "", "email_address"),
        ):
            if value := brute_force.clean_string(event.get(column)):
                yield brute_force.salted_hash(
                    prefix + (value if prefix else value.lower()), salt
                ), kind

    return [
        {
            "id_kind": kind,
            "id_hash": id_hash,
            "person_id": min(component)[0],
            "person_size": len(component),
        }
        for component in brute_force.components(map(extract_identifiers, events))
        for id_hash, kind in component
    ]


@pytest.mark.parametrize(
    "events",
    [
        [],
        # Synthetic identifiers. The email "user:1" has the same hash as user ID 1 but is a distinct identifier.
        [
            {"user_id_db": "1", "device_id": "-"},
            {"email_address": "user:1"},
            {"ip": "11.0.0.1"},
            {"device_id": "d", "email_address": " A@b.example"},
            {"user_id_db": "2", "email_address": "a@B.example"},
        ],
    ],
)
def test_identity_resolution_handles_edge_cases(spark, events):
    assert_same_rows(
        resolve_identities(table(spark, "raw_events", events), "s"),
        _resolve_identities(events, "s"),
    )


def test_identity_resolution_matches_reference(spark, data_dir):
    assert_same_rows(
        jobs.resolve_customer_identities(spark, data_dir),
        _resolve_identities(read_parquet_rows(data_dir, "raw_events"), demo.SALT),
    )


def test_customers_per_person_matches_reference(spark, data_dir):
    person_id_by_hash = {
        row["id_hash"]: row["person_id"]
        for row in _resolve_identities(
            read_parquet_rows(data_dir, "raw_events"), demo.SALT
        )
    }
    customer_hashes_by_person = defaultdict(list)
    for order in run_sql(STG_CHECKOUT_ORDERS, data_dir):
        if customer_hash := order["customer_id_hash"]:
            customer_hashes_by_person[person_id_by_hash[customer_hash]].append(
                customer_hash
            )
    order_counts_by_customer_count = defaultdict(list)
    for customer_hashes in customer_hashes_by_person.values():
        order_counts_by_customer_count[len(set(customer_hashes))].append(
            len(customer_hashes)
        )
    expected = sorted(
        (customer_count, len(order_counts), sum(order_counts))
        for customer_count, order_counts in order_counts_by_customer_count.items()
    )
    assert collect_sorted_tuples(jobs.customers_per_person(spark, data_dir)) == expected
