"""Tests for the pseudonymized raw layer published to analysts. All identifiers are synthetic."""

from collections import Counter

from cartlake.operators import staging
from cartlake.plans import demo, privacy
from cartlake.sources.inputs import InputTables
from cartlake.sources.tables import StoredTable
from tests import brute_force, shop
from tests.support import (
    assert_same_rows,
    collect_records,
    read_parquet_rows,
    collect_sorted_tuples,
)


def _scrub_pii(value):
    if isinstance(value, dict):
        return {
            key: _scrub_pii(item)
            for key, item in value.items()
            if key not in staging.PERSONAL_COLUMNS
        }
    return [_scrub_pii(item) for item in value] if isinstance(value, list) else value


def test_removes_pii_at_any_depth_and_preserves_other_fields(spark, tmp_path):
    payloads = [
        '{"ip":1,"a":[{"\\u0069p":"x","IP":1.50},[],null],"b":{"device_id":{}}}',
        '{"ip":"1.',
        "[{}]",
        "",
        None,
    ]
    events = [
        {"event_id": str(i), "payload": payload, "user_id_db": " 7 ", "ip": "-"}
        for i, payload in enumerate(payloads)
    ]
    published = privacy.publish_pseudonymized(
        shop.sources(spark, raw_events=events), str(tmp_path), shop.SALT
    )
    assert collect_sorted_tuples(
        published, "event_id", "payload", "payload_dropped"
    ) == [
        ("0", '{"a":[{"IP":1.50},[],null],"b":{}}', False),
        ("1", None, True),
        ("2", None, True),
        ("3", None, True),
        ("4", None, False),
    ]
    assert set(collect_sorted_tuples(published, "ip_hash", "user_hash")) == {
        (None, brute_force.salted_hash("user:7", shop.SALT))
    }
    locations = StoredTable(spark, f"{tmp_path}/ip_locations").read()
    assert "ip" not in locations.columns
    assert (
        brute_force.salted_hash("11.0.0.1", shop.SALT),
        "de",
    ) in collect_sorted_tuples(locations, "ip_hash", "country_code")


def test_pseudonymized_raw_layer_is_consistent_with_staging(spark, data_dir):
    published = privacy.pseudonymize_raw_layer(spark, data_dir)
    id_columns = ["event_id", "ip_hash", "email_hash", "device_hash"]
    staged = staging.stg_events(InputTables(spark, data_dir)["raw_events"], demo.SALT)
    assert_same_rows(published.select(id_columns).distinct(), staged.select(id_columns))

    def count_payloads(rows: list[dict], transform=lambda value: value) -> Counter:
        return Counter(
            (
                row["event_id"],
                repr(transform(brute_force.parse_object(row["payload"] or ""))),
            )
            for row in rows
        )

    assert count_payloads(collect_records(published)) == count_payloads(
        read_parquet_rows(data_dir, "raw_events"), _scrub_pii
    )
