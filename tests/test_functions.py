"""Tests for column expressions. All inputs are synthetic, and many are deliberately malformed."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, parse_json

from cartlake.functions import casts, dates, devices, keys, money, text, variants
from cartlake.functions.categories import category_group
from cartlake.functions.options import item_options, option_value
from cartlake.sources.tables import create_local_dataframe
from tests.brute_force import salted_hash
from tests.support import (
    evaluate_expression,
    collect_records,
    settings,
    collect_sorted_tuples,
)


def _parse_field(keep_digits: bool = False):
    return variants.parse_fields("value", "a", keep_digits=keep_digits)["a"]


JSON_OBJECT_CASES = {
    ' {"a": 1}\t': True,
    "{}": True,
    '{"a": 1} x': False,
    '{"a": 1}]': False,
    '{"a": 1},{"b": 2}': False,
    '{"a": 1': False,
    '[{"a": 1}]': False,
    "1": False,
    "null": False,
    '""': False,
    '{"b": NaN}': False,
    "{'a': 1}": False,
    '{"b": "\t"}': False,
    "": False,
    None: False,
}
CASES = {
    "clean_string": (
        lambda: text.clean_string("value"),
        {
            " a ": "a",
            " a b \t": "a b",
            "": None,
            " - ": None,
            "\t": None,
            "--": "--",
            None: None,
        },
    ),
    "normalize_id": (
        lambda: text.normalize_id("value"),
        {
            "100.0": "100",
            "100.00": "100",
            "100": "100",
            "100.50": "100.50",
            "1.0\n": "1.0\n",
            ".0": "",
        },
    ),
    "url_host": (
        lambda: text.url_host("value"),
        {
            "https://WWW.Shop.example:8443/a": "www.shop.example",
            "http://a.example?x=|": "a.example",
            "HTTP://shop.example": None,
            "/cart": None,
            "https:///path": None,
            None: None,
        },
    ),
    "integer": (
        lambda: casts.safe_cast("value", "integer"),
        {
            " +7 ": 7,
            "-007": -7,
            "7.0": None,
            "9223372036854775808": None,
            "٣": None,
            "": None,
            "1L": None,
        },
    ),
    "float": (
        lambda: casts.safe_cast("value", "float"),
        {
            " -1.5": -1.5,
            ".5": 0.5,
            "5.": 5.0,
            "1e3": 1000.0,
            "1,5": None,
            "1d": None,
            "NaN": None,
            "inf": None,
        },
    ),
    "rounded_integer": (
        lambda: casts.safe_cast("value", "rounded_integer"),
        {
            "2.5": 3,
            "-2.5": -3,
            "2.4999999999999999999": 2,
            "1e2": 100,
            "1e30": None,
            "1e-999": 0,
            "two": None,
            "25E-000001": 3,
            "1e-99999999999": 0,
            "1e99999999999": None,
            "0e99999": 0,
        },
    ),
    "epoch": (
        lambda: casts.safe_cast("value", "epoch"),
        {
            " 1585735200.5": datetime(2020, 4, 1, 10, 0, 1),
            "-1": datetime(1969, 12, 31, 23, 59, 59),
            "253402300799": datetime(9999, 12, 31, 23, 59, 59),
            "253402300800": None,
            "1585735200000": None,
        },
    ),
    "timestamp": (
        lambda: casts.safe_cast("value", "timestamp"),
        {
            "2020-04-01T10:00:00": datetime(2020, 4, 1, 10),
            "2020-04-01": datetime(2020, 4, 1),
            "2020-04-01 10:00+0230": datetime(2020, 4, 1, 7, 30),
            "2020-04-01T10:00:00-05": datetime(2020, 4, 1, 15),
            " 2020-04-01T10:00:00,25Z": datetime(2020, 4, 1, 10, 0, 0, 250_000),
            "2020-02-30T10:00:00": None,
            "2020": None,
            "yesterday": None,
        },
    ),
    "boolean": (
        lambda: casts.safe_cast("value", "boolean"),
        {" TRUE ": True, "yes": False, "": False, None: None},
    ),
    "to_boolean": (
        lambda: casts.to_boolean("value"),
        {"True": True, "FALSE": False, "1": None, None: None},
    ),
    "parse_price": (
        lambda: money.parse_price("value"),
        {
            "4.321,09": Decimal("4321.09"),
            "7.104.350,00": 7_104_350,
            "4,321.09": Decimal("4321.09"),
            "31,400": 31_400,
            "12٫5": Decimal("12.5"),
            "CHF 1'250.00": 1_250,
            "-5,00": 5,
            "1.234": Decimal("1.234"),
            "12,50 kr.": 1_250,
            "0.0000000005": Decimal("0.000000001"),
            "1.234.567": None,
            "1,234,56": None,
            "free": None,
            ".": None,
            "1" + "0" * 16: None,
            None: None,
        },
    ),
    "device_type": (
        lambda: devices.device_type("value"),
        {
            "iPad Mobile": "Tablet",
            "Android 9": "Tablet",
            "SM-T510 Mobile": "Tablet",
            "SM-TV": "Desktop",
            "Android 9 Mobile": "Mobile",
            "Windows Phone": "Mobile",
            "Windows NT": "Desktop",
            None: "Unknown",
        },
    ),
    "is_bot": (
        lambda: devices.is_bot("value"),
        {"HeadlessBrowser": True, "Robotics": True, "Browser": False, None: False},
    ),
    "screen_size": (
        lambda: array(*devices.screen_size("value")),
        {
            "390x844": (390, 844),
            "1 x 2x3": (1, 2),
            "800": (800, None),
            "800X600": (None, None),
            "4.5x9": (None, 9),
        },
    ),
    "category_group": (
        lambda: category_group("value"),
        {
            "Hoop Earrings": "Earrings",
            "Ring Set": "Rings",
            "Spring Sale": "Rings",
            "Pendants": "Necklaces",
            "Bangles": "Bracelets",
            "Set-Pieces": "Sets",
            "Gift Sets": "Other",
            "ACASĂ": "Unknown",
            None: "Unknown",
        },
    ),
    "parse_fields": (
        lambda: variants.parse_fields("value", "a").isNotNull(),
        JSON_OBJECT_CASES,
    ),
    "parse_members": (
        lambda: variants.parse_members("value", "string").isNotNull(),
        JSON_OBJECT_CASES,
    ),
    "json_scalar": (
        lambda: variants.json_scalar(_parse_field(keep_digits=True)),
        {
            '{"a": 1.50}': "1.50",
            '{"a" : -1E3 }': "-1E3",
            '{"a": true}': "true",
            '{"a": "[1]"}': "[1]",
            r'{"a": "b\": 1.0, c"}': 'b": 1.0, c',
            '{"a": ": 1.0,"}': ": 1.0,",
            '{"a": 01}': None,
            '{"a":-0}': "-0",
            '{"a"' + " " * 500 + ": 1.50}": "1.50",
            f'{{"a": {10**45}}}': str(10**45),
            '{"a": [1]}': None,
            '{"a": {}}': None,
            '{"a": null}': None,
            '{"A": 1}': None,
        },
    ),
    "json_id": (
        lambda: variants.json_id(_parse_field()),
        {
            '{"a": 10000.0}': "10000",
            '{"a": 3000000001.00}': "3000000001",
            '{"a": 1.2e10}': "12000000000",
            '{"a": "7.0"}': "7.0",
            '{"a": 7.5}': "7.5",
            '{"a": "x"}': "x",
            '{"a": [7]}': None,
        },
    ),
    "json_type": (
        lambda: variants.json_type(_parse_field()),
        {
            '{"a": 1}': "number",
            '{"a": 1e3}': "number",
            '{"a": "1"}': "string",
            '{"a": null}': "null",
            '{"a": []}': "array",
            '{"a": {}}': "object",
            '{"a": false}': "boolean",
            "{}": None,
        },
    ),
    "option_value": (
        lambda: option_value(item_options(parse_json("value")), "alloy"),
        {
            json.dumps({"option": options}): expected
            for options, expected in [
                (
                    [
                        7,
                        None,
                        {"option_label": "alloy", "value_label": "a"},
                        {"option_label": "alloy"},
                    ],
                    "a",
                ),
                (
                    [
                        {"option_label": "alloy", "value_label": [1]},
                        {"option_label": "alloy", "value_label": "b"},
                    ],
                    None,
                ),
                ([{"option_label": "Alloy", "value_label": "c"}], None),
                ({"option_label": "alloy", "value_label": "d"}, None),
                ("", None),
            ]
        },
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name, ansi):
    build_expression, expected = CASES[name]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, build_expression(), expected) == expected


def test_line_amount_is_rounded_once_from_unrounded_price(spark):
    cases = [
        (-3, Decimal("1.005"), Decimal("1.01"), Decimal("-3.02")),
        (1, Decimal("0.004999999"), 0, 0),
        (3, Decimal("1.005"), Decimal("1.01"), Decimal("3.02")),
        (10, Decimal(10**15), 10**15, None),
        (10**18 + 4_999_999, Decimal("0.000000001"), 0, 10**9),
    ]
    line_items_df = create_local_dataframe(
        spark, [case[:2] for case in cases], f"quantity long, price {money.PRICE_TYPE}"
    )
    unit_price, amount = money.line_amounts("quantity", "price")
    assert (
        collect_sorted_tuples(
            line_items_df.withColumns({"unit": unit_price, "amount": amount})
        )
        == cases
    )


def test_percent_rounds_half_up(spark):
    counts_df = create_local_dataframe(
        spark, [(1, 0), (1, 800), (2, 3), (201, 20_000)], "part long, whole long"
    )
    assert collect_sorted_tuples(
        counts_df.withColumn("pct", money.percent("part", "whole")), "pct"
    ) == [(None,), (0.13,), (1.01,), (66.67,)]


def test_calendar_attributes_use_utc_and_iso_weeks(spark):
    timestamp = casts.epoch_time("value")
    attributes = dates.calendar_attributes(dates.utc_day(timestamp))
    (row,) = collect_records(
        create_local_dataframe(spark, [("1609716600",)], "value string")
        .withColumns(
            {
                "day": dates.utc_day(timestamp),
                "key": dates.date_key(dates.utc_day(timestamp)),
                "hour": dates.utc_hour(timestamp),
                "hour_start": dates.utc_hour_start(timestamp),
                **attributes,
            }
        )
        .drop("value")
    )
    assert row == {
        "day": date(2021, 1, 3),
        "key": 20210103,
        "hour": 23,
        "hour_start": datetime(2021, 1, 3, 23),
        "day_of_month": 3,
        "day_of_week": 7,
        "day_name": "Sunday",
        "week_of_year": 53,
        "month_number": 1,
        "month_name": "January",
        "year_month": "2021-01",
        "quarter_number": 1,
        "quarter_name": "Q1",
        "year": 2021,
        "is_weekend": True,
    }


def test_customer_identity_falls_back_from_user_to_device(spark):
    customers_df = create_local_dataframe(
        spark, [("u", "d"), (None, "d"), (None, None)], "user string, device string"
    )
    assert collect_sorted_tuples(
        customers_df.withColumn(
            "customer", keys.customer_identity("user", "device", "pepper")
        )
    ) == [
        (None, None, None),
        (None, "d", salted_hash("device:d", "pepper")),
        ("u", "d", salted_hash("user:u", "pepper")),
    ]


def test_pii_hash_requires_salt(spark):
    with pytest.raises(ValueError, match="salt"):
        keys.pii_hash("value", "")


def test_surrogate_keys_distinguish_nulls_empty_strings_and_delimiters(spark):
    natural_keys = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a|", "b"),
        ("a", "|b"),
        (None, None),
        ("", ""),
    ]
    keyed_df = create_local_dataframe(
        spark, natural_keys, "x string, y string"
    ).withColumns(
        {
            "key": keys.surrogate_key("x", "y"),
            "foreign": keys.foreign_key("x", "y"),
        }
    )
    rows = collect_records(keyed_df)
    assert len({row["key"] for row in rows} - {None, -1}) == len(natural_keys)
    assert all(
        row["foreign"] == (-1 if row["x"] is None else row["key"]) for row in rows
    )
