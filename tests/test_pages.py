import json

import pytest

from cartlake.operators import crawl
from cartlake.plans import catalog
from cartlake.sources.inputs import InputTables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_records,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
)


def make_json_ld_block(value) -> str:
    return f'<script type="application/ld+json">{value if isinstance(value, str) else json.dumps(value)}</script>'


def make_product(**properties) -> dict:
    return {"@type": "Product", **properties}


def make_breadcrumb_list(*items) -> dict:
    return {
        "@type": "BreadcrumbList",
        "itemListElement": [
            {"name": item} if isinstance(item, str) else item for item in items
        ],
    }


# Synthetic pages, some deliberately malformed, each paired with all its expected values other than null and false.
PAGE_CASES = {
    "no page": (None, {}),
    "nested graph": (
        make_json_ld_block(
            {
                "@graph": [
                    [
                        {
                            "@graph": {
                                "@type": ["Thing", "Product"],
                                "name": "A",
                                "offers": [{"lowPrice": 9}, {}],
                            }
                        }
                    ]
                ]
            }
        ),
        {"is_product": True, "product_name": "A", "price": "9"},
    ),
    "product behind another key": (
        make_json_ld_block({"mainEntity": make_product(name="A")}),
        {},
    ),
    "first non-empty value of each column": (
        make_json_ld_block('{"@type": "Product", "name": "broken",}')
        + make_json_ld_block(
            [
                make_product(name="", sku=7, image=[], offers={"price": 0.0}),
                make_product(name="B", sku="x", image=["i", "j"]),
            ]
        )
        + make_json_ld_block(
            '{"@type": "Product", "category": ["a", 2], "offers": {"price": 12.50, "priceCurrency": "EUR"}}'
        ),
        {
            "is_product": True,
            "product_name": "B",
            "sku": "7",
            "image_url": "i",
            "category": "a > 2",
            "price": "12.50",
            "currency": "EUR",
        },
    ),
    "description": (
        make_json_ld_block(make_product(description=" a \n b " + "💍" * 2_000)),
        {"is_product": True, "description": "a b " + "💍" * 996},
    ),
    "hidden markup": (
        f"<!-- {make_json_ld_block(make_product(name='A'))} --><script>var t = '<title>B</title>';</script>"
        "<style>/* <title>C</title> */</style><a href='<title>D</title>'><title> E &amp; F </title>",
        {"product_name": "E & F"},
    ),
    "case and entities": (
        "<SCRIPT id=x TYPE='application/ld+json'>"
        + json.dumps(make_product(name="A &amp; B"))
        + "</SCRIPT >"
        '<META CONTENT="u?a=1&amp;b=>2" PROPERTY=og:image>',
        {"is_product": True, "product_name": "A &amp; B", "image_url": "u?a=1&b=>2"},
    ),
    "meta tags": (
        '<title>T</title><meta property="og:type" content="product.item"><meta property="og:title" content="A">'
        '<meta property="og:title" content="B"><b itemprop="price">1</b><meta itemprop="price" content="2">'
        '<meta itemprop="priceCurrency" content="EUR">',
        {"is_product": True, "product_name": "A", "price": "2", "currency": "EUR"},
    ),
    "an empty price tag decides": (
        '<meta property="og:type" content="Product"><meta property="product:price:amount">'
        '<meta itemprop="price" content="2"><meta property="og:title" content=""><title>T</title>',
        {"product_name": "T"},
    ),
    "price text": (
        '<span itemprop="price"> <span>12</span> <!-- x --><sup>.50</sup><br></span>9',
        {"price": "12.50"},
    ),
    "price closed by its parent": (
        '<div><span itemprop="price">1</i>2</div>3',
        {"price": "12"},
    ),
    "last breadcrumb": (
        make_json_ld_block(make_breadcrumb_list("Home", "Old", "A"))
        + make_json_ld_block(
            [make_breadcrumb_list("Home", {"item": {"name": "Rings"}}, 5, "A")]
        )
        + make_json_ld_block({"@graph": [make_breadcrumb_list("Home", "Hidden", "A")]}),
        {"category": "Rings"},
    ),
    "short breadcrumb": (
        make_json_ld_block(make_breadcrumb_list("Home", "Rings", "A"))
        + make_json_ld_block(make_breadcrumb_list("A")),
        {},
    ),
    "facts at the end of a long page": (
        "<p>text<br>" * 50_000
        + make_json_ld_block(make_product(name="A"))
        + "<a " * 50_000,
        {"is_product": True, "product_name": "A"},
    ),
    "half a surrogate pair": (
        make_json_ld_block(make_product(name="\ud83d")),
        {"is_product": True, "product_name": "\\ud83d"},
    ),
    "overlong entities": (
        f"<title>&#{'1' * 5_000};&#{'0' * 5_000}65;</title>"
        + make_json_ld_block(make_product(sku="s")),
        {"is_product": True, "product_name": "\ufffdA", "sku": "s"},
    ),
    "blank description": (
        make_json_ld_block(
            [make_product(description=" \n"), make_product(description="Real")]
        ),
        {"is_product": True, "description": "Real"},
    ),
    "deeply nested name": (
        make_json_ld_block(
            '{"@type": "Product", "name": ' + "[" * 3_000 + "]" * 3_000 + "}"
        ),
        {"is_product": True, "product_name": "[" * 3_000 + "]" * 3_000},
    ),
    "absurd nesting": (
        make_json_ld_block("[" * 100_000) + make_json_ld_block(make_product(name="A")),
        {"is_product": True, "product_name": "A"},
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    responses = [
        {"product_id": name, "http_status": 200, "html": html}
        for name, (html, _) in PAGE_CASES.items()
    ]
    return {
        row.pop("product_id"): row
        for row in collect_records(
            crawl.extract_products(table(spark, "crawl_responses", responses))
        )
    }


@pytest.mark.parametrize("name", PAGE_CASES)
def test_extracts_product_fields(extracted, name):
    assert {
        column: value
        for column, value in extracted[name].items()
        if value not in (None, False)
    } == PAGE_CASES[name][1]


def test_classifies_fetch_outcomes(spark):
    page = make_json_ld_block(make_product(name="A"))
    responses = table(
        spark,
        "crawl_responses",
        [
            {"fetch_id": 1, "http_status": 200, "html": page},
            {"fetch_id": 2, "http_status": 200, "html": "<title>Home</title>"},
            {
                "fetch_id": 3,
                "http_status": 200,
                "html": make_json_ld_block(make_product(sku="s")),
            },
            {"fetch_id": 4, "http_status": 404, "html": page},
            {"fetch_id": 5, "http_status": 503, "fetch_error": "ignored"},
            {"fetch_id": 6, "html": page, "fetch_error": "💍" * 300},
        ],
    )
    assert collect_sorted_tuples(
        crawl.classify_fetches(responses),
        "log_seq",
        "success",
        "http_status",
        "error",
        "product_name",
    ) == [
        (1, "True", "200", None, "A"),
        (2, "False", "200", "not_product_page", "Home"),
        (3, "False", "200", "not_product_page", None),
        (4, "False", "404", "not_found", None),
        (5, "False", "503", "http_503", None),
        (6, "False", None, "💍" * 200, None),
    ]


@pytest.mark.parametrize(
    "job, expected",
    [
        (catalog.extract_structured_products, brute_force.structured_product),
        (catalog.extract_product_pages, brute_force.product_page),
    ],
)
def test_extraction_matches_reference_parser(spark, data_dir, job, expected):
    assert_same_rows(
        job(spark, data_dir),
        [
            {
                "fetch_id": row["fetch_id"],
                "product_id": row["product_id"],
                **expected(row["html"]),
            }
            for row in read_parquet_rows(data_dir, "crawl_responses")
            if row["http_status"] == 200
        ],
    )


def test_each_page_is_parsed_once(spark, small_data_dir):
    responses = InputTables(spark, small_data_dir)["crawl_responses"]
    assert (
        get_executed_plan(
            crawl.get_latest_successful_crawl(crawl.classify_fetches(responses))
        ).count("ArrowEvalPython")
        == 1
    )
