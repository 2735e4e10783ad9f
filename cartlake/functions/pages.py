"""Extract product metadata from crawled HTML pages.

HTML and JSON-LD can both be arbitrarily nested, so a single Python pass over Arrow batches extracts the values
from every metadata source on the page. Source precedence is handled in ``cartlake.operators.crawl``.
"""

import re
import sys
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from cartlake.functions.json_text import RawNumber, dump, make_json_reader, encode_utf8

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps the (attribute, value) pair of each product meta tag to its output field.
_META_TAG_FIELDS = {
    ("property", "og:type"): "og_type",
    ("property", "og:title"): "og_title",
    ("property", "og:image"): "og_image",
    ("property", "product:price:amount"): "property_price",
    ("property", "product:price:currency"): "property_currency",
    ("itemprop", "price"): "meta_price",
    ("itemprop", "priceCurrency"): "meta_currency",
}
_METADATA_FIELDS = (
    "product_type",
    "product_name",
    "sku",
    "price",
    "currency",
    "category",
    "image_url",
    "description",
    "breadcrumb",
    "title",
    "element_price",
    *_META_TAG_FIELDS.values(),
)

# Every alternative can match up to the end of the input, so unclosed markup is consumed once, not rescanned.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<code>script|style)(?=[\s/>])(?P<code_attributes>{_ATTRIBUTES})>?(?P<body>.*?)(?:</(?P=code)\s*>|\Z)
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
      | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating numeric ones to 8 digits (still out of range) for Python's int digit limit."""
    return unescape(_LONG_ENTITY.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def _iter_text_nodes(html: str, element: re.Match) -> Iterator[str]:
    """Yield an element's text nodes, stopping at its closing tag or an ancestor's."""
    open_tags, depth, position = [], None, 0
    for token in _MARKUP.finditer(html):
        if depth is not None:
            yield _decode_entities(html[position : token.start()])
        position = token.end()
        tag = (token["tag"] or "").lower()
        if token.start() == element.start():
            depth = len(open_tags)
        if token["end"] and tag in open_tags:
            while open_tags.pop() != tag:
                pass
        elif (
            tag
            and not token["end"]
            and tag not in _VOID_TAGS
            and not token["attributes"].endswith("/")
        ):
            open_tags.append(tag)
        if depth is not None and len(open_tags) <= depth:
            return
    yield _decode_entities(html[position:])


def _scan(html: str) -> tuple[list[str], dict[str, str]]:
    """Return a page's JSON-LD blocks and HTML metadata, using the first matching element for each field."""
    blocks, metadata = [], {}
    for token in _MARKUP.finditer(html):
        code, code_attributes, body, end, tag, attribute_text = token.groups()
        if (
            code
            and code.lower() == "script"
            and _parse_attributes(code_attributes).get("type") == "application/ld+json"
        ):
            blocks.append(body)
        if end or not tag:
            continue
        tag = tag.lower()
        if tag == "meta":
            attributes = _parse_attributes(attribute_text)
            for selector in attributes.items() & _META_TAG_FIELDS.keys():
                metadata.setdefault(
                    _META_TAG_FIELDS[selector], attributes.get("content", "")
                )
        elif tag == "title" and "title" not in metadata:
            metadata["title"] = "".join(_iter_text_nodes(html, token)).strip()
        elif "element_price" not in metadata and "itemprop" in attribute_text.lower():
            attributes = _parse_attributes(attribute_text)
            if attributes.get("itemprop") == "price":
                text_nodes = map(str.strip, _iter_text_nodes(html, token))
                metadata["element_price"] = attributes.get("content") or "".join(
                    text_nodes
                )
    return blocks, metadata


def _as_list(value: object) -> list:
    return value if type(value) is list else [value]


def _first(value: object) -> object:
    return next(iter(_as_list(value)), None)


def _get_field(value: object, key: str) -> object:
    return value.get(key) if type(value) is dict else None


def _to_text(value: object) -> str:
    """Convert a JSON value to a string, returning '' if it is null, empty, zero or false."""
    if not value or (type(value) is RawNumber and float(value) == 0):
        return ""
    return value if type(value) is str else dump(value)


def _iter_products(blocks: list) -> Iterator[dict]:
    """Yield Product objects in document order, traversing lists and ``@graph``."""
    stack = [blocks]
    while stack:
        node = stack.pop()
        if type(node) is list:
            stack += reversed(node)
        elif type(node) is dict:
            stack.append(node.get("@graph"))
            if "Product" in _as_list(node.get("@type")):
                yield node


def _extract_product_fields(product: dict) -> dict[str, str]:
    offer, category = _first(product.get("offers")), product.get("category")
    description = _to_text(product.get("description"))
    if type(category) is list:
        category = " > ".join(
            level if type(level) is str else dump(level) for level in category
        )
    return {
        "product_type": "Product",
        "product_name": _to_text(product.get("name")),
        "sku": _to_text(product.get("sku")),
        "price": _to_text(_get_field(offer, "price"))
        or _to_text(_get_field(offer, "lowPrice")),
        "currency": _to_text(_get_field(offer, "priceCurrency")),
        "category": _to_text(category),
        "image_url": _to_text(_first(product.get("image"))),
        "description": "" if description.isspace() else description,
    }


def _extract_breadcrumb(blocks: list) -> str:
    """The step before the product itself, in the last breadcrumb trail at the top of a block."""
    trails = [
        node
        for block in blocks
        for node in _as_list(block)
        if _get_field(node, "@type") == "BreadcrumbList"
    ]
    items = [
        item
        for trail in trails[-1:]
        for item in _as_list(trail.get("itemListElement"))
        if type(item) is dict
    ]
    if len(items) < 2:
        return ""
    return _to_text(items[-2].get("name")) or _to_text(
        _get_field(items[-2].get("item"), "name")
    )


def _parse_page(html: str, read_json: Callable[[str], object]) -> dict[str, str]:
    raw_blocks, metadata = _scan(html)
    blocks = [read_json(text) for text in raw_blocks]
    for product in _iter_products(blocks):
        metadata = {
            name: value
            for name, value in _extract_product_fields(product).items()
            if value
        } | metadata
    return {**metadata, "breadcrumb": _extract_breadcrumb(blocks)}


def extract_page_metadata(html: Column) -> Column:
    """Extract the values from every metadata source on the page into a struct.

    The fields ``product_type`` through ``description`` hold the first non-empty value among the JSON-LD
    products. Fields read from HTML elements are null if the element is missing, and '' if it is empty.
    """
    return_type = pa.struct([(name, pa.string()) for name in _METADATA_FIELDS])

    def parse_pages(pages: pa.Array) -> pa.Array:
        read_json = make_json_reader()
        rows = (_parse_page(page or "", read_json) for page in pages.to_pylist())
        return pa.array(
            [{name: encode_utf8(value) for name, value in row.items()} for row in rows],
            return_type,
        )

    return arrow_udf(parse_pages, from_arrow_type(return_type))(html)
