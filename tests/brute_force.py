"""Brute-force Python reference implementations for logic that cannot be expressed in SQL."""

import ipaddress
import json
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal
from hashlib import sha256
from html.parser import HTMLParser

from cartlake.operators.geo import LOCATION_COLUMNS
from cartlake.sources.schemas import COLLECTION_TABLES, PAGE_COLUMNS, RAW_COLUMNS

# Exclude the four separator control characters that str.isspace() accepts but Unicode White_Space does not.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
EXTENDED_JSON_TYPES = {
    "$oid": "OBJECTID",
    "$date": "TIMESTAMP",
    "$numberDecimal": "DECIMAL128",
}


def percent(count: int, total: int, decimals: int = 2) -> float | None:
    return (
        float(
            (Decimal(100 * count) / total).quantize(
                Decimal(10) ** -decimals, ROUND_HALF_UP
            )
        )
        if total
        else None
    )


def clean_string(text: str | None) -> str | None:
    text = (text or "").strip(WHITE_SPACE)
    return None if text in ("", "-") else text


def salted_hash(text: str, salt: str) -> str:
    return sha256((salt + text).encode()).hexdigest()


def parse_object(text: str | None, **options) -> dict | None:
    try:
        # NaN and Infinity are not valid JSON; parse_constant=int makes them raise ValueError.
        value = json.loads(text or "", parse_constant=int, **options)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _is_type_wrapper(value) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and next(iter(value)) in EXTENDED_JSON_TYPES
    )


def sanitize(value):
    if _is_type_wrapper(value):
        return next(iter(value.values()))
    if isinstance(value, list):
        return [sanitize(item) for item in value]
    if not isinstance(value, dict):
        return value
    result = {}
    for key, item in value.items():
        chars = [
            char if char in string.ascii_letters + string.digits else "_"
            for char in key
        ]
        result[
            "".join(["_", *chars] if key.startswith(tuple(string.digits)) else chars)
        ] = sanitize(item)
    return result


def key_paths(value, prefix: tuple[str, ...] = ()) -> set[str]:
    if isinstance(value, list):
        return {path for item in value for path in key_paths(item, prefix)}
    if not isinstance(value, dict):
        return set()
    return {
        path
        for key in value
        for path in {".".join((*prefix, key))} | key_paths(value[key], (*prefix, key))
    }


def build_raw_rows(documents: Iterable[dict], collection: str) -> list[dict]:
    """Build a collection's raw-layer rows without lineage columns. Keys in ``payload`` are sorted."""
    rows = []
    for document in documents:
        parsed = parse_object(document["doc_json"], parse_float=str)
        if document["collection_name"] == collection and parsed is not None:
            fields = sanitize(parsed)
            columns = [
                name
                for name in RAW_COLUMNS[COLLECTION_TABLES[collection]]
                if not name.startswith("_")
            ]
            row = {
                name: None if fields.get(name) is None else str(fields[name])
                for name in columns
            }
            if "payload" in row:
                payload = json.dumps(
                    sanitize(json.loads(document["doc_json"])), sort_keys=True
                )
                row.update(event_id=document["doc_id"], payload=payload)
            rows.append(row)
    return rows


def _iter_fields(document: dict, prefix: str = ""):
    type_names = {
        type(None): "NULL",
        bool: "BOOLEAN",
        int: "INTEGER",
        float: "FLOAT",
        str: "STRING",
        list: "ARRAY",
    }
    for key, value in document.items():
        dtype = (
            EXTENDED_JSON_TYPES[next(iter(value))]
            if _is_type_wrapper(value)
            else type_names.get(type(value), "OBJECT")
        )
        yield prefix + key, dtype, value
        nested, separator = (
            (value[0], "[].") if dtype == "ARRAY" and value else (value, ".")
        )
        if isinstance(nested, dict) and not _is_type_wrapper(nested):
            yield from _iter_fields(nested, prefix + key + separator)


def profile_documents(documents: Iterable[dict]) -> list[dict]:
    collections = defaultdict(list)
    for document in documents:
        if (parsed := parse_object(document["doc_json"])) is not None:
            collections[document["collection_name"]].append(parsed)
    rows = []
    for name, records in collections.items():
        all_event_types = sorted(
            {record.get("collection") for record in records} - {None}
        )
        occurrences_by_path = defaultdict(list)
        for record in records:
            for path, dtype, value in _iter_fields(record):
                is_empty = dtype == "NULL" or (
                    dtype == "STRING" and clean_string(value) is None
                )
                occurrences_by_path[path].append(
                    (dtype, is_empty, record.get("collection"))
                )
        for path, occurrences in occurrences_by_path.items():
            dtypes, empty_flags, event_types = zip(*occurrences)
            event_types, dtype_counts = sorted(set(event_types) - {None}), Counter(
                dtypes
            )
            label = ", ".join(event_types[:4]) + (
                f" (+{len(event_types) - 4})" if len(event_types) > 4 else ""
            )
            rows.append(
                {
                    "collection_name": name,
                    "path": path,
                    "types": sorted(dtype_counts, key=lambda k: (-dtype_counts[k], k)),
                    "present_count": len(occurrences),
                    "presence_pct": percent(len(occurrences), len(records), 1),
                    "empty_pct": percent(sum(empty_flags), len(occurrences), 1),
                    "event_types": (
                        None
                        if name != "summary"
                        else "all" if event_types == all_event_types else label
                    ),
                }
            )
    return rows


def classify_address(ip: str) -> tuple[str, str | None]:
    try:
        address = ipaddress.ip_address(ip.strip(WHITE_SPACE))
    except ValueError:
        return "INVALID", None
    address = getattr(address, "ipv4_mapped", None) or address
    ip_number = int(address) + (0xFFFF << 32 if address.version == 4 else 0)
    return "GLOBAL" if address.is_global else "NON_GLOBAL", f"{ip_number:032x}"


def to_float(text: str | None) -> float | None:
    try:
        return float(text) if set(text.strip()) <= set("0123456789+-.eE") else None
    except (AttributeError, ValueError):
        return None


def geolocate(events: Iterable[dict], ip_ranges: list[dict]) -> list[dict]:
    rows = []
    for ip, count in Counter(event["ip"] for event in events if event["ip"]).items():
        status, ip_key = classify_address(ip)
        row = {
            "ip": ip,
            **dict.fromkeys(LOCATION_COLUMNS),
            "event_count": count,
            "geo_status": status,
        }
        if status == "GLOBAL":
            location = next(
                (
                    entry
                    for entry in ip_ranges
                    if entry["ip_from"] <= ip_key <= entry["ip_to"]
                ),
                {},
            )
            row["geo_status"] = "NOT_FOUND"
            if (
                location.get("country_code") not in (None, "", "-")
                and "INVALID" not in location["country_code"]
            ):
                row.update(
                    geo_status="FOUND",
                    country_code=location["country_code"],
                    country_name=location.get("country_name"),
                )
                row.update(
                    {
                        name: location[name]
                        for name in ("region_name", "city_name")
                        if location.get(name) not in (None, "", "-")
                    }
                )
                row.update(
                    {
                        name: to_float(location.get(name))
                        for name in ("latitude", "longitude")
                    }
                )
        rows.append(row)
    return rows


def components(groups: Iterable[Iterable]) -> list[set]:
    """Return the connected components, treating all nodes within a group as connected."""
    adjacency = defaultdict(set)
    for group in map(set, groups):
        for node in group:
            adjacency[node] |= group
    connected_components = []
    while adjacency:
        component, frontier = set(), {next(iter(adjacency))}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency.pop(node)
            } - component
        connected_components.append(component)
    return connected_components


class _ElementCollector(HTMLParser):
    """Collect every HTML element as (tag, attributes, text fragments) using the standard library parser."""

    def __init__(self, html: str):
        super().__init__()
        self.elements, self._open = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.elements.append((tag, dict(attrs), []))
        if tag not in ("meta", "br", "img", "link", "input", "hr"):
            self._open.append(self.elements[-1])

    def handle_endtag(self, tag):
        if positions := [
            index for index, element in enumerate(self._open) if element[0] == tag
        ]:
            del self._open[positions[-1] :]

    def handle_data(self, data):
        in_script_or_style = self._open and self._open[-1][0] in ("script", "style")
        for _, _, fragments in self._open[-1:] if in_script_or_style else self._open:
            fragments.append(data)

    def find(self, tag: str | None, **attrs: str) -> list[tuple]:
        return [
            e
            for e in self.elements
            if tag in (None, e[0]) and attrs.items() <= e[1].items()
        ]


def _to_text(value) -> str | None:
    return (
        (value if isinstance(value, str) else json.dumps(value, separators=(",", ":")))
        if value
        else None
    )


def _listed(value) -> list:
    return value if isinstance(value, list) else [value]


def _extract_json_ld_blocks(page: _ElementCollector) -> list:
    wrappers = (
        parse_object('{"block":' + "".join(e[2]) + "}")
        for e in page.find("script", type="application/ld+json")
    )
    return [wrapper["block"] for wrapper in wrappers if wrapper]


def structured_product(html: str | None) -> dict:
    nodes = _extract_json_ld_blocks(_ElementCollector(html or ""))
    products = []
    while nodes:
        node, *nodes = nodes
        if isinstance(node, dict) and "Product" in _listed(node.get("@type")):
            products.append(node)
        nodes = (
            node
            if isinstance(node, list)
            else [node.get("@graph")] if isinstance(node, dict) else []
        ) + nodes
    offers = [
        offer
        for p in products
        for offer in _listed(p.get("offers"))[:1]
        if isinstance(offer, dict)
    ]
    candidates = {
        "product_name": [p.get("name") for p in products],
        "sku": [p.get("sku") for p in products],
        "price": [offer.get(key) for offer in offers for key in ("price", "lowPrice")],
        "currency": [offer.get("priceCurrency") for offer in offers],
        "category": [
            " > ".join(map(str, _listed(p["category"])))
            for p in products
            if p.get("category")
        ],
        "image_url": [image for p in products for image in _listed(p.get("image"))[:1]],
        "description": [
            " ".join(_to_text(p["description"]).split())[:1000]
            for p in products
            if p.get("description")
        ],
    }
    return {"has_product": bool(products)} | {
        k: _to_text(next(filter(None, v), None)) for k, v in candidates.items()
    }


def product_page(html: str | None) -> dict:
    page = _ElementCollector(html or "")
    product = structured_product(html)

    def get_first_content(elements: list[tuple]) -> str | None:
        return (
            elements[0][1].get("content") or "".join(map(str.strip, elements[0][2]))
            if elements
            else None
        )

    nodes = [
        node
        for block in _extract_json_ld_blocks(page)
        for node in _listed(block)
        if isinstance(node, dict)
    ]
    breadcrumb_lists = [
        node.get("itemListElement", [])
        for node in nodes
        if node.get("@type") == "BreadcrumbList"
    ]
    parent = [
        {},
        {},
        *(
            item
            for items in breadcrumb_lists[-1:]
            for item in items
            if isinstance(item, dict)
        ),
    ][-2]
    titles = ["".join(fragments).strip() for _, _, fragments in page.find("title")]
    fallbacks = {
        "product_name": get_first_content(page.find("meta", property="og:title"))
        or next(iter(titles), None),
        "price": get_first_content(
            page.find("meta", property="product:price:amount")
            + page.find("meta", itemprop="price")
            + page.find(None, itemprop="price")
        ),
        "currency": get_first_content(
            page.find("meta", property="product:price:currency")
            + page.find("meta", itemprop="priceCurrency")
        ),
        "category": parent.get("name")
        or (
            parent["item"].get("name") if isinstance(parent.get("item"), dict) else None
        ),
        "image_url": get_first_content(page.find("meta", property="og:image")),
    }
    is_product = product["has_product"] or "product" in (
        get_first_content(page.find("meta", property="og:type")) or ""
    )
    return {"is_product": is_product} | {
        name: product[name] or fallbacks.get(name) or None for name in PAGE_COLUMNS
    }


def log_record(response: dict) -> dict:
    """Build the crawl log record for a response."""
    status = response["http_status"]
    page = product_page(response["html"] if status == 200 else None)
    success = bool(page.pop("is_product") and page["product_name"])
    errors_by_status = {
        200: "not_product_page",
        404: "not_found",
        None: (response["fetch_error"] or "")[:200] or None,
    }
    return {
        **{
            name: response[name]
            for name in ("product_id", "source_url", "host", "crawled_at")
        },
        **page,
        "success": str(success),
        "http_status": None if status is None else str(status),
        "error": None if success else errors_by_status.get(status, f"http_{status}"),
    }
