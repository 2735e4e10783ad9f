"""Convert IPv4 and IPv6 addresses to sortable keys.

A key is the address encoded as 32 lowercase hex digits, with IPv4 mapped into ``::ffff:0:0/96``, so
lexicographic order matches numeric order. Keys are strings because no Spark numeric type holds 128 bits.
"""

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    split,
    substring_index,
    when,
)

from cartlake.functions.base import ColumnOrName, as_column, bind, expression
from cartlake.functions.text import trim

# The special-purpose blocks that IANA lists as not globally reachable, and the exceptions within them.
NON_GLOBAL_BLOCKS = (
    "0.0.0.0/8",
    "10.0.0.0/8",
    "100.64.0.0/10",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.0.0.0/24",
    "192.0.2.0/24",
    "192.168.0.0/16",
    "198.18.0.0/15",
    "198.51.100.0/24",
    "203.0.113.0/24",
    "240.0.0.0/4",
    "::/127",
    "64:ff9b:1::/48",
    "100::/64",
    "2001::/23",
    "2001:db8::/32",
    "2002::/16",
    "fc00::/7",
    "fe80::/10",
)
GLOBAL_EXCEPTIONS = (
    "192.0.0.9/32",
    "192.0.0.10/32",
    "2001:1::1/128",
    "2001:1::2/128",
    "2001:3::/32",
    "2001:4:112::/48",
    "2001:20::/27",
)

_MAPPED_PREFIX = "0" * 20 + "ffff"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = "[0-9a-fA-F]{1,4}+"
_OPTIONAL_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
# Matches the full form (eight groups) or the compressed form (fewer groups and a single "::").
_IPV6 = rf"^(?:{_GROUP}(?::{_GROUP}){{7}}|(?!(?::*+{_GROUP}){{8}}){_OPTIONAL_GROUPS}::{_OPTIONAL_GROUPS})\z"


def get_cidr_bounds(cidr: str) -> tuple[str, str]:
    """Return the keys of the first and last addresses in a CIDR block."""
    network = ipaddress.ip_network(cidr)
    prefix = _MAPPED_PREFIX if network.version == 4 else ""
    return prefix + network[0].packed.hex(), prefix + network[-1].packed.hex()


def _in_cidr_blocks(key: Column, cidrs: tuple[str, ...]) -> Column:
    """Check whether the key is in any of the CIDR blocks, using an independent range for each hex digit."""
    hex_digits = "0123456789abcdef"
    patterns = (
        "".join(
            f"[{hex_digits[int(low, 16):int(high, 16) + 1]}]"
            for low, high in zip(*get_cidr_bounds(cidr))
        )
        for cidr in cidrs
    )
    return key.rlike(f"^(?:{'|'.join(patterns)})".replace(f"[{hex_digits}]", ""))


def _ipv4_to_hex(address: Column) -> Column:
    octets = split(address, r"\.").cast("array<long>")
    address_int = aggregate(
        octets, lit(0).cast("long"), lambda acc, octet: acc * 256 + octet
    )
    return lpad(F.hex(address_int), 8, "0")


def _convert_embedded_ipv4(address: Column) -> Column:
    """Convert the embedded IPv4 suffix of an IPv6 address (``::ffff:1.2.3.4``) to hex groups."""
    hex_groups = regexp_replace(
        _ipv4_to_hex(substring_index(address, ":", -1)), "^....", "$0:"
    )
    converted = concat(regexp_extract(address, "(?s)^.*:", 0), hex_groups)
    return when(address.rlike(rf":{_IPV4}\z"), converted).otherwise(address)


def _expand_ipv6_groups(address: Column) -> Column:
    padded = regexp_replace(address, _GROUP, "000$0")
    digits = regexp_replace(padded, "[^:]*([^:]{4})(?::(?!:))?", "$1")
    expanded = bind(
        digits,
        lambda text: replace(text, lit("::"), repeat(lit("0"), 34 - length(text))),
    )
    return when(address.rlike(_IPV6), expanded)


@expression
def _ipv6_to_hex(text: ColumnOrName) -> Column:
    without_zone = regexp_replace(text, r"(?U)%[^%\s]+\z", "")
    return bind(bind(without_zone, _convert_embedded_ipv4), _expand_ipv6_groups)


@expression
def is_ip(text: ColumnOrName) -> Column:
    """Check whether the string is a valid IP address, without trimming it."""
    return as_column(text).rlike(rf"^{_IPV4}\z") | _ipv6_to_hex(text).isNotNull()


@expression
def address_key(text: ColumnOrName) -> Column:
    """Return the key for an IP in any standard notation, or null if malformed. Strips whitespace and the zone ID."""
    address = trim(text)
    ipv4_mapped = concat(lit(_MAPPED_PREFIX), _ipv4_to_hex(address))
    return lower(
        when(address.rlike(rf"^{_IPV4}\z"), ipv4_mapped).otherwise(
            _ipv6_to_hex(address)
        )
    )


@expression
def classify_ip(key: ColumnOrName) -> Column:
    """Classify an ``address_key`` as ``INVALID``, ``NON_GLOBAL`` or ``GLOBAL``."""
    key = as_column(key)
    is_reserved = _in_cidr_blocks(key, NON_GLOBAL_BLOCKS) & ~_in_cidr_blocks(
        key, GLOBAL_EXCEPTIONS
    )
    return (
        when(key.isNull(), "INVALID")
        .when(is_reserved, "NON_GLOBAL")
        .otherwise("GLOBAL")
    )
