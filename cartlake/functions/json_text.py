"""Strict JSON parsing and serialization for Python UDFs, preserving the original text of numbers."""

import json
import sys
from collections.abc import Callable
from json.encoder import encode_basestring

from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NESTING_DEPTH = 100_000


class RawNumber(str):
    """The original text of a JSON number. A float would turn 3000000001.10 into 3000000001.1."""


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def make_json_reader(
    object_hook: Callable[[dict], object] | None = None,
) -> Callable[[str | None], object]:
    """Create a JSON parser that returns None unless its input is exactly one valid JSON value."""
    # The decoder accepts deeper nesting than ``dump`` can serialize under Python's default recursion limit.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), _MAX_NESTING_DEPTH))
    decoder = json.JSONDecoder(
        object_hook=object_hook,
        parse_int=RawNumber,
        parse_float=RawNumber,
        parse_constant=_reject_constant,
    )

    def parse_json(text: str | None):
        try:
            return decoder.decode(text or "")
        except (ValueError, RecursionError):
            return None

    return parse_json


def dump(value: object) -> str:
    """Serialize a value from a ``make_json_reader`` parser as compact JSON."""
    value_type = type(value)
    if value_type is str:
        return encode_basestring(value)
    if value_type is dict:
        return (
            "{"
            + ",".join(
                [
                    f"{encode_basestring(key)}:{dump(item)}"
                    for key, item in value.items()
                ]
            )
            + "}"
        )
    if value_type is list:
        return "[" + ",".join([dump(item) for item in value]) + "]"
    return value if value_type is RawNumber else json.dumps(value)


def encode_utf8(text: str | None) -> bytes | None:
    """Encode a string for an Arrow array, escaping lone surrogates, which JSON allows but UTF-8 does not."""
    return None if text is None else text.encode("utf-8", "backslashreplace")
