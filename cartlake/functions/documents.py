"""Sanitize and profile schemaless JSON documents.

Documents can be arbitrarily nested and Spark expressions cannot recurse, so these functions run in Python
over Arrow batches. They process one document at a time and leave aggregation across batches to Spark.
"""

import re
import sys
from collections.abc import Collection, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, try_validate_utf8

from cartlake.functions.json_text import RawNumber, dump, make_json_reader, encode_utf8
from cartlake.functions.text import NULL_PLACEHOLDERS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Extended JSON wrappers that dumps use for non-JSON types, mapped to their type names in a profile.
_WRAPPER_TYPES = {
    "$oid": "OBJECTID",
    "$date": "TIMESTAMP",
    "$numberDecimal": "DECIMAL128",
}
_PLAIN_TYPES = {
    type(None): "NULL",
    bool: "BOOLEAN",
    str: "STRING",
    list: "ARRAY",
    dict: "OBJECT",
}
_EXAMPLE_LENGTH = 40

# Matches a character that is invalid in column names, or the position before a leading digit.
_UNSAFE_KEY_PATTERN = re.compile(r"[^A-Za-z0-9_]|^(?=[0-9])")

_OBJECT_START = re.compile(r"\s*{")

PATH_COUNTS = pa.schema(
    [
        ("collection_name", pa.string()),
        ("event_type", pa.string()),
        ("path", pa.string()),
        ("type", pa.string()),
        ("present", pa.int64()),
        ("empty", pa.int64()),
        ("example", pa.string()),
    ]
)


def _get_wrapper_key(obj: dict) -> str | None:
    if len(obj) == 1:
        ((key, value),) = obj.items()
        if key in _WRAPPER_TYPES and isinstance(value, str):
            return key
    return None


def _sanitize_json_texts(texts: pa.Array) -> Iterator[dict | str | None]:
    """Parse each JSON string, sanitizing keys and unwrapping Extended JSON values. Non-objects yield None.

    A top-level wrapper is unwrapped to its string value, just like a nested one.
    """
    safe_keys = set()

    def sanitize_object(obj: dict):
        if safe_keys.issuperset(obj):
            return obj
        if wrapper_key := _get_wrapper_key(obj):
            return str(obj[wrapper_key])
        sanitized = {
            _UNSAFE_KEY_PATTERN.sub("_", key): value for key, value in obj.items()
        }
        safe_keys.update(sanitized)
        return sanitized

    parse_json = make_json_reader(sanitize_object)
    return (
        parse_json(text) if text and _OBJECT_START.match(text) else None
        for text in texts.to_pylist()
    )


def _collect_key_paths(document: dict | str) -> list[str]:
    paths, stack = set(), [("", document)]
    while stack:
        prefix, node = stack.pop()
        if type(node) is dict:
            paths.update([prefix + key for key in node])
            stack += [
                (f"{prefix}{key}.", value)
                for key, value in node.items()
                if type(value) in (dict, list)
            ]
        elif type(node) is list:
            stack += [(prefix, value) for value in node]
    return sorted(paths)


def clean_json(json_col: str) -> Column:
    """Return JSON with warehouse-safe keys and wrapped values as strings, or null if it is not a JSON object."""

    def sanitize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if doc is None else encode_utf8(dump(doc))
                for doc in _sanitize_json_texts(texts)
            ],
            pa.string(),
        )

    return arrow_udf(sanitize_batch, "string")(json_col)


def clean_json_with_paths(json_col: str) -> Column:
    """Return a struct of ``clean_json`` and its sorted, distinct ``key_paths``."""
    result_type = pa.struct(
        [("clean_json", pa.string()), ("key_paths", pa.list_(pa.string()))]
    )

    def sanitize_batch(texts: pa.Array) -> pa.Array:
        rows = [
            (
                (None, None)
                if doc is None
                else (encode_utf8(dump(doc)), _collect_key_paths(doc))
            )
            for doc in _sanitize_json_texts(texts)
        ]
        return pa.array(rows, result_type)

    return arrow_udf(sanitize_batch, "clean_json string, key_paths array<string>")(
        json_col
    )


def _serialize_value(value: object) -> bytes | None:
    if value is None:
        return None
    return encode_utf8(dump(value) if type(value) in (dict, list) else str(value))


def extract_clean_fields(
    collection_col: str, json_col: str, fields: Mapping[str, Sequence[str | None]]
) -> Column:
    """Extract the collection's ``fields`` from the sanitized document as a string array, or null for non-objects.

    A field name of None selects the entire document. Booleans are serialized as "True" and "False".
    """

    def extract_values(
        doc: dict | str, field_names: Sequence[str | None]
    ) -> list[bytes | None]:
        obj = doc if type(doc) is dict else {}
        return [
            (
                encode_utf8(dump(doc))
                if field is None
                else _serialize_value(obj.get(field))
            )
            for field in field_names
        ]

    def extract_batch(collections: pa.Array, texts: pa.Array) -> pa.Array:
        documents = zip(collections.to_pylist(), _sanitize_json_texts(texts))
        rows = [
            None if doc is None else extract_values(doc, fields[name])
            for name, doc in documents
        ]
        return pa.array(rows, pa.list_(pa.string()))

    return arrow_udf(extract_batch, "array<string>")(collection_col, json_col)


def extract_document_identity(json_col: Column) -> Column:
    """Return a struct of ``is_object`` and ``doc_id``, which holds ``_id`` if it is a string or an ObjectId."""
    result_type = pa.struct([("is_object", pa.bool_()), ("doc_id", pa.string())])

    def extract_identity(document: object) -> tuple[bool, bytes | None]:
        doc_id = document.get("_id") if type(document) is dict else None
        if type(doc_id) is dict and doc_id.keys() == {"$oid"}:
            doc_id = doc_id["$oid"]
        return type(document) is dict, (
            encode_utf8(doc_id) if type(doc_id) is str else None
        )

    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_identity, map(make_json_reader(), texts.to_pylist())),
            result_type,
        )

    return arrow_udf(extract_batch, "is_object boolean, doc_id string")(json_col)


def drop_json_fields(json_col: str, field_names: Collection[str]) -> Column:
    """Drop the named fields at any nesting depth. Return null unless the input is exactly one JSON object."""

    def drop_fields(obj: dict) -> dict:
        for name in field_names:
            obj.pop(name, None)
        return obj

    def transform_batch(texts: pa.Array) -> pa.Array:
        documents = map(make_json_reader(drop_fields), texts.to_pylist())
        return pa.array(
            [
                encode_utf8(dump(doc)) if type(doc) is dict else None
                for doc in documents
            ],
            pa.string(),
        )

    return arrow_udf(transform_batch, "string")(try_validate_utf8(json_col))


def _iter_typed_paths(document: dict) -> Iterator[tuple[str, str, object]]:
    """Yield the path, type name and value of every field. Only the first element of an array is traversed."""
    stack = [("", document)]
    while stack:
        prefix, obj = stack.pop()
        for key, value in obj.items():
            path, value_type = prefix + key, type(value)
            if value_type is RawNumber:
                yield path, "INTEGER" if value.lstrip("-").isdigit() else "FLOAT", value
            elif value_type is dict and (wrapper_key := _get_wrapper_key(value)):
                yield path, _WRAPPER_TYPES[wrapper_key], value[wrapper_key]
            else:
                yield path, _PLAIN_TYPES[value_type], value
                if value_type is dict:
                    stack.append((f"{path}.", value))
                elif (
                    value_type is list
                    and value
                    and type(value[0]) is dict
                    and not _get_wrapper_key(value[0])
                ):
                    stack.append((f"{path}[].", value[0]))


def count_paths(
    batches: Iterator[pa.RecordBatch], event_field: str
) -> Iterator[pa.RecordBatch]:
    """Yield ``PATH_COUNTS`` for each batch of (collection name, JSON text). Null-path rows hold document counts."""
    parse_json = make_json_reader()
    for batch in batches:
        stats_by_group = {}
        for collection, document in zip(
            batch[0].to_pylist(), map(parse_json, batch[1].to_pylist())
        ):
            if type(document) is not dict:
                continue
            path_stats = stats_by_group.setdefault(
                (collection, _serialize_value(document.get(event_field))), {}
            )
            for path, type_name, value in (
                (None, None, document),
                *_iter_typed_paths(document),
            ):
                stats = path_stats.get((path, type_name)) or path_stats.setdefault(
                    (path, type_name), [0, 0, None]
                )
                stats[0] += 1
                if type(value) in (dict, list):
                    continue
                scalar = dump(value) if type(value) is bool else value or ""
                if scalar.strip() in NULL_PLACEHOLDERS:
                    stats[1] += 1
                elif stats[2] is None or scalar < stats[2]:
                    stats[2] = scalar[:_EXAMPLE_LENGTH]
        rows = [
            (
                *group_key,
                encode_utf8(path),
                type_name,
                present_count,
                empty_count,
                encode_utf8(example),
            )
            for group_key, path_stats in stats_by_group.items()
            for (path, type_name), (
                present_count,
                empty_count,
                example,
            ) in path_stats.items()
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(PATH_COUNTS)))
