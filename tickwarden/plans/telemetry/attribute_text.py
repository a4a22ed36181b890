"""Render log bodies and attributes as text.

Nearly all values are scalars and are rendered with native column expressions. Only arbitrarily nested values
and JSON embedded in a body, which those expressions cannot handle, are sent to Python UDFs.
"""

import json
import json.scanner
import re
import sys
from collections.abc import Callable
from decimal import Decimal, InvalidOperation
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

ENTRIES_TYPE = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))
# No double exceeds this exponent. Numbers that do stay in scientific notation, or ten bytes could expand to gigabytes.
MAX_PLAIN_EXPONENT = 330
CANONICAL_NUMBER_PATTERN = r"^(0|-?[1-9]\d*+|-?(0|[1-9]\d*+)\.\d*[1-9])\z"

# Spark's JSON parser is limited to 1000 levels. Objects deeper than FOLD_DEPTH are encoded as strings under FOLD_KEY.
FOLD_DEPTH, FOLD_KEY = 200, "\0folded"
JSON_STRUCTURE_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]')


def split_attributes(attributes: str) -> str:
    """Build SQL that splits an array of `key` and tagged `value` into `flat` text entries and the `nested` rest as JSON.

    For duplicate keys, the last value is kept.
    """
    number_sql = f"coalesce({_tagged_text('intValue')}, {_tagged_text('doubleValue')})"
    canonical_number_sql = (
        f"nullif(regexp_extract({number_sql}, r'{CANONICAL_NUMBER_PATTERN}', 0), '')"
    )
    text_sql = f"coalesce({_tagged_text('stringValue')}, {_tagged_text('boolValue')}, {canonical_number_sql})"
    entries_sql = f"transform(array_compact({attributes}), a -> struct(nvl(a.key, ''), struct({text_sql} AS text, a.value)))"
    flat_sql = "transform(filter(listed, a -> a.value.text IS NOT NULL), a -> struct(a.key, a.value.text AS value))"
    nested_sql = "transform(filter(listed, a -> a.value.text IS NULL), a -> struct(a.key, a.value.value))"
    nested_json_sql = (
        f"if(exists(listed, a -> a.value.text IS NULL), to_json({nested_sql}), NULL)"
    )
    split_sql = f"struct({flat_sql} AS flat, {nested_json_sql} AS nested)"
    return f"transform(array(map_entries(map_from_entries({entries_sql}))), listed -> {split_sql})[0]"


def value_text(value: Column) -> Column:
    """The text of a tagged value such as `{"intValue": "7"}`, given as JSON."""
    return _map_distinct_inputs(
        lambda text: _to_text(_unwrap_tagged_value(_parse_json(text))),
        pa.string(),
        value,
    )


def attribute_entries(attributes: Column) -> Column:
    """Convert the output of `split_attributes` to sorted key-value entries with text values."""
    nested_entries = _map_distinct_inputs(
        lambda text: _entries(_unwrap_entries(_parse_json(text))),
        ENTRIES_TYPE,
        attributes["nested"],
    )
    return _merge_entries(attributes["flat"], nested_entries)


def lifted_entries(attributes: Column, embedded: Column, body: Column) -> Column:
    """Return `attribute_entries`, flattened and merged with the JSON `embedded` in a text body or with a map `body`."""
    return _merge_entries(
        attributes["flat"],
        _map_distinct_inputs(
            _lift_attributes, ENTRIES_TYPE, attributes["nested"], embedded, body
        ),
    )


def limit_json_depth(payload: Column) -> Column:
    """Encode deeply nested JSON objects as strings so Spark can parse the payload. This module decodes them on read."""
    return _map_distinct_inputs(_encode_deep_json, pa.string(), payload)


def _tagged_text(tag: str) -> str:
    return f"try_variant_get(a.value, '$.{tag}', 'string')"


def _merge_entries(flat_entries: Column, overrides: Column) -> Column:
    """Merge entries by key, giving `overrides` precedence. An override with a null value removes the key."""
    merged_map = F.map_from_entries(
        F.concat(F.coalesce(flat_entries, F.array()), F.coalesce(overrides, F.array()))
    )
    return F.sort_array(
        F.map_entries(F.map_filter(merged_map, lambda _, value: value.isNotNull()))
    )


def _map_distinct_inputs(
    convert: Callable, result_type: pa.DataType, *inputs: Column
) -> Column:
    """Apply `convert` as an Arrow UDF, memoized per batch. Rows whose inputs are all null or empty return null."""

    def convert_row(*texts: str | None):
        if not any(texts):
            return None
        # Pure Python calls do not consume the C stack, so the recursion limit can safely grow with the input length.
        sys.setrecursionlimit(
            max(sys.getrecursionlimit(), 1000 + 2 * sum(map(len, filter(None, texts))))
        )
        return convert(*texts)

    def convert_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(convert_row), *(column.to_pylist() for column in columns)),
            result_type,
        )

    return F.arrow_udf(convert_batch, from_arrow_type(result_type))(*inputs)


def _lift_attributes(
    attributes: str | None, embedded: str | None, body: str | None
) -> list[tuple[str, str | None]]:
    embedded_attrs = _parse_json(embedded) or {}
    record_attrs = {
        key: value
        for key, value in _unwrap_entries(_parse_json(attributes)).items()
        if key not in embedded_attrs
    }
    body_value = _unwrap_tagged_value(_parse_json(body))
    body_attrs = body_value if isinstance(body_value, dict) else {}
    return [(_to_text(key), None) for key in embedded_attrs] + _entries(
        _flatten_entries(record_attrs) | _flatten_entries(embedded_attrs) | body_attrs
    )


def _flatten_entries(entries: dict) -> dict:
    leaves = {}

    def walk(values: dict, path: list[str]) -> None:
        for key, value in values.items():
            path.append(key)
            if isinstance(value, dict):
                walk(value, path)
            else:
                leaves[".".join(path)] = value
            path.pop()

    walk(entries, [])
    return leaves


def _encode_deep_json(text: str) -> str | None:
    if _parse_json(text) is None:
        return None
    parts = []
    depth = 0
    offset = 0
    subtree_depth = None
    for token in JSON_STRUCTURE_PATTERN.finditer(text):
        depth += (token[0] in "[{") - (token[0] in "]}")
        if subtree_depth is None and token[0] == "{" and depth > FOLD_DEPTH:
            parts.append(text[offset : token.start()])
            offset, subtree_depth = token.start(), depth
        elif subtree_depth is not None and depth < subtree_depth:
            parts.append(json.dumps({FOLD_KEY: text[offset : token.end()]}))
            offset, subtree_depth = token.end(), None
    return "".join([*parts, text[offset:]])


def _parse_json(text: str | None):
    """Parse strict JSON with numbers as exact decimals. Return None for invalid input."""
    decoder = json.JSONDecoder(
        object_hook=_decode_deep_json,
        parse_float=Decimal,
        parse_int=Decimal,
        parse_constant=int,
    )
    try:
        try:
            return decoder.decode(text or "")
        except RecursionError:
            decoder.scan_once = json.scanner.py_make_scanner(decoder)
            return decoder.decode(text)
    except (ValueError, InvalidOperation):
        return None


def _decode_deep_json(members: dict) -> dict:
    encoded = members.get(FOLD_KEY)
    decoded = _parse_json(encoded) if isinstance(encoded, str) else None
    return decoded if isinstance(decoded, dict) else members


def _unwrap_tagged_value(tagged_value):
    match tagged_value:
        case {"stringValue": value} | {"boolValue": value}:
            return value
        case {"intValue": value} | {"doubleValue": value}:
            number = _parse_json(value) if isinstance(value, str) else value
            return number if isinstance(number, Decimal) else value
        case {"kvlistValue": dict(kvlist)}:
            return _unwrap_entries(kvlist.get("values"))
        case {"arrayValue": {"values": list(values)}}:
            return [_unwrap_tagged_value(value) for value in values]
        case {"arrayValue": _}:
            return []
    return None


def _unwrap_entries(entries) -> dict:
    valid_entries = (
        [entry for entry in entries if isinstance(entry, dict)]
        if isinstance(entries, list)
        else []
    )
    return {
        _to_text(entry.get("key")): _unwrap_tagged_value(entry.get("value"))
        for entry in valid_entries
    }


def _entries(values: dict) -> list[tuple[str, str]]:
    return sorted(
        {_to_text(key): _to_text(value) for key, value in values.items()}.items()
    )


def _to_text(value) -> str:
    text = (
        ""
        if value is None
        else value if isinstance(value, str) else _canonical_json(value)
    )
    return text if text.isascii() else text.encode(errors="replace").decode()


def _canonical_json(value) -> str:
    """Serialize to compact JSON with sorted keys and numbers in their shortest plain decimal form."""
    match value:
        case dict():
            members = [
                f"{_canonical_json(key)}:{_canonical_json(value[key])}"
                for key in sorted(value)
            ]
            return "{" + ",".join(members) + "}"
        case list():
            return "[" + ",".join([_canonical_json(item) for item in value]) + "]"
        case Decimal() if abs(value.adjusted()) > MAX_PLAIN_EXPONENT:
            return str(value)
        case Decimal():
            digits = f"{value:f}" if value else "0"
            return digits.rstrip("0").rstrip(".") if "." in digits else digits
    return json.dumps(value, ensure_ascii=False)
