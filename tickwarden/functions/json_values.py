"""Strict JSON parsing into variants, preserving the JSON type of every value."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Maps the first three letters of a variant's Spark type name to its JSON type name.
JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def parse_strict_json(text: str) -> Column:
    """Parse `text` into a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash appended as a sentinel. The sentinel is parsed as the second
    element only if there is no trailing content.
    """
    sentinel = f"xxhash64({text})"
    wrapped = f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))"
    unwrapped = f"if(try_variant_get(pair, '$[1]', 'bigint') = {sentinel}, try_variant_get(pair, '$[0]'), NULL)"
    return F.expr(f"transform(array({wrapped}), pair -> {unwrapped})[0]")


def extract_object_fields(value: Column, field_names: Iterable[str]) -> Column:
    """Extract the named fields (case-sensitive) into a struct of variants; null if `value` is not an object."""
    return value.try_cast(
        f"struct<{', '.join(f'`{name}`: variant' for name in field_names)}>"
    )


def is_object(value: Column) -> Column:
    return value.try_cast("map<string,variant>").isNotNull()


def is_absent(value: Column) -> Column:
    """Return true if the value is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type name: `string`, `number`, `boolean`, `null`, `array` or `object`."""
    map_entries = ", ".join(
        f"'{prefix}', '{name}'" for prefix, name in JSON_TYPES.items()
    )
    return F.try_element_at(
        F.expr(f"map({map_entries})"), F.substring(F.schema_of_variant(value), 1, 3)
    )


def as_string(value: Column) -> Column:
    """Cast a JSON string to string; null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a 64-bit JSON integer to bigint; null for other types."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double; null for other types, including quoted numbers."""
    return F.when(json_type(value) == "number", value.try_cast("double"))
