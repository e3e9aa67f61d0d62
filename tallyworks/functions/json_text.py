"""Encode JSON object columns and parse them strictly, distinguishing strings from numbers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_object(fields: Mapping[str, Column]) -> Column:
    """Serialize ``fields`` as a UTF-8 JSON object, including fields with null values."""
    record = struct(*[value.alias(name) for name, value in fields.items()])
    return to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def parse_with_sentinel(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named top-level fields of ``text``. Compute this once and pass it to ``extract_single_object``.

    ``from_json`` ignores anything after the first value. The text is therefore wrapped in an array
    and followed by a sentinel element, so that trailing content invalidates the array. The sentinel
    contains the text's hash, which prevents the input from spoofing it.
    """
    wrapped_json = concat(lit("["), text, lit(',{"_seal":"'), _seal(text), lit('"}]'))
    fields_ddl = ", ".join(f"`{name}` variant" for name in field_names)
    return from_json(
        wrapped_json, f"array<struct<{fields_ddl}, _seal string>>", _STRICT_JSON_OPTIONS
    )


def extract_single_object(parsed: Column, text: Column) -> Column:
    """Return the parsed fields as a struct of variants, or null unless ``text`` is exactly one JSON object."""
    return when(get(parsed, 1)["_seal"] == _seal(text), get(parsed, 0))


def _seal(text: Column) -> Column:
    return xxhash64(text).cast("string")


def json_string(value: Column) -> Column:
    """Return a variant's text if it is a JSON string, else null. All variants cast to string; only strings to binary."""
    return value.try_cast("binary").cast("string")


def json_number(value: Column) -> Column:
    """Cast a JSON number variant to double, else return null. A plain cast would accept quoted digits and ``true``."""
    is_number = value.try_cast("binary").isNull() & ~value.try_cast("string").isin(
        "true", "false"
    )
    return when(is_number, value.try_cast("double"))
