"""String helpers for names, pattern matching, comparisons and strict type parsing."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, when

# Accepted string formats for each type. Spark's own casts also accept padded text,
# "1d", "yes" and "2024-1", which would hide malformed values in a file.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def snake_case(name: str) -> str:
    """``"Price Per Unit"`` becomes ``"price_per_unit"``. Words in camel case aren't split."""
    return re.sub(r"\s+", "_", name.strip()).lower()


def differs(left: Column, right: Column) -> Column:
    """Test for null-safe inequality: null equals null and differs from every other value."""
    return ~left.eqNullSafe(right)


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches the regular expression, like ``re.fullmatch``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def glob_match(key: Column, glob: str) -> Column:
    """Check whether the entire key matches ``glob``. The wildcards ``*`` and ``?`` never match a slash.

    The literal prefix is also checked separately because that predicate can be pushed down to the scan.
    """
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    pattern = "".join(wildcards.get(char) or re.escape(char) for char in glob)
    return key.startswith(re.split(r"[*?]", glob)[0]) & full_match(key, pattern)


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the file name without its directory or final extension."""
    return regexp_replace(file_name(path), r"(?<=.)\.[^.]*\z", "")


def parse_as_type(text: Column, type_name: str, allow_nan: bool = False) -> Column:
    """Parse ``text`` as the named type, returning null if its format is invalid."""
    if type_name not in TYPE_PATTERNS:
        return text.try_cast(type_name)
    pattern = TYPE_PATTERNS[type_name] + (
        "|NaN" if allow_nan and type_name == "double" else ""
    )
    return when(full_match(text, pattern), text.try_cast(type_name))
