"""Parse CSV text stored in a column, for files that each have their own header.

Spark's CSV reader maps fields by position to a single schema, so a file with reordered columns
silently corrupts the result. These expressions parse each file's text separately instead.

Fields are comma-separated and records end with LF or CRLF. A field may be enclosed in double
quotes, with embedded quotes escaped by doubling. Empty lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    startswith,
    substr,
    try_validate_utf8,
    when,
)

from tallyworks.functions.text import full_match

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_QUOTED_PATTERN = f'(?:{_OPEN_QUOTED_PATTERN}")?+'
_FIELD_PATTERN = _QUOTED_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def decode_utf8(content: Column) -> Column:
    """Decode a file's bytes as UTF-8, stripping any byte-order mark. Return null for invalid UTF-8."""
    has_bom = startswith(content, lit(BYTE_ORDER_MARK))
    body = when(has_bom, substr(content, lit(len(BYTE_ORDER_MARK) + 1))).otherwise(
        content
    )
    return try_validate_utf8(body.cast("string"))


def extract_header(text: Column) -> Column:
    """Return the first raw record, or null if there is none."""
    return regexp_substr(text, lit(_RECORD_PATTERN))


def split_records(text: Column) -> Column:
    """Split ``text`` into raw records, header first, without line endings."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends in an unclosed quoted field, indicating a multiline record."""
    return line.contains('"') & full_match(
        line,
        rf'\uFEFF?+(?:(?:{_OPEN_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_PATTERN}',
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes so that callers unquote only the fields they need."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_QUOTED_PATTERN}[^,]*+),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    inner_text = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)


def field_at(fields: Column, position: Column) -> Column:
    """Return the raw field at a 1-based position, or null if the position is out of range.

    Position 0, which ``array_position`` returns for a name missing from the header, also yields null.
    """
    return get(fields, position.cast("int") - 1)


def field_value(field: Column) -> Column:
    """Return a raw field's unquoted value, or null if it is empty."""
    return when(~field.isin("", '""'), unquote(field))


def get_raw_field_variants(text: str) -> list[str]:
    """Return the raw CSV representations of ``text``, for matching a field without unquoting it."""
    quoted = '"' + text.replace('"', '""') + '"'
    return [quoted] if text.startswith('"') else [text, quoted]
