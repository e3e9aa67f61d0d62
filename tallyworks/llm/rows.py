"""Helpers for passing input rows through an operator without column name collisions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def pack_row(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct so their names cannot collide with the added ``extra_cols``."""
    return rows.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def pack_row_without_text(
    rows: DataFrame, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Like ``pack_row``, but move the text from ``row`` to a top-level ``text`` column to avoid duplicating it."""
    row_without_text = col("row").withField(text_col, lit(None).cast("string"))
    return pack_row(rows, text=col(text_col), **extra_cols).withColumn(
        "row", row_without_text
    )


def unpack_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, replacing any columns with the same names."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        *[column.alias(name) for name, column in result_cols.items()],
    )


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array as a single literal in the query plan. ``lit`` would create one literal per element."""
    return from_json(
        lit(json.dumps(list(values), separators=(",", ":"))), f"array<{element_type}>"
    )


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
