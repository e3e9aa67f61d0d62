"""Change detection between two versions of a row, using null-safe comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    col,
    map_entries,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tallyworks.functions.text import differs
from tallyworks.operators.columns import unpivot_metrics


def changed_fields(old: Column, new: Column, schema: StructType) -> Column:
    """Return the names of the ``schema`` fields that differ between two structs, in schema order."""
    names = [
        when(
            differs(
                _to_comparable(old[f.name], f.dataType),
                _to_comparable(new[f.name], f.dataType),
            ),
            f.name,
        )
        for f in schema
    ]
    return array_compact(array(*names))


def _to_comparable(value: Column, dtype: DataType) -> Column:
    """Recursively convert maps in ``value`` to sorted entry arrays, since Spark can't compare maps."""
    if "map<" not in dtype.simpleString():
        return value
    if isinstance(dtype, MapType):
        return array_sort(
            map_entries(
                transform_values(value, lambda _, v: _to_comparable(v, dtype.valueType))
            )
        )
    if isinstance(dtype, ArrayType):
        return transform(
            value, lambda element: _to_comparable(element, dtype.elementType)
        )
    return when(
        value.isNotNull(),
        struct(
            *[_to_comparable(value[f.name], f.dataType).alias(f.name) for f in dtype]
        ),
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key_col: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per changed field for keys in both snapshots, with the old and new values as strings."""
    before_df = old.select(key_col, struct(*fields).alias("old"))
    after_df = new.select(key_col, struct(*fields).alias("new"))
    values_by_field = {
        name: {
            "old_value": col("old")[name].cast("string"),
            "new_value": col("new")[name].cast("string"),
        }
        for name in fields
    }
    unpivoted_df = before_df.join(after_df, key_col).select(
        key_col, unpivot_metrics("field_changed", values_by_field)
    )
    return unpivoted_df.filter(differs(col("old_value"), col("new_value")))
