"""Schema inference for files with no declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    when,
)

from tallyworks.functions import csv_text
from tallyworks.functions.text import parse_as_type
from tallyworks.plans.inbox.files import explode_records, records

# Candidate types for inference, narrowest first. The fallback is string.
INFERRED_TYPES = ["bigint", "double", "boolean"]
OTHER_COLUMNS = "other_columns"


def infer_schemas(validated: DataFrame) -> DataFrame:
    """Return the name, non-null count and narrowest compatible type of each column in each file."""
    header_names = col("header_names")
    position = col("position")
    value = col("value")
    exploded = explode_records(validated)
    fields = exploded.select(
        "*",
        posexplode(csv_text.split_raw_fields(col("record"))).alias("position", "field"),
    )
    # Keep header fields as nulls so that columns with no values still appear in the result.
    values = fields.filter(position < size(header_names)).select(
        "file_path",
        (position + 1).alias("column_no"),
        get(header_names, position).alias("column_name"),
        when(col("record_no") > 0, csv_text.field_value(col("field"))).alias("value"),
    )
    inferred_type = when(count(value) == 0, "none")
    for type_name in INFERRED_TYPES:
        inferred_type = inferred_type.when(
            count(parse_as_type(value, type_name)) == count(value), type_name
        )
    return values.groupBy("file_path", "column_no", "column_name").agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        count(value).alias("value_count"),
    )


def build_inferred_table(validated: DataFrame, typed_columns: int = 200) -> DataFrame:
    """Combine valid files into one table: ``file_path``, then the union of their columns, most frequent first.

    Each column gets the narrowest type compatible with all files, so no value is lost. Columns beyond the
    ``typed_columns`` most frequent are stored as strings in the ``other_columns`` map, keyed by header.
    """
    types = collect_set(nullif("inferred_type", lit("none")))
    common_type = (
        when(size(types) == 1, get(types, 0))
        .when(sort_array(types) == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    column_stats = (
        infer_schemas(validated.filter(isnull("reason")))
        .groupBy(col("column_name").alias("header"))
        .agg(
            common_type.alias("type_name"),
            count_distinct("file_path").alias("uses"),
            F.min("column_no").alias("leftmost"),
        )
    )
    columns = column_stats.orderBy(desc("uses"), "leftmost", "header").take(
        typed_columns
    )
    untyped_records = records(
        validated,
        {f"_{i}": column.header for i, column in enumerate(columns)},
        OTHER_COLUMNS,
    )
    casts = [
        parse_as_type(col(f"_{i}"), column.type_name)
        for i, column in enumerate(columns)
    ]
    _, *names = _deduplicate_column_names(
        [OTHER_COLUMNS, "file_path", *(column.header for column in columns)]
    )
    return untyped_records.select("file_path", *casts, OTHER_COLUMNS).toDF(
        *names, OTHER_COLUMNS
    )


def _deduplicate_column_names(headers: list[str]) -> list[str]:
    """Append underscores to empty or duplicate column names, comparing case-insensitively as Spark does."""
    names, seen = [], {""}
    for name in headers:
        while name.lower() in seen:
            name += "_"
        names.append(name)
        seen.add(name.lower())
    return names
