"""Transformations on a DataFrame with one row per file, holding its ``file_path`` and ``content``.

Each file is parsed using its own header, and malformed content never fails a job. Files are processed
independently, so these transformations also support streaming. A file must fit in one row (at most
2 GiB); use ``sources.csv_files`` for larger files that share a schema.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    concat,
    get,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    sequence,
    transform,
    transform_values,
    when,
)

from tallyworks.functions import csv_text
from tallyworks.functions.text import file_stem, full_match, parse_as_type
from tallyworks.operators.columns import with_columns_evaluated_once
from tallyworks.operators.partitioning import repartition_if_few_splits

# Input file name pattern, required column, and products to publish.
FILE_NAME_PATTERN = r"sales_202[0-9]-[0-9]{2}-[0-9]{2}_[0-9]{2}:[0-9]{2}:[0-9]{2}\.csv"
PRODUCT = "product"
TARGET_PRODUCTS = ("laptop", "telephone")
OUTPUT_SUFFIX = "_filter.csv"

# Maps each order column to its CSV header.
ORDER_HEADERS = {
    "order_id": "order_id",
    "product": PRODUCT,
    "amount": "amount",
    "order_date": "date",
}
ORDER_TYPES = {"order_id": "bigint", "amount": "double", "order_date": "date"}

_RECORDS_PER_CHUNK = 2_000


def filter_sales_files(files: DataFrame, folder: str) -> DataFrame:
    """Filter to files directly in ``folder`` that match ``FILE_NAME_PATTERN``, and add ``output_name``."""
    prefix = f"{folder}/" if folder else ""
    path = col("file_path")
    matching = files.filter(
        path.startswith(f"{prefix}sales_")
        & full_match(path, re.escape(prefix) + FILE_NAME_PATTERN)
    )
    return matching.withColumn(
        "output_name", concat(file_stem(path), lit(OUTPUT_SUFFIX))
    )


def validate_files(files: DataFrame, required_column: str = PRODUCT) -> DataFrame:
    """Replace ``content`` with decoded ``text``, and add ``header_names`` and the rejection ``reason``, if any."""
    text = col("text")
    header_names = col("header_names")
    decoded = with_columns_evaluated_once(
        files, text=csv_text.decode_utf8(col("content"))
    ).drop("content")
    with_header = with_columns_evaluated_once(
        decoded, header=csv_text.extract_header(text)
    )
    fields = csv_text.split_raw_fields(col("header"))
    with_header_names = with_columns_evaluated_once(
        with_header, header_names=transform(fields, csv_text.unquote)
    )
    reason = (
        when(text.isNull(), "bad_encoding")
        .when(header_names.isNull(), "empty")
        .when(
            ~array_contains(header_names, required_column), f"missing_{required_column}"
        )
    )
    return with_header_names.drop("header").withColumn("reason", reason)


def explode_records(validated: DataFrame) -> DataFrame:
    """Explode each file's ``text`` into one row per raw ``record``. The header has ``record_no`` 0.

    Records are split into chunks first so that multiple tasks can parse a large file in parallel.
    """
    with_records = with_columns_evaluated_once(
        validated, records=csv_text.split_records(col("text"))
    )
    offsets = sequence(lit(0), array_size("records"), lit(_RECORDS_PER_CHUNK))
    slices = transform(
        offsets, lambda offset: F.slice("records", offset + 1, _RECORDS_PER_CHUNK)
    )
    file_columns = validated.drop("text").columns
    chunks = repartition_if_few_splits(
        with_records.select(
            *file_columns, posexplode(slices).alias("chunk_no", "chunk")
        ),
        "file_path",
        "chunk_no",
    )
    exploded = chunks.select("*", posexplode("chunk").alias("place", "record"))
    return exploded.select(
        *file_columns,
        (col("chunk_no") * _RECORDS_PER_CHUNK + col("place")).alias("record_no"),
        "record",
    )


def records(
    validated: DataFrame, headers: Mapping[str, str], extras_column: str | None = None
) -> DataFrame:
    """Parse valid files into one row per data record, with ``file_path`` and a string column per given header.

    If ``extras_column`` is set, the values of all other columns are collected in a map column of that name.
    """
    positions = [
        array_position("header_names", header).alias(name)
        for name, header in headers.items()
    ]
    extra_positions = (
        [_other_column_positions(list(headers.values())).alias(extras_column)]
        if extras_column
        else []
    )
    with_positions = validated.filter(isnull("reason")).select(
        "file_path", "text", *positions, *extra_positions
    )
    data_records = explode_records(with_positions).filter(col("record_no") > 0)
    fields = col("fields")
    with_fields = with_columns_evaluated_once(
        data_records, fields=csv_text.split_raw_fields(col("record"))
    )
    with_raw_values = with_columns_evaluated_once(
        with_fields, **{f"raw_{n}": csv_text.field_at(fields, col(n)) for n in headers}
    )
    values = [csv_text.field_value(col(f"raw_{n}")).alias(n) for n in headers]
    if extras_column:
        extra_values = transform_values(
            extras_column,
            lambda _, pos: csv_text.field_value(csv_text.field_at(fields, pos)),
        )
        values.append(
            map_filter(extra_values, lambda _, value: value.isNotNull()).alias(
                extras_column
            )
        )
    return with_raw_values.select("file_path", *values)


def _other_column_positions(headers: Sequence[str]) -> Column:
    extra_headers = array_except("header_names", lit(headers).cast("array<string>"))
    return map_from_arrays(
        extra_headers,
        transform(extra_headers, lambda name: array_position("header_names", name)),
    )


def orders(validated: DataFrame) -> DataFrame:
    """Parse valid files into a typed orders table. Empty, missing or unparseable fields become null."""
    casts = {
        name: parse_as_type(col(name), type_name)
        for name, type_name in ORDER_TYPES.items()
    }
    return records(validated, ORDER_HEADERS).withColumns(casts)


def with_outputs(
    validated: DataFrame, products: Sequence[str] = TARGET_PRODUCTS
) -> DataFrame:
    """Add ``rows_read``, ``rows_kept`` and the ``content`` to publish; all are null for a rejected file.

    The output contains the header and the records matching ``products`` verbatim, with all columns.
    It is built within each file's row, so no aggregation is needed to reassemble the records.
    """

    def should_keep(record: Column, record_no: Column) -> Column:
        product = get(csv_text.split_raw_fields(record), col("product_index"))
        return (record_no == 0) | product.isin(
            [
                variant
                for name in products
                for variant in csv_text.get_raw_field_variants(name)
            ]
        )

    with_records = with_columns_evaluated_once(
        validated,
        read=when(isnull("reason"), csv_text.split_records(col("text"))),
        product_index=array_position("header_names", PRODUCT).cast("int") - 1,
    )
    return with_columns_evaluated_once(
        with_records, kept=F.filter("read", should_keep)
    ).select(
        *validated.drop("text", "header_names").columns,
        (array_size("read") - 1).cast("long").alias("rows_read"),
        (array_size("kept") - 1).cast("long").alias("rows_kept"),
        concat(array_join("kept", "\n"), lit("\n")).cast("binary").alias("content"),
    )
