"""CSV files with headers: permissive typed reads, and exports that round-trip losslessly."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    split_part,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyworks.functions import csv_text
from tallyworks.functions.text import full_match, parse_as_type
from tallyworks.session import get_default_parallelism, small_file_tuning
from tallyworks.sources import storage
from tallyworks.sources.objects import fetch_objects, list_objects
from tallyworks.sources.store import create_empty_df
from tallyworks.sources.tables import FILE_STREAM_OPTIONS

log = logging.getLogger(__name__)

# Hadoop's default local file system fails on file names with a colon. Other URI schemes ignore these options.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# With line ending auto-detection, the parser merges records in files that mix LF and CRLF.
# Use LF as the separator and strip the trailing CR afterwards. A line that starts with CR
# is a blank line, which the comment option skips.
_INGEST_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "comment": "\r",
    "recursiveFileLookup": "true",
}
# The parser fails on records with more than maxColumns fields (default 20,480). It allocates a buffer
# of that size for every file, and a limit of one million made small files several times slower.
_INGEST_OPTIONS["maxColumns"] = "100000"
# Spark's readers treat these files as hidden and skip them.
_HIDDEN_FILE_GLOB = "[_.]*.csv"
_WHITESPACE_PATTERN = r"(?!\r)[\x00- ]++"

# By default Spark trims whitespace, escapes with a backslash and truncates timestamps to milliseconds.
_EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# The reader converts any field equal to nullValue to null, even if quoted, and the default
# is the empty string. An unquoted empty field is read as null regardless of nullValue.
_NULL_SENTINEL = "\uffff<null>\uffff"


def _to_string_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(f"_{position}", StringType()) for position in range(len(schema))]
    )


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    columns = []
    for position, field in enumerate(schema):
        text = col(f"_{position}")
        has_trailing_cr = text.endswith("\r")
        if position + 1 < len(schema):
            has_trailing_cr &= coalesce(*raw_df.columns[position + 1 :]).isNull()
        text = when(
            has_trailing_cr, when(text != "\r", left(text, length(text) - 1))
        ).otherwise(text)
        columns.append(
            parse_as_type(text, field.dataType.simpleString(), allow_nan=True).alias(
                field.name
            )
        )
    return raw_df.select(*columns)


def scan_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    large_file_bytes: int = 8 << 20,
) -> DataFrame:
    """Read every file under ``folder``, mapping its fields to ``schema`` by position.

    Empty, missing or malformed fields become null, and the rest of the record is kept. A file whose name
    starts with ``_`` or ``.`` is read only if it is a ``.csv`` file directly in ``folder``.

    Files larger than both ``large_file_bytes`` and half the input size per core are split across tasks.
    Splitting requires line-by-line parsing, which would break multiline fields and skip whitespace-only
    records. These files are first scanned in parallel for both cases, and read unsplit if either occurs.
    """

    def read(source_format: str, **options) -> DataFrame:
        return spark.read.load(
            folder, source_format, **_INGEST_OPTIONS, **RAW_LOCAL_FS_OPTIONS, **options
        )

    file_size = col("_metadata.file_size")
    line = col("value")
    raw_df = read("csv", schema=_to_string_schema(schema), multiLine=True)
    if not raw_df.filter(file_size > large_file_bytes).isEmpty():
        bytes_per_core = read("binaryFile").agg(F.sum("length")).first()[
            0
        ] // get_default_parallelism(spark)
        is_oversized = file_size > max(large_file_bytes, bytes_per_core // 2)
        file_path = col("_metadata.file_path")
        needs_multiline = csv_text.ends_inside_quotes(line) | full_match(
            line, _WHITESPACE_PATTERN
        )
        # Safe to collect: at most two files per core can exceed the size threshold.
        unsplittable_paths = (
            read("text")
            .filter(is_oversized)
            .filter(needs_multiline)
            .select(collect_set(file_path))
            .first()[0]
        )
        should_split = is_oversized & ~file_path.isin(unsplittable_paths)
        raw_df = raw_df.filter(~should_split).union(
            read("csv", schema=_to_string_schema(schema)).filter(should_split)
        )
    if storage.has_child(spark, folder, _HIDDEN_FILE_GLOB):
        raw_df = raw_df.union(_read_hidden_records(spark, folder, len(schema)))
    return _cast_to_schema(raw_df, schema)


def _read_hidden_records(
    spark: SparkSession, folder: str, num_fields: int
) -> DataFrame:
    """Read the first ``num_fields`` fields of each data row in ``_HIDDEN_FILE_GLOB`` files directly in ``folder``."""
    hidden_files_df = list_objects(spark, folder, recursive=False).filter(
        full_match(col("file_path"), r"(?s)[_.].*\.csv")
    )
    valid_utf8 = make_valid_utf8(col("content").cast("string")).cast("binary")
    records = csv_text.split_records(csv_text.decode_utf8(valid_utf8))
    records_df = (
        fetch_objects(hidden_files_df, folder)
        .select(posexplode(records))
        .filter("pos > 0")
    )
    fields_df = records_df.select(csv_text.split_raw_fields(col("col")).alias("fields"))
    return fields_df.select(
        *[
            csv_text.field_value(get("fields", position))
            for position in range(num_fields)
        ]
    )


def stream_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream existing and new files in ``folder``, parsing them like ``scan_csv`` but without splitting files.

    Files whose names start with ``_`` or ``.`` are treated as still being written and are skipped.
    A warning is logged if any exist at startup.
    """
    if storage.has_child(spark, folder, _HIDDEN_FILE_GLOB):
        log.warning(
            "the files %s in %s are not read until they are renamed",
            _HIDDEN_FILE_GLOB,
            folder,
        )
    reader = spark.readStream.schema(_to_string_schema(schema)).options(
        **_INGEST_OPTIONS, **RAW_LOCAL_FS_OPTIONS, **FILE_STREAM_OPTIONS
    )
    return _cast_to_schema(reader.csv(folder, multiLine=True), schema)


def write_export(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as the export ``name``: a folder of CSV part files, each with a header.

    Nulls are written as unquoted empty fields and empty strings as ``""``. The export is staged and
    published only once complete, replacing any existing export with the same name.
    """
    staging_path = storage.new_staging_path(folder)
    df.write.options(**_EXPORT_OPTIONS).csv(staging_path)
    return storage.publish_folder(df.sparkSession, staging_path, folder, name)


def write_exports(df: DataFrame, folder: str, name_column: str) -> list[str]:
    """Write one export for each value of ``name_column`` in a single pass; return their names.

    The rebalance hint coalesces a small export into one part file and splits a large one across tasks.
    """
    spark = df.sparkSession
    staging_path = storage.new_staging_path(folder)
    df.hint("rebalance", name_column).write.options(**_EXPORT_OPTIONS).partitionBy(
        name_column
    ).csv(staging_path)
    names = [
        child.removeprefix(f"{name_column}=")
        for child in storage.children(spark, staging_path)
    ]
    for name in names:
        storage.publish_folder(
            spark, f"{staging_path}/{name_column}={name}", folder, name
        )
    return names


def read_exports(
    spark: SparkSession, folder: str, names: list[str], schema: StructType | str
) -> DataFrame:
    """Read the named exports exactly as written, with ``export_name`` added as the first column."""
    if not names:
        return create_empty_df(spark, schema).select(lit("").alias("export_name"), "*")
    reader = spark.read.schema(schema).options(
        multiLine=True, nullValue=_NULL_SENTINEL, **_EXPORT_OPTIONS
    )
    with small_file_tuning(spark):
        df = reader.csv([f"{folder}/{name}" for name in names], mode="FAILFAST")
    return df.select(
        split_part("_metadata.file_path", lit("/"), lit(-2)).alias("export_name"), "*"
    )
