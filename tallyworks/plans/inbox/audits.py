"""Post-ingestion audits: duplicate file detection and input/output reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
)

from tallyworks.functions.csv_text import split_records
from tallyworks.operators.joins import lookup_join
from tallyworks.plans.inbox.files import (
    ORDER_HEADERS,
    TARGET_PRODUCTS,
    validate_files,
    records,
)
from tallyworks.sources.scratch import materialize


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find valid files that contain orders and are byte-identical to an earlier file, causing double counting.

    Each duplicate is paired only with the earliest matching file. Hashes are shuffled instead of file contents.
    """
    validated = validate_files(files.withColumn("content_sha256", sha2("content", 256)))
    has_orders = isnull("reason") & (array_size(split_records(col("text"))) > 1)
    hashes = materialize(
        validated.filter(has_orders).select(
            "file_path", "modified_at", "content_sha256"
        )
    )
    originals = hashes.groupBy("content_sha256").agg(
        min_by("file_path", struct("modified_at", "file_path")).alias("first_path"),
        count("*").alias("copies"),
    )
    copies = lookup_join(
        hashes, originals.filter(col("copies") > 1), ["content_sha256"], "inner"
    )
    duplicates = copies.filter(col("file_path") != col("first_path"))
    return duplicates.select("file_path", "first_path", "copies", "content_sha256")


def compare_outputs(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Count the missing and unexpected output orders for each input that has an output.

    ``inputs`` comes from ``filter_sales_files``, and ``outputs`` has one ``content`` per ``object_key``.
    Orders are compared as multisets of field values, ignoring quoting, row order and column order.
    """
    input_files = inputs.select(col("output_name").alias("file_path"), "content")
    output_files = outputs.select(col("object_key").alias("file_path"), "content")
    expected = records(validate_files(input_files), ORDER_HEADERS).filter(
        col("product").isin(*TARGET_PRODUCTS)
    )
    actual = records(validate_files(output_files), ORDER_HEADERS)
    order_counts = (
        expected.withColumn("is_expected", lit(True))
        .union(actual.withColumn("is_expected", lit(False)))
        .groupBy("file_path", *ORDER_HEADERS)
        .agg(
            count_if("is_expected").alias("expected"),
            count_if(~col("is_expected")).alias("found"),
        )
    )
    count_diff = col("expected") - col("found")
    file_counts = order_counts.groupBy("file_path").agg(
        F.sum("expected").alias("rows_expected"),
        F.sum(greatest(count_diff, lit(0))).alias("rows_missing"),
        F.sum(greatest(-count_diff, lit(0))).alias("rows_unexpected"),
    )
    matched_paths = input_files.select("file_path").join(
        output_files, "file_path", "left_semi"
    )
    is_match = (col("rows_missing") == 0) & (col("rows_unexpected") == 0)
    comparison = (
        matched_paths.join(file_counts, "file_path", "left")
        .fillna(0)
        .withColumn("agrees", is_match)
    )
    return comparison.withColumnRenamed("file_path", "object_key")
