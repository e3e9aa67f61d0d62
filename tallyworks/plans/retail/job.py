"""Retail batch job: load CSV exports, then write the cleaned sales table and its reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from tallyworks.operators.columns import snake_case_columns
from tallyworks.operators.profiling import observe_missing_values
from tallyworks.plans.retail.cleaning import clean_sales, rejected_sales
from tallyworks.plans.retail.reports import build_combined_report
from tallyworks.session import run_concurrently, small_file_tuning
from tallyworks.sources.csv_files import scan_csv, stream_csv
from tallyworks.sources.scratch import materialize, scratch_scope
from tallyworks.sources.store import TableStore, TableWrite, replace

log = logging.getLogger(__name__)

# The headers and types of a sales export, in file order.
EXPORT_COLUMNS = {
    "Transaction ID": StringType(),
    "Customer ID": StringType(),
    "Category": StringType(),
    "Item": StringType(),
    "Price Per Unit": DoubleType(),
    "Quantity": DoubleType(),
    "Total Spent": DoubleType(),
    "Payment Method": StringType(),
    "Location": StringType(),
    "Transaction Date": DateType(),
    "Discount Applied": BooleanType(),
}
EXPORT_SCHEMA = StructType(
    [StructField(header, data_type) for header, data_type in EXPORT_COLUMNS.items()]
)


def read_sales_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw sales from the CSV files under ``folder`` and convert column names to snake case."""
    return snake_case_columns(scan_csv(spark, folder, EXPORT_SCHEMA))


def stream_sales_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw sales from existing and new files, with the same columns as ``read_sales_exports``."""
    return snake_case_columns(stream_csv(spark, folder, EXPORT_SCHEMA))


def store_clean_sales(
    clean_write: TableWrite,
    counts_df: DataFrame,
    store: TableStore,
    *extra_writes: TableWrite
) -> None:
    """Commit the cleaned sales, ``row_counts`` and any extra writes, and log the counts before and after cleaning."""
    store.commit(clean_write, replace("row_counts", counts_df), *extra_writes)
    log.info("cleaning took %d sales and kept %d", *store.read("row_counts").first())


def run_retail_job(spark: SparkSession, exports: str, output: str) -> TableStore:
    """Clean the CSV files under ``exports`` and atomically overwrite the tables in the store at ``output``.

    Every input row goes to either ``clean_sales`` or ``rejected_sales``. ``missing_values`` profiles
    each column before and after cleaning, and ``reports`` holds the six reports. The CSV is parsed
    once, counts and profiles are collected during the writes, and the reports read the cleaned table.
    """
    store = TableStore(spark, output)
    with scratch_scope(spark):
        with small_file_tuning(spark):
            parsed_df, get_raw_profile = observe_missing_values(
                read_sales_exports(spark, exports)
            )
            raw_df = materialize(parsed_df)
        clean_df, get_clean_profile = observe_missing_values(clean_sales(raw_df))
        writes = [
            replace("clean_sales", clean_df),
            replace("rejected_sales", rejected_sales(raw_df)),
        ]
        clean_write, rejected_write = run_concurrently(spark, store.prepare, writes)
        raw_profile_df = get_raw_profile().select(lit("raw").alias("stage"), "*")
        profiles_df = raw_profile_df.union(
            get_clean_profile().select(lit("clean"), "*")
        ).coalesce(1)
        counts_df = profiles_df.select(
            F.max("row_count").alias("rows_before"),
            F.min("row_count").alias("rows_after"),
        )
        reports_write = replace("reports", build_combined_report(clean_write.rows))
        store_clean_sales(
            clean_write,
            counts_df,
            store,
            rejected_write,
            replace("missing_values", profiles_df),
            reports_write,
        )
    return store
