"""Predefined queries on the ``retail_sales`` table in ``folder``.

Queries that persist results write to ``output``, which defaults to a new path in the shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import cohorts, profiling
from tallyworks.plans.retail import cleaning, models, reports
from tallyworks.plans.retail.job import store_clean_sales
from tallyworks.sources.store import open_store, replace
from tallyworks.sources.tables import read_table, stream_table
from tallyworks.streaming.retail import start_top_customers

TODAY = date(2025, 10, 31)
HOLDOUT_START_DATE = date(2025, 1, 1)


def _read_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_sales")


def _read_valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean sales without the price list lookup, for reports that don't use ``item``."""
    return cleaning.clean_amounts(_read_raw_sales(spark, folder))


def retail_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls, empty strings and NaNs in each column of the raw sales."""
    return profiling.profile_missing_values(_read_raw_sales(spark, folder))


def retail_missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values in the raw sales that can and cannot be derived from other columns."""
    return cleaning.count_missing_patterns(_read_raw_sales(spark, folder))


def retail_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and approximate quartiles of each raw column."""
    return profiling.summarize(_read_raw_sales(spark, folder))


def retail_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five earliest raw sales, breaking ties deterministically."""
    return reports.get_earliest_sales(_read_raw_sales(spark, folder))


def retail_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price list used to impute missing items, with ambiguous entries flagged."""
    return cleaning.build_price_list(_read_raw_sales(spark, folder))


def retail_clean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Impute missing values, drop sales that remain invalid, then write and return the result."""
    store = open_store(spark, output, "retail")
    raw_df = _read_raw_sales(spark, folder)
    store_clean_sales(
        replace("clean_sales", cleaning.clean_sales(raw_df)),
        cleaning.row_counts(raw_df),
        store,
    )
    return store.read("clean_sales")


def retail_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the filled and remaining nulls in each imputed column."""
    return cleaning.build_repair_report(_read_raw_sales(spark, folder))


def retail_rejected_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the sales that cleaning drops, each with its rejection reason."""
    store = open_store(spark, output, "retail")
    store.commit(
        replace(
            "rejected_sales", cleaning.rejected_sales(_read_raw_sales(spark, folder))
        )
    )
    return store.read("rejected_sales")


def retail_doubtful_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sales that pass cleaning but are inconsistent or incomplete, by issue type."""
    return cleaning.count_suspect_patterns(_read_raw_sales(spark, folder))


def retail_describe_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of each column after cleaning."""
    return profiling.describe(cleaning.clean_sales(_read_raw_sales(spark, folder)))


def retail_calendar_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the cleaned sales with weekday and month columns added."""
    store = open_store(spark, output, "retail")
    store.commit(
        replace(
            "sales_features",
            reports.with_calendar_features(
                cleaning.clean_sales(_read_raw_sales(spark, folder))
            ),
        )
    )
    return store.read("sales_features")


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five categories by units sold."""
    return reports.get_top_categories(_read_valid_sales(spark, folder))


def avg_spend_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean sale amount by payment method, highest first."""
    return reports.rank_by_mean_spend(
        _read_valid_sales(spark, folder), "payment_method"
    )


def avg_spend_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean sale amount by location, highest first."""
    return reports.rank_by_mean_spend(_read_valid_sales(spark, folder), "location")


def avg_spend_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean sale amount by day of week, starting with Sunday."""
    return reports.mean_spend_by_period(_read_valid_sales(spark, folder), "day_of_week")


def avg_spend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean sale amount by calendar month, across all years."""
    return reports.mean_spend_by_period(
        _read_valid_sales(spark, folder), "transaction_month"
    )


def top_customers_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by lifetime value."""
    return reports.get_top_customers(_read_valid_sales(spark, folder)).select(
        "customer_id", "clv"
    )


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's purchase metrics, lifetime value and rank."""
    return reports.build_customer_profiles(_read_valid_sales(spark, folder))


def customer_retention_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Return 7-day repeat purchase retention for each daily cohort of new customers."""
    return cohorts.retention(
        _read_valid_sales(spark, folder), "customer_id", "transaction_date"
    )


def stream_top_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the sales and return the stored top ten customers once the query finishes."""
    store = open_store(spark, output, "top-customers")
    start_top_customers(
        stream_table(spark, folder, "retail_sales"), store
    ).awaitTermination()
    return store.read("top_customers")


def impute_discount_flag(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    train_before: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Return the cleaned sales with missing discount flags imputed by a model trained on earlier sales."""
    sales_df = cleaning.clean_sales(_read_raw_sales(spark, folder))
    return models.impute_discounts(
        sales_df, open_store(spark, output, "discounts"), train_before
    )


def customer_segments(
    spark: SparkSession, folder: str, output: str | None = None, as_of: date = TODAY
) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and lifetime value."""
    return models.segment_customers(
        _read_valid_sales(spark, folder), open_store(spark, output, "segments"), as_of
    )
