"""Reports on cleaned sales. Ties are broken by the grouping key, so every report is deterministic."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    lit,
    size,
    spark_partition_id,
    struct,
)

from tallyworks.functions.dates import calendar_features
from tallyworks.functions.numbers import exact_money_mean, exact_sum, round_money
from tallyworks.operators.columns import unpivot_metrics
from tallyworks.operators.ordering import number_rows, rank_descending, top_n_rows
from tallyworks.operators.partitioning import divide_work
from tallyworks.session import prefer_sort_aggregate
from tallyworks.sources.scratch import materialize

TOP_CATEGORIES = 5
TOP_CUSTOMERS = 10

_SALES_PER_TASK = 100_000
# A partial aggregate row is about as wide as this many sales rows, so pre-aggregating smaller groups saves no shuffle I/O.
_FULL_GROUP = 2.5


def with_calendar_features(sales_df: DataFrame) -> DataFrame:
    """Add ``day_of_week`` and ``transaction_month``; both are null when ``transaction_date`` is null."""
    weekday, month = calendar_features(col("transaction_date"))
    return sales_df.withColumns({"day_of_week": weekday, "transaction_month": month})


def get_earliest_sales(sales_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` sales by date, then by all other columns (nulls last), with a ``line_no``.

    A date-only scan finds the cutoff date first, so that only rows up to that date are read in full.
    """
    earliest_dates = (
        sales_df.select("transaction_date")
        .dropna()
        .orderBy("transaction_date")
        .take(count)
    )
    if len(earliest_dates) == count > 0:
        sales_df = sales_df.filter(
            col("transaction_date") <= earliest_dates[-1].transaction_date
        )
    sort_cols = [
        "transaction_date",
        *(name for name in sales_df.columns if name != "transaction_date"),
    ]
    return top_n_rows(
        sales_df, [asc_nulls_last(name) for name in sort_cols], count, "line_no"
    )


def get_top_categories(sales_df: DataFrame, count: int = TOP_CATEGORIES) -> DataFrame:
    """Return the categories with the most units sold, net of returns."""
    units_df = sales_df.groupBy("category").agg(
        F.sum("quantity").alias("total_quantity")
    )
    return units_df.orderBy(desc("total_quantity"), "category").limit(count)


def compute_lifetime_values(sales_df: DataFrame) -> DataFrame:
    """Compute each customer's lifetime value (``clv``) and ``sale_count``. Supports streaming DataFrames."""
    return sales_df.groupBy("customer_id").agg(
        exact_sum(col("total_spent")).alias("clv"), F.count("*").alias("sale_count")
    )


def get_top_customers(sales_df: DataFrame, count: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the customers with the highest lifetime value."""
    return (
        compute_lifetime_values(sales_df).orderBy(*lifetime_value_order()).limit(count)
    )


def lifetime_value_order() -> list[Column]:
    return [desc("clv"), asc("customer_id")]


def compute_mean_spend(sales_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the mean sale amount per group, rounded to the cent."""
    return sales_df.groupBy(*group_cols).agg(
        exact_money_mean(col("total_spent")).alias("total_spent_avg")
    )


def rank_by_mean_spend(sales_df: DataFrame, group_col: str) -> DataFrame:
    """Return the mean sale amount by ``group_col``, highest first."""
    return compute_mean_spend(sales_df, group_col).orderBy(
        desc("total_spent_avg"), group_col
    )


def mean_spend_by_period(sales_df: DataFrame, period_col: str) -> DataFrame:
    """Return the mean sale amount by ``day_of_week`` or ``transaction_month``, in calendar order."""
    return compute_mean_spend(with_calendar_features(sales_df), period_col).orderBy(
        period_col
    )


def build_combined_report(sales_df: DataFrame) -> DataFrame:
    """Combine all six reports into one table with columns ``report``, ``line_no``, ``label`` and ``measure``.

    The four mean spend reports share one scan and one shuffle.
    """
    weekday, month = calendar_features(col("transaction_date"))
    null_slot = lit(None).cast("int")
    groupings = {
        "by_payment": {"label": col("payment_method"), "calendar_slot": null_slot},
        "by_location": {"label": col("location"), "calendar_slot": null_slot},
        "by_weekday": {
            "label": weekday.cast("string"),
            "calendar_slot": coalesce(weekday, lit(0)),
        },
        "by_month": {
            "label": month.cast("string"),
            "calendar_slot": coalesce(month, lit(0)),
        },
    }
    report_dfs = [
        compute_mean_spend(
            sales_df.select(unpivot_metrics("report", groupings), "total_spent"),
            "report",
            "label",
            "calendar_slot",
        ),
        get_top_categories(sales_df).select(
            lit("top_categories"), "category", null_slot, "total_quantity"
        ),
        get_top_customers(sales_df).select(
            lit("top_customers"), "customer_id", null_slot, "clv"
        ),
    ]
    combined_df = reduce(DataFrame.union, report_dfs).withColumnRenamed(
        "total_spent_avg", "measure"
    )
    combined_df = materialize(
        combined_df.withColumn("sort_value", coalesce("calendar_slot", -col("measure")))
    )
    numbered_df = number_rows(
        combined_df, ["report"], ["sort_value", "label"], "line_no"
    )
    return numbered_df.select("report", col("line_no").cast("int"), "label", "measure")


def build_customer_profiles(sales_df: DataFrame) -> DataFrame:
    """Return purchase metrics, lifetime value, active period and rank by value for each non-null customer ID.

    A distinct count makes Spark shuffle all partial aggregates twice, per customer and category. That
    is only worthwhile for high-volume customers, or when an input partition has several sales for each
    such pair. Other sales are shuffled once, without pre-aggregation. ``sales_df`` is scanned up to
    three times, so ``materialize`` it if it is expensive to compute.
    """
    customer_sales_df = sales_df.filter(col("customer_id").isNotNull())
    with_partition_id_df = customer_sales_df.withColumn("_split", spark_partition_id())
    num_partitions, should_preaggregate = divide_work(
        with_partition_id_df,
        "customer_id",
        struct("_split", "category"),
        _SALES_PER_TASK,
        _FULL_GROUP,
    )
    repartitioned_df = (
        customer_sales_df.filter(~should_preaggregate)
        .repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
    )
    low_volume_df = _aggregate_purchases(
        repartitioned_df, size(collect_set("category")).cast("long")
    )
    high_volume_df = _aggregate_purchases(
        customer_sales_df.filter(should_preaggregate), count_distinct("category")
    )
    with prefer_sort_aggregate(sales_df.sparkSession):
        profiles_df = materialize(low_volume_df.unionByName(high_volume_df))
    return rank_descending(profiles_df, round_money(col("clv")), "clv_rank")


def _aggregate_purchases(sales_df: DataFrame, category_count: Column) -> DataFrame:
    return sales_df.groupBy("customer_id").agg(
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("total_quantity"),
        exact_sum(col("total_spent")).alias("clv"),
        category_count.alias("category_count"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
